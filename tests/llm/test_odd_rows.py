"""Every operator on empty tables and on odd rows: a defined result, and other columns left alone."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, frame
from tillroll.llm import bpe, decontaminate, fingerprints, language_model, near_duplicates, quality, secrets
from tillroll.llm.queries import rank_file


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def benchmark(spark, rows=()):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_reports_on_an_empty_table(empty):
    assert fingerprints.fingerprint_with_edits(empty).count() == 0
    assert language_model.score_texts(empty.withColumn("trains", F.lit(True))).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_of_odd_rows(odd):
    groups = near_duplicates.near_duplicate_groups(odd).collect()
    assert len(groups) == len(ODD)
    assert {(g.doc_id, g.group_id) for g in groups if g.doc_id in (1, 2, 3)} == {(1, 1), (2, 1), (3, 1)}
    kept = near_duplicates.drop_near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        {(i or 0, t or "") for i, t in ODD if i not in (2, 3)})


def test_decontamination_of_odd_rows(spark, odd):
    items = benchmark(spark, [(1, ODD[4][1]), (1, ODD[4][1]), (2, None), (3, ""), (None, "x"), (4, "one")])
    found = decontaminate.contaminated_documents(odd, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(4, 1)]
    assert decontaminate.drop_contaminated(odd, items).filter("doc_id is null or doc_id = 7").count() == 2


def test_quality_without_labels_keeps_everything(spark, odd):
    assert quality.drop_rejected(odd, labels(spark)).count() == len(ODD)
    assert quality.drop_rejected(odd, labels(spark, [(4, None, None), (None, 0, 1), (99, 0, 0)])).count() == len(ODD)


def test_fingerprints_of_odd_rows(odd):
    rows = fingerprints.fingerprint_with_edits(odd).collect()
    assert len(rows) == len(ODD)
    assert len({r.fingerprint for r in rows if r.n_chars == 0}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_scores_of_odd_rows(odd):
    rows = language_model.score_texts(odd.withColumn("trains", F.when(F.col("doc_id") != 8, True))).collect()
    assert len(rows) == len(ODD)
    assert all(r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}


def test_tokens_and_secrets_of_odd_rows(odd):
    ids = bpe.encode_text(F.col("text"), rank_file())
    rows = odd.select("text", bpe.decode_ids(ids, rank_file()).alias("decoded"), F.size(ids).alias("n"),
                      F.size(secrets.secret_spans(F.col("text"))).alias("secrets")).collect()
    assert all(r.decoded == (r.text or "") and r.secrets == 0 for r in rows)
    assert hashlib.sha256("".join(r.decoded for r in rows).encode()).digest()
