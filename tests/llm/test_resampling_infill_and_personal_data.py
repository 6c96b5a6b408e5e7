"""Resampling, fill-in-the-middle and personal data against plain restatements."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import ODD, frame, prose
from tillroll.llm import infill, personal_data, queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def features(text, low, high):
    words = WORD.findall(lower(text))
    return [" ".join(words[i:i + n]) for n in range(low, high + 1) for i in range(len(words) - n + 1)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=400), min_size=1, max_size=20))
def test_span_checksums_equal_zlib(parts):
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    got = resampling.span_checksums(np.frombuffer(b"".join(parts), np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(p) for p in parts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aBé z9_\n", max_size=40), max_size=8), st.sampled_from([(1, 1), (1, 3), (2, 2)]))
def test_feature_buckets_equal_plain_features(texts, runs):
    words, rows, found = resampling.feature_buckets(pa.array(texts, pa.string()), runs, 997)
    assert words.tolist() == [len(WORD.findall(lower(t))) for t in texts]
    assert Counter(zip(rows.tolist(), found.tolist())) == Counter(
        (i, zlib.crc32(f.encode()) % 997) for i, t in enumerate(texts) for f in features(t, *runs))


def plain_draw(docs, target, percent, seed, buckets=10_000):
    """(n_features, weight, score, rank) by doc_id, stated directly."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, 1, 1)) for texts in (dict(docs).values(), target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))
    rows = {}
    for i, text in docs:
        found = features(text, 1, 1)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((-score, i) for i, (n, _, score) in rows.items() if n >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_draws_equal_the_plain_statement_and_favour_the_target(spark):
    docs = [(i, prose(i % 7, 10 + i)) for i in range(120)] + [(500, None), (501, "")]
    target = [prose(3, 400)]
    table, items = frame(spark, docs), spark.createDataFrame([(t,) for t in target], "text string")
    ranked = resampling.rank_documents(table, resampling.corpus_gains(table, items), 20, 5)
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in ranked.collect()}
    expected = plain_draw(docs, target, 20, 5)
    assert got == expected
    drawn = resampling.draw_documents(table, items, 20, 5)
    assert drawn.columns == table.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(i for i, row in expected.items() if row[3])


def test_places_number_all_rows_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("part")).drop("part").repartition(13)
    assert all(r.place == r.v + 1 for r in resampling.numbered(rows, F.col("v").asc()).collect())


def test_resampling_of_odd_and_empty_tables(spark):
    odd, empty = frame(spark, ODD), frame(spark, [])
    for target in (odd, empty):
        gains = resampling.corpus_gains(odd, target)
        assert resampling.rank_documents(odd, gains, 100, 1).filter("rank is not null").count() == 4
        assert resampling.draw_documents(odd, target, 100, 1).count() == 4
    assert resampling.draw_documents(empty, odd, 50, 1).count() == 0


def plain_example(text, key, seed):
    """(units, form, prefix, middle, output) by the regular expression for lines."""
    text = text or ""
    h = [int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infills_equal_the_plain_statement_and_restore(spark):
    shared = "\n".join(prose(900 + k, 40) for k in range(60))  # spans several chunks
    texts = [(i, t) for i, t in enumerate(
        [f"{prose(k, 9)}\n{shared}\n{prose(k + 50, 5)}" for k in range(12)] + [f"é\n{'ß' * k}\n\n" for k in range(12)]
        + ["<", "a<S\n>", "x<M>y", "\n", "\n\n\n", "no end", None, "", "ü" * 3000, "a\n" * 5000])]
    made = frame(spark, texts).select("doc_id", "text", infill.infill_example(F.col("text"), F.col("doc_id"), 7).alias("m"))
    for r in made.select("*", infill.restore_text(F.col("m.output"), F.col("m.form")).alias("back")).collect():
        assert tuple(r.m) == plain_example(r.text, r.doc_id, 7)
        assert r.back == (r.text or "")


def test_chunks_depend_on_content_only():
    shared, ends = random.Random(4).randbytes(60_000), []
    for before in (b"", b"x" * 777):
        ends.append({e - len(before) for e in infill.chunk_ends(before + shared) if e - len(before) > 40})
    assert ends[0] == ends[1] and len(ends[0]) > 20


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                     "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if right:
                found.append((m.start(), k, m.end()))
    return sorted(found)


# Made-up pieces of addresses and numbers.
PIECES = st.sampled_from(["4111111111111111", "4111 1111 1111 1111", "+1 (555) 010-0199", "10.0.0.255", "a.b@c.example", "@", ".", "..", "-", " ",
                          "+", "1", "300", "x", "()", "@d", "0.0.0", "é", "\n", "5500-0000-0000-0004", "+44"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_pattern_spans_equal_the_patterns(text):
    assert personal_data.pattern_spans(text)[0] == plain_spans(text)


def test_check_digits():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def records(spark):
    # Made-up phone numbers, cards and addresses between words and order numbers.
    draw = random.Random(8)
    phone = lambda i: f"({100 + i}) 555-{i * 37 % 10000:04d}"
    texts = [(i, f"{prose(i, 9)} +1 {phone(i)} {prose(i + 500, 30)} user.{i}@mail.example {prose(i + 900, 9)}") for i in range(60)]
    texts += [(100 + i, f"{prose(i, 20)} {draw.randrange(10**9, 10**10)} {prose(i + 40, 20)} {draw.randrange(10**15, 10**16)}.") for i in range(200)]
    again = f"Call +1 {phone(77)} now. {prose(1, 30)} or just {phone(77)}, ask for user.9. {prose(2, 30)} user.9@mail.example {prose(3, 30)} order 8812345670."
    return frame(spark, texts + [(900, again)]), again


def test_repeated_mentions_take_the_label_of_the_match(records):
    docs, text = records
    field = personal_data.fit_field(docs)
    found = [(kind, text[a:b]) for kind, a, b in personal_data.find_personal_data(text, field, 0.8)]
    assert found == [("phone", "+1 (177) 555-2849"), ("likely_phone", "(177) 555-2849"), ("likely_email", "user.9"), ("email", "user.9@mail.example")]
    spans = {r.doc_id: r.s for r in docs.select("doc_id", personal_data.personal_spans(F.col("text"), field).alias("s")).collect()}
    assert all(not any(s.kind.startswith("likely") for s in spans[i]) for i in spans if i != 900)


def test_numbers_that_run_into_each_other_are_told_apart(records):
    field = personal_data.fit_field(records[0])
    text = "so +1 (177) 555-2849 4111111111111111 and +1 (177) 555-2849 4111111111111112."  # made up; the last check digit is wrong
    found = [(kind, text[a:b]) for kind, a, b in personal_data.find_personal_data(text, field, 0.8)]
    assert found == [("likely_phone", "+1 (177) 555-2849"), ("likely_card", "4111111111111111"), ("likely_phone", "+1 (177) 555-2849")]


def test_messages_give_exact_marginals_on_a_tree():
    draw = np.random.default_rng(1)
    size, n = personal_data.OTHER + 1, 4
    table = lambda: (lambda t: t + t.T)(draw.normal(size=(size, size)))
    field = personal_data.Field(np.zeros(size), {f"f{i}": draw.normal(size=size) for i in range(n)}, table(), table())
    links = [(0, 1, False), (0, 2, True), (2, 3, False)]
    got = personal_data.label_mentions(personal_data.Mentions([(0, 1)] * n, [-1] * n, [(f"f{i}", "-") for i in range(n)], links), field)
    weights = np.zeros((size,) * n)
    for labels in np.ndindex(*weights.shape):
        weights[labels] = math.exp(sum(field.features[f"f{i}"][label] for i, label in enumerate(labels)) + sum(
            (field.far if far else field.near)[labels[a], labels[b]] for a, b, far in links))
    exact = [weights.sum(tuple(k for k in range(n) if k != i)) / weights.sum() for i in range(n)]
    assert np.allclose(got, exact)


def test_personal_data_of_odd_and_empty_tables(spark):
    for docs in (frame(spark, ODD), frame(spark, [])):
        field = personal_data.fit_field(docs)
        found = docs.select(F.size(personal_data.personal_spans(F.col("text"), field)).alias("n")).collect()
        assert len(found) == docs.count() and all(r.n == 0 for r in found)
        assert docs.select(infill.infill_example(F.col("text"), F.col("doc_id"), 7)).count() == docs.count()


def test_reports_hold_the_digests_of_their_operators(spark, scratch):
    text = "Mail a.b@c.example\nor +1 (555) 010-0199.\n"  # made-up contact
    docs = [(i, text * (i % 3)) for i in range(6)] + [(9, None)]
    frame(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts, sha = dict(docs), lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in queries.document_personal_data(spark, scratch).collect():
        spans = plain_spans(texts[r.doc_id] or "")
        names = list(BASE)
        assert r.base_sha256 == sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans))
        assert (r.n_email, r.n_phone, r.n_ip, r.n_card) == (*(sum(k == j for _, k, _ in spans) for j in (0, 3)), 0, 0)
    for r in queries.document_infills(spark, scratch).collect():
        n, form, prefix, middle, output = plain_example(texts[r.doc_id], r.doc_id, 7)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, prefix, middle, sha(output))
        assert r.restored_sha256 == sha(texts[r.doc_id] or "")
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in queries.document_draws(spark, scratch).collect()} == plain_draw(
        docs, [prose(1, 30)], 10, 2024)
