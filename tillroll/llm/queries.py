"""Corpus reports: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, chat, decontaminate, fingerprints, infill, language_model, near_duplicates, personal_data, quality, resampling,
    secrets, shards,
)
from tillroll.session import new_run_folder
from tillroll.tables import load_table

SHARDS = 40


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def rank_file(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in the tokenizer folder, ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by pattern kind, a digest of the pattern
    matches, and all spans as ``kind:start:end``, comma-joined."""
    docs = load_table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", *map(count, secrets.PATTERNS),
                       _sha256(listed(F.filter("found", lambda s: s["kind"].isin(*secrets.PATTERNS)))).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests read back from the rendered form of each conversation of an event log."""
    turns, loss = chat.read_turns(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    read = chat.render_conversations(events).select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(lines).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), _sha256(F.col("loss")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's BPE ids and of the text decoded from them."""
    path = rank_file()
    docs = load_table(spark, folder, "documents").select("doc_id", bpe.encode_text(F.col("text"), path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       _sha256(bpe.decode_ids(F.col("ids"), path)).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals documents into 40 shards of near equal bytes through virtual slots.

    The slot map is stored under the shared folder.  Documents with the same id
    and text share a virtual slot; null texts count 16 bytes."""
    docs = load_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(_text()) + 16).cast("long").alias("size"), F.crc32(_text()).alias("text_crc32"),
        shards.virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot"))
    # One row per slot, so at most a few thousand reach the driver.
    sizes = {r["virtual_slot"]: r["bytes"] for r in shards.slot_sizes(docs).collect()}
    slot_map = shards.write_slot_map(spark, shards.assign_slots(sizes, SHARDS), new_run_folder(spark, "slot-map"), 1)
    placed = shards.shard_records(docs, slot_map, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_with_edits(load_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores; one document in seven, by the checksum of its id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = load_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    return language_model.score_texts(docs).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document: the least doc_id in it, and its size."""
    groups = near_duplicates.near_duplicate_groups(load_table(spark, folder, "documents"))
    return groups.select("doc_id", "group_id", "group_rows")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also with other names and numbers."""
    return decontaminate.contaminated_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is to be rejected, by its text, its page and both, and whether it is kept."""
    docs = load_table(spark, folder, "documents")
    model = quality.fit_quality(docs, load_table(spark, folder, "labels"))
    scores = quality.quality_scores(model, F.col("text"), F.col("source"), F.col("lang"))
    return docs.select("doc_id", scores.alias("s")).select("doc_id", "s.*", (F.col("s.reject_chance") < 0.5).alias("keep"))


def document_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document towards the benchmark's words, and the rank of the tenth that is drawn by it."""
    docs = load_table(spark, folder, "documents")
    gains = resampling.corpus_gains(docs, load_table(spark, folder, "benchmark"))
    return resampling.rank_documents(docs, gains, percent=10, seed=2024)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by pattern kind, a digest of the pattern
    matches, and all spans as ``kind:start:end``, comma-joined."""
    docs = load_table(spark, folder, "documents")
    field = personal_data.fit_field(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), field).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        _sha256(listed(F.filter("found", lambda s: s["kind"].isin(*personal_data.KINDS)))).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of each document, with digests of the output and of the text restored from it."""
    docs = load_table(spark, folder, "documents")
    made = docs.select("doc_id", infill.infill_example(F.col("text"), F.col("doc_id"), seed=7).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
                       _sha256(infill.restore_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
