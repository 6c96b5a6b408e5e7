"""Importance resampling: draws documents so that their words follow a target corpus.

Each run of words is a feature and falls into one of a fixed number of buckets
by its CRC-32.  The gain of a bucket says how much more common it is in the target
texts than in the documents; a document's weight is the sum of its gains.
Documents are drawn without replacement in proportion to their weight, by
adding Gumbel noise to it and keeping the highest sums.

Checksums of all features of a batch are computed together: a CRC is the
exclusive or of what each byte adds at its distance from the end, and of a
constant for the length.  Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import slices, stored

BUCKETS = 10_000
BLOCK = 64
# Spans summed up at a time; bounds memory for texts of any length.
SPANS = 16_384

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
# Words consist of digits, letters and everything outside of ASCII.
IN_WORD = (BYTES >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((BYTES >= 48) & (BYTES <= 57))
SPACE = 32


@lru_cache(maxsize=1)
def _checksum_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a byte adds by its distance from the end, checksums of zero bytes by
    length, and what each byte of a checksum turns into when a block follows."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    places = np.array([[zlib.crc32(bytes((b,)) + bytes(d)) for b in range(256)] for d in range(BLOCK)], np.uint32)
    moved = np.array([[zlib.crc32(bytes(BLOCK), b << 8 * k) for b in range(256)] for k in range(4)], np.uint32)
    return places ^ zeros[1:, None], zeros, moved ^ zeros[BLOCK]


def _block_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    places, zeros, _ = _checksum_tables()
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    left = np.repeat(ends - 1, sizes) - at
    return np.bitwise_xor.reduceat(places[left, data[at]], first) ^ zeros[sizes]


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``, as zlib gives it; no span may be empty."""
    found = np.empty(len(starts), np.uint32)
    moved = _checksum_tables()[2]
    for at in range(0, len(starts), SPANS):
        start, end = starts[at:at + SPANS], ends[at:at + SPANS]
        later = (end - start - 1) // BLOCK  # whole blocks after the first one
        end = end - later * BLOCK
        sums, done = _block_checksums(data, start, end), 0
        longer = np.flatnonzero(later)
        while len(longer):
            begin, old = end[longer] + done * BLOCK, sums[longer]
            shifted = moved[0, old & 255] ^ moved[1, old >> 8 & 255] ^ moved[2, old >> 16 & 255] ^ moved[3, old >> 24]
            sums[longer] = shifted ^ _block_checksums(data, begin, begin + BLOCK)
            done += 1
            longer = longer[later[longer] > done]
        found[at:at + SPANS] = sums
    return found


def feature_buckets(texts: pa.Array, runs: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the row and bucket of every feature of the batch.

    Features are all runs of ``runs[0]`` to ``runs[1]`` words, joined by one space."""
    # A closing space keeps the last word of a text apart from the next text.
    joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    inside = IN_WORD[data]
    after = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1  # each word has a separator behind it
    rows = np.searchsorted(offsets - offsets[0], after, side="right") - 1
    kept = inside.copy()
    kept[after] = True
    packed = np.where(inside, LOWER[data], SPACE)[kept].astype(np.uint8)
    ends = np.flatnonzero(packed == SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    found = [(np.empty(0, np.int64), np.empty(0, np.uint32))]
    for n in range(runs[0], runs[1] + 1):
        whole = np.flatnonzero(rows[n - 1:] == rows[:len(rows) - n + 1])
        found.append((rows[whole], span_checksums(packed, starts[whole], ends[whole + n - 1]) % buckets))
    return np.bincount(rows, minlength=len(texts)), *(np.concatenate(part).astype(np.int64) for part in zip(*found))


def count_buckets(texts: DataFrame, runs: tuple[int, int] = (1, 1), buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over a whole table with the one column text.

    Each task adds up its own counts, so at most ``buckets`` rows a task are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column(0), runs, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, rounded down."""
    n = len(documents)
    every, wanted = float(documents.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def text_weights(text: Column, gains: np.ndarray, runs: tuple[int, int] = (1, 1)) -> Column:
    """(n_words, n_features, weight) of a text; null and empty texts give zeros."""
    fields = ("n_words", "n_features", "weight")

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 256):
            part = texts[at:at + 256]
            words, rows, found = feature_buckets(part, runs, len(gains))
            weights = np.zeros(len(part), np.int64)
            np.add.at(weights, rows, gains[found])
            parts.append((words, np.bincount(rows, minlength=len(part)), weights))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields)

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and a row's key only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds place: 1, 2, 3 ... over all rows in the given order.

    Rows are dealt into ranges, sorted and stored there; one count per range
    gives the number its first row starts from, so no task sees all rows."""
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    sizes = sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per range
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return sorted_rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("place", place).drop("part", "start")


def corpus_gains(docs: DataFrame, target: DataFrame, runs: tuple[int, int] = (1, 1), buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket, over all texts of both tables."""
    return bucket_gains(count_buckets(docs.select("text"), runs, buckets), count_buckets(target.select("text"), runs, buckets))


def _scored(docs: DataFrame, gains: np.ndarray, seed: int, runs: tuple[int, int]) -> DataFrame:
    """Each row as the struct doc, its weights as w, and its score."""
    scored = docs.select(F.struct("*").alias("doc"), text_weights(F.col("text"), gains, runs).alias("w"))
    return scored.withColumn("score", F.col("w.weight") + gumbel_noise(F.col("doc.doc_id"), seed))


def rank_documents(docs: DataFrame, gains: np.ndarray, percent: int, seed: int, least_words: int = 20,
                   runs: tuple[int, int] = (1, 1)) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and ranked from 1 by falling score; the others have no rank.  Ties go to the
    smaller doc_id, repeated rows get neighbouring ranks, a null doc_id comes
    first.  Empty tables are no error."""
    scored = stored(_scored(docs.select("doc_id", "text"), gains, seed, runs).select(
        "doc.doc_id", "w.n_features", "w.weight", "score", (F.col("w.n_words") >= least_words).alias("long_enough")), "weights")
    drawn = scored.filter("long_enough").count() * percent // 100
    placed = numbered(scored, F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id").asc())
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20,
                   runs: tuple[int, int] = (1, 1), buckets: int = BUCKETS) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; see :func:`rank_documents`.

    Texts are not shuffled: the last drawn score decides for each row where it
    lies.  Rows that share both id and score with the last one are all kept."""
    gains = corpus_gains(docs, target, runs, buckets)
    ranked = rank_documents(docs, gains, percent, seed, least_words, runs)
    last = ranked.filter("rank is not null").orderBy(F.col("rank").desc()).select("score", "doc_id").first()
    if last is None:
        return docs.filter(F.lit(False))
    doc_id = F.col("doc.doc_id")
    tied = doc_id.isNull() if last["doc_id"] is None else doc_id.isNull() | (doc_id <= last["doc_id"])
    before = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & tied)
    return _scored(docs, gains, seed, runs).filter(before & (F.col("w.n_words") >= least_words)).select("doc.*")
