"""Near-duplicate documents by Order MinHash and banded alignment.

A text's five-word shingles are labelled with their occurrence number, so that
repeats count.  Each of several hash orders picks the few least shingles; their
hashes, taken in text order, form one bucket key.  Two texts share a key if they
have the same sampled shingles in the same order, which favours texts that few
edits turn into each other.  Inside a bucket, texts are sorted by their
signature and linked to their neighbour and to the first text, never all with
all.  Linked pairs are aligned word by word within a band around the diagonal;
those that hold are joined into groups.

Neighbours can both be copies of one text and yet differ too much from each other.  So
texts that share a bucket with a larger group, but are not in it, are then aligned
with the group's centre there, the text that was found alike most reliably, until no link is added.

Exact copies are handled once: everything runs over distinct texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import connected_groups, sized_for_join, slices, stored

SHINGLE = 5
SKETCHES = 16
SAMPLED = 3
SIMILARITY = 0.8
# Of the 16 least shingles of two texts, at least so many must agree before they are aligned; with
# four fifths of the shingles in common, fewer agree once in a hundred thousand pairs.
AGREEING = 6

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_P = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_words = _WordHashes()


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text."""
    words = text.lower().split()
    return np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _P
    return x ^ (x >> np.uint64(29))


def order_minhash(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket keys, signature) of a word sequence; short texts form a single shingle."""
    width = max(1, min(SHINGLE, len(words)))
    shingles = np.zeros(max(1, len(words) - width + 1), np.uint64)
    for i in range(min(width, len(words))):
        shingles = shingles * _P + words[i:i + len(shingles)]
    order = np.argsort(shingles, kind="stable")
    at = np.arange(len(order))
    starts = np.r_[True, shingles[order][1:] != shingles[order][:-1]]
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(starts, at, 0))
    shingles = _mix(shingles + occurrence * np.uint64(0xD6E8FEB86659FD93))
    keys, signature = np.empty(SKETCHES, np.uint64), np.empty(SKETCHES, np.uint16)
    block = SKETCHES if len(shingles) < 100_000 else 1  # long texts: one hash order at a time
    for s in range(0, SKETCHES, block):
        ranks = _mix(shingles[None, :] * _MULTIPLIERS[s:s + block, None])
        least = np.argpartition(ranks, SAMPLED - 1)[:, :SAMPLED] if len(shingles) > SAMPLED else np.tile(at, (block, 1))
        first = np.take_along_axis(least, np.take_along_axis(ranks, least, 1).argmin(1)[:, None], 1)[:, 0]
        signature[s:s + block] = shingles[first] & np.uint64(0xFFFF)
        key = np.arange(s, s + block, dtype=np.uint64)
        for position in np.sort(least).T:
            key = _mix(key * _P + shingles[position])
        keys[s:s + block] = key
    return keys, signature


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        made = [order_minhash(word_hashes(text.as_py())) for text in batch["text"]]
        keys = pa.array(np.concatenate([k for k, _ in made]).view(np.int64))
        ends = pa.array(np.arange(len(made) + 1, dtype=np.int32) * SKETCHES)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.ListArray.from_arrays(ends, keys),
             pa.array([s.astype(">u2").tobytes() for _, s in made], pa.binary())],
            ["doc_id", "text_key", "buckets", "signature"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) from rows sorted by bucket and rotated signature.

    The first text of the part's first and last bucket comes out with its bucket
    and no partner, since either bucket may go on in another part."""
    names = ["bucket", "a", "b"]
    row = lambda bucket, a: pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([a], pa.binary()), pa.array([None], pa.binary())], names)
    head = before = None  # (bucket, text, signature): first of the current bucket, last row read
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch["bucket"].to_numpy()
        texts = np.array(batch["text_key"].to_pylist(), dtype=object)
        signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u2").reshape(-1, SKETCHES)
        if before is None:
            yield row(int(buckets[0]), texts[0])
            before = head = (buckets[0], texts[0], signs[0])
        buckets, texts = np.r_[head[0], before[0], buckets], np.r_[np.array([head[1], before[1]], object), texts]
        signs = np.vstack([head[2], before[2], signs])
        at = np.arange(len(buckets))
        starts = np.r_[True, buckets[1:] != buckets[:-1]]
        first = np.maximum.accumulate(np.where(starts, at, 0))
        for partner in (at - 1, first):
            near = (at > 1) & (partner < at) & (buckets[partner] == buckets)
            i = np.flatnonzero(near)
            i = i[(signs[i] == signs[partner[i]]).sum(1) >= AGREEING]
            i = i[texts[i] != texts[partner[i]]]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(i), pa.int64()), pa.array(texts[partner[i]], pa.binary()), pa.array(texts[i], pa.binary())], names)
        head = (buckets[-1], texts[first[-1]], signs[first[-1]])
        before = (buckets[-1], texts[-1], signs[-1])
    if head is not None:
        yield row(int(head[0]), head[1])


def similar_sequences(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether the edit distance of each pair is at most (1 - similarity) of the longer one.

    For each number of edits d, the furthest point on every diagonal of the band
    is moved on over equal words; prefix hashes find how far in a few steps.
    Similar pairs end after few edits, and the rest when d leaves the band."""
    lengths = np.array([(len(a), len(b)) for a, b in pairs]).reshape(-1, 2)
    words = np.concatenate([np.zeros(1, np.uint64), *(x for pair in pairs for x in pair)])
    offsets = np.cumsum(np.r_[1, lengths.ravel()])[:-1].reshape(-1, 2)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _P)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64)]

    def common(p: np.ndarray, q: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Length of the equal run from words p and q (p < q) on, at most room."""
        length = np.zeros_like(room)
        step = 1 << int(room.max(initial=1)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(length + step <= room)
            x, y = (p + length)[fits], (q + length)[fits]
            same = (sums[x + step] - sums[x]) * powers[y - x] == sums[y + step] - sums[y]
            length[fits[same]] += step
        return length

    result = np.zeros(len(pairs), bool)
    most = ((1 - similarity) * lengths.max(1, initial=0) + 1e-9).astype(np.int64)
    active = np.flatnonzero(np.abs(lengths[:, 0] - lengths[:, 1]) <= most)
    reach = np.full((len(active), 1), -1, np.int64)  # furthest word of a on each diagonal, before edit d
    d = 0
    while len(active):
        diagonal = np.arange(-d, d + 1)[None, :]
        n, m = lengths[active, :1], lengths[active, 1:]
        wide = np.pad(reach, ((0, 0), (2, 2)), constant_values=-(1 << 40)) if d else None
        at = np.zeros((len(active), 1), np.int64) if not d else np.maximum(np.maximum(wide[:, 1:-1] + 1, wide[:, :-2]), wide[:, 2:] + 1)
        at = np.where((diagonal <= m) & (-diagonal <= n), np.minimum(at, np.minimum(n, m - diagonal)), -(1 << 40))
        r, c = np.nonzero((at >= 0) & (at < n) & (at + diagonal < m) & (at + diagonal >= 0))
        p, q = offsets[active[r], 0] + at[r, c], offsets[active[r], 1] + at[r, c] + c - d
        equal = words[p] == words[q]
        r, c, p, q = r[equal], c[equal], p[equal], q[equal]
        room = np.minimum(n[r, 0] - at[r, c], m[r, 0] - at[r, c] - c + d)
        at[r, c] += common(p, q, room)
        target = (m - n)[:, 0] + d
        inside = (target >= 0) & (target <= 2 * d)
        done = inside & (at[np.arange(len(active)), np.clip(target, 0, 2 * d)] >= n[:, 0])
        result[active[done]] = True
        d += 1
        keep = ~done & (most[active] >= d)
        active, reach = active[keep], at[keep]
    return result


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 128):
        pairs = [(word_hashes(a.as_py()), word_hashes(b.as_py())) for a, b in zip(batch["text_a"], batch["text_b"])]
        # Pairs of like length together, long ones in small sets: the band's width sets the memory.
        order = sorted(range(len(pairs)), key=lambda i: max(map(len, pairs[i])))
        similar = np.zeros(len(pairs), bool)
        while order:
            take = max(1, min(len(order), 1_000_000 // (1 + max(map(len, pairs[order[-1]])))))
            similar[order[-take:]] = similar_sequences([pairs[i] for i in order[-take:]])
            del order[-take:]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(similar))


def _similar_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) of text keys whose texts align."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), "linked-texts")
    found = texts.join(sized_for_join(needed), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    return (pairs.join(found.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(found.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_align, "a binary, b binary"))


def _untried_pairs(crowded: DataFrame, signatures: DataFrame, groups: DataFrame, links: DataFrame, tried: DataFrame) -> DataFrame:
    """Pairs of a text and the centre of the largest group in one of its buckets, where it is in another group or in none."""
    compared = tried.withColumn("alike", F.lit(0)).union(links.withColumn("alike", F.lit(1)))
    # An original is like all its copies; a copy that was compared more often can have more links, but fails more often too.
    success = (F.sum("alike") / (F.sum(1 - F.col("alike")) + 2)).alias("success")
    central = compared.select(F.explode(F.array("a", "b")).alias("text_key"), "alike").groupBy("text_key").agg(success)
    known = groups.withColumnRenamed("node", "text_key").join(central, "text_key", "left")
    placed = crowded.join(known, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    # Summed up by bucket and group first, so that a bucket of any size is small before one group is chosen.
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.max_by("text_key", F.struct("success", "text_key")).alias("centre"))
    largest = parts.groupBy("bucket").agg(F.max_by(F.struct(F.col("root").alias("largest"), "centre"), F.struct("n", "root")).alias("g")).select("bucket", "g.*")
    met = placed.join(largest, "bucket").filter("root <> largest").select("text_key", "centre").distinct()
    signed = met.join(signatures, "text_key").join(signatures.select(F.col("text_key").alias("centre"), F.col("signature").alias("other")), "centre")
    agreeing = " + ".join(f"int(substring(signature, {i}, 2) = substring(other, {i}, 2))" for i in range(1, 2 * SKETCHES, 2))
    pairs = signed.filter(f"{agreeing} >= {AGREEING}").select(F.least("text_key", "centre").alias("a"), F.greatest("text_key", "centre").alias("b"))
    return pairs.distinct().join(tried, ["a", "b"], "left_anti")


def _join_left_out(texts: DataFrame, rows: DataFrame, signatures: DataFrame, tried: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root) of the groups that ``links`` make, after texts left out were compared with the centres of groups."""
    groups = connected_groups(links)
    # Both texts of a bucket of two have been compared.
    many = stored(rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 2").select("bucket"), "crowded-buckets")
    crowded = stored(rows.join(sized_for_join(many), "bucket"), "crowded-texts")
    signatures = stored(signatures.join(crowded.select("text_key").distinct(), "text_key"), "signatures")
    while True:
        pairs = stored(_untried_pairs(crowded, signatures, groups, links, tried), "pairs")
        added = stored(_similar_pairs(texts, pairs), "similar-pairs")
        if added.isEmpty():
            return groups
        tried, links = tried.union(pairs), links.union(added)
        groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(added))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, text_key, group_key, group_id and group_rows.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are in one
    group if a chain of pairs with at least 80 % equal words in order joins
    them.  ``group_key`` names the group even where ids repeat; ``group_id`` is its
    least doc_id (null if all are).
    Null texts count as empty; all empty texts are copies of each other.
    Repeated rows are copies.  An empty table gives an empty result."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(texts.select("doc_id", "text_key", "text").mapInArrow(
        _sketch, f"doc_id {kind}, text_key binary, buckets array<bigint>, signature binary"), "sketches")
    distinct = sketches.groupBy("text_key").agg(F.first("buckets").alias("buckets"), F.first("signature").alias("signature"))
    # Each bucket sorts by the signature from its own sketch on, so that different buckets try different neighbours.
    rows = distinct.select("text_key", "signature", F.posexplode("buckets").alias("sketch", "bucket")).select(
        "bucket", "text_key",
        F.expr("concat(substring(signature, 2 * sketch + 3), substring(signature, 1, 2 * sketch + 2))").alias("signature"))
    linked = stored(rows.repartitionByRange("bucket", "signature").sortWithinPartitions("bucket", "signature", "text_key")
                    .mapInArrow(_link, "bucket bigint, a binary, b binary").distinct(), "links")
    heads = linked.filter("b is null")
    across = heads.join(heads.groupBy("bucket").agg(F.min("a").alias("first")), "bucket").filter("a <> first")
    pairs = stored(linked.filter("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .union(across.select("first", "a")).distinct(), "pairs")
    links = stored(_similar_pairs(texts, pairs), "similar-pairs")
    groups = _join_left_out(texts, rows.select("bucket", "text_key"), distinct.select("text_key", "signature"), pairs, links)
    keys = sketches.groupBy("text_key").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    joined = keys.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    joined = stored(joined, "groups")
    totals = joined.groupBy("root").agg(F.min("least_id").alias("group_id"), F.sum("copies").alias("group_rows"))
    return sketches.select("doc_id", "text_key").join(joined.join(totals, "root").select(
        "text_key", F.col("root").alias("group_key"), "group_id", "group_rows"), "text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one row of each group: the one with the least doc_id.

    Rows without a doc_id stay only where their whole group has none; rows that
    repeat both doc_id and text count as one.  All columns are kept."""
    groups = near_duplicate_groups(docs)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("group_id"))).groupBy("group_key").agg(
        F.min(F.struct(F.col("text_key").alias("kept_key"), F.col("doc_id").alias("kept_id"))).alias("kept"))
    kept = stored(kept.select("kept.*"), "kept-texts")
    key = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    rows = docs.join(sized_for_join(kept), docs["doc_id"].eqNullSafe(kept["kept_id"]) & (key == kept["kept_key"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
