"""Document fingerprints after the I-Match scheme.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither common words nor words that hardly any text has.  A fingerprint hashes
the sorted distinct lexicon terms of a text that fall into randomised subsets
of the lexicon.  Subsets come in many densities, and of those the ones that
catch one or two terms of a text are hashed, so short and long texts alike
keep most hashes when a part of them changes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import slices, stored

# Terms in a thousandth to a fifth of all texts.  The lower share bounds the lexicon for any
# corpus: it has at most 1000 times as many terms as a text has distinct terms on average.
LEAST_SHARE, MOST_SHARE = 1 / 1000, 1 / 5
# Terms are first counted by so many hash values, to leave out the many rare ones early.
TERM_BUCKETS = 1 << 20
SUBSETS = 10
CAUGHT = 2
_P = np.uint64(0x9E3779B97F4A7C15)


class Lexicon:
    """Terms in the band, each with its hash and, for every family of subsets, its depth.

    Subset number d of a family holds the terms of depth d or more: about one in 2^d."""

    def __init__(self, terms: list[str]):
        self.numbers = {term: i for i, term in enumerate(sorted(terms))}
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(terms))
        salts = np.random.default_rng(6).integers(1, 1 << 63, SUBSETS, dtype=np.uint64)
        mixed = (self.hashes[:, None] ^ salts) * _P
        mixed ^= mixed >> np.uint64(32)
        self.depths = -np.log2((mixed * _P >> np.uint64(11)).astype(float) / 2.0**53 + 2.0**-54).astype(int)

    def fingerprint(self, text: str) -> frozenset[str]:
        """Hashes of the caught subsets; a text without lexicon terms gives one hash of all its terms."""
        terms = set(text.lower().split())
        own = np.array(sorted(self.numbers[t] for t in terms if t in self.numbers), dtype=np.int64)
        if not len(own):
            return frozenset(["w" + hashlib.sha256(" ".join(sorted(terms)).encode()).hexdigest()[:16]])
        depths = np.vstack([self.depths[own], np.full((CAUGHT + 1, SUBSETS), -1)])
        order = np.argsort(-depths, axis=0, kind="stable")[:CAUGHT + 1]
        ranked = np.take_along_axis(depths, order, 0)
        found = set()
        for size in range(1, min(CAUGHT, len(own)) + 1):
            # A subset catches exactly these terms if the next one lies less deep.
            exact = ranked[size - 1] > ranked[size]
            value = np.arange(SUBSETS, dtype=np.uint64)
            for row in np.sort(order[:size], axis=0)[:, exact]:
                value = value[exact] if len(value) != exact.sum() else value
                value = (value * _P ^ self.hashes[own[row]]) * _P
                value ^= value >> np.uint64(29)
            found.update(f"{v >> 32:08x}" for v in value.tolist() if exact.any())
        return frozenset(found)


def likeness(a: frozenset[str], b: frozenset[str]) -> float:
    """Share of hashes that two fingerprints have in common."""
    return len(a & b) / len(a | b)


def lexicon_of(docs: DataFrame) -> Lexicon:
    """The lexicon of a corpus, from the document frequencies of all terms in all texts.

    A bucket counts at least as many texts as each of its terms, so terms in buckets
    below the band can go before they are shuffled.  The buckets left are at most a
    thousand times as many as a text has distinct terms, and are sent to all tasks."""
    total = docs.count()
    bucket = F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int").alias("bucket")
    terms = docs.select(F.explode_outer(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("term")).select("term", bucket)
    filled = terms.groupBy("bucket").count().filter(F.col("count") >= total * LEAST_SHARE).select("bucket")
    counted = terms.join(F.broadcast(filled), "bucket").groupBy("term").count().filter(F.col("count").between(total * LEAST_SHARE, total * MOST_SHARE))
    return Lexicon([r["term"] for r in counted.select("term").filter("term <> ''").collect()])


def _compare(lexicon: Lexicon, text: str, mark: frozenset, following: str, next_mark: frozenset) -> tuple:
    """Edits a text (its last quarter gives way to the start of the next text) and compares fingerprints."""
    share = len(text) // 4
    edited = text[:len(text) - share] + following[:share]
    edited_mark = lexicon.fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode()).hexdigest(), ".".join(sorted(mark)), ".".join(sorted(edited_mark)),
            likeness(mark, edited_mark), likeness(mark, next_mark))


RESULT = pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
RESULT_DDL = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, and how well it tells an edited copy from another text.

    Texts are taken by ascending doc_id (equal ids by text); the edited copy has
    its last quarter replaced by the start of the next text, after the last text
    by that of the first.  Null texts count as empty; two empty texts, or one
    text alone, have likeness 1.  An empty table gives an empty result.

    The sorted texts are cut into ranges.  A range's last text has its successor
    in the next range, so the texts at the edges are paired in a second step."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon_of(texts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, part = lexicon.value, TaskContext.get().partitionId()
        before = None
        for batch in slices(batches):
            ids, done, edges = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist()):
                mark = marks.fingerprint(text)
                if before is None:
                    edges.append((doc_id, text, 2 * part))
                else:
                    ids.append(before[0])
                    done.append(_compare(marks, before[1], before[2], text, mark))
                before = (doc_id, text, mark)
            yield rows(batch.schema.field("doc_id").type, ids, done, edges)
        if before is not None:
            yield rows(before[0].type, [], [], [(before[0], before[1], 2 * part + 1)])

    def rows(id_type: pa.DataType, ids: list, done: list, edges: list) -> pa.RecordBatch:
        blank = [None] * len(edges)
        columns = list(zip(*done)) or [()] * len(RESULT)
        return pa.RecordBatch.from_arrays(
            [pa.array([i.as_py() for i in (*ids, *(e[0] for e in edges))], id_type),
             *(pa.array([*c, *blank], f.type) for c, f in zip(columns, RESULT)),
             pa.array([None] * len(ids) + [e[1] for e in edges], pa.string()),
             pa.array([None] * len(ids) + [e[2] for e in edges], pa.int64())],
            ["doc_id", *RESULT.names, "edge_text", "edge"])

    def at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = lexicon.value
        for batch in slices(batches):
            done = [_compare(marks, a, marks.fingerprint(a), b, marks.fingerprint(b))
                    for a, b in zip(batch["edge_text"].to_pylist(), batch["next_text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(zip(*done), RESULT))],
                                             ["doc_id", *RESULT.names])

    ordered = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    made = stored(ordered.select("doc_id", "text").mapInArrow(in_range, f"doc_id {kind}, {RESULT_DDL}, edge_text string, edge bigint"), "fingerprints")
    edges = made.filter("edge is not null").select("doc_id", "edge_text", "edge")
    # Two rows for each range: few enough for one window.
    order = Window.orderBy("edge")
    following = F.coalesce(F.lead("edge_text").over(order), F.first("edge_text").over(order))
    last = edges.withColumn("next_text", following).filter("edge % 2 = 1").select("doc_id", "edge_text", "next_text")
    return made.filter("edge is null").select("doc_id", *RESULT.names).union(last.mapInArrow(at_edges, f"doc_id {kind}, {RESULT_DDL}"))
