"""Context-tree weighting over bytes, trained and applied with Spark.

A byte is eight binary decisions.  Each has a tree of contexts: the preceding
bytes, up to six.  A node's Krichevsky-Trofimov estimate (in the form that
allows for decisions which never vary) is mixed with the
product of its children's mixtures, half and half, which weighs all depths at
once.  Training needs only the counts of a byte after its context, so those are
summed over the corpus; the trees are then computed in groups of contexts that
end in the same two bytes, and joined above that by a table of bounded size.

A text is its lower-cased (A-Z) words, each followed by a space, and an end
mark.  Contexts run on from word to word, so what a word costs depends on the
words before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import slices, stored

DEPTH = 6
# The end of a text is a word of its own, made of a byte that UTF-8 never uses.
END = b"\xff"
# Words that make up at least this share of all tokens are sent to every worker; there are at most
# half a million of them in any corpus.  The others are joined.
FREQUENT = 1 / 500_000
# Contexts, the most frequent ones, that are sent to every worker with their bytes' probabilities: 16 bytes each.
# The others are joined.
SHARED_GRAMS = 2_000_000
# Entries that a task gathers before it passes them on.
MEMORY = 200_000
GRAM_MEMORY = 4_000_000
# Groups in which the counts of all tasks are added up.
SLOTS = 1024


def words_of(text: str) -> list[bytes]:
    """Lower-cased (A-Z) runs without ASCII white space, and the end mark."""
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; n counts texts with ``trains`` only, so it is 0 for words seen elsewhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in slices(batches, 64):
            for text, trains in zip(batch["text"].to_pylist(), batch["trains"].to_pylist()):
                step = int(trains)
                for word in words_of(text):
                    counts[word] = counts.get(word, 0) + step
            if len(counts) >= MEMORY:
                yield passed_on()
        yield passed_on()

    return docs.select("text", "trains").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(gram, text number): for each byte of each text, given as its tokens, the byte below its six predecessors."""
    joined = [b" " * DEPTH + b" ".join(tokens) for tokens in texts]
    lengths = np.fromiter(map(len, joined), np.int64, len(joined))
    data = np.frombuffer(b"".join(joined), np.uint8).astype(np.int64)
    gram = data.copy()
    for back in range(1, DEPTH + 1):
        gram[back:] |= data[:-back] << (8 * back)
    inside = np.ones(len(data), bool)
    inside[(np.cumsum(lengths) - lengths)[:, None] + np.arange(DEPTH)] = False
    return gram[inside], np.repeat(np.arange(len(joined)), lengths - DEPTH)


def _added_up(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, with the sums of their counts."""
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    starts = np.flatnonzero(np.diff(gram, prepend=-1))
    return gram[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, n) over all texts; n counts texts with ``trains`` only, so it is 0 for grams seen elsewhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            """One row per slot with the lists of its grams and counts, which moves far fewer rows than one each."""
            gram, n = (np.concatenate(c) for c in zip(*held))
            held.clear()
            slot = gram * 0x9E3779B1 >> 20 & SLOTS - 1
            order = np.argsort(slot.astype(np.int16), kind="stable")
            ends = pa.array(np.searchsorted(slot[order], np.arange(SLOTS + 1)), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), *(pa.ListArray.from_arrays(ends, c[order]) for c in (gram, n))], ["slot", "gram", "n"])

        for batch in slices(batches):
            gram, text = _grams([words_of(t) for t in batch["text"].to_pylist()])
            learnt = np.array(batch["trains"].to_pylist(), bool)[text]
            held.append(np.unique(gram[learnt], return_counts=True))
            other = np.unique(gram[~learnt])
            held.append((other, np.zeros(len(other), np.int64)))
            if sum(len(g) for g, _ in held) >= GRAM_MEMORY:
                held[:] = [_added_up(*(np.concatenate(c) for c in zip(*held)))]
                if len(held[0][0]) >= GRAM_MEMORY * 3 // 4:
                    yield passed_on()
        if held:
            held[:] = [_added_up(*(np.concatenate(c) for c in zip(*held)))]
            yield passed_on()

    def total(table: pa.Table) -> pa.Table:
        return pa.table(_added_up(*(table[c].combine_chunks().flatten().to_numpy() for c in ("gram", "n"))), names=["gram", "n"])

    parts = docs.select("text", "trains").mapInArrow(count, "slot bigint, gram array<bigint>, n array<bigint>")
    return parts.groupBy("slot").applyInArrow(total, "gram bigint, n bigint")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back by the recurrence."""
    z = x + 8
    steps = np.prod([x + i for i in range(8)], axis=0) if len(x) else x
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(steps)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all decisions at a node.

    Half of it is Krichevsky-Trofimov's; a quarter each goes to "always zero" and
    "always one", since most bits of a known word never vary."""
    kt = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
    return np.log(0.5 * np.exp(kt) + 0.25 * (zeros == 0) + 0.25 * (ones == 0), out=kt - math.log(2), where=(zeros == 0) | (ones == 0))


def _next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The estimator's probability of a one after these decisions; none seen gives NaN."""
    chance = np.exp(_estimate(zeros, ones + 1) - _estimate(zeros, ones))
    return np.where(zeros + ones > 0, np.where((zeros > 0) & (ones > 0), (ones + 0.5) / (zeros + ones + 1), chance), np.nan)


def _mixed(own: np.ndarray, children: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, children) - math.log(2)


def _levels(gram: np.ndarray, n: np.ndarray, bit: int, low: int):
    """Nodes of one decision from the full depth down to ``low``: (keys, row -> node, zeros, ones, own, mixture)."""
    byte, context = gram & 0xFF, gram >> 8
    before = (1 << bit) | (byte >> (8 - bit))
    one = (byte >> (7 - bit)) & 1
    keys, rows = np.unique(context << 8 | before, return_inverse=True)
    ones, total = np.bincount(rows, n * one), np.bincount(rows, n)
    own = mixture = _estimate(total - ones, ones)
    yield keys, rows, total - ones, ones, own, mixture
    for depth in range(DEPTH - 1, low - 1, -1):
        keys, up = np.unique((keys >> 8 & (1 << 8 * depth) - 1) << 8 | keys & 0xFF, return_inverse=True)
        zeros, ones = np.bincount(up, total - ones), np.bincount(up, ones)
        total = zeros + ones
        own = _estimate(zeros, ones)
        mixture = _mixed(own, np.bincount(up, mixture))
        rows = up[rows]
        yield keys, rows, zeros, ones, own, mixture


def _blend(deeper: np.ndarray, own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Probability of a one at a node on the way up; contexts never seen in training (NaN) leave it to their parent."""
    return np.where(np.isnan(deeper), own, weight * own + (1 - weight) * deeper)


def _weight(own: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(own - math.log(2) - mixture, 0))


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """(gram, n, log10 probability of its byte after its context) from (gram, n)."""
    grouped = grams.withColumn("ends", F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF)))

    def summary(table: pa.Table) -> pa.Table:
        """Sums for the nodes of depth one: their decisions, and their children's mixtures."""
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy().astype(float)
        found = []
        for bit in range(8):
            for level in _levels(gram, n, bit, 2):
                keys, _, zeros, ones, _, mixture = level
            found.append((keys & 0xFFFF, zeros, ones, mixture))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["node", "zeros", "ones", "children"])

    # At most 255 decisions after each of 256 bytes reach the driver, whatever the corpus.
    rows = (grouped.groupBy("ends").applyInArrow(summary, "node bigint, zeros double, ones double, children double")
            .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("children")).collect())
    top = np.zeros((3, 1 << 16))
    if rows:
        node, *sums = np.array(rows).T
        top[:, node.astype(int)] = sums
    zeros1, ones1, children = top
    own1 = _estimate(zeros1, ones1)
    mixture1 = _mixed(own1, children)
    zeros0, ones0, below = (x.reshape(256, 256).sum(0) for x in (zeros1, ones1, np.where(zeros1 + ones1 > 0, mixture1, 0)))
    own0 = _estimate(zeros0, ones0)
    next1, next0 = _next_one(zeros1, ones1), _next_one(zeros0, ones0)
    weight1, weight0 = _weight(own1, mixture1), _weight(own0, _mixed(own0, below))

    def predict(table: pa.Table) -> pa.Table:
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy().astype(float)
        result = np.zeros(len(gram))
        for bit in range(8):
            chance = np.full(len(gram), np.nan)
            for _, rows, zeros, ones, own, mixture in _levels(gram, n, bit, 2):
                chance = _blend(chance, _next_one(zeros, ones)[rows], _weight(own, mixture)[rows])
            before = (1 << bit) | ((gram & 0xFF) >> (8 - bit))
            node = (gram >> 8 & 0xFF) << 8 | before
            chance = _blend(chance, next1[node], weight1[node])
            chance = _blend(chance, next0[before], weight0[before])
            chance = np.where(np.isnan(chance), 0.5, chance)
            result += np.log10(np.where(gram >> (7 - bit) & 1, chance, 1 - chance))
        return pa.table([table["gram"], table["n"], pa.array(result)], names=["gram", "n", "log10"])

    return grouped.groupBy("ends").applyInArrow(predict, "gram bigint, n bigint, log10 double")


def _most_frequent(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to about ``SHARED_GRAMS`` grams in order with their log10; a last entry above all grams ends the list."""
    size = grams.count()
    if size > SHARED_GRAMS:
        grams = grams.filter(F.col("n") > grams.agg(F.percentile_approx("n", 1 - SHARED_GRAMS / size)).first()[0])
    found = grams.select("gram", "log10").toArrow()
    gram, log10 = found["gram"].to_numpy(), found["log10"].to_numpy()
    order = np.argsort(gram)
    return np.append(gram[order], np.iinfo(np.int64).max), np.append(log10[order], 0.0)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per text: doc_id, trains, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    ``docs`` needs doc_id, text and trains, which says whether the model learns
    from the text (null: no).  Tokens are words and the end mark.  ``base_score``
    is the log10 probability under add-one word counts, ``score`` that of the
    context trees, ``bits_per_byte`` its code length over the bytes of the
    normal form.  Null texts are empty: only the end mark is scored.  Without
    any training text all scores come from even odds.  Repeated rows are scored
    each."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("trains", F.lit(False)).alias("trains"))
    words = stored(count_words(docs), "words")
    grams = stored(gram_probabilities(stored(count_grams(docs), "grams")), "gram-scores")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    base = math.log10(tokens + distinct + 1)
    frequent = words.filter(F.col("n") >= max(1, tokens * FREQUENT))
    values = {bytes(r["word"]): math.log10(r["n"] + 1) - base for r in frequent.toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast((values, *_most_frequent(grams)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, known_grams, log10 = shared.value
        for batch in slices(batches, 64):
            texts = [words_of(text) for text in batch["text"].to_pylist()]
            found = []
            for tokens in texts:
                hits = [*map(values.get, tokens)]
                rest = [word for hit, word in zip(hits, tokens) if hit is None]
                found.append((len(tokens), sum(map(len, tokens)) + len(tokens) - 1, len(tokens) - len(rest),
                              math.fsum(hit for hit in hits if hit is not None), rest))
            gram, text = _grams(texts)
            # Looked up in order and once each: a search at random places of the long list costs several times as much.
            distinct, places = np.unique(gram, return_inverse=True)
            at = np.searchsorted(known_grams, distinct)[places]
            shares = known_grams[at] == gram
            model = np.bincount(text, np.where(shares, log10[at], 0), len(texts))
            ends = np.searchsorted(text[~shares], np.arange(len(texts) + 1))
            rare_grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), gram[~shares])
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["trains"], *map(pa.array, zip(*found), types), pa.array(model), rare_grams],
                ["row", "doc_id", "trains", "n_tokens", "n_bytes", "known", "base", "rest", "model", "rare_grams"])

    # The row number is stored with the looked-up values, so it stays the same for all later steps.
    partly = stored(docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "trains", "text").mapInArrow(
        look_up, f"row bigint, doc_id {kind}, trains boolean, n_tokens bigint, n_bytes bigint, known bigint, base double, rest array<binary>, model double, rare_grams array<bigint>"),
        "partly-scored")
    rare = (partly.select("row", F.explode("rest").alias("word")).join(words, "word").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(F.col("n") + 1) - base).alias("rare_base")))
    rare_bytes = partly.select("row", F.explode("rare_grams").alias("gram")).join(grams, "gram").groupBy("row").agg(F.sum("log10").alias("rare_model"))
    added = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return partly.drop("rest", "rare_grams").join(rare, "row", "left").join(rare_bytes, "row", "left").select(
        "doc_id", "trains", "n_tokens", added("known", "rare_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        added("base", "rare_base").alias("base_score"), added("model", "rare_model").alias("score"),
        (-added("model", "rare_model") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
