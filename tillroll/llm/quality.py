"""Quality classifier by co-training of two views.

One view sees the words of a text, the other what a crawl knows about a page
without reading it: source, language, length, layout and the mix of characters.
Each is a logistic regression.  Over a few rounds, each labels the unlabelled
pages that it is sure of, and the other learns from them.  Pages that neither
was fitted on then calibrate the two views and their combination, which scores
all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored

# The classifier is fitted on at most so many labelled and unlabelled pages, chosen by a hash of
# their ids; scoring covers every document.
MAX_LABELLED = 12_000
MAX_UNLABELLED = 4_000
ROUNDS = 3
SURE = 0.99
# Words carry weight if they are in so many of the fitted pages.
LEAST_PAGES = 4
# Lengths of word beginnings that count as words of their own.
STEMS = (4, 5, 6)
MARKS = ".,;:!?\"'()[]{}*%$&#|<>"
PAGE_FEATURES = 96  # ten measures, then hashed source and language
FEATURES = "struct<words:array<int>,page:array<float>>"


class _WordNumbers(dict):
    """Numbers of a word and of its beginnings, which stand for all words built on a stem."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 100_000:
            self.clear()
        plain = word.strip(MARKS).lower()
        self[word] = numbers = tuple(crc32(x.encode()) - (1 << 31) for x in {plain, *(plain[:n] + "-" for n in STEMS if len(plain) > n)})
        return numbers


_numbers = _WordNumbers()
_CLASSES = np.zeros((256, 5))
for _byte in range(256):
    _char = chr(_byte)
    _kind = 4 if _byte > 127 else 0 if _char.isupper() else 1 if _char.islower() else 2 if _char.isdigit() else 3
    _CLASSES[_byte, _kind] = not _char.isspace() or _byte > 127


def read_page(text: str, source: str, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the distinct words, page measures)."""
    words = text.split()
    vocabulary = set(words)
    distinct = np.unique(np.fromiter(chain.from_iterable(map(_numbers.__getitem__, vocabulary)), np.int32))
    data = np.frombuffer(text.encode(), np.uint8)
    page = np.zeros(PAGE_FEATURES, np.float32)
    lines = text.count("\n") + 1
    page[:5] = np.bincount(data, minlength=256) @ _CLASSES / max(1, len(data)) * 5
    page[5:10] = (math.log1p(len(text)) / 5, math.log(lines) / 3, math.log1p(len(text) / lines) / 3,
                  2 * len(vocabulary) / (len(words) + 1), len(text) / (len(words) + 1) / 5)
    page[10 + crc32(source.encode()) % 64] = 1
    page[74 + crc32(lang.encode()) % 22] = 1
    return distinct, page


def _pages(texts: pa.Array, sources: pa.Array, langs: pa.Array):
    for text, source, lang in zip(texts, sources, langs):
        yield read_page(text.as_py() or "", source.as_py() or "", lang.as_py() or "")


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _newton(features: np.ndarray, target: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a small logistic regression."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = _chance(features @ weights)
        slope = features.T @ (p - target) + ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


class WordView:
    """Logistic regression over the presence of telling words."""

    def __init__(self, pages: list[np.ndarray], target: np.ndarray, ridge: float = 1.0, steps: int = 200):
        # Counts come from sorted copies of the word numbers, and only telling words are placed in rows:
        # the fit runs on the driver, whose memory is small.
        none = np.empty(0, np.int32)
        words, seen = np.unique(np.concatenate([*pages, none]), return_counts=True)
        words, seen = words[seen >= LEAST_PAGES], seen[seen >= LEAST_PAGES]
        bad_words, times = np.unique(np.concatenate([*(p for p, t in zip(pages, target) if t), none]), return_counts=True)
        at = np.searchsorted(bad_words, words)
        at[at == len(bad_words)] = 0
        bad = np.where(bad_words[at] == words, times[at], 0) if len(bad_words) else np.zeros(len(words))
        share = target.mean()
        # Their share of rejected pages must be off the average by a chi-square that, over all words
        # tried, chance is unlikely to reach even once.
        least = 2 * math.log(len(words) + 1) + 6
        self.words = words[(bad - seen * share) ** 2 >= least * seen * share * (1 - share)]
        places = [self.places(page) for page in pages]
        row, column = np.repeat(np.arange(len(pages)), list(map(len, places))), np.concatenate([*places, np.empty(0, np.int64)])
        weights, travelled = np.zeros(len(self.words) + 1), np.full(len(self.words) + 1, 1e-6)
        for _ in range(steps):
            error = _chance(np.bincount(row, weights[column], len(pages)) + weights[-1]) - target
            slope = np.append(np.bincount(column, error[row], len(self.words)), error.sum()) + ridge * weights
            travelled += slope * slope
            weights -= 0.5 * slope / np.sqrt(travelled)
        self.weights = weights

    def places(self, words: np.ndarray) -> np.ndarray:
        """Places of a page's telling words in the weights."""
        if not len(self.words):
            return np.empty(0, np.int64)
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return at[self.words[at] == words]

    def margin(self, words: np.ndarray) -> float:
        return self.weights[self.places(words)].sum() + self.weights[-1]


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views and of their combination, for the odds that a page is rejected."""

    words: WordView | None
    page: np.ndarray
    combined: np.ndarray

    def margins(self, pages) -> np.ndarray:
        """Raw log odds (text view, page view) of each page."""
        return np.array([(self.words.margin(w) if self.words else 0.0, p @ self.page) for w, p in pages]).reshape(-1, 2)

    def reject_chance(self, margins: np.ndarray) -> np.ndarray:
        return _chance(_with_offset(margins) @ self.combined)


def _with_offset(margins: np.ndarray) -> np.ndarray:
    return np.c_[np.clip(margins, -15, 15), np.ones(len(margins))]


def _surest(chances: np.ndarray, share: float) -> np.ndarray:
    """Pages that a view is sure of, the surest first, with rejected and kept ones in the labels' proportion.

    One-sided additions would shift the other view's odds."""
    bad, good = np.flatnonzero(chances > SURE), np.flatnonzero(chances < 1 - SURE)
    total = min(len(bad) / share, len(good) / (1 - share))
    order = np.argsort(chances, kind="stable")
    return np.concatenate([order[:int(total * (1 - share))], order[len(order) - int(total * share):]])


def co_train(labelled: list, target: np.ndarray, unlabelled: list) -> QualityModel:
    """Fits both views on four fifths of the labelled pages and the pages that the other view is sure of.

    Without any rejected or any kept page among the labels, all pages are kept
    or rejected alike, by what the labels say (kept if there are none)."""
    if len(set(target.tolist())) < 2:
        offset = 10.0 if len(target) and target[0] else -10.0
        return QualityModel(None, np.zeros(PAGE_FEATURES), np.array([0, 0, offset]))
    held = np.arange(len(target)) % 5 == 0 if len(target) >= 50 else np.ones(len(target), bool)
    own = np.flatnonzero(~held) if len(target) >= 50 else np.arange(len(target))
    lent: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0))] * 2  # to the text view, to the page view
    for _ in range(ROUNDS):
        words = WordView([labelled[i][0] for i in own] + [unlabelled[i][0] for i in lent[0][0]], np.r_[target[own], lent[0][1]])
        page = _newton(np.array([labelled[i][1] for i in own] + [unlabelled[i][1] for i in lent[1][0]], float), np.r_[target[own], lent[1][1]], 1.0)
        model = QualityModel(words, page, np.zeros(3))
        if not unlabelled:
            break
        chances = _chance(model.margins(unlabelled))
        sure = [_surest(c, target[own].mean()) for c in chances.T]
        lent = [(sure[1], (chances[sure[1], 1] > 0.5).astype(float)), (sure[0], (chances[sure[0], 0] > 0.5).astype(float))]
    check = np.flatnonzero(held)
    margins = model.margins([labelled[i] for i in check])
    # One regression calibrates both views and weighs them against each other.
    return QualityModel(words, page, _newton(_with_offset(margins), target[check].astype(float), 0.1))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the classifier from ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality, toxic).

    A page is to be rejected if any of its labels says quality 0 or toxic 1; a
    missing label value says nothing against it.  Labels without a document and
    rows without an id are left out."""
    bad = F.max(F.col("quality").eqNullSafe(0) | F.col("toxic").eqNullSafe(1))
    marked = labels.filter("doc_id is not null").groupBy("doc_id").agg(bad.alias("rejected"))
    ids = docs.select("doc_id").filter("doc_id is not null").distinct().join(marked, "doc_id", "left")
    order = F.xxhash64("doc_id")
    chosen = stored(ids.filter("rejected is not null").orderBy(order).limit(MAX_LABELLED)
                    .union(ids.filter("rejected is null").orderBy(order).limit(MAX_UNLABELLED)), "quality-sample")

    @F.arrow_udf(FEATURES)
    def features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        kind = pa.struct([("words", pa.list_(pa.int32())), ("page", pa.list_(pa.float32()))])
        return pa.array([{"words": w, "page": p} for w, p in _pages(texts, sources, langs)], kind)

    # At most 16,000 rows, by the limits above.
    rows = (docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "rejected", features("text", "source", "lang").alias("f")).dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id")).select("rejected", "f.words", "f.page").toArrow())
    rejected = rows["rejected"].to_pylist()
    # Views into Arrow's buffers, as lists of Python numbers would take ten times the memory.
    pages = [(words.values.to_numpy(), page.values.to_numpy()) for words, page in zip(rows["words"], rows["page"])]
    known = [i for i, r in enumerate(rejected) if r is not None]
    return co_train([pages[i] for i in known], np.array([float(rejected[i]) for i in known]),
                    [pages[i] for i, r in enumerate(rejected) if r is None])


def quality_scores(model: QualityModel, text: Column, source: Column, lang: Column) -> Column:
    """Struct (text_margin, page_margin, reject_chance) for each row; nulls count as empty text."""

    @F.arrow_udf("struct<text_margin:double,page_margin:double,reject_chance:double>")
    def score(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        margins = model.margins(_pages(texts, sources, langs))
        return pa.StructArray.from_arrays([pa.array(margins[:, 0]), pa.array(margins[:, 1]), pa.array(model.reject_chance(margins))],
                                          ["text_margin", "page_margin", "reject_chance"])

    return score(text, source, lang)


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are more likely to be rejected than kept; all columns stay."""
    model = fit_quality(docs, labels)
    return docs.filter(quality_scores(model, docs["text"], docs["source"], docs["lang"])["reject_chance"] < 0.5)
