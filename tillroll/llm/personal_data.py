"""Personal data in texts: addresses and numbers by pattern, and further mentions
of the same person's data that no pattern catches.

A skip-chain conditional random field labels all mentions of a document at once:
long numbers, and words that are the account name of a mail address in the text.
Neighbouring mentions share a potential, and so do mentions that repeat or
resemble each other, however far apart they stand.  Pattern matches are given; messages
passed along these links a few times carry their labels to the rest.  So a phone number
is found again where it lacks its country code, and a card number where it
follows another number so closely that the patterns take both for one.

The potentials are estimated piece by piece from counts over the whole corpus,
where pattern matches serve as labels.  Mentions that resemble a match without being one
may be either, so they are not counted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
FOUND = tuple(f"likely_{kind}" for kind in KINDS)  # kinds of the mentions that the field adds
SPANS = "array<struct<kind:string,start:int,end:int>>"

NUMBERS = re.compile(r"[0-9]+(?:[\x20().-]{1,3}[0-9]+)*")  # holds every card number and IP address whole
CARD = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ACCOUNT = re.compile(r"[A-Za-z0-9%+-]+(?:[._][A-Za-z0-9%+-]+)+")
UNBROKEN = re.compile(r"[0-9]{12,}")
NO_DIGIT = re.compile(r"[^0-9]+")

LEAST_DIGITS = 7  # of a number that may be personal, and of the ending by which numbers resemble each other
NEAR = 40  # characters between neighbouring mentions that share a potential
ROUNDS = 8
# Counts assumed before any are seen.  Mentions that resemble each other nearly always
# agree, since seven digits or a whole account name are rarely equal by chance.
AGREE, DIFFER, FEATURE = 5.0, 0.001, 1.0


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Pattern matches as (start, kind number, end) in order, and all spans of long numbers."""
    found = [(start, 0, end) for start, end in _emails(text)]
    numbers = []
    for m in NUMBERS.finditer(text):
        start, end = m.span()
        if end - start < LEAST_DIGITS:
            continue
        numbers.append((start, end))
        for run in DOTTED.finditer(text, start, end):
            parts, begin = run[0].split("."), run.start()
            for i in range(0, len(parts) - 3, 4):
                four = parts[i:i + 4]
                stop = begin + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                    found.append((begin, 1, stop))
                begin = stop + 1
        for run in CARD.finditer(text, start, end):
            digits = NO_DIGIT.sub("", run[0]) if run.end() - run.start() >= 12 else ""
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((run.start(), 2, run.end()))
    if "+" in text:
        for run in PHONE.finditer(text):
            if 9 <= len(NO_DIGIT.sub("", run[0])) <= 15:
                found.append((run.start(), 3, run.end()))
    return sorted(found), numbers


def _parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """A span of numbers, cut around those of 12 and more digits in one piece."""
    cuts = [start, *(at for m in UNBROKEN.finditer(text, start, end) for at in m.span()), end]
    for a, b in zip(cuts, cuts[1:]):
        while a < b and not text[a].isdigit():
            a += 1
        while a < b and not text[b - 1].isdigit():
            b -= 1
        if a < b:
            while a > 0 and text[a - 1] in "(+":
                a -= 1
            yield a, b


def _features(text: str, start: int, end: int, digits: str) -> tuple[str, ...]:
    """What tells labels apart: number of digits, marks, letters around, and the check digit."""
    inside = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    check = passes_luhn(digits) if 12 <= len(digits) <= 19 else "none"
    marks = "".join(sorted(set(text[start:end]) & set(" ().-+@")))
    return f"digits {min(len(digits), 20)}", f"marks {marks}", f"inside a word {inside}", f"check {check}"


@dataclass
class Mentions:
    """Mentions of one text: spans, labels where a pattern gives one (else -1),
    features, and links (a, b, far) between them."""

    spans: list[tuple[int, int]]
    labels: list[int]
    features: list[tuple[str, ...]]
    links: list[tuple[int, int, bool]]


def find_mentions(text: str, found: list[tuple[int, int, int]], numbers: list[tuple[int, int]]) -> Mentions:
    """The graph of a text.  Each mention is linked to the one before it and to the
    first that resembles it, so links grow with mentions, not with their square."""
    free = [(start, end, False) for span in numbers for start, end in _parts(text, *span)]
    accounts = {text[start:end].partition("@")[0].lower() for start, kind, end in found if kind == 0}
    if accounts:
        free += [(*m.span(), True) for m in ACCOUNT.finditer(text) if m[0].lower() in accounts]
    nodes, reach, k = [(start, end, kind, kind == 0) for start, kind, end in found], 0, 0
    for start, end, named in sorted(free):
        while k < len(found) and found[k][0] < end:
            reach = max(reach, found[k][2])
            k += 1
        if reach <= start:
            nodes.append((start, end, -1, named))
            reach = end
    spans, labels, features, links, first = [], [], [], [], {}
    for start, end, kind, named in sorted(nodes):
        mention = text[start:end]
        account = mention.partition("@")[0].lower() if named else ""
        digits = NO_DIGIT.sub("", mention)
        if not named and len(digits) < LEAST_DIGITS and kind < 0:
            continue
        at = len(spans)
        spans.append((start, end))
        labels.append(kind)
        features.append(_features(text, start, end, digits))
        if at and start - spans[at - 1][1] <= NEAR:
            links.append((at - 1, at, False))
        key = account or digits[-LEAST_DIGITS:]
        if first.setdefault(key, at) != at:
            links.append((first[key], at, True))
    return Mentions(spans, labels, features, links)


def _counts_of(mentions: Mentions) -> Counter:
    """Labels by feature and by link.  Unmatched mentions that resemble a match are left out."""
    unsure = {i for a, b, far in mentions.links if far
              for i, other in ((a, b), (b, a)) if mentions.labels[i] < 0 <= mentions.labels[other]}
    labels = [None if i in unsure else OTHER if label < 0 else label for i, label in enumerate(mentions.labels)]
    counts: Counter = Counter()
    for label, features in zip(labels, mentions.features):
        if label is not None:
            counts.update(((f, label, -1) for f in ("all", *features)))
    for a, b, far in mentions.links:
        if labels[a] is not None and labels[b] is not None:
            counts["far" if far else "near", labels[a], labels[b]] += 1
    return counts


@dataclass
class Field:
    """Log potentials: of labels alone, of features by label, and of linked labels."""

    prior: np.ndarray
    features: dict[str, np.ndarray]
    near: np.ndarray
    far: np.ndarray


def fit_field(docs: DataFrame) -> Field:
    """Estimates the potentials from all texts of ``docs``.

    Each task adds up its own counts.  Features are few by design (digit counts up to
    20, sets of seven marks, two answers), so about a thousand short rows at most
    reach the driver.
    An empty table gives potentials that rest on the assumed counts alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in slices(batches):
            for value in batch.column(0):
                text = value.as_py() or ""
                found, numbers = pattern_spans(text)
                if found or numbers:
                    total.update(_counts_of(find_mentions(text, found, numbers)))
        rows = [(*key, n) for key, n in total.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("what", "a", "b", "n"), row)) for row in rows], pa.schema(
            [("what", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    counted = docs.select("text").mapInArrow(count, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    labels, features = np.full(OTHER + 1, FEATURE), {}
    links = {"near": np.full((OTHER + 1, OTHER + 1), FEATURE), "far": np.full((OTHER + 1, OTHER + 1), DIFFER)}
    np.fill_diagonal(links["far"], AGREE)
    for row in counted.collect():
        if row["what"] in links:
            links[row["what"]][row["a"], row["b"]] += row["n"]
        elif row["what"] == "all":
            labels[row["a"]] += row["n"]
        else:
            features.setdefault(row["what"], np.full(OTHER + 1, FEATURE))[row["a"]] += row["n"]

    def together(pairs: np.ndarray) -> np.ndarray:
        """How much more often two labels are linked than by chance, whichever comes first."""
        share = (pairs + pairs.T) / pairs.sum() / 2
        return np.log(share / np.outer(share.sum(0), share.sum(0)))

    return Field(np.log(labels / labels.sum()), {f: np.log(n / labels) for f, n in features.items()},
                 together(links["near"]), together(links["far"]))


def label_mentions(mentions: Mentions, field: Field) -> np.ndarray:
    """Probability of each label for each mention, by loopy message passing."""
    unseen = np.zeros(OTHER + 1)
    alone = np.array([field.prior + sum(field.features.get(f, unseen) for f in features) for features in mentions.features])
    for i, label in enumerate(mentions.labels):
        if label >= 0:
            alone[i] = -math.inf
            alone[i, label] = 0.0
    links = np.array([(a, b) for a, b, _ in mentions.links], np.int64).reshape(-1, 2)
    tables = np.array([field.far if far else field.near for _, _, far in mentions.links]).reshape(-1, OTHER + 1, OTHER + 1)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    tables, back = np.concatenate([tables, tables]), np.roll(np.arange(len(source)), len(links))
    messages, belief = np.zeros((len(source), OTHER + 1)), alone
    for _ in range(ROUNDS if len(links) else 0):
        sent = (belief[source] - messages[back])[:, :, None] + tables
        top = sent.max(1, keepdims=True)
        messages = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
        messages -= messages.max(1, keepdims=True)
        belief = alone.copy()
        np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def find_personal_data(text: str, field: Field, sure: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind: all pattern matches, and
    mentions that the field labels with a chance of at least ``sure``."""
    found, numbers = pattern_spans(text)
    spans = [(start, kind, end) for start, kind, end in found]
    mentions = find_mentions(text, found, numbers) if found or numbers else None
    if mentions and -1 in mentions.labels:
        for (start, end), label, chance in zip(mentions.spans, mentions.labels, label_mentions(mentions, field)):
            best = int(chance.argmax())
            if label < 0 and best != OTHER and chance[best] >= sure:
                spans.append((start, len(KINDS) + best, end))
    names = KINDS + FOUND
    return [(names[kind], start, end) for start, kind, end in sorted(spans)]


def personal_spans(text: Column, field: Field, sure: float = 0.8) -> Column:
    """Personal data in a text column as an array of (kind, start, end).

    Offsets count code points, the end is exclusive.  Null and empty texts give an
    empty array; texts of any length are read whole."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(value.as_py() or "", field, sure)]
                         for value in texts], pa.list_(kind))

    return scan(text)
