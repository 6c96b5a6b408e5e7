"""Secret scan: credential patterns, and high-entropy strings beside them.

Strings made of one character class slide under a window; the Shannon entropy
of the window is updated from the counts of the character that leaves and the
one that enters.  Windows above the class's threshold are joined to spans.
An allow-list drops strings that are known to be harmless.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern kinds in their listing order: expression, group whose length counts, least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# The same kind, but skipping runs that are too short to count at once.
QUICK = PATTERNS | {"hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16)}

WINDOW = 20
# Character classes: expression for a candidate string, bits of entropy in a window that make it a secret.
CLASSES = {
    "entropy_hex": (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}"), 3.0),
    "entropy_base64": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"), 3.9),
}
# Harmless strings: words and joined words without digits, paths of words, and strings of digits only.
ALLOWED = (r"[A-Za-z]?[a-z]+", r"[A-Z]+", r"(?:[A-Za-z]?[a-z]*[-_/+])+[A-Za-z]?[a-z]*", r"[0-9_/+-]+")
KINDS = (*PATTERNS, *CLASSES)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def entropy_spans(text: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """Maximal spans covered by windows with at least ``threshold`` bits a character.

    With n = window size, entropy is log2(n) - sum(c * log2(c)) / n over the
    counts c, so a step changes two terms of the sum."""
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, char in enumerate(text):
        if i >= window:
            c = counts[text[i - window]]
            total += weight[c - 1] - weight[c]
            counts[text[i - window]] = c - 1
        c = counts.get(char, 0)
        total += weight[c + 1] - weight[c]
        counts[char] = c + 1
        if i >= window - 1 and math.log2(window) - total / window >= threshold:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind as in ``KINDS``.

    Pattern matches always stay.  Entropy spans are added where they touch no
    pattern match and the candidate string is not allow-listed as a whole."""
    found = [(kind, m.start(), m.end()) for kind, (pattern, group, least) in QUICK.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = [(start, end) for _, start, end in found]
    for kind, (pattern, threshold) in CLASSES.items():
        for m in pattern.finditer(text):
            if allowed.fullmatch(m[0]):
                continue
            for start, end in entropy_spans(m[0], WINDOW, threshold):
                span = (m.start() + start, m.start() + end)
                if all(span[1] <= a or b <= span[0] for a, b in taken):
                    found.append((kind, *span))
                    taken.append(span)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, allow: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets in a text column as an array of (kind, start, end).

    Offsets count code points, the end is exclusive.  Null and empty texts give
    an empty array; texts of any length are scanned whole.  ``allow`` lists
    expressions for whole strings that the entropy scan leaves alone."""
    allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)")

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(value.as_py() or "", allowed)]
                         for value in texts], pa.list_(kind))

    return scan(text)
