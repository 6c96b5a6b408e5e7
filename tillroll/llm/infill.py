"""Fill-in-the-middle examples: a text is cut at two unit borders, and its
middle moves behind the rest, so that a model learns to fill gaps.

Units are lines.  To find the cuts, a rolling hash over the last bytes splits
a text into chunks wherever the content says so; passages that documents share
therefore fall into the same chunks.  Each chunk's line ends and characters are
counted once and remembered under its content.  Adding up the counts shows which chunk
holds a cut, and only there its place is looked up.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# A chunk ends where the hash of the last 32 bytes has ten leading zeros: every 1024 bytes on average.
STEPS = (1, 2, 4, 8, 16)
LEADING = 32 - 10
WEIGHTS = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
WINDOW = 1 << 20
# Bytes of chunks that a worker remembers before it starts afresh; longer chunks are not kept.
MEMORY, LONGEST = 32 << 20, 1 << 16
CONTINUATION = bytes(range(0x80, 0xC0))

EXAMPLE = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>"


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end; depends on the content before each place only."""
    found, values = [], np.frombuffer(data, np.uint8)
    for at in range(0, len(data), WINDOW):
        begin = max(0, at - 31)
        total = WEIGHTS[values[begin:at + WINDOW]]
        for step in STEPS:
            total[step:] = total[step:] + (total[:-step] << np.uint32(step))
        ends = np.flatnonzero(total[at - begin:] >> np.uint32(LEADING) == 0) + at + 1
        found.extend(ends.tolist())
    if data and (not found or found[-1] != len(data)):
        found.append(len(data))
    return found


def characters(data: bytes) -> int:
    """Characters that start in a piece of UTF-8."""
    return len(data.translate(None, CONTINUATION))


class ChunkSummaries(dict):
    """Line ends and character count of chunks, by their content."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[np.ndarray, int]:
        summary = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1, characters(chunk)
        if len(chunk) <= LONGEST:
            size = len(chunk) + 8 * len(summary[0]) + 300
            if self.held + size > MEMORY:
                self.clear()
                self.held = 0
            self[chunk] = summary
            self.held += size
        return summary


class LineCuts:
    """Finds line borders of one text through the summaries of its chunks."""

    def __init__(self, data: bytes, summaries: ChunkSummaries):
        self.data, self.starts = data, [0, *chunk_ends(data)]
        self.chunks = [summaries[data[a:b]] for a, b in zip(self.starts, self.starts[1:])]
        self.lines = list(accumulate(len(ends) for ends, _ in self.chunks))
        self.chars = [0, *accumulate(chars for _, chars in self.chunks)]
        whole = self.lines[-1] if data else 0
        self.units = whole + (data[-1:] not in (b"", b"\n"))

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` lines."""
        if units == 0:
            return 0, 0
        k = bisect_left(self.lines, units)
        if k == len(self.chunks):  # the last line has no line feed
            return len(self.data), self.chars[-1]
        start = self.starts[k]
        end = start + int(self.chunks[k][0][units - 1 - (self.lines[k - 1] if k else 0)])
        return end, self.chars[k] + characters(self.data[start:end])


def make_example(data: bytes, draws: tuple[int, int, int, int], percent: int, suffix_first: int, summaries: ChunkSummaries) -> tuple:
    """(units, form, prefix characters, middle characters, output) of a text, by four random numbers."""
    text = LineCuts(data, summaries)
    first, second, whether, which = draws
    if not data or whether % 100 >= percent or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text.units, PLAIN, None, None, data
    low, high = sorted((first % (text.units + 1), second % (text.units + 1)))
    (start, before), (end, until) = text.after(low), text.after(high)
    prefix, middle, suffix = data[:start], data[start:end], data[end:]
    if which % 100 < suffix_first:
        form, output = SUFFIX_FIRST, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = PREFIX_FIRST, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return text.units, form, before, until - before, output


def infill_example(text: Column, key: Column, seed: int, percent: int = 100, suffix_first: int = 50) -> Column:
    """(n, form, prefix_chars, middle_chars, output) of each text.

    ``n`` counts the lines.  ``percent`` of the texts are cut, and of these
    ``suffix_first`` percent put the suffix before the prefix; all draws depend on
    the seed and the row's key only, so equal keys are cut alike.  Null counts as
    empty text.  Empty texts and texts that hold one of the marks stay plain."""
    summaries = ChunkSummaries()  # each task gets its own
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)

    @F.arrow_udf(EXAMPLE)
    def transform(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for text, digest in zip(texts.cast(pa.binary()), digests):
            hexes = digest.as_py()
            draws = tuple(int(hexes[i:i + 8], 16) for i in (0, 8, 16, 24))
            rows.append(make_example(text.as_py() or b"", draws, percent, suffix_first, summaries))
        n, form, before, middle, output = zip(*rows) if rows else [()] * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(output, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return transform(text, digest)


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, MARKS, -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
