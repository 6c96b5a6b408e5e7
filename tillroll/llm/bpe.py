"""Byte-level BPE encoding and decoding with public rank files.

The merge list is run as a finite-state transducer over bytes.  Its
non-deterministic form guesses where tokens end: a guess stands as long as the
bytes read since the last token begin some token, and two neighbouring tokens
are allowed only if merging their joint bytes gives just these two.  Exactly
one guess covers any whole input, and that is the merge result.  The
transducer is made deterministic while it runs: a state is the set of open
guesses, built at its first visit, and a token is emitted once all guesses
agree on it, which is after at most the length of a token or two.  States are
kept up to a bound; inputs that need others follow the guesses one by one.

Decoding joins the tokens' bytes and passes them through an incremental UTF-8
decoder, so text can be streamed although tokens may end inside a character.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern published with the rank files: contractions, words,
# numbers and other marks with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts whose characters the faster standard module sorts alike.
QUICK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""

# Steps of the transducer that a worker keeps, about 500 bytes each with their states.
MEMORY = 20_000
# Pieces of text (twice as many for a while) and pairs of neighbours that it keeps, 200 and 100 bytes each.
PIECE_MEMORY = 250_000
NEIGHBOUR_MEMORY = 100_000
DECODE_CHUNK = 1 << 16
BYTES = [bytes((byte,)) for byte in range(256)]


class MergeTransducer:
    """Encodes byte strings by merge ranks; states are built on demand."""

    def __init__(self, ranks: dict[bytes, int], memory: int = MEMORY):
        self.ranks = ranks
        self.memory = memory
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        # All tokens and their beginnings; those that are no tokens have -1.
        self.begun = dict.fromkeys(self.beginnings, -1) | ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.neighbours: dict[int, bool] = {}
        start = ((None, b"", ()),)
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """The definition: join the neighbours of lowest rank until none join, or ``until`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            best, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            self.halves[token] = tuple(self.merge(data, 2)) if len(data) > 1 else None
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these two.

        Takes their merges back, latest first, and looks at the parts that touch:
        they must not merge with each other before the next merge takes one away."""
        limit = len(self.ranks)
        while self.ranks.get(self.tokens[left] + self.tokens[right], limit) >= limit:
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (not of_right or left > right):
                limit, left = left, of_left[1]
            elif of_right:  # of equal merges the left one comes first, so here a tie joins the parts
                limit, right = right + 1, of_right[0]
            else:
                return True
        return False

    def may_follow(self, last: int | None, token: int) -> bool:
        pair = token if last is None else last + 1 << 32 | token
        known = self.neighbours.get(pair)
        if known is None:
            known = self.merge(self.tokens[token]) == [token] if last is None else self._stay_apart(last, token)
            if len(self.neighbours) >= NEIGHBOUR_MEMORY:
                self.neighbours.clear()
            self.neighbours[pair] = known
        return known

    def _read(self, state: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The guesses left after a byte, and the tokens that all of them agree on."""
        guesses, read = [], BYTES[byte]
        beginnings, ranks, neighbours = self.beginnings, self.ranks, self.neighbours
        for last, begun, held in state:
            grown = begun + read
            if grown in beginnings:
                guesses.append((last, grown, held))
            token = ranks.get(grown)
            if token is not None:
                fits = neighbours.get(token if last is None else last + 1 << 32 | token)
                if self.may_follow(last, token) if fits is None else fits:
                    guesses.append((token, b"", (*held, token)))
        emitted = guesses[0][2]
        if emitted:
            for _, _, held in guesses:
                while emitted != held[:len(emitted)]:
                    emitted = emitted[:-1]
            if emitted:
                guesses = [(last, begun, held[len(emitted):]) for last, begun, held in guesses]
        return tuple(guesses), emitted

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        target, emitted = self._read(self.states[state], byte)
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
        step = self.steps[state << 8 | byte] = number, emitted
        return step

    def encode(self, data: bytes) -> list[int]:
        state, out, steps = 0, [], self.steps
        for at, byte in enumerate(data):
            step = steps.get(state << 8 | byte)
            if step is None:
                if len(steps) >= self.memory:  # what was common is built by now; the rest goes on without new states
                    return self._search(data)
                step = self._step(state, byte)
            state, emitted = step
            if emitted:
                out.extend(emitted)
        out.extend(next(held for _, begun, held in self.states[state] if not begun))
        return out

    def _search(self, data: bytes) -> list[int]:
        """Follows one guess at a time, the longest token first, and goes back where none may follow.

        A place is reached by one row of tokens only, so a place that led nowhere need not be tried again."""
        begun, neighbours, size = self.begun, self.neighbours, len(data)
        at, last = 0, None
        out: list[int] = []
        left: list[list[tuple[int, int]]] = []
        dead: set[int] = set()
        choices = None
        while at < size:
            if choices is None:
                choices = []
                for end in range(at + 1, size + 1):
                    token = begun.get(data[at:end])
                    if token is None:
                        break
                    if token >= 0:
                        choices.append((token, end))
            while choices:
                token, end = choices.pop()
                if end in dead:
                    continue
                fits = neighbours.get(token if last is None else last + 1 << 32 | token)
                if self.may_follow(last, token) if fits is None else fits:
                    out.append(token)
                    left.append(choices)
                    last, at, choices = token, end, None
                    break
            else:
                dead.add(at)
                at -= len(self.tokens[out.pop()])
                last, choices = out[-1] if out else None, left.pop()
        return out


class _Pieces(dict):
    """Remembers the ids of short pieces of text, packed as 32-bit numbers; long ones are encoded each time.

    When it is full, pieces that were not met again since the last time go."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) > 64:
                return ids
        if len(self) >= PIECE_MEMORY:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _unlike() -> re.Pattern:
    """Characters that the two modules for regular expressions sort differently, and all
    beyond the first 65,536, which would make this search slow if listed."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    classes = ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s"))
    found = sorted(set().union(*(set(regex.findall(a, every)) ^ set(re.findall(b, every)) for a, b in classes)))
    return re.compile(f"[{''.join(map(re.escape, found))}\U00010000-\U0010ffff]")


class Tokenizer:
    """Text to token ids and back, for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_quickly = re.compile(QUICK_PATTERN).findall
        self.unlike = _unlike().search
        self.pieces = _Pieces(MergeTransducer(ranks))
        self.tokens = self.pieces.transducer.tokens

    def encode_packed(self, text: str) -> bytes:
        """Token ids as 32-bit numbers in a row."""
        split = self.split if self.unlike(text) else self.split_quickly
        return b"".join(map(self.pieces.__getitem__, split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def stream(self, ids: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of each chunk of ids; a character is held back until its last byte has come."""
        return stream_text(b"".join(map(self.tokens.__getitem__, chunk)) for chunk in ids)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.stream(ids[i:i + DECODE_CHUNK] for i in range(0, len(ids), DECODE_CHUNK)))


def stream_text(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of chunks of bytes that may end inside a character; broken characters give U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", final=True)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Reads a rank file: a token in base64 and its rank on each line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_tokenizer(rank_file: str) -> Tokenizer:
    """The tokenizer of a rank file; each worker process keeps it."""
    return Tokenizer(read_ranks(rank_file))


@lru_cache(maxsize=2)
def load_tokens(rank_file: str) -> pa.Array:
    """The bytes of each token, at the place of its id; decoding needs nothing else."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids of a text column as ``array<int>``, without special tokens.

    Null and empty texts give an empty array.  Texts of any length are encoded
    whole.  ``rank_file`` must be readable under the same path on every worker,
    like any installed tokenizer."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, found, ends = load_tokenizer(rank_file), bytearray(), [0]
        for value in texts:
            found += tokenizer.encode_packed(value.as_py() or "")
            ends.append(len(found) // 4)
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    # Spark may repeat a deterministic function wherever its result is used.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """Text of an ``array<int>`` column of token ids; null gives empty text.

    Ids cut in the middle of a character give U+FFFD there.  An id that the
    rank file lacks is an error."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        tokens, texts = load_tokens(rank_file), []
        for at in range(0, len(rows), 256):
            part = rows[at:at + 256]
            found = tokens.take(part.flatten())
            if found.null_count:
                raise KeyError("a token id is not in the rank file")
            _, ends, data = found.buffers()
            ends = np.frombuffer(ends, np.int32)[found.offset:] if ends else np.zeros(1, np.int32)
            rows_end = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))
            begin = ends[0]
            for end in ends[rows_end]:
                texts.append("".join(stream_text(data[a:min(a + DECODE_CHUNK, end)].to_pybytes() for a in range(begin, end, DECODE_CHUNK))))
                begin = end
        return pa.array(texts, pa.string())

    return decode(ids)
