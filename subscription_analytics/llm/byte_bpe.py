"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of the byte-level vocabularies is run as an automaton over
character classes instead of a regex. Each character is a function from state
to state; functions compose associatively, so blocks of a text are composed
side by side in numpy, joined by a short scan over blocks, and replayed side by
side to mark where pieces begin.
"""

from __future__ import annotations

import base64
import functools
import os
import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.shared import slices, with_text_results

#: The split pattern that the automaton reproduces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Character classes of the input.
LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT, LONG, BREAK = range(8)
# SPACE: white space inside or at the end of a run, and the last of a run if it cannot lead a piece.
# BLANK: a U+0020 right before a non-space, which leads the next piece.
# SHORT, LONG: an apostrophe that would begin a contraction of one or two letters.
# BREAK: between two texts.

# Automaton states: what the character just read belongs to.
START, IN_LETTER, IN_NUMBER, IN_OTHER, IN_SPACE, LED, ONE_LEFT, TWO_LEFT = range(8)
_STATES = 8
_BEGINS = 8  # added to a state when the character begins a piece
_BLOCK = 64
_TOGETHER = 1 << 18  # characters pre-tokenised at once
_CACHE = 120_000


def _transitions() -> np.ndarray:
    """State after each character class by state before it, plus ``_BEGINS`` if a piece begins there."""
    table = np.zeros((8, _STATES), np.uint8)
    inside = {LETTER: IN_LETTER, NUMBER: IN_NUMBER, OTHER: IN_OTHER}
    for before in range(_STATES):
        for kind, state in inside.items():
            joins = before in (state, LED)
            table[kind, before] = state + (0 if joins else _BEGINS)
        for kind, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
            # Only an apostrophe that begins a piece can begin a contraction.
            table[kind, before] = IN_OTHER if before in (IN_OTHER, LED) else state + _BEGINS
        table[SPACE, before] = IN_SPACE + (0 if before == IN_SPACE else _BEGINS)
        table[BLANK, before] = LED + _BEGINS
    table[BREAK] = START + _BEGINS
    table[LETTER, TWO_LEFT] = ONE_LEFT
    table[LETTER, ONE_LEFT] = START
    return table


_STEP = _transitions().ravel()


@functools.cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, by the Unicode tables of tiktoken."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        matcher = tiktoken.Encoding("class", pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([b]): b for b in range(256)})
        for start in range(0, sys.maxunicode + 1, 1 << 12):
            if not 0xD800 <= start < 0xE000:
                # Text outside the pattern is skipped, so what comes back is the class.
                members = bytes(matcher.encode_ordinary("".join(map(chr, range(start, start + (1 << 12))))))
                kinds[np.frombuffer(members.decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def _symbols(points: np.ndarray, kinds: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The automaton's input: classes, with what the next characters decide folded in."""
    symbols = kinds.copy()
    symbols[:-1][space[:-1] & ~space[1:] & (points[:-1] == 32)] = BLANK
    quotes = np.flatnonzero(points[:-2] == 39)
    one, two = points[quotes + 1], points[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one * 128 + np.minimum(two, 127)
    symbols[quotes[np.isin(pairs, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbols


def piece_starts(texts: list[str]) -> np.ndarray:
    """Where pieces begin in the texts joined by one NUL each, with a NUL before and two behind.

    Each joining NUL counts as a piece of its own.
    """
    points = np.frombuffer(f"\0{chr(0).join(texts)}\0\0".encode("utf-32-le"), np.uint32)
    n = len(points)
    kinds = character_classes()[points]
    breaks = np.cumsum([0, *[len(t) + 1 for t in texts]])
    kinds[breaks], kinds[-1] = BREAK, BREAK
    space = (kinds == SPACE) | (kinds == BREAK)
    # A run of white space before a non-space gives its last character away.
    last = np.zeros(n, bool)
    last[1:-1] = space[1:-1] & space[:-2] & ~space[2:]

    rows = -(-n // _BLOCK)
    grid = np.full(rows * _BLOCK, BREAK, np.uint8)
    grid[:n] = _symbols(points, kinds, space)
    grid = np.ascontiguousarray(grid.reshape(rows, _BLOCK).T)
    # Each block's function from entry state to exit state, composed column by column.
    whole = np.repeat(np.arange(_STATES, dtype=np.uint8)[:, None], rows, axis=1)
    for column in grid:
        whole = _STEP.take(column * np.uint8(_STATES) + whole) & 7
    state = np.zeros(rows, np.uint8)
    for k in range(1, rows):
        state[k] = whole[state[k - 1], k - 1]
    marks = np.empty(grid.shape, bool)
    for k, column in enumerate(grid):
        step = _STEP.take(column * np.uint8(_STATES) + state)
        marks[k] = step >= _BEGINS
        state = step & 7
    return np.flatnonzero(marks.T.ravel()[:n] | last)


class Codec:
    """Encodes and decodes texts by a rank file (base64 token, space, id per line).

    Ids equal what the tiktoken library gives for ``PATTERN`` without special
    tokens. The ids of recent pieces are cached; a full cache is emptied.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        # Its pattern takes any text whole, so it merges exactly the pieces it is given.
        self._merge = tiktoken.Encoding("ranks", pat_str="(?s:.+)", mergeable_ranks=table,
                                        special_tokens={}).encode_ordinary
        self._bytes = {rank: token for token, rank in table.items()}
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        results, group, size = [], [], 0
        for text in texts:
            if size and size + len(text) > _TOGETHER:
                results += self._encode(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        return results + self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        cache = self._cache
        if len(cache) > _CACHE:
            cache.clear()
        results = []
        starts = piece_starts(texts)
        firsts = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]]))
        begin = 1
        for text, a, b in zip(texts, firsts, firsts[1:]):
            cuts = (starts[a:b] - begin).tolist()  # the last is the NUL behind the text
            pieces = [text[i:j] for i, j in zip(cuts, cuts[1:])]
            for piece in set(pieces).difference(cache):
                cache[piece] = np.array(self._merge(piece), "<u4").tobytes()
            results.append(b"".join(map(cache.__getitem__, pieces)))
            begin += len(text) + 1
        return results

    def decode(self, ids: bytes) -> list[bytes]:
        """The bytes of each token; joined, they are the text."""
        return list(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary's ranks from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) to every row.

    Null text counts as empty and gives no ids. Repeated rows are encoded
    alike; input columns named like the two results are replaced.
    """
    def prepare():
        codec = Codec(ranks)

        def run(texts: list[bytes]):
            ids = codec.encode([t.decode() for t in texts])
            return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        return run

    return with_text_results(docs, [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())],
                             prepare)


def decode(encoded: DataFrame, ranks: bytes, offsets: bool = False) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for.

    ``offsets`` also adds ``token_offsets``, the byte at which each token
    begins, to find a token's text again. Null ids decode to null. Input columns
    named like the results are replaced.
    """
    new = ["decoded", "token_offsets"][: 1 + offsets]
    kept = [c for c in encoded.columns if c not in new]
    work = encoded.select(*[F.col(f"`{c}`") for c in kept])
    types = [T.BinaryType(), T.ArrayType(T.LongType())]
    schema = T.StructType([*[work.schema[c] for c in kept], *map(T.StructField, new, types)])

    def run(batches: Iterator[pa.RecordBatch]):
        codec = Codec(ranks)
        for batch in slices(batches):
            tokens = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            columns = [pa.array([None if t is None else b"".join(t) for t in tokens], pa.binary())]
            if offsets:
                columns.append(pa.array([None if t is None else list(accumulate(map(len, t[:-1]), initial=0))[:len(t)]
                                         for t in tokens], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], names=schema.names)

    return work.mapInArrow(run, schema)
