"""Benchmark passages in documents, by a prefix-filtered join on rare words.

A benchmark window occurs in a document only if all its words do, so it is
enough to look where its rarest word stands. Words are ordered by how many
documents hold them; each window is listed under its rarest word, and every
place of that word in a document is checked for the whole window around it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.shared import slices, utf8, written

WINDOW_WORDS = 10
#: Benchmark text is searched for in blocks of about so many characters, each sent to every task.
BLOCK_CHARS = 8_000_000

#: Lower-cases A-Z and turns ASCII bytes other than digits and letters into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))

Items = list[tuple[str | None, bytes]]


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORDS).split()


def windows_of(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``length`` words; a shorter text that has words is one window."""
    for at in range(max(1, len(words) - length + 1) if words else 0):
        yield tuple(words[at:at + length])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to every row of ``docs``.

    ``spans`` are the disjoint word ranges ``[begin, end)`` covered by any
    occurrence of a window of any ``benchmark`` item (``item_id, text``), and
    ``items`` the ids of those items, as strings without repeats. An item
    shorter than ``window_words`` is one window; a null or empty one has none.
    Null text has no words. An item without id marks words but is not listed.
    Input columns named like the three results are replaced.

    The benchmark is read in blocks of bounded size, so neither a task nor the
    session ever holds more than one of them.
    """
    found = docs.select("*") if not {"n_words", "spans", "items"} & {*docs.columns} else \
        docs.drop("n_words", "spans", "items")
    found = found.select("*", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<begin:int,end:int>>").alias("spans"),
                         F.array().cast("array<string>").alias("items"))
    for k, block in enumerate(_blocks(benchmark, block_chars)):
        found = _search(written(found, "contamination") if k else found, block, _rarity(docs, block), window_words)
    return found


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Items]:
    """At least one block, so that documents are counted even without a benchmark."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size and size + len(text or "") > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, (text or "").encode()))
        size += len(text or "")
    yield block


def _rarity(docs: DataFrame, items: Items) -> dict[bytes, int]:
    """How many documents hold each of the items' words."""
    vocabulary = {w for _, text in items for w in words_of(text)}

    def count(batches: Iterator[pa.RecordBatch]):
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in utf8(batch, "text"):
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    if not vocabulary:
        return {}
    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    return {bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("n")).collect()}


def _search(found: DataFrame, items: Items, rarity: dict[bytes, int], window_words: int) -> DataFrame:
    # Rarest word -> (its place in the window, the window's length) -> window -> items
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        for window in windows_of(words_of(text), window_words):
            rarest = min(window, key=lambda w: (rarity.get(w, 0), w))
            index[rarest][window.index(rarest), len(window)][b" ".join(window)].add(item_id)
    index = {word: {place: dict(windows) for place, windows in places.items()} for word, places in index.items()}
    kept = [c for c in found.columns if c not in ("n_words", "spans", "items")]
    schema = T.StructType([*[found.schema[c] for c in kept], *[found.schema[c] for c in ("n_words", "spans", "items")]])
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])

    def look(words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        spans, ids = [], set()
        for at in [k for k, w in enumerate(words) if w in index]:
            for (place, length), windows in index[words[at]].items():
                begin = at - place
                if begin < 0 or begin + length > len(words):
                    continue
                if hit := windows.get(b" ".join(words[begin:begin + length])):
                    spans.append((begin, begin + length))
                    ids |= hit
        return spans, ids

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            n_words, all_spans, all_items = [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for text, (old_spans, old_items) in zip(utf8(batch, "text"), before):
                words = words_of(text)
                spans, ids = look(words)
                n_words.append(len(words))
                all_spans.append(merged([*[(s["begin"], s["end"]) for s in old_spans], *spans]))
                all_items.append(sorted({*old_items, *ids} - {None}))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(n_words, pa.int64()),
                 pa.array([[{"begin": a, "end": b} for a, b in x] for x in all_spans], pa.list_(span)),
                 pa.array(all_items, pa.list_(pa.string()))], names=schema.names)

    return found.mapInArrow(run, schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint ranges that cover the same places."""
    result: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if result and begin <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((begin, end))
    return result
