"""Token ids on disk: one concatenated id array per block, with Elias-Fano document boundaries.

An archive is a Parquet table with a row per block. A block holds whole
documents: their ids end to end in the narrowest unsigned width, and where each
document begins as an Elias-Fano sequence, about two bits a document plus the
logarithm of its mean length. Parquet's writer makes each file appear whole or
not at all on any file system that Spark can write, so a lost executor leaves
no half-written block.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subscription_analytics.llm.shared import ASCII_LOWER, slices, utf8

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20
#: One in so many boundaries has its place in the upper bits stored.
SAMPLE = 64
_CACHE = 600_000

_PLAIN = re.compile(rb"[a-z]+")
_STOPS = re.compile(rb"(?<=[a-z0-9])([.,])(?=[ \n])")

_BLOCKS = ("part int, block int, ids_before long, n_ids long, doc_ids array<long>, width int, ids binary, "
           "low_width int, low binary, high binary, samples binary")


class EliasFano:
    """A non-decreasing integer sequence in near-minimal space, with access by index.

    Each value's ``low_width`` lowest bits are stored as they are. The rest are
    stored in unary: value ``i`` sets bit ``high + i``. Finding the i-th set bit
    gives the value back; every ``SAMPLE``-th one's place is kept so that a
    lookup reads a few bytes.
    """

    def __init__(self, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.low_width, self.low, self.high, self.samples = low_width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((top >> width) + n + 1, np.uint8)
        high[places] = 1
        return cls(width, np.packbits(low.ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The i-th value."""
        place, left = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE]), i % SAMPLE
        at = place // 8
        while True:
            ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high[at:at + 64], np.uint8), bitorder="little"))
            ones = ones[ones + 8 * at >= place]
            if left < len(ones):
                break
            left, at = left - len(ones), at + 64
            place = 8 * at
        first = i * self.low_width
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_width + 7) // 8], "little")
        low = chunk >> first % 8 & (1 << self.low_width) - 1
        return (int(ones[left]) + 8 * at - i << self.low_width) + low

    def all(self, n: int) -> np.ndarray:
        """The first ``n`` values at once."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:n * self.low_width]
        low = bits.reshape(n, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return (places - np.arange(n) << self.low_width) + low


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Words are encoded once and cached as bytes; a full cache is emptied. Capital
    letters are made small and a full stop or comma behind a word is cut off
    first, as the tokenizer does itself, so that fewer words differ.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._cache: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned integers of ``width`` bytes."""
        if b"<|" not in text:  # what may be a special token is told by its case
            text = _STOPS.sub(rb" \1", text.translate(ASCII_LOWER))
        words, cache = text.split(), self._cache
        if len(cache) > _CACHE:
            cache.clear()
        other = []
        for word in set(words).difference(cache):
            if _PLAIN.fullmatch(word):  # one piece, which the merges take as it is
                cache[word] = self._packed([t.id for t in self._model.tokenize(word.decode())])
            else:
                other.append(word)
        if other:
            found = self._tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
            cache.update((w, self._packed(e.ids)) for w, e in zip(other, found))
        return b"".join(map(cache.__getitem__, words))

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(self.width, "little") for i in ids])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, whose cache serves one task after another."""
    return WordEncoder(tokenizer_json)


def tokenizer_json(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_archive(docs: DataFrame, tokenizer: str, end_id: int, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, append ``end_id`` to each document and write the archive in doc_id order.

    Null text counts as empty, so it holds the end id alone. Rows with a null
    doc_id come first; rows that repeat a doc_id follow each other in no fixed
    order. Columns other than doc_id and text are not read.
    """
    def blocks(batches: Iterator[pa.RecordBatch]):
        encoder = _encoder(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, size = [], [], 0

        def close():
            nonlocal block, before, doc_ids, ids, size
            starts = EliasFano.of(np.cumsum([0, *map(len, ids)]) // encoder.width)
            row = (part, block, before, size, doc_ids, encoder.width, b"".join(ids),
                   starts.low_width, starts.low, starts.high, starts.samples)
            block, before = block + 1, before + size
            doc_ids, ids, size = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, _ARROW)], names=_NAMES)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1]) // encoder.width
                if size >= block_ids:
                    yield close()
        if doc_ids:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _BLOCKS).write.parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row per write task, so a single task can add them up.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                bounds = EliasFano(row["low_width"], row["low"], row["high"], row["samples"]).all(n + 1)
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
                starts = bounds[:-1] + row["ids_before"] + row["part_start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(np.diff(bounds)),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(offsets), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def read_documents(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """The documents of an archive with one of the given ids: ``doc_id, n_tokens, ids``, with ``ids`` as in ``read_archive``.

    Only blocks that hold such a document are read with their ids, and its bounds
    are looked up one by one. A repeated doc_id gives a row each time it is stored,
    an unknown one none. ``doc_ids`` are passed to every task, so give a handful;
    for large sets join with ``read_archive``.
    """
    wanted = {int(i) for i in doc_ids}
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    holds = F.exists("doc_ids", lambda i: i.isin(wanted)) if wanted else F.lit(False)
    places = [(r["part"], r["block"]) for r in blocks.where(holds).select("part", "block").collect()]
    # Parts and blocks are plain columns, so Parquet skips the pages of all other blocks.
    near = blocks.where(F.col("part").isin({p for p, _ in places}) & F.col("block").isin({b for _, b in places}) & holds
                        if places else F.lit(False))

    def documents(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                bounds = EliasFano(row["low_width"], row["low"], row["high"], row["samples"])
                for place in [i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted]:
                    begin, end, width = bounds[place], bounds[place + 1], row["width"]
                    ids = np.frombuffer(row["ids"][begin * width:end * width], f"<u{width}").astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][place]], pa.int64()), pa.array([end - begin], pa.int64()),
                         pa.array([ids], pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return near.mapInArrow(documents, "doc_id long, n_tokens long, ids binary")


_NAMES = [field.split()[0] for field in _BLOCKS.split(", ")]
_ARROW = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[
    field.split()[1]] for field in _BLOCKS.split(", ")]
