"""Helpers the corpus operators share: intermediate tables, Arrow maps and training folds."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics import storage

#: Maps A-Z to a-z in UTF-8 bytes and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_tables: list[str] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the folder all executors share and read it back.

    It cuts the lineage, so a lost executor costs no more than a reread, and a
    result that several branches need is computed once.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder all executors share."""
    _tables.append(f"{storage.work_root(spark)}/llm/{name}-{uuid.uuid4().hex}")
    return _tables[-1]


def remove_written(spark: SparkSession, since: int = 0) -> None:
    """Delete the tables that this process made at a ``new_path``, from the ``since``-th on.

    Call it once every result that reads them has been saved.
    """
    jvm = spark.sparkContext._jvm
    for path in _tables[since:]:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    del _tables[since:]


def tables_written() -> int:
    """How many tables this process has made and not yet deleted."""
    return len(_tables)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most so many rows, so that Python never holds a whole batch as objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def with_text_results(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    prepare: Callable[[], Callable[[list[bytes]], Sequence[pa.Array]]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed in Python from each row's whole text.

    ``prepare`` runs once per task and returns a function from a list of texts
    to one Arrow array per field. Row count and order stay. ``keep`` names the
    input columns to carry (default all); one that shares a name with a new
    field gives way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    work = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("__text"))
    schema = T.StructType([*[work.schema[c] for c in kept], *fields])

    def run(batches):
        compute = prepare()
        for batch in slices(batches):
            results = compute(utf8(batch, "__text"))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *results],
                                             names=schema.names)

    return work.mapInArrow(run, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Adam's update rule over a list of arrays, changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for w, g, (m, v) in zip(self.weights, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * m / (np.sqrt(v) + 1e-8)
