"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine ``c`` are ``2 - 2c`` apart in squared distance.
Turned to their main axes and cut into blocks of dimensions, a pair that close
must stay within a proportional part of that budget in one block at least. So
each block gives a range join, and only pairs that pass one are verified.

Vectors are first ordered along the leading axis into ranges as wide as the
whole distance, so that only neighbouring ranges meet. Ranges are cut into
tiles of bounded size, and each task compares two tiles, however many vectors
share a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_analytics.llm.components import connected_components
from subscription_analytics.llm.shared import written

MIN_COSINE = 0.93
BLOCK_DIMENSIONS = 16
TILE = 2048
#: The axes are found from at most so many vectors. They affect speed alone.
SAMPLE = 5000
_ROWS = 256
_SLACK = 1e-9


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors link when their labels and dimensions are equal and their cosine, in
    double precision, is at least ``min_cosine``. Those without a label, null,
    all zero, or with a null or non-finite component link with nothing.
    ``n_links`` counts linked rows, ``component_id`` is the smallest vec_id
    reachable, and ``kept`` marks the row that has it. Copies meet in one vector
    before any comparison. Rows that repeat a vec_id are vectors of their own
    and share its component. Other columns are not read.
    """
    usable = F.coalesce(F.col("label").isNotNull()
                        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    good = rows.where(usable)
    distinct = written(good.groupBy("label", "embedding")
                       .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                       .where("first_id IS NOT NULL"), "vectors")
    found = written(_compare(distinct, min_cosine, tile), "links")
    degrees = found.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("b IS NOT NULL"))
    named = (distinct.join(degrees, distinct["first_id"] == degrees["a"], "left")
             .join(roots, distinct["first_id"] == roots["node"], "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "first_id").alias("component_id")))
    linked = good.join(named, ["label", "embedding"], "left").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.union(alone)
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, its principal axes as columns, the widest first."""
    chosen = distinct.orderBy(F.xxhash64("first_id"), "first_id").select("embedding").limit(SAMPLE)
    by_size: dict[int, list] = {}
    for (vector,) in chosen.collect():
        by_size.setdefault(len(vector), []).append(vector)
    axes = {}
    for size, sample in by_size.items():
        unit = _unit(np.array(sample))
        axes[size] = np.linalg.eigh(unit.T @ unit - len(unit) * np.outer(unit.mean(0), unit.mean(0)))[1][:, ::-1]
    return axes


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compare(distinct: DataFrame, min_cosine: float, tile: int) -> DataFrame:
    """Rows ``a, null, n`` (``a`` links with ``n`` more vectors) and ``a, b, 0`` (links that join what links do)."""
    axes = _axes(distinct)
    reach = max(2 - 2 * min_cosine, 0.0)
    width = reach ** 0.5 + _SLACK

    def turn(batches):
        for batch in batches:
            cells, turned = [], []
            for vector in batch.column("embedding").to_pylist():
                row = _unit(np.array([vector])) @ axes.get(len(vector), np.eye(len(vector)))
                cells.append(int(np.floor(row[0, 0] / width)))
                turned.append(row[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("first_id"), batch.column("copies"), batch.column("label").cast(pa.string()),
                 pa.array(map(len, turned), pa.int32()), pa.array(cells, pa.int32()),
                 pa.array(turned, pa.list_(pa.float64()))],
                names=["first_id", "copies", "label", "size", "cell", "unit"])

    turned = written(distinct.mapInArrow(
        turn, "first_id long, copies long, label string, size int, cell int, unit array<double>"), "turned")
    group = ["label", "size", "cell"]
    tiles = turned.groupBy(*group).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    after = tiles.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("tiles_after"))
    before = tiles.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("tiles_before"))
    sizes = tiles.join(after, group, "left").join(before, group, "left").na.fill(0)
    placed = turned.join(sizes, group).withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int"))

    def meeting(cell, step, first, second, side):
        return F.struct(cell.alias("low"), F.lit(step).alias("step"), first.cast("int").alias("i"),
                        second.cast("int").alias("j"), F.lit(side).alias("side"))

    def upto(n):
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    own, at = F.col("tile"), F.col("cell")
    meetings = F.concat(
        F.transform(upto(F.col("tiles")), lambda k: meeting(at, 0, F.least(own, k), F.greatest(own, k),
                                                            0)),
        F.transform(upto(F.col("tiles_after")), lambda k: meeting(at, 1, own, k, 0)),
        F.transform(upto(F.col("tiles_before")), lambda k: meeting(at - 1, 1, k, own, 1)))
    sent = (placed.select("first_id", "copies", "unit", "label", "size", "tile", F.explode(meetings).alias("m"))
            .select("first_id", "copies", "unit", "label", "size", "m.low", "m.step", "m.i", "m.j",
                    F.when(F.col("m.step") == 0, (F.col("tile") != F.col("m.i")).cast("int"))
                    .otherwise(F.col("m.side")).alias("side")))

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        units = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        alone = table["step"][0].as_py() == 0 and table["i"][0].as_py() == table["j"][0].as_py()
        left = np.flatnonzero(side == 0)
        right = left if alone else np.flatnonzero(side == 1)
        a, b = _links(units[left], units[right], min_cosine, reach, alone)
        a, b = left[a], right[b]
        more = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = _roots(a, b, len(ids))
        linked, joined = np.flatnonzero(more), np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({
            "a": pa.array(np.concatenate([ids[linked], ids[joined]]), pa.int64()),
            "b": pa.array([*[None] * len(linked), *ids[root[joined]].tolist()], pa.int64()),
            "n": pa.array(np.concatenate([more[linked], np.zeros(len(joined))]).astype(np.int64))})

    return sent.groupBy("label", "size", "low", "step", "i", "j").applyInArrow(compare, "a long, b long, n long")


def _links(left: np.ndarray, right: np.ndarray, min_cosine: float, reach: float,
           same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with at least ``min_cosine``; each once if both sides are the same."""
    size = left.shape[1]
    cuts = [slice(k, min(k + BLOCK_DIMENSIONS, size)) for k in range(0, size, BLOCK_DIMENSIONS)]
    lengths = [(right[:, cut] ** 2).sum(1) for cut in cuts]
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(left), _ROWS):
        rows = left[at:at + _ROWS]
        near = np.zeros((len(rows), len(right)), bool)
        for cut, length in zip(cuts, lengths):
            block = rows[:, cut]
            distance = (block ** 2).sum(1)[:, None] + length - 2 * block @ right[:, cut].T
            near |= distance <= reach * (cut.stop - cut.start) / size + _SLACK
        if same:
            near &= np.arange(len(right)) > np.arange(at, at + len(rows))[:, None]
        if near.any():
            a, b = np.nonzero(near & (rows @ right.T >= min_cosine))
            found.append(np.stack([a + at, b]))
    return tuple(np.concatenate(found, axis=1))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The first member of each index's component."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            break
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    return root
