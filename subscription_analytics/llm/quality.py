"""Text quality by positive-unlabelled learning.

Documents known to be good and all unlabelled text train a small network on the
shape of a text: its characters, repetition and word lengths. Unlabelled text
holds good documents too, so its share of them, the class prior, is taken out of
the risk, and the risk of calling it bad is kept from falling below zero (Kiryo
et al., 2017, "Positive-Unlabeled Learning with Non-Negative Risk Estimator").
The prior is estimated without bad examples, from how much of either kind scores
high (Garg et al., 2021, "Mixture Proportion Estimation and PU Learning").

All good documents take part. Each task trains on its own part of both kinds;
the networks are averaged between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.shared import Adam, sigmoid, with_text_results, written

#: Each task has about so many good documents or more; where they are fewer, several tasks share them.
TASK_GOOD = 500
HIDDEN = 12
#: Rounds of training, each followed by averaging, and the least steps of a task in each.
ROUNDS = 4
STEPS = 400
BATCH = 512
#: Scores are counted in so many steps to estimate the prior.
SCORE_STEPS = 1000

#: Bytes counted one by one.
_MARKS = np.frombuffer(b"!#$%&*|.,;:?-_/\\<>{}()[]=+@\"'~^`\n ", np.uint8)


def shape(text: bytes) -> np.ndarray:
    """What a text looks like, as numbers that do not depend on its vocabulary."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    n, size = max(len(words), 1), max(len(text), 1)
    return np.array([
        np.log1p(len(words)), size / n / 10, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        counts[65:91].sum() / max(letters, 1), counts[48:58].sum() / size, counts[128:].sum() / size,
        letters / size, counts[:32].sum() / size, *np.sqrt(counts[_MARKS] / size)])


class QualityModel:
    """A one-hidden-layer network over ``shape``."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.centre, self.scale, self.weights = centre, scale, weights

    def score(self, shapes: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return sigmoid(self._forward(self._standard(shapes))[1])

    def _standard(self, shapes: np.ndarray) -> np.ndarray:
        return np.clip((shapes - self.centre) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2[0]

    @classmethod
    def untrained(cls, centre: np.ndarray, scale: np.ndarray, prior: float) -> QualityModel:
        """A model that scores every text ``prior``."""
        n = len(centre)
        return cls(centre, scale, [np.random.default_rng(0).normal(0, n ** -0.5, (n, HIDDEN)), np.zeros(HIDDEN),
                                   np.zeros(HIDDEN), np.array([np.log(prior / (1 - prior))])])

    def trained(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
        """The model after minimising the non-negative risk with logistic loss on these examples."""
        rng = np.random.default_rng(0)
        model = QualityModel(self.centre, self.scale, [w.copy() for w in self.weights])
        weights = model.weights
        good, unlabelled = model._standard(good), model._standard(unlabelled)
        adam = Adam(weights, 0.01)
        for _ in range(max(STEPS, len(unlabelled) // BATCH)):
            p, u = (x[rng.integers(0, len(x), BATCH)] for x in (good, unlabelled))
            x = np.concatenate([p, u])
            hidden, logit = model._forward(x)
            chance = sigmoid(logit)
            as_bad = np.logaddexp(0, logit)  # the loss of calling a text bad
            slope_p, slope_u = chance[:BATCH] / BATCH, chance[BATCH:] / BATCH
            if as_bad[BATCH:].mean() - prior * as_bad[:BATCH].mean() >= 0:
                slope = np.concatenate([prior * (slope_p - 1 / BATCH) - prior * slope_p, slope_u])
            else:  # the bad side is overfitted: step back on it alone
                slope = np.concatenate([prior * slope_p, -slope_u])
            back = np.outer(slope, weights[2]) * (1 - hidden ** 2)
            adam.step([x.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ slope + 1e-4 * weights[2],
                       np.array([slope.sum()])])
        return model


def fit(docs: DataFrame, labels: DataFrame, training: Column) -> QualityModel:
    """Fit on the documents that meet ``training``, a condition on doc_id.

    Trusted positives are all of them with ``quality`` 1. All training documents
    serve as unlabelled text, whatever their labels. Without good documents or
    without any, every text scores one half.
    """
    shapes = written(_with_shape(docs.where(training), ["doc_id"]), "shapes")
    # Copies of a text fall into the same half.
    good = written(shapes.join(labels.where((F.col("quality") == 1) & training).select("doc_id"), "doc_id")
                   .select("shape", F.pmod(F.xxhash64("shape"), F.lit(2)).cast("int").alias("half")), "good-shapes")
    sides = [F.struct(F.avg(F.get("shape", F.lit(k))), F.stddev_pop(F.get("shape", F.lit(k)))) for k in range(len(shape(b"")))]
    spread = shapes.agg(F.array(*sides)).first()[0]
    if spread[0][0] is None:
        spread = [(0.0, 1.0)] * len(sides)
    centre, scale = np.array(spread).T
    start = QualityModel.untrained(centre, scale + 1e-3, 0.5)
    in_half = {r["half"]: r["count"] for r in good.groupBy("half").count().collect()}
    if not in_half:
        return start
    dealt = _dealt(shapes, good, sum(in_half.values()))
    seen, unseen = ([0], good.where("half = 1")) if len(in_half) > 1 else ([0, 1], good)
    prior = estimate_prior(shapes, unseen, _train(dealt, seen, start, 0.5))
    return _train(dealt, [0, 1], QualityModel.untrained(centre, scale + 1e-3, prior), prior)


def _dealt(shapes: DataFrame, good: DataFrame, n_good: int) -> DataFrame:
    """Both kinds dealt out, so that each task trains on a mixture, however the documents are sorted.

    ``half`` is null for unlabelled text.
    """
    tasks = int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(tasks, -(-TASK_GOOD * tasks // n_good))
    task = F.pmod(F.monotonically_increasing_id(), F.lit(tasks))
    shared = (good.select("shape", "half", task.alias("first"))
              .select("shape", "half", F.explode(F.sequence("first", F.col("first") + F.lit(shares - 1))).alias("task")))
    return written(shapes.select("shape", F.lit(None).cast("int").alias("half"), task.alias("task")).union(shared)
                   .repartitionById(tasks, F.pmod("task", F.lit(tasks)).cast("int")).select("shape", "half"), "dealt-shapes")


def _train(dealt: DataFrame, halves: list[int], model: QualityModel, prior: float) -> QualityModel:
    """Rounds in which each task goes on from the average of all tasks' weights, by their rows.

    Good texts are those of the given ``halves``.
    """
    for _ in range(ROUNDS):
        def run(batches, model=model):
            parts = [(np.zeros((0, len(model.centre))), np.zeros(0))]
            parts += [(_matrix(b), b.column("half").fill_null(-1).to_numpy(zero_copy_only=False)) for b in batches]
            rows, half = map(np.concatenate, zip(*parts))
            good, unlabelled = rows[np.isin(half, halves)], rows[half == -1]
            if len(good) and len(unlabelled):
                flat = np.concatenate([w.ravel() for w in model.trained(good, unlabelled, prior).weights])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(flat)), pa.int32()), pa.array(flat * len(unlabelled)),
                     pa.array([len(unlabelled)] * len(flat), pa.int64())], ["cell", "value", "n"])

        cells = (dealt.mapInArrow(run, "cell int, value double, n long").groupBy("cell")
                 .agg((F.sum("value") / F.sum("n")).alias("value")).collect())
        flat = np.array([r["value"] for r in sorted(cells)])
        ends = np.cumsum([w.size for w in model.weights])[:-1]
        model = QualityModel(model.centre, model.scale,
                             [part.reshape(w.shape) for part, w in zip(np.split(flat, ends), model.weights)])
    return model


def estimate_prior(shapes: DataFrame, good: DataFrame | np.ndarray, model: QualityModel) -> float:
    """Share of good texts among the unlabelled ones, kept between 0.02 and 0.98.

    ``good`` are examples that ``model`` was not trained on. Above any score,
    unlabelled text holds at least its share of good text, so the least ratio of
    the two bounds it. What chance may add counts against scores that few reach.
    """
    def run(batches):
        for batch in batches:
            counts = _score_counts(model.score(_matrix(batch)))
            yield pa.RecordBatch.from_arrays([pa.array(range(SCORE_STEPS), pa.int32()), pa.array(counts)], ["step", "n"])

    def counted(rows: DataFrame) -> np.ndarray:
        steps = rows.select("shape").mapInArrow(run, "step int, n long").groupBy("step").agg(F.sum("n").alias("n"))
        return np.array([r["n"] for r in sorted(steps.collect())])

    unlabelled = counted(shapes)[::-1].cumsum()
    known = (_score_counts(model.score(good)) if isinstance(good, np.ndarray) else counted(good))[::-1].cumsum()
    of_all, of_good = unlabelled / unlabelled[-1], known / max(known[-1], 1)
    chance = (1 + known[-1]) ** -0.5 + unlabelled[-1] ** -0.5
    best = np.argmin((of_all + chance) / np.maximum(of_good, 1e-9))
    return float(np.clip(of_all[best] / max(of_good[best], 1e-9), 0.02, 0.98))


def _score_counts(scores: np.ndarray) -> np.ndarray:
    return np.bincount((scores * SCORE_STEPS).astype(int).clip(0, SCORE_STEPS - 1), minlength=SCORE_STEPS)


def _with_shape(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The texts' shapes in one array column, after the columns to ``keep``."""
    def prepare():
        return lambda texts: [pa.array([shape(t) for t in texts], pa.list_(pa.float64()))]

    return with_text_results(docs, [T.StructField("shape", T.ArrayType(T.DoubleType()))], prepare, keep=keep)


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("shape")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(shape(b"")))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, to every row.

    It depends on the text alone. Null text counts as empty. An input column
    named ``score`` is replaced.
    """
    def prepare():
        return lambda texts: [pa.array(model.score(np.array([shape(t) for t in texts]).reshape(len(texts), -1))
                                       if texts else [], pa.float64())]

    return with_text_results(docs, [T.StructField("score", T.DoubleType())], prepare)
