"""Toxic text by a convolutional classifier over hashed word embeddings.

A word is the sum of two hashed embeddings, of the word and of its beginning,
so that inflected insults share what they have in common. Filters one, two and
three words wide run over the whole text, the strongest response of each filter
is kept, and a logistic unit weighs them.

All labelled documents take part. Each task trains on its own part of them; the
networks are averaged between rounds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.decontamination import words_of
from subscription_analytics.llm.shared import Adam, sigmoid, slices, with_text_results, written

WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 6
STEM = 4
#: Hash buckets, which bound the size of the model whatever the vocabulary.
BUCKETS = 1 << 20
#: Rounds of training, each over all texts; few texts are gone through more often, for so many steps in all.
ROUNDS = 3
LEAST_STEPS = 120
BATCH = 64
#: A task trains on about so many texts: enough steps between two rounds.
TASK_TEXTS = 8000
_PAD = max(WIDTHS)
_TOGETHER = 100_000
_CACHE = 300_000


def hashes(words: Sequence[bytes]) -> np.ndarray:
    """A row for each word with its bucket and that of its first ``STEM`` characters."""
    return np.array([(zlib.crc32(w) % BUCKETS, zlib.crc32(b"^" + w.decode()[:STEM].encode()) % BUCKETS) for w in words],
                    np.uint32).reshape(-1, 2)


class ToxicityModel:
    """The network; ``buckets`` are the hash buckets it has embeddings for, in order.

    A word whose buckets were not seen in two training documents has a zero
    embedding and so says nothing.
    """

    def __init__(self, buckets: np.ndarray, vectors: np.ndarray, filters: list[np.ndarray],
                 weights: np.ndarray, bias: np.ndarray, thresholds: dict[str | None, float] | None = None):
        self.buckets, self.vectors, self.filters = buckets, vectors, filters
        self.weights, self.bias, self.thresholds = weights, bias, thresholds or {}

    def rows(self, hashed: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` for hashed words; row 0 is the zero embedding."""
        at = np.minimum(np.searchsorted(self.buckets, hashed), len(self.buckets) - 1)
        return np.where(self.buckets[at] == hashed, at + 1, 0)

    def responses(self, rows: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter responses at every place of texts that lie end to end, each followed by ``_PAD`` zero rows.

        Returns embeddings, responses, and the first place of each text.
        """
        x = self.vectors[rows[:, 0]] + self.vectors[rows[:, 1]]
        n = len(x) - _PAD + 1
        out = np.concatenate([sum(x[j:j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)
        return x, out, np.cumsum([0, *[size + _PAD for size in lengths[:-1]]])

    def score(self, rows: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Probability that each text is toxic."""
        _, out, starts = self.responses(rows, lengths)
        edges = np.stack([starts, np.minimum(starts + np.array(lengths) + 1, len(out))], axis=1).ravel()
        if edges[-1] == len(out):
            edges = edges[:-1]
        strongest = np.maximum.reduceat(out, edges)[::2]
        return sigmoid(np.maximum(strongest, 0) @ self.weights + self.bias[0])

    @classmethod
    def untrained(cls, buckets: np.ndarray, n: np.ndarray, hits: np.ndarray, share: float) -> ToxicityModel:
        """A model that scores every text ``share``, the share of toxic texts.

        Of the texts with a word in a bucket, ``n`` in all, ``hits`` are toxic.
        Embeddings begin with this evidence, the smoothed log odds of standing
        in toxic texts, in their first dimension.
        """
        evidence = np.log((hits + 5 * share) / (n - hits + 5 * (1 - share))) - np.log(share / (1 - share))
        rng = np.random.default_rng(0)
        vectors = rng.normal(0, 0.02, (len(buckets) + 1, DIMENSIONS)).astype(np.float32)
        vectors[1:, 0], vectors[0] = evidence / 4, 0
        filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        for f in filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
        return cls(buckets, vectors, filters, np.zeros(FILTERS * len(WIDTHS), np.float32),
                   np.array([np.log(share / (1 - share))], np.float32))

    def train(self, parts: Iterable[tuple[list[np.ndarray], np.ndarray]]) -> None:
        """Go through parts of the training texts, each some texts of hashed words and which are toxic."""
        adam, rng = Adam([*self.filters, self.weights, self.bias], 0.02), np.random.default_rng(0)
        for texts, toxic in parts:
            group, size = [], 0
            for k in rng.permutation(len(texts)):
                group.append(k)
                size += len(texts[k])
                if len(group) == BATCH or size >= _TOGETHER:
                    self._step(adam, [texts[k] for k in group], toxic[group])
                    group, size = [], 0
            if group:
                self._step(adam, [texts[k] for k in group], toxic[group])

    def _step(self, adam: Adam, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        pad = np.zeros((_PAD, 2), np.int64)
        rows = np.concatenate([part for text in texts for part in (self.rows(text), pad)])
        lengths = [len(text) for text in texts]
        x, out, starts = self.responses(rows, lengths)
        peaks = np.array([s + out[s:s + n + 1].argmax(0) for s, n in zip(starts, lengths)])
        pooled = np.take_along_axis(out, peaks, 0)
        chance = sigmoid(np.maximum(pooled, 0) @ self.weights + self.bias[0])
        # A batch cut short counts by its texts.
        slope = ((chance - toxic) / BATCH).astype(np.float32)
        back = slope[:, None] * self.weights * (pooled > 0)
        gradients, moved = [], []
        for k, f in enumerate(self.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.empty_like(f)
            for j in range(len(f)):
                places = peaks[:, own] + j
                gradient[j] = np.einsum("bf,bfd->df", back[:, own], x[places])
                moved.append((rows[places].reshape(-1, 2),
                              np.einsum("bf,df->bfd", back[:, own], f[j]).reshape(-1, DIMENSIONS)))
            gradients.append(gradient + 1e-4 * f)
        adam.step([*gradients, np.maximum(pooled, 0).T @ slope + 1e-4 * self.weights, np.array([slope.sum()], np.float32)])
        for places, change in moved:
            for side in (0, 1):
                np.subtract.at(self.vectors, places[:, side], change)
        self.vectors[0] = 0

    def network(self) -> np.ndarray:
        """All weights but the embeddings, in rows as long as these."""
        flat = np.concatenate([w.ravel() for w in (*self.filters, self.weights, self.bias)])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def with_weights(self, network: np.ndarray, vectors: np.ndarray) -> ToxicityModel:
        """The same model with other weights."""
        shapes = [w.shape for w in (*self.filters, self.weights, self.bias)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        *filters, weights, bias = (part.reshape(shape).astype(np.float32)
                                   for part, shape in zip(np.split(network.ravel(), ends), shapes))
        return ToxicityModel(self.buckets, vectors, filters, weights, bias, self.thresholds)


def fit(docs: DataFrame, labels: DataFrame, training: Column) -> ToxicityModel:
    """Fit on all labelled documents that meet ``training``, a condition on doc_id.

    One text in five is kept back to set each language's threshold: the one with
    the best F1 there, or 0.5 for a language without toxic examples. Without
    examples of both classes every text scores the class share, or one half.
    """
    def prepare():
        return lambda texts: [pa.array([hashes(words_of(t)).tobytes() for t in texts], pa.binary())]

    marked = labels.where(F.col("toxic").isNotNull() & training).select("doc_id", F.col("toxic").cast("int").alias("y"))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    # Both sides are dealt out by doc_id, so each task trains on a mixture, however the documents are sorted.
    texts = (docs.where(training).select("doc_id", F.col("text").cast("string"), lang.alias("lang"))
             .join(marked.hint("shuffle_hash"), "doc_id"))
    hashed = written(with_text_results(texts, [T.StructField("hashed", T.BinaryType())], prepare, keep=["lang", "y"])
                     .withColumn("kept_back", F.pmod(F.xxhash64("hashed"), F.lit(5)) == 0), "hashed-texts")
    fitted = hashed.where("NOT kept_back").select("hashed", "y")
    n, toxic = fitted.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    model = ToxicityModel.untrained(*_bucket_counts(fitted), (toxic + 0.5) / (n + 1))
    if 0 < toxic < n:
        model = _train(fitted.coalesce(max(1, n // TASK_TEXTS)), model, max(1, LEAST_STEPS * BATCH // (ROUNDS * n)))
    model.thresholds = _thresholds(hashed.where("kept_back"), model)
    return model


def _texts(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    return ([np.frombuffer(h.as_buffer(), np.uint32).reshape(-1, 2) for h in batch.column("hashed")],
            batch.column("y").to_numpy(zero_copy_only=False))


def _bucket_counts(hashed: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that two texts or more have words in, how many have, and how many toxic ones."""
    def run(batches):
        n, hits = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            for text, toxic in zip(*_texts(batch)):
                own = np.unique(text)
                n[own] += 1
                hits[own] += toxic
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at]), pa.array(hits[at])], ["bucket", "n", "hits"])

    counted = (hashed.mapInArrow(run, "bucket long, n long, hits long").groupBy("bucket")
               .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where("n > 1").toArrow().sort_by("bucket"))
    if not len(counted):
        return np.zeros(1, np.uint32), np.ones(1), np.zeros(1)
    buckets, n, hits = (c.to_numpy() for c in counted.columns)
    return buckets.astype(np.uint32), n, hits


def _train(hashed: DataFrame, model: ToxicityModel, times: int) -> ToxicityModel:
    """Rounds in which each task goes through its texts so many times, from the average of all tasks' weights.

    An embedding is averaged over the tasks that changed it.
    """
    names = [f"w{k}" for k in range(DIMENSIONS)]
    for _ in range(ROUNDS):
        def run(batches, model=model):
            parts = slices(batches)
            if times > 1:  # few texts
                parts = list(parts) * times
            own = model.with_weights(model.network(), model.vectors.copy())
            own.train(map(_texts, parts))
            network, moved = own.network(), np.flatnonzero((own.vectors != model.vectors).any(1))
            rows = np.concatenate([network, own.vectors[moved]]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.arange(-len(network), 0), moved])),
                                              *map(pa.array, rows.T.copy())], ["row", *names])

        means = (hashed.mapInArrow(run, f"row long, {', '.join(f'{w} double' for w in names)}")
                 .groupBy("row").agg(*[F.avg(w).alias(w) for w in names]).toArrow().sort_by("row"))
        row, values = means["row"].to_numpy(), np.stack([means[w].to_numpy() for w in names], axis=1)
        vectors = model.vectors.copy()
        vectors[row[row >= 0]] = values[row >= 0]
        model = model.with_weights(values[row < 0], vectors)
    return model


def _thresholds(hashed: DataFrame, model: ToxicityModel) -> dict[str | None, float]:
    """Each language's best threshold, from all these texts' scores in thousandths."""
    def run(batches):
        pad = np.zeros((_PAD, 2), np.int64)
        for batch in slices(batches):
            scores = [model.score(np.concatenate([model.rows(t), pad]), [len(t)])[0] for t in _texts(batch)[0]]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("y"), pa.array(scores, pa.float64())],
                                             ["lang", "y", "score"])

    counted = (hashed.select("hashed", "lang", "y").mapInArrow(run, "lang string, y int, score double")
               .groupBy("lang", F.round("score", 3).alias("score")).agg(F.sum("y"), F.count("*")).collect())
    by_language: dict[str | None, list] = {}
    for lang, *counts in counted:
        by_language.setdefault(lang, []).append(counts)
    return {lang: _best_threshold(np.array(sorted(counts, reverse=True), float)) for lang, counts in by_language.items()}


def _best_threshold(counts: np.ndarray) -> float:
    """``counts`` has a score, its toxic texts and all its texts in each row, by falling score."""
    scores, toxic, texts = counts.T
    if not toxic.any():
        return 0.5
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(texts) + toxic.sum())
    best = int(f1.argmax())
    return float((scores[best] + (scores[best + 1] if best + 1 < len(scores) else 0)) / 2)


class Scorer:
    """Scores tokenised texts in groups of bounded size; caches words' buckets."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._known: dict[bytes, int] = {}
        self._rows = np.zeros((1, 2), np.int64)

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        scores, group, size = [np.zeros(0)], [], 0
        for words in texts:
            group.append(words)
            size += len(words)
            if size >= _TOGETHER:
                scores.append(self._score(group))
                group, size = [], 0
        return np.concatenate([*scores, self._score(group)] if group else scores)

    def _score(self, texts: list[list[bytes]]) -> np.ndarray:
        known = self._known
        if len(known) > _CACHE:
            known.clear()
            self._rows = self._rows[:1]
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
        self._rows = np.concatenate([self._rows, self.model.rows(hashes(new))])
        places = np.concatenate([part for words in texts for part in
                                 (np.fromiter(map(known.__getitem__, words), np.int64, len(words)), [0] * _PAD)])
        return self.model.score(self._rows[places.astype(np.int64)], [len(t) for t in texts])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``toxic`` to every row.

    The score depends on the text alone; ``toxic`` compares it with the
    threshold of the row's ``lang``, 0.5 for one without. Null text counts as
    empty. Input columns named like the two results are replaced.
    """
    def prepare():
        scorer = Scorer(model)
        return lambda texts: [pa.array(scorer.score([words_of(t) for t in texts]), pa.float64())]

    scored = with_text_results(docs, [T.StructField("score", T.DoubleType())], prepare)
    threshold = F.lit(0.5)
    if "lang" in docs.columns:
        for lang, value in model.thresholds.items():
            threshold = F.when(F.col("lang").eqNullSafe(F.lit(lang)), value).otherwise(threshold)
    return scored.withColumn("toxic", F.col("score") >= threshold)
