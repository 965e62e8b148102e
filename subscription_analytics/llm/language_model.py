"""Scoring text by a log-bilinear language model trained with noise-contrastive estimation.

Both the word counts and the neural part learn from the whole training corpus.
The neural part predicts the next word's class from the two before it: each
frequent word is a class of its own, the end of a text is one, and all other
words share one, inside which they are told apart by their counts. So every
token of any text, unseen words included, has a normalised probability.

Tasks train on their own texts and their weights are averaged after each round.
Once trained, the normaliser of every pair of classes is put into a table, so a
token's log-probability is a short dot product and a lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from subscription_analytics.llm.shared import Adam, slices, written

#: The most frequent words, whose counts every task holds. Other words' counts are joined.
FREQUENT = 60_000
DIMENSIONS = 32
NOISE = 256
BATCH = 2048
#: Each round trains on its own share of every task's texts; then the tasks' weights are averaged.
ROUNDS = 4
#: A corpus too small for so many steps is gone through several times.
STEPS = 1500
#: A task of a round has at least so many steps where the corpus allows, so that its weights are worth averaging.
TASK_STEPS = 250
#: Tokens that a task shuffles at a time.
_SHUFFLED = 1 << 18
#: Different words whose counts a task holds before it passes them on.
_HELD = 400_000
#: Texts taken at a time, and how many bytes of them when split into words or scored.
_TEXTS = 2048
_SPLIT_BYTES = 1 << 23
_SCORED_BYTES = 1 << 20
#: Weights updated and tokens scored at a time, few enough for a processor's cache.
_UPDATED = 1 << 14
_SCORED = 1 << 12
RARE, END = 0, 1

#: An encoded text: the places of its tokens among the frequent words, and the other words, whose counts are joined.
#: ``turn`` is the round that trains on it, -1 if none does.
_ENCODING = {"row": pa.int64(), "turn": pa.int32(), "places": pa.binary(),
             "words": pa.list_(pa.string()), "times": pa.list_(pa.int64())}
_RESULTS = {"row": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "neural": pa.float64()}


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a column has at most ``size`` bytes, or one row, as arrays made from it are larger."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            rows = _TEXTS
            while rows > 1 and batch.column(column).slice(at, rows).nbytes > size:
                rows //= 2
            yield batch.slice(at, rows)
            at += rows


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, A-Z lower-cased. Null has none.

    Returns each word's text, its place among the different words, and those.
    They may hold an empty string, which is no word and stands at no place returned.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    words = parts.flatten().dictionary_encode()
    text, at = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy()), words.indices.to_numpy()
    # White space at either end of a text leaves an empty string there.
    is_word = at != words.dictionary.index("").as_py()
    return text[is_word], at[is_word], words.dictionary


class InPlaceAdam(Adam):
    """Adam's update rule without new arrays, in pieces that fit a cache. Gradients are overwritten.

    The moments are sums: 10 and 1,000 times the usual means.
    """

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        scale = math.sqrt(0.001)
        rate = self.rate * math.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps) * 0.1 / scale
        for weights, gradient, moments in zip(self.weights, gradients, self.moments):
            arrays = [x.reshape(-1) for x in (weights, gradient, *moments)]
            for at in range(0, weights.size, _UPDATED):
                w, g, m, v = (x[at:at + _UPDATED] for x in arrays)
                m *= 0.9
                m += g
                g *= g
                v *= 0.999
                v += g
                np.sqrt(v, out=g)
                g += 1e-8 / scale
                np.divide(m, g, out=g)
                g *= rate
                w -= g


class LogBilinear:
    """Class probabilities given the two classes before.

    The score of class ``w`` after ``h2, h1`` is ``(C1 q[h1] + C2 q[h2]) . r[w] + b[w]``.
    ``b`` is the last column of ``r``; ``c`` holds C1 above C2.
    """

    def __init__(self, shares: np.ndarray):
        rng = np.random.default_rng(0)
        n = len(shares)
        self.q, self.r = (rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for _ in range(2))
        self.c = np.concatenate([np.eye(DIMENSIONS, dtype=np.float32) * scale for scale in (1.0, 0.5)])
        self.r = np.column_stack((self.r, np.log(shares).astype(np.float32)))
        self.shares = shares

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.q, self.r, self.c]

    def contexts(self, start: int = 0, stop: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """What these classes add to the context as the last class, and as the one before."""
        return self.q[start:stop] @ self.c[:DIMENSIONS], self.q[start:stop] @ self.c[DIMENSIONS:]

    def fit(self, texts: list[np.ndarray], adam: Adam, rng: np.random.Generator, passes: int = 1) -> int:
        """Tell each true next class from ``NOISE`` classes drawn by frequency. Every token is a target once a pass.

        ``adam`` updates ``weights``. Returns the number of tokens.
        """
        n = len(self.shares)
        padded = np.concatenate([part for t in texts for part in ([END, END], t)]).astype(np.int64)
        is_target = np.ones(len(padded), bool)
        starts = np.cumsum([0, *[len(t) + 2 for t in texts[:-1]]])
        is_target[starts] = is_target[starts + 1] = False
        targets = is_target.nonzero()[0]
        # One number for each target and the two classes before it.
        trigrams = (padded[targets - 1] * n + padded[targets - 2]) * n + padded[targets]
        noise_log, up_to = np.log(NOISE * self.shares).astype(np.float32), np.cumsum(self.shares)
        order = np.concatenate([rng.permutation(trigrams) for _ in range(passes)])
        # Each batch overwrites the arrays of the one before.
        contexts, chances = np.ones((BATCH, DIMENSIONS + 1), np.float32), np.empty(BATCH * NOISE, np.float32)
        gradients = [np.empty(w.shape, np.float32) for w in self.weights]
        for start in range(0, len(order), BATCH):
            batch = order[start:start + BATCH]
            noise = np.minimum(np.searchsorted(up_to, rng.random(NOISE), "right"), n - 1)
            # Few words make up most of a text: what comes repeatedly is computed once and weighted.
            found, times = np.unique(batch, return_counts=True)
            noise, drawn = np.unique(noise, return_counts=True)
            before, w = np.divmod(found, n)
            is_first = np.append(True, before[1:] != before[:-1])
            first, again, place = is_first.nonzero()[0], (~is_first).nonzero()[0], np.cumsum(is_first) - 1
            history = np.stack(np.divmod(before[first], n), 1).ravel()
            times, drawn = (times / len(batch)).astype(np.float32), drawn.astype(np.float32)[:, None]
            share = np.add.reduceat(times, first)[:, None]

            q, r_true, r_noise = self.q.take(history, 0).reshape(len(first), -1), self.r.take(w, 0), self.r.take(noise, 0)
            r_true[:, -1] -= noise_log.take(w)
            r_noise[:, -1] -= noise_log.take(noise)
            context = contexts[:len(first)]
            np.matmul(q, self.c, out=context[:, :-1])
            own = context.take(place, 0)
            true = ((_chance(-np.einsum("ij,ij->i", own, r_true)) - 1) * times)[:, None]
            false = _chance(np.matmul(context, -r_noise.T, out=chances[:len(first) * len(noise)].reshape(len(first), -1)))
            back = false @ (r_noise[:, :-1] * drawn)
            back *= share
            r_true *= true
            back += r_true[first, :-1]
            _add_rows(back, place[again], r_true[again, :-1])
            for gradient in gradients[:2]:
                gradient[:] = 0
            _add_rows(gradients[0], history, back @ self.c.T)
            _add_rows(gradients[1], w, true * own)
            gradients[1][noise] += false.T @ (context * share) * drawn
            np.matmul(q.T, back, out=gradients[2])
            adam.step(gradients)
        return len(targets)

    def normaliser(self, rows: int = 1024) -> np.ndarray:
        """Natural logarithm of the summed exponentials of all scores, by the last class and the one before."""
        n, r, b = len(self.r), self.r[:, :-1], self.r[:, -1]
        result = np.empty((n, n), np.float32)
        for i in range(0, n, rows):
            last, top_last = _exponentials(self.contexts(i, i + rows)[0] @ r.T + b)
            for j in range(0, n, rows):
                before, top_before = _exponentials(self.contexts(j, j + rows)[1] @ r.T)
                result[i:i + rows, j:j + rows] = np.log(last @ before.T) + top_last + top_before.T
        return result


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row less its largest score, which bounds them, and that score."""
    top = scores.max(1, keepdims=True)
    return np.exp((scores - top).astype(float)), top


def _chance(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``-x``, in place. An exponential too large for its type rightly gives 0."""
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _add_rows(result: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``result`` at its place; places may repeat."""
    width = result.shape[1]
    # Single numbers are added several times faster than rows.
    np.add.at(result.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(), rows.ravel())


def class_count(total: int) -> int:
    """Classes for a training corpus of so many tokens, the two special ones included.

    They grow with the fifth root: about 2,000 for four million tokens and 8,700
    for five billion, whose table of normalisers takes 300 MB in each task.
    """
    return 2 + int(100 * total ** 0.2)


def score_documents(docs: DataFrame, training: Column, frequent: int = FREQUENT,
                    classes: int | None = None) -> DataFrame:
    """Log10 probabilities of every whole text: one row per row of ``docs``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Learns from
    the rows that meet ``training``, a condition on doc_id. ``n_known`` counts
    tokens seen there, ``train_tokens`` is how many there were. ``base_score``
    is the add-one unigram model's, with one more type for unseen words;
    ``score`` is the log-bilinear model's. Null text counts as empty: its end is
    its one token. Repeated rows are scored alike.

    Every word of the training text is counted. The ``frequent`` most frequent
    ones are sent to all tasks; the others' counts are joined by word.
    ``classes`` is by default the ``class_count`` of the training text.
    """
    read = docs.select("doc_id", F.col("text").cast("string"))
    train = read.where(training)
    counts = written(_word_counts(train), "words")
    n_texts = train.count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + n_texts, kinds + (n_texts > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    frequent_words, top = top["word"].combine_chunks(), top["n"].to_numpy()

    own = top[:(classes or class_count(total)) - 2]
    shared_tokens = total - n_texts - int(own.sum())
    shared_kinds = kinds - (n_texts > 0) - len(own)
    sizes = np.array([shared_tokens, n_texts, *own], float) + 1
    model = LogBilinear(sizes / sizes.sum())
    # The frequent words come first in these arrays, then the end of a text and all other words.
    classes_of = np.array([*range(2, len(own) + 2), *[RARE] * (len(top) - len(own)), END, RARE])
    logs = np.log10([*(top + 1.0), n_texts + 1, 1])
    coded = written(_encoded(read.withColumn("learns", F.coalesce(training, F.lit(False))), frequent_words), "encoded")
    if total:
        _train(model, coded, classes_of, total)

    base_log = np.log10(total + kinds + 1)
    within = np.where(classes_of == RARE, logs - np.log10(shared_tokens + shared_kinds + 1), 0)
    (last, before), nexts, bias = model.contexts(), model.r[:, :-1].copy(), model.r[:, -1].copy()
    normaliser = read.sparkSession.sparkContext.broadcast(model.normaliser())

    def neural(number: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class in texts that lie end to end. A text follows ends only."""
        h1, h2 = np.append(END, number[:-1]), np.append([END, END], number[:-2])[:len(number)]
        h2[starts] = END
        result, normal = np.empty(len(number)), normaliser.value.reshape(-1)
        for at in range(0, len(number), _SCORED):
            w, a, b = (x[at:at + _SCORED] for x in (number, h1, h2))
            context = last.take(a, 0)
            context += before.take(b, 0)
            scores = np.einsum("ij,ij->i", context, nexts.take(w, 0)) + bias.take(w)
            result[at:at + _SCORED] = scores - normal.take(a * len(bias) + b)
        return result

    def score(batches: Iterator[pa.RecordBatch]):
        kind = _number_type(len(logs))
        for batch in pieces(batches, "places", _SCORED_BYTES):
            coded = batch.column("places").to_pylist()
            at = np.frombuffer(b"".join(coded), kind).astype(np.int64)
            n_tokens = np.array([len(x) // kind.itemsize for x in coded])
            starts = np.cumsum(n_tokens) - n_tokens
            columns = (batch.column("row"), n_tokens,
                       np.add.reduceat(at != len(logs) - 1, starts, dtype=np.int64) - (n_texts == 0),
                       np.add.reduceat(logs.take(at), starts) - base_log * n_tokens,
                       np.add.reduceat(neural(classes_of.take(at), starts) / math.log(10) + within.take(at), starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, of) for x, of in zip(columns, _RESULTS.values())]],
                names=["doc_id", *_RESULTS])

    scored = coded.select("doc_id", "row", "places").mapInArrow(score, _schema(read, _RESULTS))
    rare = (coded.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
            .join(counts, "word")
            .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log")))
    return (scored.join(rare, "row", "left").na.fill(0, ["known", "log"])
            .select("doc_id", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("log")).alias("base_score"),
                    (F.col("neural") + F.col("log")).alias("score")))


def _schema(texts: DataFrame, fields: dict[str, pa.DataType]) -> T.StructType:
    """``doc_id`` as the texts have it, and these fields."""
    return T.StructType([texts.schema["doc_id"], *from_arrow_schema(pa.schema(fields))])


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word stands in the texts: ``word, n``. Tasks add up before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0
        for batch in pieces(batches, "text", _SPLIT_BYTES):
            _, at, words = split_words(batch.column("text"))
            held.append(pa.table({"word": words, "n": np.bincount(at, minlength=len(words))}))
            size += len(words)
            if size > 2 * _HELD:
                held = [added(held)]
                size = len(held[0])
                if size > _HELD:
                    yield from held.pop().to_batches()
                    size = 0
        if held:
            yield from added(held).to_batches()

    def added(counts: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
                .select(["word", "n_sum"]).rename_columns(["word", "n"]))

    return (texts.select("text").mapInArrow(count, "word string, n long").where("word != ''")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _encoded(texts: DataFrame, frequent: pa.Array) -> DataFrame:
    """``doc_id`` and the encoding of each text, its end included. Those with ``learns`` take turns in the rounds."""
    end, other = len(frequent), len(frequent) + 1
    kind = _number_type(other + 1)

    def run(batches: Iterator[pa.RecordBatch]):
        row, learnt = TaskContext.get().partitionId() << 33, 0
        for batch in pieces(batches, "text", _SPLIT_BYTES):
            n = batch.num_rows
            text, at, words = split_words(batch.column("text"))
            places = pc.index_in(words, value_set=frequent).fill_null(other).to_numpy().take(at)
            stops = np.cumsum(np.bincount(text, minlength=n))
            coded = np.insert(places, stops, end).astype(kind)
            offsets = np.append(0, (stops + np.arange(1, n + 1)) * kind.itemsize).astype(np.int32)

            is_other = places == other
            found, times = np.unique(text[is_other] * len(words) + at[is_other], return_counts=True)
            of, word = np.divmod(found, len(words))
            lists = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())

            learns = batch.column("learns").to_numpy(zero_copy_only=False)
            turns = np.where(learns, (learnt + np.cumsum(learns) - 1) % ROUNDS, -1)
            columns = (pa.array(np.arange(row, row + n)), pa.array(turns, pa.int32()),
                       pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(coded)]),
                       *(pa.ListArray.from_arrays(lists, x) for x in (words.take(pa.array(word)), pa.array(times))))
            row, learnt = row + n, learnt + int(learns.sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *_ENCODING])

    return texts.mapInArrow(run, _schema(texts, _ENCODING))


def _number_type(kinds: int) -> np.dtype:
    return np.dtype(np.uint16 if kinds <= 1 << 16 else np.uint32)


def _train(model: LogBilinear, coded: DataFrame, classes_of: np.ndarray, total: int) -> None:
    """Fit the model to all texts that have a turn.

    Tasks train side by side, and each round starts from the mean of their weights.
    """
    passes = math.ceil(STEPS * BATCH / total)
    tasks = 1 + total * passes // (ROUNDS * BATCH * TASK_STEPS)
    kind = _number_type(len(classes_of))
    for turn in range(ROUNDS):
        rate = 0.01 * 0.3 ** turn

        def train(batches: Iterator[pa.RecordBatch], turn: int = turn, rate: float = rate):
            adam, trained, held, size = InPlaceAdam(model.weights, rate), 0, [], 0
            rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in slices(batches):
                for text in batch.column("places").to_pylist():
                    held.append(classes_of.take(np.frombuffer(text, kind)))
                    size += len(held[-1])
                    if size >= _SHUFFLED:
                        trained += model.fit(held, adam, rng, passes)
                        held, size = [], 0
            if held:
                trained += model.fit(held, adam, rng, passes)
            if trained:
                weights = np.concatenate([w.ravel() for w in model.weights]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([trained], pa.int64()), pa.array([weights], pa.binary())],
                                                 names=["trained", "weights"])

        results = written(coded.where(F.col("turn") == turn).select("places").coalesce(tasks)
                          .mapInArrow(train, "trained long, weights binary"), "weights")
        mean, seen = 0.0, 0
        for trained, weights in results.toLocalIterator():
            seen += trained
            mean += (np.frombuffer(weights, np.float32) - mean) * (trained / seen)
        if seen:
            at = 0
            for w in model.weights:
                w[:] = mean[at:at + w.size].reshape(w.shape)
                at += w.size
