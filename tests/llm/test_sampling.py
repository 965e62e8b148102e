"""Sharding, whitening and resampling against their definitions on small tables. All texts are made up."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscription_analytics.llm import queries, resampling, sharding, whitening


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((1, 4), (2, 1), (2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2 ** bits), repeat=axes)))
        index = sharding.hilbert_index(list(cells.T), bits)
        path = cells[np.argsort(index)]
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def files(spark):
    rng = random.Random(2)
    rows = [(i, f"text {i}" if i % 5 else None, rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{rng.randrange(9)}",
             rng.randrange(1000), "old") for i in range(2000)]
    rows += [rows[7]] * 300 + [(None, "", None, None, None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot string")


def test_shards_hold_every_row_once_in_even_runs(files, tmp_path):
    got = sharding.write_shards(files, f"{tmp_path}/shards", ["lang", "source", "n_chars"], "doc_id", shards=7).cache()
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert Counter(map(tuple, got.drop("shard", "slot").collect())) == Counter(map(tuple, files.drop("slot").collect()))
    places = got.select("shard", "slot").collect()
    sizes = Counter(r["shard"] for r in places)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(map(tuple, places)) == [(s, k) for s in range(7) for k in range(sizes[s])]


def test_a_filter_on_any_dimension_meets_few_shards(spark, tmp_path):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, rng.random(), rng.random()) for i in range(4096)], "id long, a double, b double")
    got = sharding.write_shards(rows, f"{tmp_path}/shards", ["a", "b"], "id", shards=16).cache()
    for dimension in "ab":
        ranges = got.groupBy("shard").agg(F.min(dimension).alias("low"), F.max(dimension).alias("high"))
        assert ranges.where("low <= 0.1 AND high >= 0.1").count() <= 6


def test_fewer_rows_than_shards_and_none(files, tmp_path):
    few = sharding.write_shards(files.limit(3), f"{tmp_path}/few", ["lang"], "doc_id", shards=5)
    assert sorted(r["slot"] for r in few.collect()) == [0, 0, 0]
    assert sharding.write_shards(files.limit(0), f"{tmp_path}/none", ["lang"], "doc_id", shards=5).count() == 0


@pytest.mark.parametrize("values", [
    np.arange(1.0, 9), np.r_[np.full(5, 2.0), 1, 0, 0], np.full(6, 3.0), np.zeros(4), 10.0 ** -np.arange(12), np.array([-1.0, 0, 1]),
    np.r_[1.0, 1 + 1e-9, 1 + 2e-9, 2]])
def test_eigenvectors_of_known_spectra(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigen(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * 10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_polar_factor_is_the_sign_of_the_matrix():
    a = np.array([[2.0, 1], [1, -3]])
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(whitening.polar(a), (vectors * np.sign(values)) @ vectors.T, atol=1e-14)


def test_whitened_vectors_equal_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 20)) * np.linspace(0.1, 2, 20) @ rng.normal(size=(20, 20))).astype(np.float32).tolist()
    good[1] = good[0]
    odd = [None, [], [None] * 20, [float("nan")] + [1.0] * 19, [float("inf")] * 20, [1.0]]
    rows = [(i, v, 1) for i, v in enumerate(good + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    want = (x - s / n) @ vectors / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * want).sum(axis=0))
    assert table.shape == (300, 16) and np.allclose(table * signs, want, atol=1e-8)
    assert set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    exact = ((n * x - s) ** 2).sum(axis=1)
    assert (got["deviation"] == exact[got["vec_id"]]).all()
    shares = values / np.trace(np.cov(fit.T, bias=True))
    assert np.allclose(got["explained"], shares[got["component"] - 1], rtol=1e-9)


def test_vectors_without_variance_and_no_vectors(spark, tmp_path):
    for name, rows in (("same", [(1, [0.5, 1.0]), (2, [0.5, 1.0])]), ("none", [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.whitened_vectors(spark, f"{tmp_path}/{name}").count() == 0


def _expected_sample(docs, target, percent, least, seed):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(runs(text)[1])
    for text in target:
        t.update(runs(text)[1])
    ss, tt = s.total() + 10000, t.total() + 10000
    out, eligible = {}, []
    for i, text in docs:
        words, buckets = runs(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * ss / ((s[b] + 1) * tt))) for b in buckets]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        eligible += [i] * (len(words) >= least)
    for rank, i in enumerate(sorted(eligible, key=lambda i: (-out[i][2], i))[:percent * len(eligible) // 100]):
        out[i][3] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


def test_resampling_equals_brute_force(docs_of, spark):
    rng = random.Random(5)
    words = ["Data", "spark", "Éclair", "ñ", "x1", "the", "OF", "語", "tax-free", "İ"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(12)))) for i in range(500)]
    docs += [(900, None), (901, ""), (902, "... \n"), (903, "data " * 40_000), (2 ** 62, "spark data"), (-5, "spark data")]
    target = ["spark data x1", None, "", "Spark " * 9]
    table = docs_of(docs).withColumn("score", F.lit("old")).withColumn("n_words", F.lit(1))
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 4, 7)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected_sample(docs, target, 30, 4, 7)


def test_resampling_odd_tables(docs_of, spark):
    target = spark.createDataFrame([], "text string")
    copies = docs_of([(3, "a b c")] * 10 + [(None, "a b c")])
    ranks = [r["rank"] for r in resampling.resample(copies, target, 50, 2, 7).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 11
    assert resampling.resample(copies.limit(0), target, 50, 2, 7).count() == 0
    assert resampling.resample(copies, target, 50, 99, 7).where("rank IS NOT NULL").count() == 0


def test_cutoff_search(spark):
    rng = random.Random(6)
    for values in ([5], [3] * 9, [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(50)], [rng.randrange(20) for _ in range(50)]):
        rows = spark.createDataFrame([(v,) for v in values], "v long")
        for wanted in {1, len(values) // 2 or 1, len(values)}:
            assert resampling.least_covering(rows, F.col("v"), wanted) == sorted(values)[wanted - 1]
