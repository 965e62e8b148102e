"""Classifiers, language model, decontamination and licences."""

import math
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subscription_analytics.llm import decontamination, language_model, licences, quality, queries, toxicity


@pytest.mark.parametrize("job, label, folds", [(queries.toxicity_scores, "toxic", (4, 2)),
                                               (queries.quality_scores, "quality", (5, 0))])
def test_classifiers_tell_held_out_documents_apart(spark, data_root, job, label, folds):
    folder = f"{data_root}/sf0.1"
    rows = (job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .select("predicted", label).collect())
    right = sum(r["predicted"] == r[label] for r in rows)
    assert len(rows) > 400 and right / len(rows) > 0.97
    assert all(sum(r["predicted"] == r[label] for r in rows if r[label] == y) > 0.9 * sum(r[label] == y for r in rows)
               for y in (0, 1))


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_take_odd_rows_and_few_labels(spark, docs_of, module, label):
    docs = docs_of([(1, None), (2, ""), (3, "é " * 50_000), (None, "x"), (1, None)]).withColumn("score", F.lit("old"))
    for rows in ([], [(1, 1)], [(1, None), (2, 1), (3, 0)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        model = module.fit(docs, labels, F.lit(True))
        scored = module.score(docs, model).collect()
        assert len(scored) == 5 and all(0 <= r["score"] <= 1 for r in scored)
    assert module.score(docs.limit(0), model).count() == 0


def test_toxicity_fit_collects_a_bounded_number_of_words(spark, docs_of, monkeypatch):
    docs = docs_of([(k, f"w{k} " + "word " * (40 if k else 300_000)) for k in range(200)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    counts, begin, kept = [], toxicity.ToxicityModel.untrained, []
    monkeypatch.setattr(toxicity.ToxicityModel, "untrained", lambda *of: counts.append(of) or begin(*of))
    thresholds = toxicity._thresholds
    monkeypatch.setattr(toxicity, "_thresholds", lambda rows, model: kept.append(rows.count()) or thresholds(rows, model))
    toxicity.fit(docs, labels, F.lit(True))
    buckets, n, hits, share = counts[0]
    # Every text counts, the long one too, yet the driver gets one row for each bucket, not the words.
    assert len(buckets) <= 202 and n.max() + kept[0] == 200 and 0 < kept[0] < 80


def test_classifiers_learn_from_every_label(spark, docs_of):
    # Made-up texts. More labels than any former limit; the telling word stands in the last few only.
    n = 13_000
    docs = docs_of([(k, "calm words here" if k < n - 60 or k % 2 else "calm grrr here") for k in range(n)])
    labels = spark.createDataFrame([(k, int(k >= n - 60 and k % 2 == 0)) for k in range(n)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.lit(True))
    assert model.rows(toxicity.hashes([b"grrr"])).all()
    counted = []
    good = labels.select("doc_id", F.lit(1).alias("quality"))
    with pytest.MonkeyPatch.context() as patch:
        dealt = quality._dealt
        patch.setattr(quality, "_dealt", lambda *of: counted.append(of[2]) or dealt(*of))
        quality.fit(docs, good, F.lit(True))
    assert counted == [n]


def test_quality_prior_and_unlabelled_texts(spark, docs_of):
    # Made-up prose and junk. No bad example is labelled, and only 30 good ones are.
    rng = random.Random(3)
    prose = [" ".join(rng.choices(["the", "river", "was", "quiet,", "and", "morning", "came."], k=40)) for _ in range(600)]
    junk = ["$$ 1 {} <> " * rng.randint(2, 20) for _ in range(1400)]
    docs, labels = docs_of(enumerate(prose + junk)), spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.lit(True))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert min(scores[k] for k in range(600)) > 0.5 > max(scores[k] for k in range(600, 2000))
    good, shapes = (quality._with_shape(d) for d in (docs.where("doc_id BETWEEN 100 AND 400"), docs))
    assert abs(quality.estimate_prior(shapes, quality._matrix(good.toArrow()), model) - 0.3) < 0.05
    other = quality.fit(docs.where("doc_id < 1900"), labels, F.lit(True))
    assert any((a != b).any() for a, b in zip(model.weights, other.weights))


def test_language_model_counts_and_probabilities(spark, docs_of):
    rng = random.Random(0)
    texts = {k: " ".join(rng.choice(["The", "cat", "sat", "on", "mat x", "r%d" % rng.randint(0, 60)])
                         for _ in range(rng.randint(0, 30))) for k in range(80)}
    texts |= {80: None, 81: "never seen", 82: ""}
    training = {k for k in texts if k % 5}
    result = {r["doc_id"]: r for r in language_model.score_documents(
        docs_of(texts.items()), F.col("doc_id") % 5 != 0, frequent=12, classes=8).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(t for k in training for t in tokens(texts[k]))
    total = sum(counts.values())
    for k, text in texts.items():
        words, r = tokens(text), result[k]
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0
    assert language_model.score_documents(docs_of([(1, "a")]).limit(0), F.lit(True)).count() == 0
    assert language_model.score_documents(docs_of([(1, "a b")]), F.lit(False)).count() == 1


def test_next_word_probabilities_add_up_to_one(spark, docs_of):
    seen = ["a b a b a c", "b a c a"]
    words = ["a", "b", "c", "unseen"]
    rows = list(enumerate(seen)) + [(10, "")] + [(11 + k, w) for k, w in enumerate(words)]
    result = {r["doc_id"]: r["score"] for r in language_model.score_documents(
        docs_of(rows), F.col("doc_id") < 2, frequent=2, classes=3).collect()}
    # A text is its words and an end. After training on two texts, an empty text has the end's chance alone,
    # and all texts of at most one word together cannot be likelier than certain.
    assert 0 < sum(10 ** result[k] for k in range(10, 15)) < 1


def test_language_model_learns_word_order_from_every_document(spark, docs_of):
    # Made-up text: "ping pong" stands only in the 60 documents whose ids hash highest, and 900 words are more frequent.
    ids = [r[0] for r in spark.range(3300).orderBy(F.xxhash64("id")).collect()]
    words = [f"w{k}" for k in range(900)]
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(words, k=80)) for i in ids[:-60]} | {i: "ping pong ping pong" for i in ids[-60:]}
    tried = {-1: "ping pong ping pong", -2: "pong pong ping ping"}
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(
        docs_of((texts | tried).items()), F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert scores[-1] > scores[-2] + 2


def test_scores_do_not_depend_on_the_texts_around(spark, docs_of, monkeypatch):
    monkeypatch.setattr(language_model, "_SCORED", 7)
    rng = random.Random(5)
    texts = [(k, " ".join(rng.choices("a b c d e".split(), k=rng.randint(0, 9)))) for k in range(150)]
    tried = [(-1, "a b c"), (-2, ""), (-3, "e a"), (-4, "never seen"), (-5, "b")]
    one, other = ({r["doc_id"]: r["score"] for r in language_model.score_documents(
        docs_of(texts + order), F.col("doc_id") >= 0, frequent=4, classes=5).where("doc_id < 0").collect()}
        for order in (tried, tried[::-1]))
    assert len(one) == 5 and one == pytest.approx(other, rel=1e-5)


def test_optimiser_steps_make_no_new_arrays():
    weights = [np.ones((1000, 64), np.float32)]
    adam, gradients = language_model.InPlaceAdam(weights, 0.01), [np.full((1000, 64), 0.5, np.float32)]
    tracemalloc.start()
    adam.step(gradients)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(weights[0], 0.99) and most < weights[0].nbytes / 4


def test_training_computes_repeated_words_once(monkeypatch):
    sizes, chance = [], language_model._chance
    monkeypatch.setattr(language_model, "_chance", lambda x: sizes.append(x.size) or chance(x))
    model = language_model.LogBilinear(np.full(4, 0.25))
    text = np.array([2, 3] * 2000)
    assert model.fit([text], language_model.InPlaceAdam(model.weights, 0.01), np.random.default_rng(0)) == len(text)
    # Four classes make 16 pairs before a word, each told from 4 noise classes.
    assert max(sizes) <= 64


def test_training_gradients_match_those_summed_token_by_token():
    n, text = 6, np.array([2, 3, 2, 2, 5, 0, 0, 0, 4, 2, 3, 2, 0, 0, 1])
    model = language_model.LogBilinear(np.array([0.4, 0.05, 0.25, 0.1, 0.1, 0.1]))
    got = []
    model.fit([text], SimpleNamespace(step=lambda gradients: got.extend(g.copy() for g in gradients)), np.random.default_rng(4))

    rng = np.random.default_rng(4)
    rng.permutation(len(text))
    noise = np.searchsorted(np.cumsum(model.shares), rng.random(language_model.NOISE), "right")
    q, r, c = (w.astype(float) for w in model.weights)
    expected = [np.zeros_like(w) for w in (q, r, c)]
    for k, word in enumerate(text):
        h1, h2 = [1, 1, *text][k + 1], [1, 1, *text][k]
        both = np.concatenate((q[h1], q[h2]))
        context = np.append(both @ c, 1)
        back = np.zeros(len(context))
        for w, label in [(word, 1), *((w, 0) for w in noise)]:
            score = context @ r[w] - np.log(language_model.NOISE * model.shares[w])
            error = (1 / (1 + np.exp(-score)) - label) / len(text)
            expected[1][w] += error * context
            back += error * r[w]
        expected[0][h1] += c[:len(q[0])] @ back[:-1]
        expected[0][h2] += c[len(q[0]):] @ back[:-1]
        expected[2] += np.outer(both, back[:-1])
    assert len(got) == 3 and n == len(q)
    assert all(np.allclose(a, b, rtol=1e-3, atol=1e-6) for a, b in zip(got, expected))


def test_words_stand_between_ascii_white_space_only():
    texts = ["", None, " \t", "  A b\x0bA\x0cC\r\n", "\u00c4B\u00a0c\x1cD \u2003e", "a"]
    text, at, words = language_model.split_words(pa.array(["left out", *texts]).slice(1))
    found = [[w for t, w in zip(text, words.take(pa.array(at)).to_pylist()) if t == k] for k in range(len(texts))]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t) for t in lower]


def test_long_texts_are_taken_in_smaller_pieces():
    batch = pa.record_batch({"text": ["a" * 10] * 40 + ["b" * 5000, None, "c"]})
    cut = list(language_model.pieces(iter([batch]), "text", 500))
    assert pa.Table.from_batches(cut).equals(pa.Table.from_batches([batch]))
    assert len(cut) < 15 and all(x.num_rows == 1 or x.nbytes <= 500 for x in cut)


def test_word_counts_passed_on_in_parts_add_up(spark, docs_of, monkeypatch):
    monkeypatch.setattr(language_model, "_HELD", 5)
    monkeypatch.setattr(language_model, "_TEXTS", 3)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("a b c d e f g h i j".split(), k=rng.randint(0, 6))) for _ in range(60)]
    counts = {r["word"]: r["n"] for r in language_model._word_counts(docs_of(enumerate(texts))).collect()}
    assert counts == Counter(" ".join(texts).split())


def test_classes_follow_the_size_of_the_corpus():
    sizes = [language_model.class_count(10 ** k) for k in range(4, 11)]
    assert all(1.5 < b / a < 1.7 for a, b in zip(sizes, sizes[1:]))


def brute_contamination(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == own[a:a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10, 10_000])
def test_contamination_matches_brute_force(spark, docs_of, block_chars):
    rng = random.Random(7)

    def text(n):
        return rng.choice([" ", ", "]).join(rng.choice("a B c é 1 the".split()) for _ in range(n))
    items = [(1, text(12)), (2, text(6)), (10, "The"), (3, ""), (4, None), (5, text(9))]
    texts = {k: text(rng.randint(0, 60)) for k in range(40)} | {40: None, 41: "the"}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_of(texts.items()).withColumn("items", F.lit("old")).withColumn("word", F.lit(0))
    found = decontamination.find_contamination(docs, benchmark, 4, block_chars).collect()
    assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["begin"] for s in r["spans"]), r["items"]) for r in found} == \
        {k: brute_contamination(t, items, 4) for k, t in texts.items()}
    nothing = decontamination.find_contamination(docs, benchmark.limit(0), 4)
    assert nothing.count() == 42 and nothing.where(F.size("spans") > 0).count() == 0


def test_licences_come_from_notices_and_nearest_directories(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License.\nmore"), ("a.py", "code"), ("lib/b.py", "code"),
        ("lib/x/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/x/y/c.py", "code"), ("lib/x/d.py", "one\n# licensed under the APACHE license, version 2.0\ntwo"),
        ("libx/e.py", None), ("f.py", "the licence of this under a general version"), (None, "x")],
        "path string, text string").withColumn("similarity", F.lit("old"))
    result = {r["path"]: (r["licence"], r["inherited_from"]) for r in licences.scan(files).collect()}
    assert result == {
        "LICENSE": ("MIT", None), "a.py": ("MIT", ""), "lib/b.py": ("MIT", ""), "lib/x/COPYING": ("GPL-3.0", None),
        "lib/x/y/c.py": ("GPL-3.0", "lib/x"), "lib/x/d.py": ("Apache-2.0", None), "libx/e.py": ("MIT", ""),
        "f.py": ("MIT", ""), None: (None, None)}
    assert licences.scan(files.limit(0)).count() == 0


def test_real_licence_files_and_wrapped_headers_are_recognised(spark):
    # The copyright holder is made up.
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 Jo Example. All rights reserved.\n\n" + text)
            for name, text in licences.full_texts()]
    header = """#!/bin/sh
# Copyright (C) 2020 Jo Example
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
echo done"""
    rows.append(("GPL-3.0/src/run.sh", header))
    result = licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(result) == len(rows) > 10
    assert {r["path"]: r["licence"] for r in result} == {path: path.split("/")[0] for path, _ in rows}
    assert all(r["inherited_from"] is None for r in result)


def test_close_licences_are_told_apart(spark):
    # Holders, files and code are made up.
    texts = dict(licences.full_texts())
    gnu = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version. */ int x;"""
    cases = [
        (gnu.format("Affero General Public", "3"), "AGPL-3.0"), (gnu.format("General Public", "2"), "GPL-2.0"),
        (gnu.format("Lesser General Public", "2.1"), "LGPL-2.1"), (gnu.format("General Public", "7"), None),
        ("x = 1\n// SPDX-License-Identifier: MIT\n", "MIT"), ("# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause)", "GPL-2.0 OR BSD-2-Clause"),
        ("# SPDX-License-Identifier:", None), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("\n".join("# " + line for line in texts["BSD-2-Clause"].splitlines()) + "\nimport os", "BSD-2-Clause"),
        ("\n".join("# " + line for line in texts["BSD-3-Clause"].splitlines()) + "\nimport os", "BSD-3-Clause"),
        ("word " * 300_000 + "Released under the\nMIT License. " + "word " * 300_000, "MIT"), ("", None), ("permits summits released", None)]
    rows = [(f"f{k}/a.c", text) for k, (text, _) in enumerate(cases)]
    whole = {
        "BSD-2-Clause": texts["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "EXAMPLE PROJECT"),
        "BSD-3-Clause": texts["BSD-3-Clause"].replace("the copyright holder", "Example Ltd").replace("COPYRIGHT HOLDERS", "AUTHOR"),
        "ISC": "ISC License\n\nCopyright (c) 2020, Jo Example <jo@example.org>\n\n" + texts["ISC"],
        "AGPL-3.0": texts["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC", 1),
        "MIT": texts["MIT"].replace("free of charge", "gratis")}
    rows += [(f"{name}/LICENSE", "\n" + text) for name, text in whole.items()]
    found = {r["path"]: r["licence"] for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"f{k}/a.c": licence for k, (_, licence) in enumerate(cases)} | {f"{name}/LICENSE": name for name in whole}


def test_notice_similarity_is_the_cosine_of_tf_idf(spark):
    templates = [("A", "grant rare alpha words words"), ("B", "beta words of the treaty")]
    files = spark.createDataFrame([("x", "so grant rare alpha alpha words, end")], "path string, text string")
    found = licences.scan(files, templates, 0.5).first()

    def vector(text):
        return {w: n * (1 + math.log(3 / (1 + sum(w in t.split() for _, t in templates)))) for w, n in Counter(text.split()).items()}

    a, b = vector("grant rare alpha alpha words"), vector(templates[0][1])
    cosine = sum(x * b.get(w, 0) for w, x in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())
    assert found["licence"] == "A" and found["similarity"] == pytest.approx(cosine, abs=1e-8)
