"""Line runs, SimHash groups, embedding links and components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from subscription_analytics.llm import components, line_dedup, simhash, vector_dedup

LONG = " ".join(f"word{k}" for k in range(30))
LONGER = " ".join(f"other{k}" for k in range(60))


def cleaned(docs, **options):
    rows = line_dedup.delete_repeated_passages(docs, **options).collect()
    return {r["doc_id"]: (r["text"], r["lines_removed"]) for r in rows}


def test_later_copies_of_long_runs_go_and_short_ones_stay(docs_of):
    docs = docs_of([(1, f"a b\n{LONG}\n\n{LONG} x\nend"), (2, f"start\n {LONG}\n{LONG} x\nstop"), (3, f"{LONG}\nalone"),
                    (4, LONGER), (5, f"new\n{LONGER}"), (6, None), (7, ""), (8, "a b")])
    result = cleaned(docs)
    assert result[1] == (f"a b\n{LONG}\n\n{LONG} x\nend", 0)
    assert result[2] == ("start\nstop", 2)
    assert result[3] == (f"{LONG}\nalone", 0)
    assert result[4] == (LONGER, 0) and result[5] == ("new", 1)
    assert result[6] == (None, 0) and result[7] == ("", 0) and result[8] == ("a b", 0)


def brute_force(texts, min_words):
    """Marks every line of every run that stands earlier, straight from the definition."""
    seen, kept = {}, {}
    for doc, text in sorted(texts.items()):
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.split()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(line for _, line in lines[a:b + 1])
                if sum(len(x.split()) for x in run) < min_words:
                    continue
                place, end = seen.setdefault(run, ((doc, lines[a][0]), lines[b][0]))
                if place < (doc, lines[a][0]):
                    begin = max(lines[a][0], end + 1) if place[0] == doc else lines[a][0]
                    gone.update(range(begin, lines[b][0] + 1))
                if sum(len(x.split()) for x in run[1:]) >= min_words and sum(len(x.split()) for x in run[:-1]) >= min_words:
                    break
        kept[doc] = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
    return kept


def test_line_runs_match_brute_force(docs_of):
    rng = random.Random(3)
    lines = ["a b c", "d", "e f", "g h i j k l", "m n", ""]
    texts = {k: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))) for k in range(60)}
    result = cleaned(docs_of(texts.items()), min_words=6)
    assert {k: v[0] for k, v in result.items()} == brute_force(texts, 6)


def test_line_dedup_keeps_columns_and_takes_odd_tables(spark, docs_of):
    docs = docs_of([(1, LONGER), (1, LONGER), (None, LONGER), (2, LONGER)]).withColumn("lines_removed", F.lit("x")) \
        .withColumn("pos", F.lit(1)).withColumn("cuts", F.lit(2))
    result = line_dedup.delete_repeated_passages(docs)
    assert set(result.columns) == set(docs.columns)
    rows = sorted(((r["doc_id"] or 0), r["text"], r["lines_removed"]) for r in result.collect())
    assert rows == [(0, LONGER, 0), (1, "", 1), (1, "", 1), (2, "", 1)]
    assert line_dedup.delete_repeated_passages(docs.limit(0)).count() == 0


def slow_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    ids = list(prints)
    root = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a in ids:
            for b in ids:
                if bin(prints[a] ^ prints[b]).count("1") <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    moved = True
    return root


def test_simhash_matches_brute_force(docs_of):
    rng = random.Random(1)
    base = [rng.choice("the a Of é x in\tan to be".split(" ")) + str(rng.randint(0, 9)) for _ in range(200)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "Two words"}
    for k in range(6, 50):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(200)] = "new"
        texts[k] = " ".join(words)
    rows = simhash.near_duplicates(docs_of(texts.items())).collect()
    prints = {i: slow_fingerprint(t, 3) for i, t in texts.items()}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups(prints, 2)


@pytest.mark.parametrize("crowded", [1, 1000])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowded_buckets_keep_every_group(spark, crowded, distance):
    rng = random.Random(distance)
    prints = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(9)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.close_pairs(spark.createDataFrame([(x,) for x in signed.values()], "simhash long"), distance, crowded)
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    expected = groups({s: p for p, s in signed.items()}, distance)
    assert {s: found.get(s, s) for s in signed.values()} == expected


def test_one_per_group(docs_of):
    docs = docs_of([(3, "same text here"), (1, "Same text here"), (2, "quite another thing"), (None, "same text here")])
    assert sorted((r["doc_id"] or 0) for r in simhash.one_per_group(docs).collect()) == [0, 1, 2]
    assert simhash.one_per_group(docs.limit(0)).columns == docs.columns


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    chain = list(range(100, 300))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *[(5, k) for k in range(6, 40)], (1, 1), (2, 3), (3, 2), (-4, 2), (None, 7)]
    found = {r["node"]: r["root"] for r in
             components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 300)}, **{k: 5 for k in range(6, 40)}, 2: -4, 3: -4}


@pytest.mark.parametrize("tile", [4, 2048])
def test_vector_links_match_brute_force(spark, tile):
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        for _ in range(8):
            centre = rng.normal(size=20)
            rows += [((centre + rng.normal(scale=0.3, size=20)).tolist(), label) for _ in range(6)]
    rows += [rows[0], rows[0], ([2 * x for x in rows[0][0]], 0), (rows[0][0], 1), (rows[0][0], None), (None, 0),
             ([0.0] * 20, 0), ([0.0] * 20, 0), ([float("nan")] * 20, 1), ([float("inf")] * 20, 1),
             ([None, *rows[0][0][1:]], 0), (rows[0][0][:5], 0), ([], 0)]
    table = spark.createDataFrame([(i, v, x, "more") for i, (v, x) in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int, unit string")
    result = {r["vec_id"]: r for r in vector_dedup.link_vectors(table, tile=tile).collect()}
    links = {i: set() for i in range(len(rows))}
    for i, (a, x) in enumerate(rows):
        for j, (b, y) in enumerate(rows[:i]):
            if x is None or x != y or not a or not b or len(a) != len(b) or None in a + b:
                continue
            a_, b_ = np.array(a), np.array(b)
            if np.isfinite(a_).all() and np.isfinite(b_).all() and a_.any() and b_.any() \
                    and a_ @ b_ / np.linalg.norm(a_) / np.linalg.norm(b_) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    assert {i: r["n_links"] for i, r in result.items()} == {i: len(v) for i, v in links.items()}
    for i in links:
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        assert result[i]["component_id"] == min(reach) and result[i]["kept"] == (i == min(reach))
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0
