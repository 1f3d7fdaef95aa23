"""Centroids, hard negatives and benchmark passages against brute force, odd rows included."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm.centroids import VantageTree, cluster
from airlens.llm.decontamination import find_benchmark, without_benchmark
from airlens.llm.hard_negatives import LEVELS, hard_negatives, summaries

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_vectors(width: int, count: int = 300) -> list[tuple]:
    """Small whole numbers, so that equal distances and scores are common; some rows are odd."""
    rng = random.Random(width)
    rows = [(i, [rng.randrange(-2, 3) / 4 for _ in range(width)], rng.randrange(3), "x") for i in range(count)]
    rows += [(count, None, 1, "x"), (count + 1, [None] * width, 1, "x"), (count + 2, [float("nan")] * width, 1, "x"), (count + 3, [float("inf")] * width, 1, "x")]
    return rows + [(count + 4, rows[0][1], None, "x"), (count + 5, [], 1, "x")]


def usable(rows: list[tuple], width: int) -> list[tuple]:
    return [r for r in rows if r[1] is not None and len(r[1]) == width and all(x is not None and np.isfinite(x) for x in r[1])]


def test_the_tree_finds_the_nearest_and_smallest_number():
    rng = np.random.default_rng(3)
    for count in (1, 2, 7, 40):
        points, vectors = rng.integers(-2, 3, (count, 4)), rng.integers(-2, 3, (500, 4))
        away = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        number, best = VantageTree(points).nearest(vectors)
        assert np.array_equal(number, away.argmin(axis=1)) and np.array_equal(best, away.min(axis=1))


@pytest.mark.parametrize("count", [5, 1000])
def test_clusters_match_brute_force(spark, count):
    rows = made_up_vectors(6)
    got = {r.vec_id: r for r in cluster(spark.createDataFrame(rows, VECTORS).repartition(3), count=count, width=6, scale=64).collect()}
    kept = usable(rows, 6)
    points = np.floor(np.array([r[1] for r in kept], float) * 64).astype(int)
    centres = points[sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest())[:count]]
    for turn in range(4):
        away = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        member = away.argmin(axis=1)
        if turn < 3:
            centres = np.array([points[member == k].sum(axis=0) // (member == k).sum() if (member == k).any() else centre for k, centre in enumerate(centres)])
    least = away.min(axis=1)
    for row, k, distance in zip(kept, member, least):
        found = got.pop(row[0])
        assert (found.cluster, found.distance, found.cluster_inertia, found.inertia) == (k, distance, least[member == k].sum(), least.sum())
        assert found.centroid == centres[k].tolist()
    assert not got


def test_summaries_bound_every_score():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-300, 300, (50, 32)), rng.integers(-300, 300, (60, 32))
    (mean_a, dev_a), (mean_b, dev_b), start = summaries(a), summaries(b), 0
    for parts in LEVELS:
        at = slice(start, start := start + parts)
        gap = np.abs(a @ b.T - mean_a[:, at] @ mean_b[:, at].T)
        assert np.all(gap <= dev_a[:, at] @ dev_b[:, at].T + 1e-6)


@pytest.mark.parametrize("width", [5, 16])
def test_hard_negatives_match_brute_force(spark, width):
    rows = made_up_vectors(width)
    got = sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0, scale=8).collect()))
    kept = [r for r in usable(rows, width) if r[2] is not None]
    vectors = {r[0]: np.floor(np.array(r[1], float) * 8).astype(int) for r in kept}
    label = {r[0]: r[2] for r in kept}
    wanted = []
    for anchor in (i for i in vectors if i % 10 == 0):
        score = {i: int(vectors[anchor] @ vectors[i]) for i in vectors if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            near = [i for i in order if label[i] != label[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            wanted += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near, 1)]
    assert got == sorted(wanted) and len(got) > 100


def test_vector_operators_take_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert cluster(none).count() == hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    twice = spark.createDataFrame([(None, [1.0, 0.0], 1, "x"), (10, [1.0, 0.0], 1, "x"), (10, [1.0, 0.0], 1, "x"), (11, [0.9, 0.0], 1, "x"), (12, [0.7, 0.0], 2, "x")], VECTORS)
    assert cluster(twice, width=2).count() == 5
    assert [(r.positive_id, r.negative_id) for r in hard_negatives(twice, F.col("vec_id") == 10).collect()] == [(11, 12)]


ITEMS = ["one two three four five six seven eight nine ten eleven twelve", "Short item!", None, "...", "one two three four five six seven eight nine ten eleven twelve"]


def made_up_documents() -> list[tuple]:
    rng = random.Random(6)
    words = "one two three four five six seven eight nine ten eleven twelve short item é 7".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += [f"{texts[i]}, ONE two-three four... {ITEMS[0][19:]} End" for i in range(8)] + ["a short  ITEM.", None, "", " . ", f"{ITEMS[0]} " * 3000]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return rows + [(None, f"Null id. {ITEMS[0]}.", "kept"), (None, "nothing", "kept"), rows[60], rows[60]]


def expected(text: str | None) -> tuple[int, list[int], list[str]]:
    low = lambda t: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, items = low(text), set(), set()
    for key, item in enumerate(ITEMS):
        item = low(item)
        size = min(10, len(item))
        known = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in known:
                hit.update(range(i, i + size))
                items.add(str(key))
    return len(words), sorted(hit), sorted(items)


@pytest.mark.parametrize("block", [1 << 20, 2])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("airlens.llm.decontamination.BLOCK_WINDOWS", block)
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, found string").withColumnRenamed("found", "hit").repartition(3)
    got = find_benchmark(docs, spark.createDataFrame(list(enumerate(ITEMS)), "item_id int, text string")).collect()
    assert sorted((str(r.doc_id), r.hit, *map(str, r.found)) for r in got) == sorted((str(i), kept, *map(str, expected(text))) for i, text, kept in made_up_documents())


def test_found_passages_are_cut(spark):
    items = spark.createDataFrame([(1, ITEMS[0])], "item_id int, text string")
    texts = [f"First, a line of plain words that stays.\nThen: {ITEMS[0].title()}; and it ends.", ITEMS[0], None, "", "Clean  text."]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    left = {r.doc_id: r.text for r in without_benchmark(docs, items, most=0.6).collect()}
    assert left == {0: "First, a line of plain words that stays.\nThen; and it ends.", 2: None, 3: "", 4: "Clean  text."}
    assert without_benchmark(docs.limit(0), items).count() == 0 and find_benchmark(docs, items.limit(0)).where("size(found.hit) > 0").count() == 0
