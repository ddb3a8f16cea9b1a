"""The forest finds nearly all links of a brute-force comparison, and no false ones."""

import math

import numpy as np

from panelcraft.llm import embedding_dedup
from panelcraft.llm.embedding_dedup import grow, leaves, near_duplicates

NONE = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]


def test_recall_and_precision(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 60)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((700, 16))
    near = base[:400] + 0.22 * rng.standard_normal((400, 16))
    x = np.concatenate([base, near, base[:50], np.repeat(base[:1], 100, axis=0)]).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(5000 + i, v, "y") for i, v in enumerate(NONE)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    got = {r.vec_id: r for r in near_duplicates(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= truth).all() and found.sum() >= 0.97 * truth.sum() and truth[400:700].sum() == 0
    assert len(got) == len(rows) and all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(len(NONE)))
    assert got[1199].component_id == 0 and not got[1199].kept and got[0].kept


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates(df).count() == 0


def test_chain_is_one_group(spark):
    angles = [0.0, 0.5, 0.25, 2.0]  # the first two link only through the third
    rows = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (1, 0), 1: (1, 0), 2: (2, 0), 3: (0, 3)}


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 100)
    monkeypatch.setattr(embedding_dedup, "LEAF", 60)
    sizes = spark.sparkContext.accumulator(0)
    compare = embedding_dedup._compare

    def watched(least):
        links = compare(least)

        def count_large(rows):
            sizes.add(int(len(rows) > 300))
            return links(rows)
        return count_large

    monkeypatch.setattr(embedding_dedup, "_compare", watched)
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.standard_normal(64) + 0.1 * rng.standard_normal((900, 64)), rng.standard_normal((100, 64))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicates(df).collect()}
    assert all(got[i].n_links == 899 and got[i].component_id == 0 for i in range(900))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 1000))
    assert sizes.value == 0


def test_places_in_leaves_grow_with_the_table():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((40_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    copies = [sum(map(len, leaves(grow(x[:n], 1, np.random.default_rng(3)), x[:n]))) / n for n in (5_000, 40_000)]
    assert copies[1] < 1.4 * copies[0] < 2.5


def test_large_group_among_others_stays_together():
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.standard_normal(64) + 0.12 * rng.standard_normal((4000, 64)), rng.standard_normal((6000, 64))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    met = np.zeros((4000, 4000), bool)
    for _ in range(embedding_dedup.TREES):
        for leaf in leaves(grow(x, 1, rng), x):
            group = leaf[leaf < 4000]
            met[np.ix_(group, group)] = True
    assert met.mean() > 0.99
