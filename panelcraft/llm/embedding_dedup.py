"""Near duplicates among embeddings, by a forest of random-projection trees.

A tree splits the vectors by random directions, again and again, near the median where few
vectors lie; those next to a split go to both sides.  Vectors are compared only within leaves, by exact cosine, over
many trees, so a similar pair is missed only if every tree separates it.  Vectors that no
split can part stay in one large leaf; it is cut into blocks, and each pair of blocks is
compared on its own, by another task if need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components, stored

#: Vectors, at most, to which the splits are fitted; every vector is then sorted into leaves.
FIT_SAMPLE = 20_000
TREES = 8
LEAF = 500
#: How far from a split a unit vector still goes to both sides, and how far from it vectors may
#: have near duplicates on the other side; both times the root of the vectors' length, as
#: projections shrink with it.  Each vector sent both ways is compared twice in all that
#: follows, so the work grows faster than the table with a wide spill.
SPILL = 0.08
NEAR = 0.24
#: Vectors, about, in each block of a large leaf.
BLOCK = 2000


def unit_vector(vector: str | Column) -> Column:
    """The vector scaled to length 1, as the bytes of its doubles; null for vectors that are
    null, empty or zero or hold null or non-finite components."""
    @F.arrow_udf("binary")
    def scale(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for v in batch:
                x = np.array(v.as_py() or [], np.float64)  # null components become NaN
                top = np.abs(x).max(initial=0)
                x = x / top if np.isfinite(top) and top > 0 else np.zeros(0)
                out.append((x / np.linalg.norm(x)).tobytes() if len(x) else None)
            yield pa.array(out, pa.binary())

    return scale(vector)


def grow(sample: np.ndarray, share: float, rng: np.random.Generator):
    """A tree of (direction, split, low side, high side) over sampled vectors, each standing
    for ``share`` vectors.  Ends at None where about LEAF vectors or fewer are left, or where
    most of them are near every split tried."""
    if len(sample) * share <= LEAF or len(sample) < 4:
        return None
    scale, tried = np.sqrt(sample.shape[1]), []
    for _ in range(5):
        direction = rng.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        at = np.sort(sample @ direction)
        splits = np.quantile(at, np.linspace(0.35, 0.65, 9))
        near = np.searchsorted(at, splits + NEAR / scale) - np.searchsorted(at, splits - NEAR / scale)
        tried.append((near.min(), direction, splits[near.argmin()]))
    near, direction, split = min(tried, key=lambda t: t[0])
    if near >= 0.7 * len(sample):
        return None
    at, spill = sample @ direction, SPILL / scale
    return (direction, split, grow(sample[at <= split + spill], share, rng),
            grow(sample[at > split - spill], share, rng))


def leaves(tree, vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of ``vectors`` in each leaf, leaves in a fixed order."""
    def walk(node, rows):
        if node is None:
            found.append(rows)
            return
        direction, split, low, high = node
        at = vectors[rows] @ direction
        walk(low, rows[at <= split + spill])
        walk(high, rows[at > split - spill])

    spill = SPILL / np.sqrt(vectors.shape[1])
    found: list[np.ndarray] = []
    walk(tree, np.arange(len(vectors)))
    return found


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (rows, columns) that connect what the symmetric matrix ``linked`` connects."""
    parent, left = np.full(len(linked), -1), np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            parent[new], left[new] = at, False
            reached.extend(new.tolist())
    child = np.flatnonzero(parent >= 0)
    return parent[child], child


def _compare(least: float):
    """Within a pair of blocks of a leaf: how many vectors each one links to, and links that
    connect them.  A pair that meets in several leaves counts only in the first that both are in."""
    def links(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("id", ignore_index=True)
        x = np.stack([np.frombuffer(v, np.float64) for v in pair["unit"]])
        ids, copies, block = (pair[c].to_numpy() for c in ("id", "copies", "block"))
        linked = x @ x.T >= least
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if pair["low"].iloc[0] != pair["high"].iloc[0]:
            linked &= block[:, None] != block  # pairs within a block are compared on their own
        own_links = np.flatnonzero(linked.any(axis=1))  # usually few; the rest need no more work
        linked, ids, copies = linked[np.ix_(own_links, own_links)], ids[own_links], copies[own_links]
        a, b = _forest(linked)
        # One leaf of each tree at a time: pairs that met in an earlier leaf are counted there.
        here, earlier = pair["leaf"].iloc[0], {}
        for i, own in enumerate(pair["leaves"].iloc[own_links]):
            for leaf in own:
                if leaf < here:
                    earlier.setdefault(leaf, []).append(i)
        for met in earlier.values():
            linked[np.ix_(met, met)] = False
        n = linked @ copies
        counted = np.flatnonzero(n)
        return pd.DataFrame({"id": np.concatenate((ids[counted], ids[a])),
                             "other": pd.array([*[None] * len(counted), *ids[b]], "Int64"),
                             "n": np.concatenate((n[counted], np.zeros(len(a), np.int64)))})
    return links


def _block_pairs(sorted_in: DataFrame) -> DataFrame:
    """The vectors of each leaf once for every pair of blocks (``low``, ``high``) that theirs is in."""
    in_leaves = sorted_in.select("*", F.explode("leaves").alias("leaf"))
    sizes = in_leaves.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (in_leaves.join(F.broadcast(sizes), "leaf").withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
            .drop("with", "blocks"))


def near_duplicates(vectors: DataFrame, least: float = 0.95, seed: int = 4) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): ``n_links``, the other vectors of cosine
    ``least`` or more that were found; ``component_id``, the smallest vec_id reachable by
    links; and ``kept``, true for that one.

    Equal vectors are one vector with copies.  Vectors without a direction (null, zero, or
    with null or non-finite components) link with nothing.  All must have one length.
    """
    rows = stored(vectors.select("vec_id", unit_vector("embedding").alias("unit")), "vectors")
    distinct = stored(rows.where("unit is not null").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    total = distinct.count()
    part = F.pmod(F.xxhash64("unit"), F.lit(1_000_000)) < int(1e6 * min(1.0, 0.9 * FIT_SAMPLE / max(1, total)))
    sample = [np.frombuffer(r.unit, np.float64) for r in distinct.where(part).select("unit").toLocalIterator()]
    rng = np.random.default_rng(seed)
    trees = [grow(np.stack(sample), total / len(sample), rng) if sample else None for _ in range(TREES)]
    shared = vectors.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("array<int>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.stack([np.frombuffer(v.as_py(), np.float64) for v in batch]) if len(batch) else np.zeros((0, 1))
            found: list[list[int]] = [[] for _ in batch]
            leaf = 0
            for tree in shared.value if len(batch) else []:
                for own in leaves(tree, x):
                    for i in own:
                        found[i].append(leaf)
                    leaf += 1
            yield pa.array(found, pa.list_(pa.int32()))

    sorted_in = stored(distinct.select("id", "unit", "copies", places("unit").alias("leaves")), "leaves")
    compared = stored(_block_pairs(sorted_in).groupBy("leaf", "low", "high").applyInPandas(
        _compare(least), "id long, other long, n long"), "links")
    counts = compared.where("other is null").groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(compared.where("other is not null").select(
        F.col("id").alias("a"), F.col("other").alias("b")))
    found = (rows.join(distinct, "unit", "left").join(counts, "id", "left").join(groups, "id", "left"))
    component = F.coalesce("component", "id", "vec_id")
    return found.select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links, its group and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
