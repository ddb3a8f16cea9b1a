"""Parts of exact similarity joins between sets of shingles.

Two sets link when their Jaccard similarity is at least ``percent`` / 100.  With each set's
members in one common order, rare ones first, linked sets share a member among their first
few; only those are compared, and a member's place bounds how much two sets can share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components, discard, result_of, stored
from panelcraft.llm.shingles import in_groups, text_blocks, text_shingles

#: Shingles are counted by the leading bits of their hashes: 2 ** COUNT_BITS counts, kept in
#: slices.  They only affect speed: the join is exact under any common order.
COUNT_BITS, SLICE_BITS = 22, 16
MOST = (1 << 16) - 1
BROADCAST_IDS = 1_000_000
#: Further pivots of a region in which more sets than this are apart from the rest, and how
#: often new ones are drawn.  They only save comparisons: what they leave is compared in full.
PIVOTS, ROUNDS = 8, 3


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In about how many texts the shingles occur whose hashes begin with each COUNT_BITS bits,
    at most MOST.  ``texts`` has one column.

    Every shingle of every text counts, so the rare ones among them are told apart as well.
    """
    def slices(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = [np.minimum(c, MOST).astype(np.uint16).tobytes() for c in counts.values()]
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(data, pa.binary())], ["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for block in text_blocks(batch[0].to_pylist()):
                np.add.at(counts, leading_bits(text_shingles(block, size)[1]), 1)
        yield slices({i: c for i, c in enumerate(counts.reshape(-1, 1 << SLICE_BITS)) if c.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums.setdefault(i, np.zeros(1 << SLICE_BITS, np.int64))
                sums[i] += np.frombuffer(data.as_buffer(), np.uint16)
        yield slices(sums)

    columns, counts = "slice int, counts binary", np.zeros((1 << COUNT_BITS - SLICE_BITS, 1 << SLICE_BITS), np.uint16)
    for row in texts.mapInArrow(count, columns).repartition("slice").mapInArrow(add, columns).collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint16)
    return counts.ravel()


def leading_bits(hashes: np.ndarray) -> np.ndarray:
    """Where :func:`shingle_counts` counts each hash."""
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def first_members(group: np.ndarray, found: np.ndarray, n: np.ndarray, counts: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The members of each set, rare ones first, among which any linked set shares one: all in
    one array, and how many are of each set.  ``group`` and ``found`` are the sets' numbers and
    members, sorted by both, ``n`` their sizes and ``counts`` those of :func:`shingle_counts`."""
    order = in_groups(group, np.argsort(counts[leading_bits(found)], kind="stable"))
    wanted = np.where(n > 0, n + 1 + (-percent * n) // 100, 0)
    place = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
    return found[order][place < np.repeat(wanted, n)].view(np.int64), wanted


def parities(group: np.ndarray, found: np.ndarray, sets: int, words: int) -> np.ndarray:
    """For each of ``sets`` sets, which of 64 * ``words`` groups of hashes hold an odd number
    of its members, as bits."""
    hashed = ((found >> np.uint64(32)) % np.uint64(64 * words)).astype(np.int64)
    counts = np.bincount(group * (64 * words) + hashed, minlength=sets * 64 * words)
    return np.packbits((counts & 1).astype(np.uint8).reshape(sets, -1), axis=1).view(np.int64)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(values))


def can_link(x: str, y: str, percent: int, words: int) -> Column:
    """Whether the sets in the columns that begin with ``x`` and ``y`` can link, given a
    member that they share: by their sizes, by what they can still share from its places
    (counted from 0) on if it is the first they share, and by their parities, since each
    group of hashes that differs in parity holds a member of only one of them."""
    n, m = F.col(f"{x}n"), F.col(f"{y}n")
    rest = F.least(n - F.col(f"{x}place"), m - F.col(f"{y}place"))
    differ = sum(F.bit_count(F.col(f"{x}parity")[i].bitwiseXOR(F.col(f"{y}parity")[i])) for i in range(words))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * rest >= percent * (n + m))
            & ((100 + percent) * differ <= (100 - percent) * (n + m)))


def chosen(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` joined with the rows of ``ids`` that have the same ``column``.  Up to
    BROADCAST_IDS of those travel to the rows; more are joined by a shuffle."""
    ids = stored(ids, "chosen")
    few = ids.count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column)


def shared_members(sets: DataFrame, parity: DataFrame, *others: str) -> DataFrame:
    """Rows (member, place, id, n, parity) for the members that several sets have among
    their first.  ``sets`` has id, n and first (array of members), ``parity`` id and parity,
    and any ``others`` of its columns that the rows shall have too."""
    rows = sets.select("id", "n", F.posexplode("first").alias("place", "member")).repartition("member")
    several = rows.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1").select("member")
    return stored(rows.join(several, "member").join(parity.select("id", "parity", *others), "id"), "shared")


def _open_regions(shared: DataFrame, settled: DataFrame) -> DataFrame:
    """The rows of members whose sets are in several components, with their ``component``,
    whether that is ``outside`` the region's largest one, and how many rows are (``apart``)."""
    rows = shared.join(settled, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("member", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("member").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        (F.sum("size") - F.max("size")).alias("apart")).where("apart > 0")
    return stored(rows.join(largest, "member").withColumn("outside", F.col("component") != F.col("main"))
                  .drop("main"), "regions")


def _pairs_with_pivots(rows: DataFrame, draw: int, percent: int, words: int) -> DataFrame:
    """Pairs of each set in a crowded region with the pivots drawn there from other components."""
    first = [F.min(F.struct(F.xxhash64("id", F.lit(PIVOTS * draw + i)).alias("at"), "id", "n", "place", "parity",
                            "component")) for i in range(PIVOTS)]
    crowded = rows.where(F.col("apart") > PIVOTS)
    pivots = crowded.groupBy("member").agg(F.array(*first).alias("drawn")).select("member", F.explode("drawn").alias("p"))
    return (crowded.join(pivots, "member")
            .where((F.col("component") != F.col("p.component")) & can_link("", "p.", percent, words))
            .select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct())


def linked_components(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int,
                      words: int) -> DataFrame:
    """(id, component) of all sets that have links, given the rows of :func:`shared_members`.

    Each member's region has a pivot, the set in which the member comes first.  Verified
    links to pivots settle most pairs.  Regions that stay crowded draw more pivots, and at
    last the sets outside a region's largest component are compared with those in other
    components.  ``verify`` keeps the pairs (a, b) that link.  ``shared`` is discarded on the way.
    """
    nearest = shared.groupBy("member").agg(F.min(F.struct(
        (F.col("place") / F.col("n")).alias("far"), "id", "n", "place", "parity")).alias("p"))
    pairs = stored(shared.join(nearest, "member")
                   .where(can_link("", "p.", percent, words) & (F.col("id") != F.col("p.id")))
                   .select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b"))
                   .distinct(), "pairs")
    links = result_of(lambda: verify(pairs), "links")
    settled = result_of(lambda: connected_components(links), "components")
    columns, rows = shared.columns, _open_regions(shared, settled)
    discard(shared)
    for draw in range(ROUNDS):
        discard(pairs)
        pairs = stored(_pairs_with_pivots(rows, draw, percent, words), "pairs")
        if pairs.isEmpty():
            break
        known = links, settled, rows
        links = result_of(lambda: links.union(verify(pairs)), "links")
        settled = result_of(lambda: connected_components(links), "components")
        rows = _open_regions(rows.select(columns), settled)
        discard(*known)

    others = rows.select("member", *(F.col(c).alias(f"other_{c}") for c in (
        "id", "n", "place", "parity", "component", "outside")))
    rest = (rows.where("outside").join(others, "member")
            .where((F.col("component") != F.col("other_component"))
                   & (~F.col("other_outside") | (F.col("id") < F.col("other_id")))
                   & can_link("", "other_", percent, words))
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
    discard(pairs)
    rest = stored(rest, "pairs")
    discard(rows)
    if not rest.isEmpty():
        more = result_of(lambda: verify(rest), "links")
        if not more.isEmpty():
            settled = connected_components(links.union(more))
    return settled


def profiles(group: np.ndarray, found: np.ndarray, sets: int) -> list[bytes]:
    """How many members of each set have each leading byte: 256 counts, of one byte each if they fit."""
    counts = np.bincount(group * 256 + (found >> np.uint64(56)).astype(np.int64), minlength=256 * sets)
    return [c.astype(np.uint8 if c.max() < 256 else np.uint32).tobytes() for c in counts.reshape(sets, 256)]


def may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can link by their profiles: two sets share at most the smaller
    count of each leading byte.  ``sets`` has id and profile."""
    def counts(value: pa.Scalar) -> np.ndarray:
        data = value.as_py()
        return np.frombuffer(data, np.uint8 if len(data) == 256 else np.uint32).astype(np.int64)

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(map(counts, a), map(counts, b)):
            both = int(np.minimum(x, y).sum())
            out.append(100 * both >= percent * (int(x.sum() + y.sum()) - both))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("id").alias("a"), F.col("profile").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("profile").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(possible("x", "y")).select("a", "b")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link.  ``sets`` has id and members (sorted hashes)."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(similar("x", "y")).select("a", "b")
