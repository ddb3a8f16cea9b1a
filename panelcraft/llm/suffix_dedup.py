"""Removes every byte that lies in a long string found elsewhere in the corpus.

A string of ``least`` bytes is a window.  Windows that may recur are narrowed down first: each
holds a mark chosen by its content, neighbouring windows with the same mark are one group, and
only groups whose mark occurs again matter, be it in another group or within the same one, as in
a phrase said over and over.  Groups that recur whole need no comparison.  The remaining ones,
around the edges of shared text, are dealt to shards.  Each shard sorts their
suffixes, finds the common prefixes of neighbours, and so the windows that recur within the
shard.  Windows of different shards are merged as sorted lists by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.components import stored
from panelcraft.llm.windows import TextHashes, holds_mark_twice, window_groups

#: Bytes of a mark.  Shorter marks leave fewer groups, and more of them with chance partners.
MARK = 50
#: Bytes that a shard holds on average; it takes about 100 bytes of memory for each.
SHARD_BYTES = 2_000_000

KEY = ["doc", "n_bytes"]
_KEY = "doc bigint, n_bytes int"
_SPANS = f"{_KEY}, start int, end int"


# ------------------------------------------------------------------ suffix arrays

def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes, each up to its own end in ``ends``.

    Suffixes are sorted by their first bytes, then places with equal ones by the rank of what
    follows, which doubles the sorted length each time; a place whose rank is its own is left
    alone.  Suffixes that agree for ``depth`` bytes may come in any order.
    """
    n, left = len(data), ends - np.arange(len(data))
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.minimum(left, 7).astype(np.uint64)  # a text that ends here comes before one with a zero byte
    for i in range(7):
        key |= np.where(left > i, padded[i:n + i], 0).astype(np.uint64) << np.uint64(56 - 8 * i)
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank, sorted_to = np.empty(n, np.int64), 7
    # A place's rank is the number of places before its group.
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while sorted_to < depth:
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        places = order[open_]
        after = np.where(left[places] > sorted_to, rank[np.minimum(places + sorted_to, n - 1)] + 1, 0)
        group = rank[places]
        key = group * (n + 1) + after
        moved = np.argsort(key)
        key, places = key[moved], places[moved]
        order[open_] = places  # groups keep their place in the order
        new[open_[1:]] = key[1:] != key[:-1]
        new[open_[0]] = True
        starts = np.where(new[open_], open_, 0)
        rank[places] = np.maximum.accumulate(starts)
        sorted_to *= 2
    return order


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the one before it in suffix order (-1 for the first) and how many bytes
    their suffixes share.

    Where a place and its neighbour both follow on the place before and its neighbour, they
    share one byte less; only the first of such places are compared.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order] = np.concatenate(([-1], order[:-1]))
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (ends[1:] == ends[:-1])
    at = np.flatnonzero(follows)
    follows[at] = (data[at - 1] == data[before[at] - 1]) & (ends[before[at]] == ends[before[at] - 1])
    shared = np.zeros(n, np.int64)
    left = np.flatnonzero(~follows & (before >= 0))
    room = np.minimum(ends[left] - left, ends[before[left]] - before[left])
    step = 0
    while len(left):
        fits = room > step
        left, room = left[fits], room[fits]
        same = data[left + step] == data[before[left] + step]
        left, room = left[same], room[same]
        step += 1
        shared[left] = step
    first = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return before, np.maximum(shared[first] - (np.arange(n) - first), 0)


def recurring_windows(data: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Whether the ``least`` bytes from each place on stand at another place too."""
    order = suffix_array(data, ends, least)
    before, shared = common_prefixes(data, ends, order)
    found = shared >= least
    found[before[found]] = True
    return found


# ------------------------------------------------------------------ Spark stages

def _window_groups(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, n, text in zip(batch["doc"].to_pylist(), batch["n_bytes"].to_pylist(), batch["text"]):
                hashes = TextHashes(np.frombuffer(text.as_py().encode(), np.uint8))
                mark = min(MARK, least)
                marks, first, last = window_groups(hashes, least, mark)
                rows.append((np.full(len(marks), doc), np.full(len(marks), n, np.int32), marks.view(np.int64),
                             hashes.between(first, last + least - 1).view(np.int64), first.astype(np.int32),
                             (last + least - 1).astype(np.int32),
                             holds_mark_twice(hashes, least, mark, marks, first, last)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                 ["doc", "n_bytes", "mark", "content", "start", "end", "twice"])

    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, n, text, pieces in zip(*(batch[c] for c in ("doc", "n_bytes", "text", "pieces"))):
            data, pieces = text.as_py().encode(), pieces.as_py()
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array([doc.as_py()] * len(pieces), pa.int64()),
                "n_bytes": pa.array([n.as_py()] * len(pieces), pa.int32()),
                "start": pa.array([p["start"] for p in pieces], pa.int32()),
                "shard": pa.array([p["shard"] for p in pieces], pa.int32()),
                "piece": pa.array([data[p["start"]:p["end"]] for p in pieces], pa.binary())})


class _Shard:
    """The pieces of a shard as one array of bytes."""

    def __init__(self, pieces: pa.Table, least: int):
        self.pieces, self.least = pieces, least
        lengths = np.array([len(p.as_buffer()) for p in pieces["piece"]], np.int64)
        self.data = np.frombuffer(b"".join(pieces["piece"].to_pylist()), np.uint8)
        self.first = np.cumsum(lengths) - lengths
        self.piece = np.repeat(np.arange(len(lengths)), lengths)
        self.ends = (self.first + lengths)[self.piece]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows."""
        places = np.flatnonzero(self.ends - np.arange(len(self.data)) >= self.least)
        return places, TextHashes(self.data).windows(self.least)[places]

    def spans(self, found: np.ndarray) -> pa.Table:
        """The bytes that windows at the places ``found`` cover, as spans of their documents."""
        piece = self.piece[found]
        new = np.ones(len(found) + 1, bool)
        new[1:-1] = (found[1:] != found[:-1] + 1) | (piece[1:] != piece[:-1])
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        piece = piece[first]
        moved = self.pieces["start"].to_numpy()[piece] - self.first[piece]
        rows = self.pieces.select(["doc", "n_bytes"]).take(piece)
        return (rows.append_column("start", pa.array((found[first] + moved).astype(np.int32)))
                .append_column("end", pa.array((found[last] + moved + self.least).astype(np.int32))))


def _within_shards(least: int):
    def run(pieces: pa.Table) -> pa.Table:
        shard = _Shard(pieces, least)
        return shard.spans(np.flatnonzero(recurring_windows(shard.data, shard.ends, least)))

    return run


def _window_lists(least: int, ranges: int):
    """A shard's different windows as sorted lists of hashes, one for each range of hashes."""
    def run(pieces: pa.Table) -> pa.Table:
        windows = np.unique(_Shard(pieces, least).windows()[1])
        cuts = np.searchsorted(windows, np.arange(1, ranges, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // ranges))
        return pa.table({"shard": pa.array([pieces["shard"][0].as_py()] * ranges, pa.int32()),
                         "part": pa.array(np.arange(ranges, dtype=np.int32)),
                         "windows": pa.array([part.tobytes() for part in np.split(windows, cuts)], pa.binary())})

    return run


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are among sorted ones, by binary search."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _merge_lists(lists: pa.Table) -> pa.Table:
    """Of each shard's list, the windows that other shards have too."""
    parts = [np.frombuffer(w.as_buffer(), np.uint64) for w in lists["windows"]]
    merged = np.sort(np.concatenate(parts))
    several = np.unique(merged[1:][merged[1:] == merged[:-1]])
    return pa.table({"of_shard": lists["shard"], "windows": pa.array(
        [part[_in_sorted(part, several)].tobytes() for part in parts], pa.binary())})


def _between_shards(least: int):
    def run(pieces: pa.Table, lists: pa.Table) -> pa.Table:
        shard = _Shard(pieces, least)
        places, windows = shard.windows()
        shared = np.sort(np.frombuffer(b"".join(lists["windows"].to_pylist()), np.uint64))
        return shard.spans(places[_in_sorted(windows, shared)])

    return run


def repeated_spans(texts: DataFrame, least: int = 200) -> DataFrame:
    """Spans (start, end) of the rows' texts that windows found elsewhere cover; spans may overlap.

    ``texts`` has ``doc``, ``n_bytes`` and ``text``; the first two tell different texts apart.
    """
    long = texts.where(F.col("n_bytes") >= least)
    groups = stored(long.mapInArrow(
        _window_groups(least), f"{_KEY}, mark bigint, content bigint, start int, end int, twice boolean"), "window-groups")
    marks = (groups.groupBy("mark").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                        F.max("content").alias("high"), F.max("twice").alias("twice"))
             .where("n > 1 or twice").select("mark", F.expr("low != high or n = 1").alias("differ")))
    groups = stored(groups.drop("twice").join(marks, "mark"), "shared-marks")
    # One group stands for all that are equal.
    one = [F.first(c).alias(c) for c in (*KEY, "start", "end", "differ")]
    kinds = stored(groups.groupBy("mark", "content").agg(F.count("*").alias("n"), *one), "different-groups")
    whole = groups.join(kinds.where("n > 1").select("mark", "content"), ["mark", "content"], "left_semi")
    edges = kinds.where("differ")
    size = edges.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    place = F.struct("start", "end", F.pmod(F.xxhash64("mark", "content"), F.lit(shards)).cast("int").alias("shard"))
    pieces = stored(long.join(edges.groupBy(*KEY).agg(F.collect_list(place).alias("pieces")), KEY).select(
        *KEY, "text", "pieces").mapInArrow(_cut_pieces, f"{_KEY}, start int, shard int, piece binary"), "pieces")
    by_shard = pieces.groupBy("shard")
    lists = by_shard.applyInArrow(_window_lists(least, shards), "shard int, part int, windows binary")
    lists = lists.groupBy("part").applyInArrow(_merge_lists, "of_shard int, windows binary")
    return (whole.select(*KEY, "start", "end")
            .union(by_shard.applyInArrow(_within_shards(least), _SPANS))
            .union(by_shard.cogroup(lists.groupBy("of_shard")).applyInArrow(_between_shards(least), _SPANS)))


def _cut_out(text: Column, spans: Column) -> Column:
    @F.arrow_udf("removed array<struct<start:bigint,end:bigint>>, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            removed, kept = [], []
            for text, found in zip(texts, spans):
                data, runs, at, parts = (text.as_py() or "").encode(), [], 0, []
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if runs and span[0] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span[1])
                    else:
                        runs.append({"start": span[0], "end": span[1]})
                for run in runs:
                    parts.append(data[at:run["start"]])
                    at = run["end"]
                removed.append(runs)
                kept.append(b"".join(parts) + data[at:])
            yield pa.StructArray.from_arrays(
                [pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["removed", "kept"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, least: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and end of each run of removed bytes) and the
    bytes ``kept`` of every document, without those in a string of ``least`` bytes that starts
    anywhere else too, be it in the same document.

    Texts count as UTF-8, null as the empty text.  Repeated rows are copies of each other.
    What is left may begin or end inside a character, so it is binary.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    spans = repeated_spans(texts, least).groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (texts.join(spans, KEY, "left").select("doc_id", F.col("n_bytes").cast("long"), _cut_out(
        F.col("text"), F.col("spans")).alias("r")).select("doc_id", "n_bytes", "r.*"))


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much text stands elsewhere too, and a digest of what is left."""
    rest = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    n_removed = F.reduce("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return rest.select("doc_id", "n_bytes", n_removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
