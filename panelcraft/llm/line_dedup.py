"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the lines of all documents.  A line is the set of its
words; with the words in order of rarity, lines that match share one among their first few,
and sizes and places bound the overlap that is still possible.  Candidates are verified by
their Jaccard similarity, and of two matching lines the later one goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelcraft.llm.components import discard, result_of, stored
from panelcraft.llm.set_join import can_link, chosen, first_members, linked, lists, shingle_counts
from panelcraft.llm.shingles import distinct_shingles, mix, text_blocks, word_hashes

LINE = "id long, doc_id long, line int, n int, parity array<long>, first array<long>"
#: Lines that share a member are sought in so many parts of all members, one after the other,
#: so that the shuffled rows of only one part are on disk at a time.
PARTS = 4


def word_lines(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the line on which it stands."""
    data = text if isinstance(text, bytes) else (text or "").encode()
    words, starts = word_hashes(data)
    return words, np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)


def line_ids(line: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place and length of each line's shingles, and an identifier of their set."""
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    n = np.diff(begin, append=len(line))
    return begin, n, mix(np.add.reduceat(found, begin) + n.astype(np.uint64)).view(np.int64)


def line_parities(found: np.ndarray, begin: np.ndarray, words: int) -> np.ndarray:
    """For each line, which of 64 * ``words`` groups of hashes hold an odd number of its shingles."""
    group = (found >> np.uint64(32)) % np.uint64(64 * words)
    bits = np.uint64(1) << (group % np.uint64(64))
    return np.stack([np.bitwise_xor.reduceat(np.where(group // np.uint64(64) == w, bits, np.uint64(0)), begin)
                     for w in range(words)], axis=1).view(np.int64)


def _describe(texts: list[bytes], counts: np.ndarray, size: int, percent: int) -> tuple:
    """Per line with words: id, its text's number, its own number there, set size, parities;
    then its first members, flat, and how many they are."""
    line, found = distinct_shingles(*word_lines(b"\n".join(texts)), size)
    if not len(line):
        return ()
    begin, n, ids = line_ids(line, found)
    parity = line_parities(found, begin, 1).ravel()
    first, wanted = first_members(line, found, n, counts, percent)
    lines_before = np.cumsum([0] + [t.count(b"\n") + 1 for t in texts])
    of_text = np.searchsorted(lines_before, line[begin], "right") - 1
    return ids, of_text, line[begin] - lines_before[of_text], n, parity, first, wanted


def repeated_lines(docs: DataFrame, size: int = 1, percent: int = 80) -> DataFrame:
    """(doc_id, line) of every line that matches an earlier one; lines count from 0.

    Lines come in order of doc_id and their place.  They match when the Jaccard similarity
    of their sets of words (of shingles, if ``size`` is above 1) is at least ``percent`` / 100;
    lines without words match nothing.
    """
    docs = docs.select("doc_id", "text").where("text is not null and doc_id is not null")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs.select("text"), size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, at = batch["doc_id"].to_numpy(zero_copy_only=False), 0
            for texts in text_blocks(batch["text"].to_pylist()):
                if described := _describe(texts, counts.value, size, percent):
                    ids, of_text, line, n, parity, first, wanted = described
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(doc_ids[at + of_text], pa.int64()), pa.array(line, pa.int32()),
                         pa.array(n, pa.int32()), lists(parity, np.ones(len(ids), np.int64)), lists(first, wanted)],
                        ["id", "doc_id", "line", "n", "parity", "first"])
                at += len(texts)

    lines = stored(docs.mapInArrow(describe, LINE), "lines")
    place = F.struct("doc_id", "line")
    sets = stored(lines.groupBy("id").agg(F.min(F.struct("doc_id", "line", "n", "parity", "first")).alias("s"))
                  .select("id", F.struct("s.doc_id", "s.line").alias("at"), "s.n", "s.parity", "s.first"), "sets")
    places = stored(lines.select("id", "doc_id", "line"), "places")
    discard(lines)
    near = sets.where(100 * F.col("n") >= percent * (F.col("n") + 1))  # smaller sets match only equal ones
    earliest = stored(sets.select("id", "at"), "earliest")

    pivot = F.min(F.struct("at", "id", "n", "place", "parity")).over(Window.partitionBy("member"))
    pairs = _pairs_by_part(lambda part: _members(near, part).withColumn("p", pivot)
                           .where((F.col("id") != F.col("p.id")) & can_link("", "p.", percent, 1))
                           .select(F.col("id").alias("a"), F.col("p.id").alias("b")))
    gone = result_of(lambda: _verified(pairs, docs, earliest, size, percent), "later")

    waiting = stored(near.join(gone.withColumnRenamed("a", "id"), "id", "left_anti"), "open")

    def with_others(part: int) -> DataFrame:
        others = _members(near, part).select("member", *(
            F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "parity", "at")))
        return (_members(waiting, part).join(others, "member")
                .where((F.col("other_at") < F.col("at")) & can_link("", "other_", percent, 1))
                .select(F.col("id").alias("a"), F.col("other_id").alias("b")))

    rest = _pairs_by_part(with_others)
    discard(sets, waiting)
    rest = stored(rest.join(pairs, ["a", "b"], "left_anti"), "pairs")
    discard(pairs)
    if not rest.isEmpty():
        gone = result_of(lambda: gone.union(_verified(rest, docs, earliest, size, percent)).distinct(), "later")
    discard(rest)

    later = gone.select(F.col("a").alias("id"), F.lit(True).alias("matches_earlier"))
    marked = (places.join(earliest, "id").join(later, "id", "left")
              .where(F.col("matches_earlier") | (place != F.col("at"))))
    return marked.select("doc_id", "line")


def _members(sets: DataFrame, part: int) -> DataFrame:
    """A row for each of the first members of the sets that falls into this one of PARTS parts."""
    rows = sets.select("id", "n", "parity", "at", F.posexplode("first").alias("place", "member"))
    return rows.where(F.pmod("member", F.lit(PARTS)) == part)


def _pairs_by_part(pairs: Callable[[int], DataFrame]) -> DataFrame:
    """The distinct pairs that ``pairs`` finds in each part, one part after the other."""
    parts = [stored(pairs(part).distinct(), "part") for part in range(PARTS)]
    found = stored(reduce(DataFrame.union, parts).distinct(), "pairs")
    discard(*parts)
    return found


def fetch_lines(docs: DataFrame, size: int) -> DataFrame:
    """(id, members) of the lines whose numbers are in each row's ``lines``."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, members = [], []
            for text, chosen_lines in zip(batch["text"], batch["lines"]):
                line, found = distinct_shingles(*word_lines(text.as_py()), size)
                begin, n, own = line_ids(line, found)
                for k in np.flatnonzero(np.isin(line[begin], chosen_lines.as_py())):
                    ids.append(int(own[k]))
                    members.append(found[begin[k]:begin[k] + n[k]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(members, pa.binary())], ["id", "members"])

    found = docs.select("text", "lines").mapInArrow(fetch, "id long, members binary")
    return found.dropDuplicates(["id"])


def _verified(pairs: DataFrame, docs: DataFrame, earliest: DataFrame, size: int, percent: int) -> DataFrame:
    """Lines (a) whose shingle sets match that of the line beside them (b)."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    wanted = (earliest.join(ids, "id", "left_semi").groupBy("at.doc_id")
              .agg(F.collect_list("at.line").alias("lines")))

    sets = stored(fetch_lines(chosen(docs, "doc_id", wanted), size), "sets")
    return linked(pairs, sets, percent).select("a").distinct()


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The texts without the lines at ``places``; null stays null."""
    out = []
    for text, gone in zip(texts, places):
        lines, gone = (text.as_py() or "").split("\n"), set(gone.as_py() or ())
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if text.is_valid else None)
    return pa.array(out, pa.string())


def without_repeated_lines(docs: DataFrame, size: int = 1, percent: int = 80) -> DataFrame:
    """Per document the struct ``doc`` of its columns and the struct ``lines``: ``text``
    without the lines that match an earlier line, and the counts ``kept`` and ``removed``.

    A null text stays null, with no lines.  Rows that repeat a doc_id lose the same lines.
    """
    repeated = repeated_lines(docs, size, percent).distinct()
    gone = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(gone, "doc_id", "left")
    removed = F.coalesce(F.size("gone"), F.lit(0))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        _without_lines(F.when(F.col("gone").isNotNull(), F.col("doc.text")), "gone"))
    lines = F.struct(text.alias("text"), F.coalesce(F.size(F.split("doc.text", "\n", -1)) - removed, F.lit(0)).alias("kept"),
                     removed.alias("removed"))
    return rows.select("doc", lines.alias("lines"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after line removal, and the lines kept and removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = without_repeated_lines(docs)
    return found.select("doc.doc_id", "lines.*")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; ``n_chars`` follows the text.  A document whose
    every word stood in earlier documents goes; columns are unchanged."""
    found = without_repeated_lines(docs)
    text = F.col("lines.text")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return (found.where((F.col("lines.removed") == 0) | text.rlike(r"\S"))
            .select(*(columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)))
