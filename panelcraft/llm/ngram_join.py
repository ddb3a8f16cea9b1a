"""Exact n-gram Jaccard join of documents, as a join in a metric space.

One minus the Jaccard similarity is a metric.  Regions of the space form around pivots:
first around single shingles, where a document belongs to the regions of its rarest
shingles, as many as a linked document could miss.  In each region the document nearest to
the shingle is the next pivot.  Documents within the radius of it link to it, which settles
all pairs among them; whoever is outside is compared with the region's other documents,
as far as sizes and places allow a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.components import result_of, stored
from panelcraft.llm.set_join import (
    chosen, first_members, linked, linked_components, lists, may_link, parities, profiles, shared_members,
    shingle_counts)
from panelcraft.llm.shingles import shingle_set, text_blocks, text_shingles


#: Words of 64 parities kept of each document's shingle set.
PARITY_WORDS = 4


def _describe(texts: list[bytes], counts: np.ndarray, size: int, percent: int) -> pa.StructArray:
    """Per text: the size of its shingle set, a digest of the set, its profile, parities and first members."""
    of_text, found = text_shingles(texts, size)
    n = np.bincount(of_text, minlength=len(texts))
    ends = np.cumsum(n)
    digests = [hashlib.blake2b(found[e - k:e], digest_size=16).digest() for e, k in zip(ends, n)]
    parity = parities(of_text, found, len(texts), PARITY_WORDS)
    return pa.StructArray.from_arrays([
        pa.array(n, pa.int32()), pa.array(digests, pa.binary()),
        pa.array(profiles(of_text, found, len(texts)), pa.binary()),
        lists(parity.ravel(), np.full(len(texts), PARITY_WORDS)),
        lists(*first_members(of_text, found, n, counts, percent))], ["n", "digest", "profile", "parity", "first"])


def describe_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set, its first members."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs.select("text"), size))

    @F.arrow_udf("n int, digest binary, profile binary, parity array<long>, first array<long>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [_describe(block, shared.value, size, percent) for block in text_blocks(batch.to_pylist())]
            yield pa.concat_arrays(rows) if rows else pa.array([], described)

    described = pa.struct([("n", pa.int32()), ("digest", pa.binary()), ("profile", pa.binary()),
                           ("parity", pa.list_(pa.int64())), ("first", pa.list_(pa.int64()))])
    return docs.select(F.col("doc_id").alias("id"), describe("text").alias("s")).select("id", "s.*")


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per doc_id of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``, the
    smallest doc_id that it reaches by links.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is
    at least ``percent`` / 100.  Null and wordless texts have no shingles and no links.
    Rows that repeat a doc_id are taken as copies of that document's text.
    """
    described = stored(describe_documents(docs.select("doc_id", "text"), size, percent), "documents")
    groups = described.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("id", "n", "first")).alias("s"))

    def components() -> DataFrame:
        shared = shared_members(groups.select("s.*"), described.dropDuplicates(["id"]))
        return linked_components(
            shared, lambda pairs: _verified(pairs, described, docs, size, percent), percent, PARITY_WORDS)

    settled = result_of(components, "components")
    copies = described.where("n > 0").groupBy("digest").agg(F.min("id").alias("first_id"))
    found = (described.select("id", "n", "digest").join(copies, "digest", "left")
             .join(settled.withColumnRenamed("id", "first_id"), "first_id", "left"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                        F.coalesce("component", "first_id", "id").alias("component_id"))


def _verified(pairs: DataFrame, described: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose documents link, by their whole shingle sets.  Texts are fetched only
    for the pairs whose profiles allow it."""
    @F.arrow_udf("binary")
    def members(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shingle_set(t.as_py(), size).tobytes() for t in batch], pa.binary())

    pairs = stored(may_link(pairs, described, percent), "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = chosen(docs.select("doc_id", "text"), "doc_id", ids)
    sets = stored(texts.select(F.col("doc_id").alias("id"), members("text").alias("members")).dropDuplicates(["id"]), "sets")
    return linked(pairs, sets, percent)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its 4-word shingle set and its group of links."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; columns unchanged.

    Groups here are of five-word shingles with a similarity of 0.8 or more.
    """
    kept = similar_groups(docs, size=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi")
