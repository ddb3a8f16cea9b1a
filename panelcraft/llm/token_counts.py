"""Token counts of texts under a byte-level BPE tokenizer, without producing identifiers.

Each pre-tokenized word starts as its bytes; merging pops the lowest-rank adjacent pair
from a heap until none is left, and the word's token count is its initial symbols minus
the merges made.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.bpe import (
    WordCache, byte_symbols, merge_symbols, read_tokenizer, special_pattern, tokenizer_file)

#: How the byte-level tokenizer cuts text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_counter(merges: list, special=()):
    """A function from text to its number of tokens; a special string counts as one."""
    ranks = {pair: i for i, pair in enumerate(merges)}
    of_byte = byte_symbols()
    cut = special_pattern(special)
    words = regex.compile(WORDS).findall

    def count_word(word: str) -> int:
        symbols = [of_byte[b] for b in word.encode()]
        return len(symbols) - merge_symbols(symbols, ranks)

    counts = WordCache(count_word)

    def count(text: str) -> int:
        parts = cut.split(text) if cut else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, words(p))) for p in parts)

    return count


def n_tokens(text: str | Column, tokenizer: str) -> Column:
    """Token count (long) of a string column under the tokenizer file at ``tokenizer``.

    Null counts like the empty text: 0.  Texts are taken whole, whatever their length.
    """
    spec = read_tokenizer(tokenizer)
    merges, special = spec["merges"], list(spec["special"])

    @F.arrow_udf("long")
    def count_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(merges, special)
        for batch in batches:
            yield pa.array([count(t.as_py()) if t.is_valid else 0 for t in batch], pa.int64())

    return count_all(text)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens and whether they exceed ``limit``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
