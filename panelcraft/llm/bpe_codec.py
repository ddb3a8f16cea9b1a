"""BPE encoding of texts to token identifiers, and decoding back to text.

For tokenizers that lower-case text, drop white space and mark word ends.  Merging runs
over a doubly linked list of symbols with a priority queue of merge ranks; decoding
concatenates vocabulary strings.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.bpe import (
    WordCache, byte_symbols, merge_symbols, read_tokenizer, special_pattern, tokenizer_file)

#: How normalised text is cut into words; white space between them is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def normalise(text: str) -> str:
    """Canonical composition, then lower case character by character (so a capital sigma
    does not depend on its place in the word)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_word(word: str, of_byte: list[str], ranks: dict, vocab: dict) -> tuple[int, ...]:
    """Identifiers of one word; symbols without one are left out."""
    symbols = [of_byte[b] for b in word.encode()]
    symbols[-1] += WORD_END
    merge_symbols(symbols, ranks)
    return tuple(vocab[s] for s in symbols if s is not None and s in vocab)


class Codec:
    """Encodes and decodes with one tokenizer.  ``pieces(text)`` gives the identifiers word by word.

    Nothing in it refers back to it, so its tables and cached words are freed as soon as a
    task drops it, and do not add up in a process that runs many tasks.
    """

    def __init__(self, spec: dict):
        ranks = {pair: i for i, pair in enumerate(spec["merges"])}
        self.vocab, self.special = spec["vocab"], spec["special"]
        self.strings = {i: s for s, i in {**self.vocab, **self.special}.items()}
        self.cut = special_pattern(self.special)
        self.words = regex.compile(WORDS).findall
        self.cache = WordCache(partial(encode_word, of_byte=byte_symbols(), ranks=ranks, vocab=self.vocab))

    def pieces(self, text: str) -> list[tuple[int, ...]]:
        if not self.cut or not self.cut.search(text):
            return list(map(self.cache.__getitem__, self.words(normalise(text))))
        found, at = [], 0
        for m in self.cut.finditer(text):
            found += map(self.cache.__getitem__, self.words(normalise(text[at:m.start()])))
            found.append((self.special[m[0]],))
            at = m.end()
        return found + list(map(self.cache.__getitem__, self.words(normalise(text[at:]))))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.pieces(text)))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, joined by spaces, word-end marks included."""
        return " ".join(map(self.strings.__getitem__, ids))

    def digests(self, text: str) -> tuple[int, str, str]:
        """Token count, and the SHA-256 of the identifiers and of the text decoded from them."""
        ids = self.encode(text)
        written, decoded = " ".join(map(str, ids)), self.decode(ids)
        return len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (written, decoded))


def encode(text: str | Column, tokenizer: str) -> Column:
    """Token identifiers (array<int>) of a string column; null encodes as an empty array."""
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("array<int>")
    def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(spec)
        for batch in batches:
            yield pa.array([codec.encode(t.as_py() or "") for t in batch], pa.list_(pa.int32()))

    return encode_all(text)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """Text of an array<int> column of identifiers; null decodes as null."""
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("string")
    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(spec)
        for batch in batches:
            yield pa.array([codec.decode(i.as_py()) if i.is_valid else None for i in batch],
                           pa.string())

    return decode_all(ids)


def coded_slices(batches: Iterator[pa.Array], codec: Codec, rows: int) -> Iterator[pa.StructArray]:
    """``token_ids`` and ``decoded`` of all texts, ``rows`` texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows) or [0]:
            ids = [codec.encode(t.as_py() or "") for t in batch[at:at + rows]]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.string())],
                ["token_ids", "decoded"])


def encode_and_decode(text: str | Column, tokenizer: str, rows: int = 200) -> Column:
    """Struct of ``token_ids`` (array<int>) and the text ``decoded`` from them; null is empty.

    One pass with one set of tables.  Results leave the task every ``rows`` texts, so that
    neither it nor the executor holds those of a whole batch.
    """
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def code_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return coded_slices(batches, Codec(spec), rows)

    return code_all(text)


def round_trip(text: str | Column, tokenizer: str) -> Column:
    """Encode and decode in one pass over the text: struct of n_tokens and the SHA-256 of
    the identifiers (decimal, joined by spaces) and of the decoded text.  Null is empty."""
    spec = read_tokenizer(tokenizer)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(spec)
        for batch in batches:
            rows = [codec.digests(text.as_py() or "") for text in batch]
            n, ids, strings = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(strings, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest_all(text)


def document_token_digests(spark: SparkSession, root: str,
                           tokenizer: str | None = None) -> DataFrame:
    """Per document: its token count and digests of its identifiers and decoded text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    return docs.select("doc_id", round_trip("text", tokenizer).alias("r")).select("doc_id", "r.*")
