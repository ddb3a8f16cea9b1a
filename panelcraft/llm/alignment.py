"""Aligns the tokens that two tokenizers make of the same text, and finds which tokens go together.

Both token lists are sequences of byte ends.  While the tokenizers agree, token i of one ends
where token i + shift of the other does: such one-to-one stretches are measured by probing
1, 2, 4, ... tokens ahead at the current shift, and jumped as a whole.  Where the ends differ,
tokens are taken from both sides until they meet again, which gives the next shift.

A link is a pair of tokens with bytes in common.  Links are counted over all documents, so
every document can tell how usual its own links are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.bpe import byte_symbols, read_tokenizer, tokenizer_file
from panelcraft.llm.components import stored
from panelcraft.llm.token_counts import WORDS

#: Links that are counted together before they leave a task: a block takes about 30 bytes for each.
BLOCK_LINKS = 8_000_000

_DOC = pa.struct([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                  ("groups_sha256", pa.string())])
_BLOCK = pa.schema([("docs", pa.list_(_DOC)), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())),
                    ("counts", pa.list_(pa.int64()))])


#: Tokens ``start_a:end_a`` and ``start_b:end_b`` that cover the same bytes, but not one to one:
#: (start_a, end_a, start_b, end_b).
Group = tuple[int, int, int, int]


def align(a: list[int], b: list[int]) -> list[Group]:
    """The irregular groups of two rising lists of token ends that close at the same byte.

    Before, between and after them every token ends where its counterpart does.
    """
    groups, i, shift, n = [], 0, 0, len(a)
    while True:
        step = 1
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i, step = i + step, 2 * step
        if i >= n:
            return groups
        while step > 1:  # the first difference lies within the last step
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        start_a, start_b = i, i + shift
        j, end_a, end_b = start_b, a[i], b[start_b]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        i, j = i + 1, j + 1
        groups.append((start_a, i, start_b, j))
        shift = j - i


def overlaps(a: list[int], b: list[int], group: Group) -> Iterator[tuple[int, int]]:
    """Places of every two tokens of a group with bytes in common, given the token ends."""
    i, end, j, _ = group
    while i < end:
        yield i, j
        i, j = i + (a[i] <= b[j]), j + (b[j] <= a[i])


class TokenPair:
    """Both tokenizers, each with the bytes of its tokens.

    ``a`` is a byte-level BPE file's content and gets the text after a space; ``b`` is a
    sentencepiece model, which puts that space itself.
    """

    def __init__(self, a: dict, b: bytes):
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in a["vocab"].items()
                 if token not in a["special"]}
        self.encode_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_proto=b)
        self.bytes_a = {i: token for token, i in ranks.items()}
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.lengths_a = {i: len(token) for i, token in self.bytes_a.items()}
        self.lengths_b = list(map(len, self.bytes_b))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Identifiers of both; none where the tokens of ``b`` do not spell the text (those of
        ``a`` always do)."""
        if not text:
            return [], []
        text, b = " " + text, self.model.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            return [], []
        return self.encode_a(text), b

    def ends(self, a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
        """The byte after each token."""
        return (list(accumulate(map(self.lengths_a.__getitem__, a))),
                list(accumulate(map(self.lengths_b.__getitem__, b))))


def _read(a: str, b: str) -> tuple[dict, bytes]:
    spec = read_tokenizer(a)
    with open(b, "rb") as f:
        return {"vocab": spec["vocab"], "special": spec["special"]}, f.read()


def _all_groups(a: list[int], b: list[int], irregular: list[Group]) -> list[dict]:
    rows, i, j = [], 0, 0
    for start_a, end_a, start_b, end_b in [*irregular, (len(a), len(a), len(b), len(b))]:
        rows += [{"a": [x], "b": [y]} for x, y in zip(a[i:start_a], b[j:start_b])]
        i, j = end_a, end_b
        if i > start_a:
            rows.append({"a": a[start_a:i], "b": b[start_b:j]})
    return rows


def token_groups(text: str | Column, a: str, b: str) -> Column:
    """Array of structs ``a`` and ``b``: the identifiers of the smallest groups of tokens that
    cover the same bytes under the tokenizer files ``a`` and ``b``.

    Null and empty texts have no groups, nor have texts that a tokenizer does not spell out
    again byte by byte.
    """
    spec = _read(a, b)

    @F.arrow_udf("array<struct<a:array<int>,b:array<int>>>")
    def group_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = TokenPair(*spec)
        for batch in batches:
            rows = []
            for text in batch:
                ids = tokens.encode(text.as_py())
                rows.append(_all_groups(*ids, align(*tokens.ends(*ids))))
            yield pa.array(rows, pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])))

    return group_all(text)


def _block(docs: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the documents' figures, their links as places in the list of different pairs
    (compressed), and how often each pair is linked here."""
    places, pairs = pd.factorize(np.concatenate(links))
    packed = pa.compress(places.astype(np.int32).tobytes(), "zstd", asbytes=True)
    rows = [dict(zip(_DOC.names, doc)) for doc in docs]
    return pa.RecordBatch.from_arrays(
        [pa.array([rows], _BLOCK.field("docs").type), pa.array([packed], pa.binary()),
         pa.array([pairs], pa.list_(pa.int64())), pa.array([np.bincount(places)], pa.list_(pa.int64()))], schema=_BLOCK)


class DocumentAligner:
    """Figures and links of one text after another."""

    def __init__(self, tokens: TokenPair):
        self.tokens, self.n_b = tokens, len(tokens.bytes_b)
        self.single_a = {i: f"{i}|" for i in tokens.bytes_a}
        self.single_b = [f"{i};" for i in range(self.n_b)]

    def __call__(self, text: str | None) -> tuple[tuple, np.ndarray]:
        """(tokens of a and b, groups, links, digest of the groups) and a number for each
        link's pair of identifiers, in no certain order."""
        a, b = self.tokens.encode(text)
        if not a:
            return (0, 0, 0, 0, ""), np.zeros(0, np.int64)
        ends = self.tokens.ends(a, b)
        # Between irregular groups tokens go together one by one.
        singles_a, singles_b = list(map(self.single_a.__getitem__, a)), list(map(self.single_b.__getitem__, b))
        left, right, written, i, j = [], [], [], 0, 0
        for group in align(*ends):
            start_a, end_a, start_b, end_b = group
            written += chain.from_iterable(zip(singles_a[i:start_a], singles_b[j:start_b]))
            left += a[i:start_a]
            right += b[j:start_b]
            i, j = end_a, end_b
            ids_a, ids_b = a[start_a:i], b[start_b:j]
            written.append(f"{','.join(map(str, ids_a))}|{','.join(map(str, ids_b))};")
            if len(ids_a) == 1 or len(ids_b) == 1:
                left += ids_a * len(ids_b)
                right += ids_b * len(ids_a)
            else:
                for x, y in overlaps(*ends, group):
                    left.append(a[x])
                    right.append(b[y])
        written += chain.from_iterable(zip(singles_a[i:], singles_b[j:]))
        left += a[i:]
        right += b[j:]
        # Each further token of a group makes one more link.
        n_groups = len(a) + len(b) - len(left)
        digest = hashlib.sha256("".join(written)[:-1].encode()).hexdigest()
        return (len(a), len(b), n_groups, len(left), digest), np.array(left, np.int64) * self.n_b + np.array(right)


def _aligned_blocks(a: dict, b: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned, docs, links, n = DocumentAligner(TokenPair(a, b)), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                figures, pairs = aligned(text.as_py())
                docs.append((doc_id.as_py(), *figures))
                links.append(pairs)
                n += len(pairs)
                if n >= BLOCK_LINKS:
                    yield _block(docs, links)
                    docs, links, n = [], [], 0
        if docs:
            yield _block(docs, links)

    return run


_FIGURES = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
            "count_sum bigint, groups_sha256 string")


def _document_figures(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """Figures of a block's documents, given the count of each of its pairs over all documents."""
    place, count = known["place"].to_numpy(), known["total"].to_numpy()
    totals, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    totals[place], best[place] = count, known["best"].to_numpy(zero_copy_only=False)
    docs = pa.Table.from_struct_array(blocks["docs"].combine_chunks().flatten())
    n = docs["n_links"].to_numpy()
    links = pa.decompress(blocks["links"][0].as_buffer(), int(n.sum()) * 4, "zstd")
    links, ends = np.frombuffer(links, np.int32), np.concatenate(([0], np.cumsum(n)))

    def summed(values: np.ndarray) -> pa.Array:
        upto = np.concatenate(([0], np.cumsum(values[links])))
        return pa.array(upto[ends[1:]] - upto[ends[:-1]], pa.int64())

    return (docs.append_column("n_best", summed(best)).append_column("count_sum", summed(totals))
            .select([field.split()[0] for field in _FIGURES.split(", ")]))


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Per document: its tokens under both tokenizer files, groups and links, how many links
    are the most usual one of their ``b`` token, and how often its links occur in all.

    Texts are aligned whole.  Texts without tokens (see :func:`token_groups`) have zeros and
    an empty digest.  Repeated rows count as often as they occur; other columns are ignored.
    """
    spec = _read(a, b)
    n_b = sentencepiece.SentencePieceProcessor(model_proto=spec[1]).vocab_size()
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _aligned_blocks(*spec), "docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,"
        "n_links:bigint,groups_sha256:string>>, links binary, pairs array<bigint>, counts array<bigint>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned")
    pairs = (blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
             .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")))
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    side = (F.col("pair") % n_b).alias("b")
    # One row for each token of b, so never more than its vocabulary.
    highest = F.broadcast(totals.groupBy(side).agg(F.max("total").alias("highest")))
    known = totals.join(highest, F.col("pair") % n_b == F.col("b")).select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(known, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")
    return (blocks.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("of_block"))
            .applyInArrow(_document_figures, _FIGURES))


def document_alignments(spark: SparkSession, root: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer line up in each document."""
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           a or tokenizer_file("byte_bpe_50k.json"), b or tokenizer_file("piece_bpe_32k.model"))
