"""Language-model scores of texts, by deleted interpolation of n-gram estimates.

The probability of a word mixes its maximum-likelihood estimates after the previous word,
alone, and uniform.  The weights depend on how often the previous word occurs; expectation-
maximisation learns them on a part of the training texts whose counts are left out.

Texts are dealt into blocks by a hash.  A block asks for the counts of its distinct words
and word pairs; the requests meet by a hash of the word or pair, are summed over all blocks
and answered.  So no table of counts has to fit anywhere, and a frequent pair costs one
entry for each block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.components import stored
from panelcraft.llm.shingles import mix, word_hashes

BLOCK_BYTES = 6_000_000
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x3C6EF372FE94F82B)
CONTEXT_SIZES = 48


def _keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Of all texts, one after the other: tokens of each text, distinct keys, and by token the
    places of its word, of the word before it and of the pair among the keys."""
    each = [np.append(word_hashes(t.as_py())[0], END) for t in texts]
    lengths = np.array([len(e) for e in each])
    words = np.concatenate(each)
    before = np.concatenate(([END], words[:-1]))
    single, pair = words | np.uint64(1), mix(before * np.uint64(3) + words) & ~np.uint64(1)
    keys, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
    word, both = place[:len(words)], place[len(words):]
    end = np.searchsorted(keys, END | np.uint64(1))
    return lengths, keys, word, np.concatenate(([end], word[:-1])), both


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """The values byte plane by byte plane, so that small ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(data.as_py(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _request(shards: int):
    """A block's keys by shard, with their counts in its training texts."""
    def ask(block: pa.Table) -> pa.Table:
        lengths, keys, word, _, both = _keys(block["text"])
        learn = np.repeat(block["learn"].to_numpy(), lengths)
        counts = np.bincount(np.concatenate([word[learn], both[learn]]), minlength=len(keys)).astype(np.int64)
        shard = _shard(keys, shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        full = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[s]:cuts[s + 1]] for s in full]
        return pa.table({"shard": pa.array(full), "block": pa.array([block["block"][0].as_py()] * len(full), pa.int64()),
                         "keys": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                         "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())})
    return ask


def _answer(shard: pa.Table) -> pa.Table:
    """Counts over all blocks for each request: in all training texts, and without those of
    the tuning blocks (below 0).  The first answer also carries the shard's totals."""
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in shard["keys"]]
    counts = np.concatenate([_unpack(c, np.int64) for c in shard["counts"]])
    blocks, sizes = shard["block"].to_numpy(), [len(k) for k in keys]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    fitted = np.repeat(blocks >= 0, sizes)
    every = np.bincount(place, counts, len(found)).astype(np.int64)
    fit = np.bincount(place, counts * fitted, len(found)).astype(np.int64)
    single = (found & np.uint64(1)) == 1
    totals = {"tokens": every[single].sum(), "words": (every[single] > 0).sum(),
              "fit_tokens": fit[single].sum(), "fit_words": (fit[single] > 0).sum()}
    cuts = np.cumsum(sizes)[:-1]
    rest = [0] * (len(blocks) - 1)
    return pa.table({
        "block": pa.array(blocks), "shard": shard["shard"],
        "counts": pa.array([_pack(c) for c in np.split(every[place], cuts)], pa.binary()),
        "fit_counts": pa.array([_pack(c) if b < 0 else None for b, c in zip(blocks, np.split(fit[place], cuts))], pa.binary()),
        **{k: pa.array([int(v), *rest], pa.int64()) for k, v in totals.items()}})


def _answered(keys: np.ndarray, answers: pa.Table, column: str, shards: int) -> np.ndarray:
    shard, counts = _shard(keys, shards), np.zeros(len(keys), np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s, found in zip(answers["shard"].to_pylist(), answers[column]):
        counts[order[cuts[s]:cuts[s + 1]]] = _unpack(found, np.int64)
    return counts


def _context(counts: np.ndarray) -> np.ndarray:
    """Size class of a context seen so many times: 0 if never, then by powers of two."""
    return np.ceil(np.log2(counts + 1.0)).astype(np.int64)


def _estimates(keys_at: tuple, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By token: size class of the word before, and the word's share after it and overall."""
    word, before, both = keys_at
    context = counts[before]
    return _context(context), counts[both] / np.maximum(context, 1), counts[word] / max(tokens, 1)


def learn_weights(held: pd.DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) by context size, by expectation-maximisation over
    held-out tokens: ``size``, ``pair`` and ``word`` estimates and their number ``n``.  Sizes
    that do not occur take the weights of all tokens together."""
    def fit(part: pd.DataFrame) -> np.ndarray:
        p = np.stack([part["pair"], part["word"], np.full(len(part), uniform)], axis=1)
        n, weights = part["n"].to_numpy(float), np.full(3, 1 / 3)
        for _ in range(rounds):
            share = p * weights
            weights = n @ (share / share.sum(axis=1, keepdims=True)) / n.sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    table = np.tile(fit(held) if len(held) else np.full(3, 1 / 3), (CONTEXT_SIZES + 1, 1))
    for size, part in held.groupby("size"):
        table[size] = fit(part)
    table[0] = [0, *table[0, 1:] / table[0, 1:].sum()]
    return table


def score_texts(docs: DataFrame, learn: Column, tune: Column) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, log10 probabilities.

    Rows where ``learn`` holds are training texts; those of them where ``tune`` holds decide
    the weights.  Words are runs without ASCII white space, A-Z lower-cased; each text ends
    in one more token.  A null text counts as empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    place = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    rows = docs.select("doc_id", "text", learn.alias("learn"), F.when(learn & tune, F.floor(-1 - place / 6)).otherwise(place)
                       .cast("long").alias("block"))
    asked = rows.groupBy("block").applyInArrow(_request(blocks), "shard long, block long, keys binary, counts binary")
    kinds = "block long, shard long, counts binary, fit_counts binary, tokens long, words long, fit_tokens long, fit_words long"
    answers = stored(asked.groupBy("shard").applyInArrow(_answer, kinds), "counts")
    tokens, words, fit_tokens, fit_words = (
        x or 0 for x in answers.agg(*(F.sum(c) for c in ("tokens", "words", "fit_tokens", "fit_words"))).first())

    def estimate(block: pa.Table, found: pa.Table) -> pa.Table:
        _, keys, *at = _keys(block["text"])
        size, pair, word = _estimates(at, _answered(keys, found, "fit_counts", blocks), fit_tokens)
        step = lambda p: np.where(p > 0, np.round(8 * np.log2(np.maximum(p, 1e-300))), 1).astype(np.int64)
        table = pd.DataFrame({"size": size, "pair": step(pair), "word": step(word)})
        return pa.Table.from_pandas(table.value_counts().rename("n").reset_index(), preserve_index=False)

    tuning = rows.where("block < 0").select("block", "text").groupBy("block").cogroup(
        answers.where("block < 0").select("block", "shard", "fit_counts").groupBy("block"))
    held = (tuning.applyInArrow(estimate, "size long, pair long, word long, n long")
            .groupBy("size", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    for c in ("pair", "word"):  # steps of an eighth of a power of two; 1 stands for never
        held[c] = np.where(held[c] == 1, 0.0, 2.0 ** (held[c].astype(float) / 8))
    weights = learn_weights(held, 1 / (fit_words + 1))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        lengths, keys, *at = _keys(block["text"])
        counts = _answered(keys, found, "counts", blocks)
        size, pair, word = _estimates(at, counts, tokens)
        w, own = weights[size], counts[at[0]]
        p = w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (words + 1)
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        return pa.table({
            "doc_id": block["doc_id"], "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((own > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(np.log10((own + 1) / (tokens + words + 1)), starts)),
            "score": pa.array(np.add.reduceat(np.log10(p), starts))})

    scored = rows.select("block", "doc_id", "text").groupBy("block").cogroup(
        answers.select("block", "shard", "counts").groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from those not held out (six in seven)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = score_texts(docs.select("doc_id", "text"), fold != 2, fold == 3)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
