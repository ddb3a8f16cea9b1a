"""Language identification for texts that may mix languages.

Each language has a character-trigram distribution, counted from labelled documents.  A
text is a mixture: every word comes from one of its languages, and expectation-
maximisation estimates their proportions.  The set of languages is the one with the
highest likelihood after a penalty for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = regex.compile(r"\p{L}+")
BUCKETS = 1 << 17
#: About so many labelled documents of each language are counted, at most.
SAMPLE_PER_LANGUAGE = 3000
#: Words of a text that are looked up at once.
CHUNK_WORDS = 50_000
UNKNOWN = "und"
#: A text is in no known language if its log-likelihood per trigram lies this far below that of
#: usual text of its nearest language, and by EVIDENCE in all, which a few odd words do not reach.
UNLIKELY, EVIDENCE = 3.0, 20.0


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each character trigram of the words with their borders, and each word's
    first trigram."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    buckets = ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(BUCKETS)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return buckets, np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            words = WORDS.findall(text.lower())
            for i in range(0, len(words), CHUNK_WORDS):
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(_trigrams(words[i:i + CHUNK_WORDS])[0], minlength=BUCKETS)
    for lang, own in totals.items():
        seen = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
            ["lang", "bucket", "n"])


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities (buckets x languages).

    ``labelled`` has doc_id, text and lang.  A sample by hash of doc_id, of about
    SAMPLE_PER_LANGUAGE documents each, is counted; the result on the driver has at most
    BUCKETS rows a language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (
        lang, min(1.0, SAMPLE_PER_LANGUAGE / n)))), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    counts = (labelled.where(place < share).select("lang", "text")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[counts["bucket"], [langs.index(x) for x in counts["lang"]]] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(like: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Proportions of the columns in the words (rows) by expectation-maximisation, and the
    log-likelihood.  ``like`` holds each word's log-likelihood by language."""
    top = like.max(axis=1, keepdims=True)
    p = np.exp(like - top)
    share = np.full(like.shape[1], 1 / like.shape[1])
    for _ in range(rounds):
        before, each = share, p @ share
        share = share * ((1 / each) @ p) / len(p)
        if abs(share - before).max() < 1e-3:
            break
    return share, float(np.log(p @ share).sum() + top.sum())


def usual_likelihood(table: np.ndarray) -> np.ndarray:
    """Log-likelihood per trigram that the texts a model has counted have in their own language."""
    chance = np.exp(table.astype(np.float64))
    counted = chance - chance.min(axis=0)
    return (counted * table).sum(axis=0) / np.maximum(counted.sum(axis=0), 1e-300)


def identify(text: str | None, langs: list[str], table: np.ndarray) -> tuple[str, float, list[str]]:
    """Main language, its share of the words, and all languages of the text, main first."""
    return _identify(text, langs, table, np.zeros(len(langs)))[:3]


def _identify(text: str | None, langs: list[str], table: np.ndarray,
              usual: np.ndarray) -> tuple[str, float, list[str], float]:
    """As :func:`identify`, then how far the text's log-likelihood per trigram is sure to lie
    below the ``usual`` one of its main language."""
    words = WORDS.findall(text.lower()) if text else []
    if not words or not langs:
        return UNKNOWN, 0.0, [], 0.0
    like, trigrams = [], 0
    for i in range(0, len(words), CHUNK_WORDS):
        buckets, starts = _trigrams(words[i:i + CHUNK_WORDS])
        like.append(np.add.reduceat(table[buckets], starts, axis=0))
        trigrams += len(buckets)
    like = np.concatenate(like).astype(np.float64)
    share, _ = _mixture(like)
    order = np.argsort(-share, kind="stable")
    penalty = 3 + np.log(len(words))
    first = int(np.argmax(like.sum(axis=0)))
    chosen, best, shares = [first], like[:, first].sum(), np.ones(1)
    for lang in (int(x) for x in order if x != first):
        trial, found = _mixture(like[:, [*chosen, lang]])
        if found - best <= penalty:
            break
        chosen, best, shares = [*chosen, lang], found, trial
    main = int(np.argmax(shares))
    ranked = [langs[chosen[i]] for i in np.argsort(-shares, kind="stable")]
    below = usual[chosen[main]] - (best + EVIDENCE) / trigrams
    return langs[chosen[main]], float(min(1.0, shares[main])), ranked, max(0.0, float(below))


def language(text: str | Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Struct of ``lang_pred``, ``score`` (its share of the text, 0 to 1), ``langs`` and
    ``unlikely``: how far the text's log-likelihood per trigram is sure to lie below the usual
    one.  Above UNLIKELY, the text is in none of the languages.

    A null text, or one without a letter, is ``und`` with score 0 and no languages.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, langs array<string>, unlikely double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs, table = shared.value
        usual = usual_likelihood(table)
        for batch in batches:
            found = [_identify(t.as_py(), langs, table, usual) for t in batch]
            columns = list(zip(*found)) or [(), (), (), ()]
            kinds = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.float64())
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["lang_pred", "score", "langs", "unlikely"])

    return predict(text)


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold, from the CRC-32 of its identifier as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: predicted language and share; fold 0 is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(fold() != 0))
    return docs.select("doc_id", (fold() == 0).alias("held_out"),
                       language("text", model).alias("l")).select("doc_id", "held_out", "l.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents written in a language the model knows; columns unchanged.

    Learns from the documents' own labels.  Texts that are null or hold no letter go, and so do
    those that every known language makes far less likely than its own texts: other languages
    and random letters.  Without any label, every text with a letter stays.
    """
    model = fit(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language("text", model).alias("l"))
    return found.where((F.col("l.lang_pred") != UNKNOWN) & (F.col("l.unlikely") <= UNLIKELY)).select("doc.*")
