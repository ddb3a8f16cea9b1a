"""Language-model counts and scores against a direct calculation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcraft.llm import language_model
from panelcraft.llm.language_model import document_scores, score_texts


@pytest.mark.parametrize("block_bytes", [6_000_000, 300])
def test_counts_and_base_score(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["The", "the", "cat", "sat", "é", f"w{i}"], k=rng.randrange(1, 20))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0, F.col("doc_id") % 3 == 1).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total = sum(counts.values())
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_beats_unigram_on_held_out_texts(spark, data_dir):
    scored = document_scores(spark, f"{data_dir}/sf0.01")
    sums = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert sums[2] > 50 and sums[0] > sums[1] * 0.95


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True), F.lit(False)).count() == 0
