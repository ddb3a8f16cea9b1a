"""Removed bytes agree with a plain count of every string."""

import random
from collections import Counter

import numpy as np
import pytest

from panelcraft.llm import suffix_dedup as S


def plain(texts, least):
    """The kept bytes of each text, from a count of all its strings of that length."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    kept = []
    for d in data:
        drop = set()
        for i in range(len(d) - least + 1):
            if counts[d[i:i + least]] > 1:
                drop.update(range(i, i + least))
        kept.append((bytes(b for i, b in enumerate(d) if i not in drop),
                     sum(i in drop and i - 1 not in drop for i in range(len(d)))))
    return kept


def test_recurring_windows_match_a_count():
    rng = random.Random(4)
    for _ in range(300):
        least = rng.choice([1, 3, 8, 20])
        pieces = [bytes(rng.choices(b"ab\0", k=rng.randrange(1, 60))) for _ in range(rng.randrange(1, 8))]
        pieces += rng.choices(pieces, k=rng.randrange(3))
        ends = np.repeat(np.cumsum([len(p) for p in pieces]), [len(p) for p in pieces])
        found = S.recurring_windows(np.frombuffer(b"".join(pieces), np.uint8), ends, least)
        counts = Counter(p[i:i + least] for p in pieces for i in range(len(p) - least + 1))
        assert found.tolist() == [i + least <= len(p) and counts[p[i:i + least]] > 1 for p in pieces for i in range(len(p))]


def check(spark, texts, least):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    rows = S.remove_repeats(docs.repartition(3), least).orderBy("doc_id").collect()
    assert [(bytes(r.kept), len(r.removed)) for r in rows] == plain(texts, least)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in rows)


@pytest.mark.parametrize("shard_bytes", [4000, 2_000_000])
def test_documents_match_a_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(S, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(S, "MARK", 10)
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcdefgh é日\n", k=rng.randrange(20, 160))) for _ in range(12)]
    texts = ["".join(rng.choice([rng.choice(passages), "".join(rng.choices("abcdefgh ", k=rng.randrange(50)))])
                     for _ in range(rng.randrange(8))) for _ in range(60)]
    texts += [texts[3], texts[3], None, "", "short", "ab" * 700, "ab" * 300, "z" * 2000, passages[0][5:60] + "!"]
    check(spark, texts, 40)


def test_phrase_said_over_and_over_in_one_text(spark):
    # Made up for the test: each phrase stands in one text only.
    texts = ["z" * 199, "y" * 201, "Once more. " * 19, "before " + "again, " * 35 + "after", "x" * 120 + "w" * 120]
    check(spark, texts, 200)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" + "abc" * 70), (1, "x" + "abc" * 70), (None, "y" * 199)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in S.remove_repeats(docs).collect()) == [0, 0, 199]
    assert S.remove_repeats(docs.limit(0)).collect() == []
