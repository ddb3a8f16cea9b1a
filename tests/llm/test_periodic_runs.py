"""Runs agree with a plain search that tries every start and period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm.periodic_runs import find_runs, periodic_runs, run_report


def every_run(words):
    """All runs by brute force: for each period, each stretch in which words that far apart agree."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            phrase = [rng.randrange(4) for _ in range(rng.randrange(1, 12))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (phrase * 8)[:rng.randrange(len(phrase) * 8)]
        assert find_runs(np.array(words, np.int64)) == every_run(words), words


def report(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    return [r for r in run_report(docs).orderBy("doc_id").collect()]


def test_report_of_odd_texts(spark):
    rows = report(spark, [None, "", " \n ", "a a a a a a", "a b a b a b a b\tx x x x x x x x", "Word word " * 4, "a b c " * 30_000])
    assert [r.n_runs for r in rows] == [0, 0, 0, 1, 2, 1, 1]
    assert (rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (None,) * 4
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[4][2:6] == (8, 8, 1, 8000)
    assert rows[4].runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert rows[4].collapsed_sha256 == hashlib.sha256(b"a b x").hexdigest()
    assert rows[5].period == 2
    assert rows[6][2:6] == (0, 90_000, 3, 30_000_000)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "no no no no no no")] * 3, "doc_id long, text string")
    assert [r.n_runs for r in run_report(docs).collect()] == [1, 1, 1]
    assert run_report(docs.limit(0)).collect() == []


@pytest.mark.parametrize("gap", ["\u00a0", "\u2003", "\x1c", "\x85"])
def test_only_ascii_white_space_parts_words(spark, gap):
    df = spark.createDataFrame([(f"a{gap}" * 8,)], "text string")
    assert df.select(F.size(periodic_runs("text")["runs"]).alias("n")).first().n == 0
