"""Benchmark passages are found where a word-by-word search finds them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelcraft.llm import decontaminate
from panelcraft.llm.decontaminate import ItemFinder, covered_words, drop_contaminated, find_items

W = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _brute(text, items, window):
    words, hit, found = W.findall(_lower(text)), set(), set()
    for key, item in items:
        own = W.findall(_lower(item))
        for w in [own[i:i + window] for i in range(max(1, len(own) - window + 1))] if own else []:
            for i in range(len(words) - len(w) + 1):
                if words[i:i + len(w)] == w:
                    hit |= set(range(i, i + len(w)))
                    found.add(key)
    return len(words), hit, found


@pytest.mark.parametrize("window", [2, 3, 13])
def test_finder_matches_brute_force(window):
    rng = random.Random(window)
    make = lambda n: "".join(w + rng.choice([" ", "  ", "-", ".\n"]) for w in rng.choices(["a", "B", "é", "7", "Öl"], k=n))
    items = [(str(i), make(rng.randrange(8))) for i in range(12)] + [("x", "...")]
    finder = ItemFinder(items, window)
    for _ in range(200):
        text = make(rng.randrange(30))
        n, hits = finder.find(text)
        expected_n, hit, found = _brute(text, items, window)
        assert n == expected_n and {h["item_id"] for h in hits} == found
        assert {i for h in hits for i in range(h["first_word"], h["last_word"] + 1)} == hit
        for h in hits:
            inside = W.findall(_lower(text[h["start"]:h["end"]]))
            assert len(inside) == h["last_word"] - h["first_word"] + 1


def test_columns_and_filter(spark, monkeypatch):
    question = "which of these two long rivers flows through more countries on its way to the sea"
    items = spark.createDataFrame([(1, question), (2, question), (3, None), (4, "short one")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Q: {question.upper()}?", "a"), (2, None, "b"), (3, "", None), (4, "clean text " * 50 + "short one", "c")],
        "doc_id long, text string, n_words string")
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 5)  # one automaton for each item
    found = docs.select("doc_id", find_items("text", items).alias("f")).select(
        "doc_id", "f.*", covered_words(F.col("f.hits")).alias("n"))
    rows = {r.doc_id: r for r in found.collect()}
    assert {h.item_id for h in rows[1].hits} == {"1", "2"} and rows[1].n == 16
    assert (rows[2].n_words, rows[3].n_words, rows[2].n) == (0, 0, 0) and rows[4].n == 2
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4}
    assert drop_contaminated(docs, items.limit(0)).count() == 4
