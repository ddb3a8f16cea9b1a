"""The n-gram join finds exactly the links that comparing all pairs finds."""

import random

import pytest

from panelcraft.llm import shingles
from panelcraft.llm.ngram_join import describe_documents, keep_one_of_each_group, similar_groups
from panelcraft.llm.set_join import shared_members


def _sets(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(texts, size, percent):
    sets, root = {i: _sets(t, size) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]) and root[j] > root[i]:
                    root[j], changed = root[i], True
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, size, percent):
    rng = random.Random(size)
    base = [[f"w{rng.randrange(400)}é" for _ in range(rng.randrange(1, 120))] for _ in range(8)]
    common = [f"c{i}" for i in range(40)]
    texts = {1: None, 2: "", 3: "  \n", 4: "One", 5: "one", 6: "One two", 7: "one\ttwo\n"}
    for i in range(10, 170):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        if rng.random() < 0.3:
            words += common
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, size, percent).collect()}
    assert got == _groups(texts, size, percent)


def test_filter_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text, "a"), (3, text + " more", "b"), (9, "other text", None), (7, None, "c")],
                                 "doc_id long, text string, n string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 7, 9}
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_phrases_of_few_texts_are_not_compared(spark):
    phrase = " ".join(f"p{i}" for i in range(30))
    texts = [(i, " ".join(f"t{i}w{k}" for k in range(60)) + " " + phrase) for i in range(4)]
    sets = describe_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), 4, 85)
    assert shared_members(sets, sets).count() == 0


def test_word_hashes_follow_words(monkeypatch):
    text = "Aa bB\tcc  É é\x0bx " * 40
    words = [w.lower() for w in text.encode().split()]
    short, starts = shingles.word_hashes(text)
    assert [text.encode().lower()[s:].split()[0] for s in starts] == words
    assert len(set(short.tolist())) == len(set(words)) == 6
    monkeypatch.setattr(shingles, "_PIECE", 10)
    assert (shingles.word_hashes(text)[0] == short).all()
