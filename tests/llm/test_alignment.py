"""Alignments and corpus-wide link counts agree with a plain comparison of byte ranges."""

import hashlib
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from panelcraft.llm import alignment
from panelcraft.llm.bpe import tokenizer_file

TEXTS = [None, "", "The cat sat on the mat, unbelievably.", "naïve façade — 日本語 😀😀 ١٢٣", "a\n\n\tb   c  ",
         "x" * 900, "<|endoftext|> <s> is plain text", "▁ is no space", "The cat sat on the mat, unbelievably.",
         "antidisestablishmentarianism " * 60]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def ranges(ends):
    return list(zip([0, *ends], ends))


def overlaps(a, b):
    return [(i, j) for i, (s, e) in enumerate(ranges(a)) for j, (t, f) in enumerate(ranges(b)) if s < f and t < e]


def test_align_matches_all_pairs_of_ranges():
    rng = random.Random(8)
    for _ in range(2000):
        n = rng.randrange(1, 60)
        shared = rng.random()
        a, b = ([k for k in range(1, n) if rng.random() < density] for density in (0.6, 0.6))
        b = sorted({k for k in a if rng.random() < shared} | {k for k in b if rng.random() > shared})
        a, b = [*a, n], [*b, n]
        common = [(a.index(k) + 1, b.index(k) + 1) for k in sorted(set(a) & set(b))]
        expected = [(i, k, j, m) for (i, j), (k, m) in zip([(0, 0), *common], common) if (k - i, m - j) != (1, 1)]
        found = alignment.align(a, b)
        assert found == expected
        assert [p for g in found for p in alignment.overlaps(a, b, g)] == [
            (x, y) for x, y in overlaps(a, b) if any(i <= x < k for i, k, _, _ in expected)]


def figures(tokens, text):
    """Identifiers, links and written groups of a text from all pairs of byte ranges."""
    a, b = tokens.encode(text)
    ends = tokens.ends(a, b)
    common = sorted(set(ends[0]) & set(ends[1]))
    groups, i, j = [], 0, 0
    for k in common:
        x, y = ends[0].index(k) + 1, ends[1].index(k) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        i, j = x, y
    return a, b, [(a[x], b[y]) for x, y in overlaps(*ends)], groups


def test_documents_match_plain_counts(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 50)  # so that pairs recur in several blocks
    tokens = alignment.TokenPair(*alignment._read(*files))
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    plain = [figures(tokens, text) for text in TEXTS]
    counts = Counter(link for _, _, links, _ in plain for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = alignment.align_documents(docs.selectExpr("*", "1 AS block", "2 AS pair"), *files).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        a, b, links, groups = plain[r.doc_id]
        assert a == [] or a == library.encode(" " + TEXTS[r.doc_id], add_special_tokens=False).ids
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256] == [
            len(a), len(b), len(groups), len(links), digest]
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    assert plain[7][0] == [] and plain[2][0]


def test_groups_cover_the_text_and_empty_table(spark, files):
    df = spark.createDataFrame([(t,) for t in TEXTS[:5]], "text string")
    tokens = alignment.TokenPair(*alignment._read(*files))
    for text, groups in df.select("text", alignment.token_groups("text", *files).alias("g")).collect():
        for group in groups:
            assert b"".join(tokens.bytes_a[i] for i in group.a) == b"".join(tokens.bytes_b[i] for i in group.b)
        spelled = b"".join(tokens.bytes_a[i] for g in groups for i in g.a).decode()
        assert spelled == (f" {text}" if text else "")
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
