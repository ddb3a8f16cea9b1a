"""Line removal agrees with comparing every line with all earlier ones."""

import random

from panelcraft.llm import components, line_dedup, set_join
from panelcraft.llm.line_dedup import drop_repeated_lines, without_repeated_lines


def _set(line):
    return set(line.lower().split())


def _expected(texts):
    earlier, out = [], {}
    for doc_id in sorted(texts):
        kept = []
        for line in (texts[doc_id] or "").split("\n"):
            own = _set(line)
            if not any(own & s and 5 * len(own & s) >= 4 * len(own | s) for s in earlier):
                kept.append(line)
            earlier.append(own)
        out[doc_id] = "\n".join(kept)
    return out


def test_same_lines_as_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 70))] for _ in range(25)]
    texts = {1: "", 2: "\n\n", 3: "One\none\nOne two"}
    for i in range(10, 90):
        lines = []
        for _ in range(rng.randrange(1, 8)):
            words = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            lines.append(" ".join(words))
        texts[i] = "\n".join(lines)
    docs = spark.createDataFrame([*texts.items(), (0, None)], "doc_id long, text string")
    rows = {r.doc.doc_id: r.lines for r in without_repeated_lines(docs).collect()}
    assert rows.pop(0).text is None
    assert {i: r.text for i, r in rows.items()} == _expected(texts)
    assert all(r.kept + r.removed == len(texts[i].split("\n")) for i, r in rows.items())


def test_filter_keeps_columns(spark):
    line = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, f"{line}\nown words", 3, "a"), (2, line, 4, "b"), (3, f"new\n{line}", 5, None), (4, None, None, "d")],
        "doc_id long, text string, n_chars long, lines string")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{line}\nown words", 3: "new", 4: None}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_with_a_changed_word_match(spark):
    texts = {1: "all rights reserved by the owners of this site since 1998\na b c d",
             2: "all rights reserved by the owners of this site since 2004\na b c d e\na b c",
             3: "all rights waived by the makers of this site since 2004"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    kept = {r.doc.doc_id: r.lines.text for r in without_repeated_lines(docs).collect()}
    assert kept == {1: texts[1], 2: "a b c", 3: texts[3]}


def test_no_table_outgrows_the_lines(spark, monkeypatch):
    sizes = []

    def counted(df, label):
        table = components.stored(df, label)
        sizes.append(table.count())
        return table

    for module in (line_dedup, set_join):
        monkeypatch.setattr(module, "stored", counted)
    rng = random.Random(4)
    lines = [" ".join(rng.sample([f"w{i}" for i in range(200)], 20)) for _ in range(40)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0
    assert max(sizes) == len(lines)
