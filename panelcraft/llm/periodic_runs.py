"""Finds stretches of text that repeat with a period: a word, phrase or passage said over and over.

A run of period q agrees with itself q words further on for at least three periods.  Windows
of that guaranteed length are indexed, for periods from 1 up, then from 2, 4, 8 and so on with
windows twice as long.  Two neighbouring places of a window in one text are a seed; it is
extended along its diagonal, the places that lie one period apart, as far as the words agree.
A table of how far each period has been followed keeps a run's other seeds from being extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least so often, and at least so many words.
REPEATS, LEAST_WORDS = 4, 6
#: Texts are searched together up to so many words; a longer text is searched by itself.
BLOCK_WORDS = 50_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """At how many places from the first on two arrays agree."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = np.flatnonzero(a[at:min(n, at + step)] != b[at:min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def _recurring(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key occurs again, each key's together and ascending, and a number for each key."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    again = ~(new[1:] & new[:-1])
    return places[again], np.cumsum(new[:-1])[again]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    Each has its smallest period and ends where the next word would break it.  Texts that
    share no word number can stand in one sequence: no run crosses from one to the next.
    """
    n, runs, least, size = len(words), [], 1, 3
    if n < LEAST_WORDS:
        return runs
    # Windows of three words, first two words and then the third.
    number = np.zeros(n + 1, np.int64)
    pairs = words[:-1] * (words.max() + 1) + words[1:]
    places, numbers = _recurring(pairs, np.arange(n - 1))
    places, numbers = places[places < n - 2], numbers[places < n - 2]
    places, numbers = _recurring(numbers * (words.max() + 1) + words[places + 2], places)
    while len(places):
        lag = np.diff(places)
        seed = np.flatnonzero((numbers[1:] == numbers[:-1]) & (lag >= least) & (lag < 2 * least))
        start, lag = places[seed], lag[seed]
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        first = np.ones(len(start), bool)  # seeds in a row lie on the same stretch
        first[1:] = (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + 1)
        followed: dict[int, int] = {}
        for i, q in zip(start[first].tolist(), lag[first].tolist()):
            if i < followed.get(q, 0):
                continue
            left = _agreement(words[:i][::-1], words[:i + q][::-1]) if i else 0
            right = i + size + _agreement(words[i + size:], words[i + size + q:])
            followed[q] = right
            length = right + q - (i - left)
            if length >= max(LEAST_WORDS, REPEATS * q):
                runs.append((i - left, length, q))
        # Windows twice as long consist of two of these that both recur.
        number[:] = 0
        number[places] = numbers
        places = places[places + size < n]
        places = places[number[places + size] > 0]
        if len(places):
            places, numbers = _recurring(number[places] * (number.max() + 1) + number[places + size], places)
        least, size = 2 * least, 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, keeping only the first period of every run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, several short texts at a time."""
    held, n = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
        if held and n + len(words) > BLOCK_WORDS:
            yield held
            held, n = [], 0
        held.append(words)
        n += len(words)
    if held:
        yield held


def _runs_of_each(block: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, found together: every text has its own word numbers."""
    numbers, starts, seen = [], [], 0
    for words in block:
        starts.append(len(numbers))
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(word, seen + len(known)) for word in words]
        seen += len(known)
    found: list[list[tuple[int, int, int]]] = [[] for _ in block]
    runs = find_runs(np.array(numbers, np.int64))
    # Of texts with the same start all but the last are empty.
    texts = np.searchsorted(starts, [run[0] for run in runs], "right") - 1
    for text, (start, length, period) in zip(texts.tolist(), runs):
        found[text].append((start - starts[text], length, period))
    return found


def periodic_runs(text: str | Column) -> Column:
    """Struct of ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the text's words without a run's repeats, joined by single spaces.

    Words are what stands between ASCII white space.  Null counts as the empty text, which
    has no runs and collapses to the empty text.  Texts are searched whole.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts = [], []
            for block in _blocks(batch):
                found = _runs_of_each(block)
                runs += [[dict(zip(("start", "length", "period"), run)) for run in each] for each in found]
                texts += map(without_repeats, block, found)
            yield pa.StructArray.from_arrays([pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                             ["runs", "collapsed"])

    return search(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its most repetitive one, and digests of all runs
    and of the collapsed text.

    The most repetitive run has the greatest length / period, then the smallest start and
    period; without a run its columns are null.  Repeated rows are reported as often as they
    occur; other columns of ``docs`` are ignored.
    """
    found = docs.select("doc_id", periodic_runs("text").alias("r")).select("doc_id", "r.*")
    # Cross products compare the fractions exactly; runs come by start and period.
    top = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("top", F.when(F.size("runs") > 0, top))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
