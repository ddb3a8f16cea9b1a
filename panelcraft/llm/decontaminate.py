"""Benchmark decontamination: find passages of benchmark items inside documents.

Texts are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII
characters.  One Aho-Corasick automaton holds every window of consecutive item words; a
document's words pass through it once, and matches are mapped back to character offsets
of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks every other ASCII byte that is no digit or letter.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Benchmark words per automaton; more items than that are searched by further automata.
AUTOMATON_WORDS = 200_000
HITS = "array<struct<item_id:string,first_word:int,last_word:int,start:int,end:int>>"


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode().translate(_FOLD).split()


class ItemFinder:
    """Finds windows of ``window`` consecutive item words; a shorter item is one window.

    Each distinct item word becomes one character, so a document turns into a string as
    long as its words, in which every match position is a word position.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            coded = "".join(map(self._code, words_of(text)))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[i:i + window]].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for coded, ids in owners.items():
            self.automaton.add_word(coded, (len(coded), sorted(ids)))
        if owners:
            self.automaton.make_automaton()
        else:
            self.automaton = None

    def _code(self, word: bytes) -> str:
        n = len(self.codes) + 1
        return self.codes.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def find(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and per item the runs of words that its windows cover."""
        words = words_of(text)
        if not self.automaton or not words:
            return len(words), []
        coded = "".join(map(self.codes.get, words, repeat("\0")))
        runs: dict[str, list[list[int]]] = defaultdict(list)
        for last, (length, ids) in self.automaton.iter(coded):
            first = last - length + 1
            for item_id in ids:
                own = runs[item_id]
                while own and first <= own[-1][1] + 1:  # matches come by their last word
                    first = min(first, own.pop()[0])
                own.append([first, last])
        if not runs:
            return len(words), []
        spans = [m.span() for m in WORD.finditer(text)]
        return len(words), [
            {"item_id": i, "first_word": a, "last_word": b, "start": spans[a][0], "end": spans[b][1]}
            for i, own in sorted(runs.items()) for a, b in own]


def _slices(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items in slices of bounded size, one slice on the driver at a time."""
    held, size = [], 0
    chosen = items.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull())
    for key, value in chosen.distinct().toLocalIterator():
        n = len(words_of(value))
        if held and size + n > AUTOMATON_WORDS:
            yield held
            held, size = [], 0
        held.append((str(key), value))
        size += n
    yield held


def _searcher(items: Broadcast, window: int):
    """A column function that searches texts for one slice of the items."""
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
        [("item_id", pa.string()), *((k, pa.int32()) for k in (
            "first_word", "last_word", "start", "end"))])))])

    @F.arrow_udf(f"n_words long, hits {HITS}")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ItemFinder(items.value, window)
        for batch in batches:
            rows = (finder.find(t.as_py() or "") for t in batch)
            yield pa.array([{"n_words": n, "hits": hits} for n, hits in rows], kind)

    return search


def find_items(text: str | Column, items: DataFrame, item_id: str = "item_id",
               item_text: str = "text", window: int = 13) -> Column:
    """Struct of ``n_words`` and ``hits``: per benchmark item found in the text, the runs
    of words its windows cover, with character offsets into the original text.

    Null or wordless texts have no words and no hits.  Items without words are never
    found; items with equal text are all reported.
    """
    column = F.col(text) if isinstance(text, str) else text
    context = items.sparkSession.sparkContext
    found = [_searcher(context.broadcast(part), window)(column)
             for part in _slices(items, item_id, item_text)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"),
                    F.concat(*(f["hits"] for f in found)).alias("hits"))


def covered_words(hits: Column) -> Column:
    """How many words lie inside any of the hits; overlaps count once."""
    runs = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"], h["last_word"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(runs, start, lambda a, r: F.struct(
        (a["n"] + F.greatest(F.lit(0), r["last_word"] - F.greatest(a["last"], r["first_word"] - 1))
         ).cast("long").alias("n"),
        F.greatest(a["last"], r["last_word"]).alias("last")), lambda a: a["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found, the verdict."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = docs.select("doc_id", find_items("text", items).alias("f"))
    ids = F.array_sort(F.array_distinct(F.col("f.hits.item_id")))
    counted = found.select("doc_id", "f.n_words", covered_words(F.col("f.hits")).alias("n_hit"),
                           ids.alias("ids"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "ids"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without those that hold too much benchmark text; columns unchanged."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), find_items("text", items).alias("f"))
    hit = is_contaminated(covered_words(F.col("f.hits")), F.col("f.n_words"))
    return found.where(~hit).select("doc.*")
