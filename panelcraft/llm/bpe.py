"""Byte-pair merging shared by the token counter and the encoder.

A tokenizer file is read once where the job is planned and travels to the tasks as
plain data, so executors need no access to the folder it came from.
"""

from __future__ import annotations

import heapq
import json
import os

import regex


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> dict:
    """Merges in rank order, vocabulary and special strings of a BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"merges": merges, "vocab": model["vocab"],
            "special": {t["content"]: t["id"] for t in spec["added_tokens"]}}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def special_pattern(special) -> regex.Pattern | None:
    """Matches any special string, the longest first where several begin."""
    found = sorted(special, key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, found))) if found else None


def merge_symbols(symbols: list, ranks: dict) -> int:
    """Merge adjacent symbols in place, lowest rank first and leftmost among equals.

    The symbols form a doubly linked list over their positions; a heap holds the ranked
    adjacent pairs.  An entry is stale, and skipped, when its pair has changed since it
    was pushed.  A symbol swallowed by its left neighbour becomes None.  Returns the
    number of merges.
    """
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            heap.append((rank, i))
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            rank = ranks.get((symbols[i], symbols[k]))
            if rank is not None:
                heapq.heappush(heap, (rank, i))
        h = before[i]
        if h >= 0:
            rank = ranks.get((symbols[h], symbols[i]))
            if rank is not None:
                heapq.heappush(heap, (rank, h))
    return merges


class WordCache(dict):
    """Results by word, computed on first use.  It starts afresh when full, so a task's
    memory stays bounded however many different words it meets."""

    def __init__(self, compute, entries: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[word] = value
        return value
