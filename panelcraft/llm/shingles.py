"""Word and shingle hashes of texts, computed with array operations.

Words are the runs between ASCII white space, A-Z lower-cased.  A shingle is a run of
consecutive words; a text with fewer words is a single shingle.  Hashes have 64 bits and
depend only on the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_LOWER = bytes(range(256)).lower()
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_PIECE = 1 << 18
#: Characters and number of short texts that are handled together; longer texts stand alone.
BLOCK_CHARS, BLOCK_TEXTS = 150_000, 1000


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def _piece_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    n = len(codes)
    up, down = (_UP, _DOWN) if n <= _PIECE else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
    inside = np.concatenate(([False], ~_SPACE[codes], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * up[:n], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the byte at which it starts in the UTF-8 text."""
    data = (text if isinstance(text, bytes) else (text or "").encode()).translate(_LOWER)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + _PIECE
        if end < len(data):  # cut long texts at white space
            cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            end = cut + 1 if cut >= at else len(data)
        found, places = _piece_words(data[at:end])
        hashes.append(found)
        starts.append(places + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in text order; fewer words are one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n, total = len(words) - size + 1, np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[i:i + n]
    return mix(total + np.uint64(size))


def in_groups(group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` with the places of each group together, groups ascending, else unchanged."""
    group = group[order]
    small = len(group) and group.max() < 1 << 16  # 16-bit numbers are sorted in linear time
    return order[np.argsort(group.astype(np.uint16) if small else group, kind="stable")]


def distinct_shingles(words: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each group of words: group numbers and hashes, sorted by both.
    ``group`` numbers the group of each word and never falls."""
    if not len(words):
        return np.zeros(0, np.int64), words
    whole = group[:len(words) - size + 1] == group[size - 1:] if len(words) >= size else np.zeros(0, bool)
    groups, hashes = [group[:len(whole)][whole]], [shingle_hashes(words, size)[:len(whole)][whole]]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    lengths = np.diff(first, append=len(words))
    for n in range(1, size):
        begin = first[lengths == n]
        if len(begin):
            groups.append(group[begin])
            hashes.append(shingle_hashes(words[begin[:, None] + np.arange(n)].T, n)[0])
    group, found = np.concatenate(groups), np.concatenate(hashes)
    order = in_groups(group, np.argsort(found))
    group, found = group[order], found[order]
    new = np.concatenate(([True], (group[1:] != group[:-1]) | (found[1:] != found[:-1])))
    return group[new], found[new]


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8 and in order, short ones several at a time; null is empty."""
    held, chars = [], 0
    for text in texts:
        if held and (chars + len(text or "") > BLOCK_CHARS or len(held) == BLOCK_TEXTS):
            yield held
            held, chars = [], 0
        held.append((text or "").encode())
        chars += len(text or "")
    if held:
        yield held


def text_shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: numbers of the texts and hashes, sorted by both."""
    words, starts = word_hashes(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return distinct_shingles(words, np.searchsorted(ends, starts, "right"), size)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of a text, sorted by hash."""
    return np.unique(shingle_hashes(word_hashes(text)[0], size))
