"""Hashes of every stretch of a given length in a text, and stretches chosen by content.

All lengths are bytes.  Equal stretches are chosen alike wherever they stand, so places that
share text can be found by comparing few of them.
"""

from __future__ import annotations

import numpy as np

from panelcraft.llm.shingles import _BYTES, _powers, mix

_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE, 1 << 17), _powers(pow(_BASE, -1, 1 << 64), 1 << 17)


class TextHashes:
    """Hashes of any stretch of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        up, self.down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * up[:n - 1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each place on."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n] + np.uint64(size))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n - width + 1], upto[width - 1:n])


def window_groups(hashes: TextHashes, size: int, mark: int, longest: int = 256) -> tuple[np.ndarray, ...]:
    """Neighbouring windows of ``size`` bytes that hold the same mark, the stretch of ``mark``
    bytes with the smallest hash: (marks, first window, the one after the last).

    Equal windows hold equal marks.  A group has at most ``longest`` windows.
    """
    marks = sliding_minimum(hashes.windows(mark), size - mark + 1)
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    first = np.flatnonzero(new)
    if len(marks) > longest and np.diff(first, append=len(marks)).max() > longest:
        since = np.arange(len(marks)) - np.repeat(first, np.diff(first, append=len(marks)))
        first = np.flatnonzero(since % longest == 0)
    return marks[first], first, np.append(first[1:], len(marks))


def holds_mark_twice(hashes: TextHashes, size: int, mark: int, marks: np.ndarray, first: np.ndarray,
                     last: np.ndarray) -> np.ndarray:
    """Whether each group of :func:`window_groups` holds its mark at two places.

    Only such groups can hold two equal windows, as in text that repeats a short phrase.
    """
    places = last - first + size - mark
    starts = np.cumsum(places) - places
    at = np.arange(places.sum()) + np.repeat(first - starts, places)
    return np.add.reduceat(hashes.windows(mark)[at] == np.repeat(marks, places), starts, dtype=np.int64) > 1
