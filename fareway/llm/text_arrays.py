"""Words and word hashes of many texts at once, from their UTF-8 bytes.

Arrow keeps a column of texts as one byte buffer with offsets. These helpers
work on that buffer with numpy, a block of rows at a time, so no Python string
is made per word and memory follows the block, not the batch. A single text
larger than a block is a block of its own.

Hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Maps A-Z to a-z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

AS_IS = np.arange(256, dtype=np.uint8)

#: White space: the blank and the characters from tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, bytes, and the rows' offsets into them.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of one block: where each starts and ends, and the row it belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE, fold: np.ndarray = FOLD) -> None:
        self.data, self.offsets = fold[data], offsets
        inside = ~separator[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        tails = offsets[1:][offsets[1:] > 0] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: The words of row i are bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.start, offsets)
        self._sums: np.ndarray | None = None

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A hash of the bytes from each start to each end, words by default, with A-Z lower-cased unless told otherwise."""
        start, end = self.start if start is None else start, self.end if end is None else end
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(self.data)), out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * _powers_of(_BACK, len(self.data) + 1)[start])

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """Per row, the sorted distinct hashes of its runs of ``width`` words.

        A row of fewer words has one, of all its words; one without words has none.
        """
        words = self.hashes()
        tail = np.concatenate([words, np.zeros(width, np.uint64)])
        whole, partial = np.zeros(len(words), np.uint64), {}
        for j in range(width):
            for i in np.flatnonzero(self.count == j) if j else ():
                partial[int(i)] = mix(whole[self.bounds[i] : self.bounds[i] + 1] + np.uint64(j))
            whole = whole * np.uint64(_BASE) + tail[j : j + len(words)]
        whole = mix(whole + np.uint64(width)).view(np.int64)
        for i, (a, b) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True)):
            if b - a >= width:
                yield np.unique(whole[a : b - width + 1])
            else:
                yield partial[i].view(np.int64) if b > a else np.zeros(0, np.int64)
