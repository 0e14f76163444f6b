"""Words of many texts at once, as byte positions and 64-bit hashes in numpy.

An Arrow text column keeps all its texts in one buffer. The functions here find
the words of a whole block of texts with array operations on that buffer, so a
task spends nanoseconds a byte and builds no Python object per word. Blocks hold
about ``BLOCK_BYTES`` of text; one longer text is a block of its own, so memory
follows the longest text and not the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_codes = np.arange(256)
#: Bytes of words that end at ASCII white space only (tab to carriage return, space).
NOT_SPACE = ~(((_codes >= 9) & (_codes <= 13)) | (_codes == 32))
#: Bytes of words made of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = (((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90))
                | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128))
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, kept between calls."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 2)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i are
    those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                 lower: bool) -> None:
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        before, after = inside[:-2].copy(), inside[2:].copy()
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        before[edge], after[edge - 1] = False, False
        here = inside[1:-1]
        self.start = np.flatnonzero(here & ~before)
        self.end = np.flatnonzero(here & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes anywhere."""
        up, down = _power_tables(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start])

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        return self.span_hashes(self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Indexes of the words at which ``size`` words of one text begin."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self)) + size <= last)

    def bytes(self, i: int) -> bytes:
        """The words of text i joined by single spaces."""
        a, b = self.offsets[i], self.offsets[i + 1]
        return b" ".join(self.data[a:b].tobytes().split())


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= _STEP
        out += hashes[j:n + j]
    return mix(out)


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in one of the windows that begin at ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def blocks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
           lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """Split a text column into blocks: first text, last text (exclusive), words.

    A null text has no words. Every text lies whole in one block.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, buffer = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to, Words(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at], word_bytes, lower)
        at = to
