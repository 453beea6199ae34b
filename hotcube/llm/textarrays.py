"""Texts as NumPy byte arrays: slices of bounded size, words, and substring hashes.

Arrow hands a string column over as one byte buffer with offsets, so a task
can hash every word or every window of thousands of texts with a few array
operations. All functions work on whole texts; slices bound only how many
texts are processed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text processed at once; the arrays derived from them take about 60 times as much.
SLICE_BYTES = 1 << 20

#: Bytes from which substrings get a cryptographic digest.
_LONG = 512
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of at most ``rows`` rows holding about ``size`` bytes of text.

    Text ``i`` of a run is ``bytes[offsets[i]:offsets[i + 1]]``; a NULL text is
    empty. A text longer than ``size`` forms a run of its own.
    """
    for batch in batches:
        col = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(col):
            continue
        offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset : col.offset + len(col) + 1]
        data = np.frombuffer(col.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(col):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
            hi = min(hi, lo + rows) if rows else hi
            yield batch.slice(lo, hi - lo), data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            lo = hi
        # An idle worker would otherwise keep the room of the batches it has read.
        pa.default_memory_pool().release_unused()


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return _ASCII_LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text) of the runs of non-white-space bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text boundary ends a word even where no white space stands between the texts.
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    starts = np.flatnonzero(starts[: len(data)])
    ends = np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base % 2**64, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


class PrefixHash:
    """Polynomial prefix hashes of a byte array: the hash of any substring in O(1).

    Arithmetic is modulo 2**64; the odd base has an inverse, which moves a
    substring's hash to position 0, so equal substrings have equal hashes.
    """

    def __init__(self, data: np.ndarray, base: int = _BASE):
        n = len(data)
        self._data = data
        self._inverse = _power(f"i{base}", pow(base, -1, 2**64), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(f"p{base}", base, n), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of substrings, spread over all bits.

        From about a thousand bytes on, texts can be built that have equal polynomial hashes under
        any odd base, so long substrings are hashed by BLAKE2 instead.
        """
        found = mix(self.of(starts, ends))
        for i in np.flatnonzero(ends - starts >= _LONG):
            found[i] = int.from_bytes(blake2b(self._data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
        return found
