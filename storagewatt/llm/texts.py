"""Helpers for tasks that work on Arrow batches of texts: bounded slices, byte buffers and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of ``batch`` holding about ``size`` bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_list(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts as Python strings, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the column in one array, and each row's offsets into it (null: no bytes)."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * BASE)


class RangeHasher:
    """64-bit hashes of any ranges of a sequence of numbers, from one running sum over it.

    A range's hash depends only on what it holds. Equal ranges hash alike wherever they lie.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(self._powers):
            size = 1 << int(len(values) + 1).bit_length()
            for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RangeHasher, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHasher:
        return cls(BYTE_VALUES[data])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` bytes, by start."""
        n = max(0, len(self.sums) - width)
        return mix64((self.sums[width : width + n] - self.sums[:n]) * self._inverses[:n])


#: ASCII white space, by byte value.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


#: Bytes that no letter holds: ASCII other than A-Z and a-z.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = False


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are no separators; no run crosses a text's border."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    first[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, with A-Z in lower case, and each text's bounds among them."""
    starts, ends = word_bounds(data, offsets, separators)
    return RangeHasher.of_bytes(LOWER[data]).ranges(starts, ends), np.searchsorted(starts, offsets)


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as the one shingle; one without
    words has none.
    """
    words, edges = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * BASE + words[k : k + len(runs)]
    runs = mix64(runs)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = mix64(short * BASE + words[k : k + 1])
            yield short
        else:
            yield np.zeros(0, np.uint64)
