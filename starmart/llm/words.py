"""Words, lines and hashes of whole Arrow batches of texts, without a Python loop per word.

A word is a longest run of bytes other than the blank characters 0x20 and
0x09-0x0D. Texts of a batch are laid end to end in one UTF-8 buffer, each closed by
a newline, and all positions refer to that buffer. NULL counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts worked on at once, in bytes; one longer text is still taken whole.
SLICE_BYTES = 4 << 20
# Stretch of the buffer hashed at once: its running sums stay in the processor's cache.
_STRETCH = 1 << 17

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20240611))
_BYTE_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_ORDER = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, _STRETCH), "down": _powers(pow(_BASE, -1, 1 << 64), _STRETCH)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces with at most ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


class Words:
    """The words of a batch of texts: ``start`` and ``end`` positions, and ``first``,
    the number of words before each text (one entry more than there are texts).

    ``blank`` marks the byte values that part words; a newline must be among them."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, blank: np.ndarray = _BLANK):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        kind = pa.large_string()
        closed = pc.binary_join_element_wise(
            pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
        _, offsets, data = closed.buffers()
        self.text_start = np.frombuffer(offsets, dtype=np.int64)[closed.offset:closed.offset + len(closed) + 1]
        self.data = (np.frombuffer(data, dtype=np.uint8)[:self.text_start[-1]]
                     if len(closed) else np.zeros(0, dtype=np.uint8))
        blank = blank[self.data]
        change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if len(blank) and not blank[0]:
            change = np.concatenate(([0], change))
        self.start, self.end = change[0::2], change[1::2]
        self.first = np.searchsorted(self.start, self.text_start)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        return self.span_hashes(self.start, self.end, fold_case)

    def span_hashes(self, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; both ends must ascend."""
        codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        out = np.empty(len(start), dtype=np.uint64)
        at = 0
        while at < len(start):
            origin = start[at]
            upto = max(at + 1, int(np.searchsorted(end, origin + _STRETCH - 1, side="right")))
            length = int(end[upto - 1] - origin)
            up, down = _POWERS["up"], _POWERS["down"]
            if length >= _STRETCH:  # a single span longer than a stretch
                up = _powers(_BASE, length + 1)
            sums = np.zeros(length + 1, dtype=np.uint64)
            np.cumsum(codes[self.data[origin:origin + length]] * up[:length], out=sums[1:])
            begin = start[at:upto] - origin
            out[at:upto] = (sums[end[at:upto] - origin] - sums[begin]) * down[begin]
            at = upto
        return mix(out)

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and the number of runs
        before each text. A text with fewer words, but at least one, has one run: all of it."""
        counts = self.counts
        runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
        first = np.concatenate(([0], np.cumsum(runs)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
        length = np.repeat(np.minimum(counts, size), runs)
        short = length < size
        out = np.zeros(len(at), dtype=np.uint64)
        for k in range(size):
            word = padded[at + k] * _ORDER[k]
            if short.any():
                word[length <= k] = 0
            out += word
        if short.any():
            out[short] += length[short].astype(np.uint64)
        return mix(out), first


def as_signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark's long holds."""
    return values.view(np.int64)
