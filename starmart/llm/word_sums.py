"""CRC-32 checksums of all runs of words in a batch of texts, without a Python loop per run.

A checksum is linear: that of two joined strings follows from their own checksums and the
length of the second. So each word is summed once and longer runs are put together.
"""

from __future__ import annotations

import zlib

import numpy as np

from starmart.llm.words import Words

# Words of up to this many bytes use tables; longer ones are summed one by one.
_LONGEST = 1022
_POLYNOMIAL = 0xEDB88320


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return table


_TABLE = _byte_table()


def _extensions() -> np.ndarray:
    """What each byte of a checksum becomes when n more bytes follow, for n up to the longest word and a blank."""
    out = np.empty((_LONGEST + 2, 4, 256), dtype=np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8))
    for n in range(1, len(out)):
        out[n] = _TABLE[out[n - 1] & np.uint32(255)] ^ (out[n - 1] >> np.uint32(8))
    return out.ravel()


_EXTENDED = _extensions()


def _extend(sums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    at = n_bytes * 1024
    out = _EXTENDED[at + (sums & np.uint32(255))]
    for k in (1, 2, 3):
        out ^= _EXTENDED[at + k * 256 + ((sums >> np.uint32(8 * k)) & np.uint32(255))]
    return out


def run_checksums(words: Words, longest: int, fold_case: bool = False) -> list[np.ndarray]:
    """For each n from 1 to ``longest``, the CRC-32 of the n words that start at each word.

    Words are joined by one space; ``fold_case`` reads A-Z as a-z. Runs that would leave
    their text, or the batch, have no meaning: use the first ``count - n + 1`` of each text.
    """
    data = words.data
    if fold_case:
        data = np.where((data >= ord("A")) & (data <= ord("Z")), data | np.uint8(32), data)
    length = words.end - words.start
    sums = _word_sums(data, words.start, length)
    long = np.flatnonzero(length > _LONGEST)
    for k in long.tolist():
        sums[k] = zlib.crc32(data[words.start[k]:words.end[k]])
    short = np.minimum(length, _LONGEST)
    joined = _extend(np.full(len(sums), zlib.crc32(b" "), dtype=np.uint32), short) ^ sums  # of a space and the word
    out = [sums]
    for n in range(2, longest + 1):
        run = np.zeros(len(sums), dtype=np.uint32)
        last = slice(n - 1, None)
        before = out[-1][:len(sums) - n + 1]
        run[:len(before)] = _extend(before, short[last] + 1) ^ joined[last]
        for k in long[long >= n - 1].tolist():
            run[k - n + 1] = zlib.crc32(data[words.start[k]:words.end[k]], zlib.crc32(b" ", int(before[k - n + 1])))
        out.append(run)
    return out


def _word_sums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of all words up to the longest length, byte by byte for all words at once."""
    order = np.argsort(-length, kind="stable")
    order = order[np.searchsorted(-length[order], -_LONGEST):]
    at, left = start[order], length[order]
    state = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -k))  # words with more than k bytes
        part = state[:n]
        state[:n] = _TABLE[(part ^ data[at[:n] + k]) & np.uint32(255)] ^ (part >> np.uint32(8))
    sums = np.zeros(len(start), dtype=np.uint32)
    sums[order] = ~state
    return sums
