"""Quality rules on repetition: how much of a text lies in word runs and lines it repeats.

For runs of several lengths, every word run of a text is hashed and looked up among the
others of the same text; a character counts once, however many repeated runs cover it.
Short runs repeat in any long text, so the allowed share falls as the runs get longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import Words, mix, slices

# Largest share of a text's word characters inside repeated runs of so many words. The first
# of equal runs counts too, so that one line said twice in a short text is still allowed.
RUN_SHARES = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of a text's word characters inside repeated lines, and of such lines.
LINE_CHAR_SHARE, LINE_SHARE = 0.20, 0.30
# Base rules: fewest words, and largest share of words in repeated runs of five, in per cent.
LEAST_WORDS, REPEAT_WORDS_PERCENT = 10, 20

_LEADS = (np.arange(256) & 0xC0) != 0x80
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, run_chars_5 long, run_chars_10 long, dup_line_chars long")


def repetition_rules(docs: DataFrame) -> DataFrame:
    """The counts and the verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in five-word runs that the text has twice or more.
    ``run_chars_5``, ``run_chars_10`` and ``dup_line_chars`` are the characters inside
    repeated runs and lines. ``kept`` says that neither the base rules nor the shares are
    broken. NULL and empty texts have zero counts and fail for want of words.
    """
    return docs.select("doc_id", "text").mapInArrow(_measure, SCHEMA)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Whether each word lies in one of the runs that start at ``starts``."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    steps[:-1] += np.bincount(starts, minlength=n_words)
    steps += np.bincount(starts + width, minlength=n_words + 1)[:n_words + 1] * -1
    return np.cumsum(steps[:-1]) > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        n_docs, n_words = len(batch), len(words)
        counts, bounds = words.counts, words.text_start

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

        leads = np.concatenate(([0], np.cumsum(_LEADS[words.data])))
        chars = leads[words.end] - leads[words.start]
        owner = np.repeat(np.arange(n_docs), counts)
        total = lambda values: np.bincount(owner, weights=values, minlength=n_docs).astype(np.int64)

        # Runs of words: sums of word hashes, each times a power of its place.
        hashes = words.hashes()
        salt = mix((owner + 1).astype(np.uint64))
        left = counts[owner] - (np.arange(n_words) - words.first[owner])
        at = np.flatnonzero(left >= min(RUN_SHARES))
        run, length = np.zeros(n_words, dtype=np.uint64), 0
        run_chars, too_much = {}, np.zeros(n_docs, dtype=bool)
        word_chars = total(chars)
        repeat_words = np.zeros(n_docs, dtype=np.int64)
        for width, share in sorted(RUN_SHARES.items()):
            # A repeated run begins with a repeated shorter one: only those are looked at again.
            at = at[left[at] >= width]
            for k in range(length, width):
                run[at] = mix(run[at] * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
            length = width
            at = at[_repeats(run[at] ^ salt[at])]
            inside = _covered(at, width, n_words)
            run_chars[width] = total(chars * inside)
            too_much |= run_chars[width] > share * word_chars
            if width == 5:
                repeat_words = total(inside)

        line_end = np.flatnonzero(words.data == 0x0A)
        line_start = np.concatenate(([0], line_end[:-1] + 1)) if len(line_end) else line_end
        filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
        line_start, line_end = line_start[filled], line_end[filled]
        line_owner = np.searchsorted(bounds, line_start, side="right") - 1
        keys = words.span_hashes(line_start, line_end) ^ mix((line_owner + 1).astype(np.uint64))
        later = np.ones(len(keys), dtype=bool)
        later[np.unique(keys, return_index=True)[1]] = False
        lead_words = np.concatenate(([0], np.cumsum(chars)))
        line_chars = (lead_words[np.searchsorted(words.start, line_end)]
                      - lead_words[np.searchsorted(words.start, line_start)])
        n_lines = np.bincount(line_owner, minlength=n_docs)
        dup_lines = np.bincount(line_owner, weights=later, minlength=n_docs).astype(np.int64)
        dup_chars = np.bincount(line_owner, weights=later * line_chars, minlength=n_docs).astype(np.int64)
        too_much |= (dup_chars > LINE_CHAR_SHARE * word_chars) | (dup_lines > LINE_SHARE * n_lines)

        failed = (counts < LEAST_WORDS) | (100 * repeat_words > REPEAT_WORDS_PERCENT * counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()),
             *map(pa.array, (counts, word_chars, per_text(_SYMBOLS[words.data]), dup_lines, repeat_words, failed,
                             ~failed & ~too_much, run_chars[5], run_chars[10], dup_chars))],
            names=[field.split()[0] for field in SCHEMA.split(", ")])
