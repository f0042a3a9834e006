"""Invented documents for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, score double, _id string, row int"


def prose(rng: random.Random, n: int) -> list[str]:
    """Random lower-case words, with a full stop after about every eighth."""
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return [w.capitalize() if k % 8 == 0 else w + "." if k % 8 == 7 else w for k, w in enumerate(words)]


def edited(rng: random.Random, words: list[str], n: int) -> list[str]:
    """The words with ``n`` of them exchanged."""
    out = list(words)
    for k in rng.sample(range(len(out)), n):
        out[k] = "x" + out[k]
    return out


# A NULL id, a NULL text, an empty and a blank text, and a row that repeats.
ODD = [(None, "only a few words here"), (9001, None), (9002, ""), (9003, " \t\n "), (9004, "one"),
       (9005, "twice the same row"), (9005, "twice the same row")]


def documents(spark, rows):
    """A table of (doc_id, text), with columns whose names operators might use themselves."""
    return spark.createDataFrame(
        [(k, text, f"s{(k or 0) % 3}" if k != 9004 else None, 0.5, "own", 7) for k, text in rows], DOCS)
