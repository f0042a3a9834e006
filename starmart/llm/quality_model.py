"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text becomes a few transformed statistics (length, shares of symbols, capitals,
repeats ...). The labelled texts of each class give a mean and a covariance, computed by
Spark as sums over all of them; the covariance is shrunk towards the one of both classes
together and towards its diagonal. A text's score compares the two normal densities by
its Mahalanobis distances, which need only triangular products with the cached inverse
Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import Words, slices

FEATURES = ("word_length", "symbols", "marks", "capital_runs", "digits", "repeated_words",
            "repeated_pairs", "long_words", "line_breaks")
# A short text says little: shares are taken as if so many further bytes or words were ordinary.
MORE_BYTES, MORE_WORDS = 200, 30
# Weight of the covariance of both classes together, and of its diagonal.
TOWARDS_COMMON, TOWARDS_DIAGONAL = 0.05, 0.10
# Density ratios of texts far from both classes are too sure of themselves; this tempers them.
TEMPER = 0.5


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _MARKS = _flags(b"#*$%&|<>@^~=_{}[]\\"), _flags(b"!?")
_CAPITALS, _DIGITS = _flags(bytes(range(65, 91))), _flags(bytes(range(48, 58)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the transformed statistics of each whole text.

    NULL and empty texts have zeros throughout.
    """
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x = _measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()),
             pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)),
                                      pa.array(x.ravel()))], names=["doc_id", "x"])


def _measure(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text."""
    words = Words(texts)
    n, counts, bounds = len(texts), words.counts, words.text_start
    size, per_word = np.diff(bounds) + MORE_BYTES, counts + MORE_WORDS

    def share(flags: np.ndarray) -> np.ndarray:
        found = np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
        return np.sqrt(found / size)

    owner = np.repeat(np.arange(n), counts)
    total = lambda values: np.bincount(owner, weights=values, minlength=n)
    length = words.end - words.start
    hashes = words.hashes(fold_case=True)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    # Pairs of words that the text has elsewhere too.
    seen = np.zeros(len(words), dtype=bool)
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:] if len(words) > 1 else hashes[:0]
    order = np.lexsort((np.arange(len(pairs)), pairs, owner[:-1])) if len(pairs) else np.zeros(0, int)
    seen[order[1:]] = (pairs[order[1:]] == pairs[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    capital = _CAPITALS[words.data]
    capital[1:] &= capital[:-1]
    x = np.stack([
        np.log((total(length) + 6 * MORE_WORDS) / per_word), share(_SYMBOLS[words.data]),
        share(_MARKS[words.data]), share(capital), share(_DIGITS[words.data]), np.sqrt(total(again) / per_word),
        np.sqrt(total(seen) / per_word), np.sqrt(total(length > 20) / per_word), share(words.data == 0x0A),
    ], axis=1)
    x[counts == 0] = 0
    return x


@dataclass
class Share:
    """Stands in for a discriminant that too few labels allow: the same score for all."""

    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.share)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights (class 0, then class 1)."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of statistics."""
        low, high = (offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(TEMPER * (low - high), -500, 500)))


def fit_discriminant(labelled: DataFrame) -> Discriminant | Share:
    """Fit to rows of ``x`` and ``label`` (0 or 1); rows with a NULL are ignored.

    If a class has fewer rows than there are statistics, the share of class 1 is every
    text's score (0.5 without any row).
    """
    d = len(FEATURES)
    at = [F.element_at("x", k + 1) for k in range(d)]
    sums = {int(row["label"]): np.array(row[1:], dtype=float) for row in (
        labelled.where("label IN (0, 1) AND x IS NOT NULL").groupBy("label")
        .agg(F.count("*"), *[F.sum(a) for a in at],
             *[F.sum(at[i] * at[j]) for i in range(d) for j in range(i, d)]).collect())}
    n = [sums[k][0] if k in sums else 0.0 for k in (0, 1)]
    if min(n) <= d:
        return Share(n[1] / sum(n) if sum(n) else 0.5)
    means, spreads = [], []
    for k in (0, 1):
        mean = sums[k][1:d + 1] / n[k]
        spread = np.zeros((d, d))
        spread[np.triu_indices(d)] = sums[k][d + 1:] / n[k]
        spread = spread + spread.T - np.diag(np.diag(spread)) - np.outer(mean, mean)
        means.append(mean)
        spreads.append(spread)
    common = (n[0] * spreads[0] + n[1] * spreads[1]) / sum(n)
    factors, offsets = [], []
    for k in (0, 1):
        spread = (1 - TOWARDS_COMMON) * spreads[k] + TOWARDS_COMMON * common
        spread = (1 - TOWARDS_DIAGONAL) * spread + TOWARDS_DIAGONAL * np.diag(np.diag(spread)) + 1e-6 * np.eye(d)
        factor = np.linalg.inv(np.linalg.cholesky(spread))
        factors.append(factor)
        offsets.append(float(np.log(n[k] / sum(n)) + np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, offsets)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``label``; the classifier learns from the documents it
    names and from nothing but their texts. Every text gets a score, empty ones too.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    model = fit_discriminant(statistics.join(labels.select("doc_id", "label"), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))],
                                             names=["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, all columns kept.

    Learns as ``quality_scores`` does.
    """
    model = fit_discriminant(text_statistics(docs).join(labels.select("doc_id", "label"), "doc_id"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(_measure(batch.column("text"))) >= least_score))

    return docs.mapInArrow(keep, docs.schema)
