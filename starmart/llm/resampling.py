"""Importance resampling: draw documents that read like a target collection.

Documents and target texts are described by how often their word runs fall into hash
buckets. A bucket's gain is the logarithm of its share in the target over its share in the
documents; a document's weight is the sum of the gains of its runs. With a Gumbel variable
added to each weight, the highest scores are a sample without replacement in which weights
act as log odds.

The cutoff score is found by selection, not by a sort of all documents: each partition
reports the median of the keys it still holds, and the median of these medians, weighted by
how many keys stand behind each, splits the keys so that at least a quarter of them drop out
every time. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranks import ranked
from starmart.llm.storage import stored
from starmart.llm.word_sums import run_checksums
from starmart.llm.words import Words, slices

# Runs of one word up to this many, and the buckets they fall into.
LONGEST_RUN, BUCKETS = 3, 10_000
# With no more keys than this left, the cutoff is read off them.
FEW_KEYS = 2_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_PARTS_WORDS = np.ones(256, dtype=bool)
_PARTS_WORDS[[b for b in range(128) if chr(b).isalnum()]] = False
_PARTS_WORDS[128:] = False

_SCORED = "doc_id long, text_key long, n_words long, n_features long, weight long"
_LAST_ID = np.iinfo(np.int64).max


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                      seed: int = 42) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Both tables have a ``text``, the documents a ``doc_id`` too; other columns are ignored.
    Returns a row for each document: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_features`` (its runs of one to three words), ``weight``, ``score`` and ``rank``, the
    place among the documents drawn (1 is the highest score) or NULL. Documents with fewer
    than ``min_words`` words are weighed but never drawn or counted.

    Case of A-Z does not matter. NULL texts count as empty: no runs, weight 0. Ties go to
    the smaller id, NULL last, then to the smaller text key. Rows that repeat are documents
    of their own. An empty target weighs all buckets by their rarity in the documents; an
    empty documents table gives an empty result. The same seed draws the same documents.
    """
    gains = bucket_gains(run_counts(docs), run_counts(target))
    noise = (F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                  256), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(_weights(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(noise)))), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    cutoff = _cutoff(able, percent)
    columns = ["doc_id", "text_key", "n_features", "weight", "score"]
    if cutoff is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    count, (score, doc_id, text_key) = cutoff
    # The order of the selection: high scores, then small ids (NULL last), then text keys.
    own_id = F.coalesce("doc_id", F.lit(_LAST_ID))
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("score") > -score) | ((F.col("score") == -score) & (
            (own_id < doc_id) | ((own_id == doc_id) & (F.col("text_key") <= text_key)))))
    winners = ranked(scored.where(drawn).select(*columns), F.desc("score"), own_id, F.col("text_key"))
    # Rows equal to the last one drawn may be more than are to be drawn.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return winners.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def run_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches):
            for buckets, inside, _ in _runs(Words(batch.column("text"), _PARTS_WORDS)):
                total += np.bincount(buckets[inside], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():  # at most a row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``docs``,
    every bucket being given one run more than it has."""
    all_docs, all_target = int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_docs + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def _runs(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each length of run: the bucket of the run at each word, whether it ends in its text, the length."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    for n, sums in enumerate(run_checksums(words, LONGEST_RUN, fold_case=True), 1):
        yield sums % np.uint32(BUCKETS), left >= n, n


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), _PARTS_WORDS)
            gained, features = np.zeros(len(words) + 1, dtype=np.int64), 0
            for buckets, inside, n in _runs(words):
                gained[1:] += np.where(inside, gains[buckets], 0)
                features = features + np.maximum(words.counts - n + 1, 0)
            upto = np.cumsum(gained)[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(words.counts),
                 pa.array(features), pa.array(np.diff(upto))],
                names=["doc_id", "text_key", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(weigh, _SCORED)


Key = tuple[int, int, int]


def _cutoff(scored: DataFrame, percent: int) -> tuple[int, Key] | None:
    """How many documents to draw, and the key of the last of them; None if there are none.

    Keys ascend from the best: the negated score, the id and the text key.
    """
    keys = scored.select((-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("b"),
                         F.col("text_key").alias("c"))
    low = high = pivot = wanted = None
    before = 0  # keys known to be better than all that are left
    while True:
        parts = _left_between(keys, low, high).mapInArrow(_split_at(pivot), _SPLIT).collect()  # 3 rows a partition
        sides = {side: [p for p in parts if p.side == side] for side in (-1, 0, 1)}
        count = {side: sum(p.n for p in rows) for side, rows in sides.items()}
        if wanted is None:
            wanted = count[1] * percent // 100
            if wanted == 0:
                return None
        if before + count[-1] >= wanted:
            side, high = -1, pivot
        elif before + count[-1] + count[0] >= wanted:
            return wanted, pivot
        else:
            before += count[-1] + count[0]
            side, low = 1, pivot
        if count[side] <= FEW_KEYS:
            rest = sorted((r.a, r.b, r.c) for r in _left_between(keys, low, high).collect())
            return wanted, rest[wanted - before - 1]
        pivot = _weighted_median([((p.a, p.b, p.c), p.n) for p in sides[side]])


def _left_between(keys: DataFrame, low: Key | None, high: Key | None) -> DataFrame:
    """Keys strictly between two; the first condition is one that Parquet files can skip rows by."""
    for bound, beyond in ((low, lambda c, v: c > v), (high, lambda c, v: c < v)):
        if bound is not None:
            a, b, c = bound
            keys = keys.where(beyond(F.col("a"), a) | (F.col("a") == a)).where(
                (F.col("a") != a) | beyond(F.col("b"), b) | ((F.col("b") == b) & beyond(F.col("c"), c)))
    return keys


_SPLIT = "side int, n long, a long, b long, c long"


def _split_at(pivot: Key | None):
    """For each partition: how many keys are better than, equal to and worse than the pivot,
    and the median of each kind. Without a pivot all count as worse."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or table.num_rows == 0:
            return
        a, b, c = (table.column(k).to_numpy() for k in "abc")
        side = np.full(len(a), pivot is None, dtype=np.int8)
        for column, value in zip((c, b, a), reversed(pivot or ())):  # the first part decides last
            side = np.where(column == value, side, np.where(column > value, 1, -1))
        rows = []
        for kind in np.unique(side).tolist():
            own = np.flatnonzero(side == kind)
            order = np.lexsort((c[own], b[own], a[own]))
            middle = own[order[(len(own) - 1) // 2]]
            rows.append({"side": kind, "n": len(own), "a": int(a[middle]), "b": int(b[middle]), "c": int(c[middle])})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("side", pa.int32()), *[(k, pa.int64()) for k in ("n", "a", "b", "c")]]))
    return split


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys are left")
