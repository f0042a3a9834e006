"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct runs of ``shingle_words`` words, with A-Z read as
a-z; a shorter text is one run, a text without words has an empty set and is linked
with nothing. Two documents are linked if the Jaccard similarity of their sets reaches
the threshold, and a group is what links connect.

1. Documents with equal sets form a class; from here on each class counts once.
2. Every class has one label per tree: a few MinHash values in a fixed order. All labels
   of a tree are sorted across the cluster, so that neighbours share the longest
   prefixes. Neighbours with a long enough common prefix are candidates: how long
   depends on the region, short where few labels lie and up to the whole label where
   many do.
3. Candidates that hang together form a region. Within each region every pair of whole
   sets is compared exactly, in blocks of bounded size, so that no candidate list is
   capped and a hub with thousands of distinct copies keeps all its links. Blocks return
   only enough links to connect what belongs together, never all pairs.

Classes are told apart by a 64-bit hash of their set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.regions import compare_blocks, in_blocks, set_keys, shingle_sets
from starmart.llm.storage import keyed_rows, stored
from starmart.llm.words import Words, as_signed, mix, slices

# Trees, and MinHash values in a label. A pair at similarity 0.8 shares a whole label in
# at least one tree with probability 0.998; the shorter prefixes used in thin regions
# raise that to 0.99999.
TREES, DEPTH, SHALLOW = 16, 5, 3
# A stretch of labels with a common prefix is thin if it has at most so many.
THIN = 8

_FACTORS = (np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)
            * np.uint64(2) + np.uint64(1))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``text_key`` (hash of the text, to find the row again),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``
    (``doc_id`` equals ``component_id``). A NULL ``doc_id`` gets the smallest other
    ``doc_id`` of its group and is kept only if there is none. Rows that repeat are equal
    in everything, ``kept`` included.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(
        texts.mapInArrow(partial(_sketch, size=shingle_words),
                         "doc_id long, text_key long, n_shingles long, set_key long, n_bytes long, labels array<binary>"),
        "sketches")
    classes = (sketches.where("n_shingles > 0")
               .select("set_key", "doc_id", "text_key", "n_bytes", "labels").dropDuplicates(["set_key"]))
    order = (classes.select("set_key", F.posexplode("labels").alias("tree", "label"))
             .repartitionByRange("tree", "label", "set_key").sortWithinPartitions("tree", "label", "set_key"))
    regions = connected_components(order.mapInArrow(_neighbours, "a long, b long"))
    links = stored(_compare_regions(texts, sketches, regions, threshold, shingle_words), "near-links")
    groups = connected_components(links)

    of_set = (sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("lowest"))
              .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    lowest = of_set.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = of_set.join(lowest, "component").select("set_key", "component_id")
    return (sketches.join(named, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, all columns kept.

    The one with the smallest ``doc_id`` stays; of rows that agree in ``doc_id`` and text
    one stays. Texts without words all stay.
    """
    key = F.coalesce("doc_id", F.lit(-1))
    # Of several texts under the kept doc_id, the group keeps one.
    kept = (near_duplicate_groups(docs, threshold, shingle_words).where("kept")
            .select(key.alias("_id"), F.col("text_key").alias("_text"),
                    F.when(F.col("n_shingles") > 0, F.lit(0)).otherwise(F.col("text_key")).alias("_group"))
            .groupBy("_id", "_group").agg(F.min("_text").alias("_text")))
    return (keyed_rows(docs).join(kept.select("_id", "_text"), ["_id", "_text"])
            .dropDuplicates(["_id", "_text"]).select("row.*"))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        members, first = shingle_sets(words, size)
        filled = np.flatnonzero(np.diff(first))
        least = np.zeros((len(batch), TREES * DEPTH), dtype=">u4")
        if len(filled):
            for k, factor in enumerate(_FACTORS):
                least[filled, k] = np.minimum.reduceat(members * factor, first[filled]) >> np.uint64(32)
        labels = pa.Array.from_buffers(
            pa.binary(4 * DEPTH), len(batch) * TREES, [None, pa.py_buffer(least.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"),
             pa.array(np.diff(first)), pa.array(as_signed(set_keys(members, first))),
             pa.array(np.diff(words.text_start)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(labels) + 1, TREES, dtype=np.int32)), labels)],
            names=["doc_id", "text_key", "n_shingles", "set_key", "n_bytes", "labels"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in sorted labels.

    A batch is a stretch of one sorted order. Its first and last rows are also linked
    with a node that stands for their tree and shortest prefix, which joins them to the
    stretches before and after, wherever those are worked on.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key = batch.column("set_key").to_numpy()
        tree = batch.column("tree").to_numpy().astype(np.uint64)
        label = np.frombuffer(b"".join(batch.column("label").to_pylist()), dtype=">u4").reshape(-1, DEPTH)
        same = np.logical_and.accumulate(label[1:] == label[:-1], axis=1) & (tree[1:] == tree[:-1])[:, None]
        shared = same.sum(axis=1)
        linked = shared == DEPTH
        for depth in range(SHALLOW, DEPTH):
            starts = np.flatnonzero(np.concatenate(([True], shared < depth)))
            length = np.diff(np.append(starts, len(key)))
            linked |= (shared >= depth) & np.repeat(length <= THIN, length)[1:]
        ends = np.array([0, len(key) - 1])
        stand_in = tree[ends] + np.uint64(1)
        for k in range(SHALLOW):
            stand_in = mix(stand_in * np.uint64(0x9E3779B97F4A7C15) + label[ends, k].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((key[:-1][linked], key[ends]))),
             pa.array(np.concatenate((key[1:][linked], as_signed(stand_in))))], names=["a", "b"])


def _compare_regions(texts: DataFrame, sketches: DataFrame, regions: DataFrame, threshold: float,
                     size: int) -> DataFrame:
    """Exact links inside each region, as pairs of set keys."""
    members = (sketches.where("n_shingles > 0").select("set_key", "doc_id", "text_key", "n_bytes")
               .join(regions.select(F.col("node").alias("set_key"), F.col("component").alias("region")), "set_key")
               .groupBy("region", "set_key")
               .agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "text_key", "n_bytes")).alias("row"))
               .select("region", "set_key", "row.*"))
    whole = (texts.withColumn("_id", F.coalesce("doc_id", F.lit(-1))).drop("doc_id")
             .join(in_blocks(members), ["_id", "text_key"]))
    return compare_blocks(whole, threshold, size)
