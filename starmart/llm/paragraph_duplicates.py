"""Passages repeated across documents, by MinHash banding of paragraphs.

A passage may be set anywhere into other text, across lines and sentences, so paragraphs
that follow the layout would not line up. A paragraph here is a stretch of ``PARAGRAPH``
words that begins at a word chosen by a hash of the words from there on: of every
``SPACING`` words in a row the one with the lowest hash opens a paragraph. The choice depends
on the passage alone, so every shared passage of ``LEAST`` words has a paragraph in common.

1. Paragraphs with the same set of five-word runs are one class.
2. Each class has a few bands of MinHash values. Classes that share a band are joined
   through the band's lowest class, which gives one link for each of them, not all pairs.
3. What these links hold together is compared exactly, and similar classes are clustered.
4. In each cluster the passage stays in the first document that has it. In all others it is
   extended as far as the text around it agrees with that document; stretches of ``LEAST``
   words or more are removals. Overlapping removals of a document become one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.regions import compare_blocks, in_blocks, links_by_rest
from starmart.llm.storage import stored
from starmart.llm.words import Words, as_signed, mix, slices

# Words of the shortest passage reported, and of the stretches with one paragraph start each.
LEAST, SPACING = 50, 32
PARAGRAPH, RUN = LEAST - SPACING + 1, 5
# So many words in a row may differ inside a repeated passage.
CHANGED = 2
# Bands of two values each. Paragraphs of 15 runs that differ at all and reach 0.8 have a similarity
# of 0.875 and share a band with probability 0.945; equal ones need none.
BANDS, ROWS = 2, 2
LEAST_BY_REST = 0.8

_FACTORS = (np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64)
            * np.uint64(2) + np.uint64(1))
_LEADS = (np.arange(256) & 0xC0) != 0x80
# ``word`` counts the words before a paragraph. Its surroundings are ``size`` bytes from ``start``
# on and begin with character ``char``; the paragraph is ``length`` of them, after ``before``.
_PLACE = ["word", "start", "size", "char", "before", "length"]


def repeated_passages(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Spans of ``docs`` (``doc_id``, ``text``) that repeat an earlier passage.

    Returns ``doc_id``, ``start`` and ``length`` in characters (``start`` from 1, as SQL's
    substring takes them) and ``kept_doc_ids``, the documents where the passages stay:
    those of the lowest ``doc_id`` (NULL last). Rows that agree in ``doc_id`` and text count
    as one document; what a document repeats only within itself is no removal. NULL, empty
    and short texts have no spans.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stored(texts.mapInArrow(
        _paragraphs, "doc_id long, text_key long, word int, start int, size int, char int, before int, length int, "
                     "set_key long, bands array<long>"), "paragraphs")
    shared = stored(_shared_keys(found), "shared-keys")
    band_links = found.select("set_key", F.explode("bands").alias("key")).join(shared, "key")
    regions = stored(connected_components(
        band_links.select(F.col("set_key").alias("a"), F.col("low").alias("b"))), "paragraph-regions")
    # All other paragraphs are unlike any other; most are.
    alike = shared.select("key").union(regions.select("node")).distinct().withColumnRenamed("key", "set_key")
    found = stored(found.drop("bands").join(alike, "set_key", "left_semi"), "alike-paragraphs")

    document = F.struct(F.col("doc_id").isNull().alias("unknown"), F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                        "text_key")
    classes = stored(
        found.groupBy("set_key").agg(F.min(F.struct(document.alias("first"), *_PLACE)).alias("place"),
                                     F.max(document).alias("last"))
        .select("set_key", "place.*", "last"), "classes")
    members = classes.drop("last").join(
        regions.withColumnsRenamed({"node": "set_key", "component": "region"}), "set_key")
    # Paragraphs of one document that overlap are alike; a region of such alone has no removal
    # that equal sets do not show already.
    across = (members.groupBy("region").agg(F.min("first").alias("low"), F.max("first").alias("high"))
              .where("low < high").select("region"))
    members = (members.join(across, "region", "left_semi")
               .select("region", "set_key", "first._id", "first.text_key", (F.col("start") + F.col("before")).alias("at"),
                       "length", F.col("length").cast("long").alias("n_bytes")))
    whole = (texts.withColumn("_id", F.coalesce("doc_id", F.lit(-1))).dropDuplicates(["_id", "text_key"])
             .select("_id", "text_key", "text"))
    placed = stored(whole.join(in_blocks(members), ["_id", "text_key"])
                    .select("region", "set_key", "n_blocks", "block", _cut("at", "length").alias("text")),
                    "paragraph-texts")
    # Below this threshold similar paragraphs may differ in too many runs to list all rests.
    large = (F.col("n_blocks") > 1) & F.lit(threshold >= LEAST_BY_REST)
    links = compare_blocks(placed.where(~large), threshold, RUN).union(
        links_by_rest(placed.where(large), max(threshold, LEAST_BY_REST), RUN, PARAGRAPH - RUN + 1))
    clusters = connected_components(stored(links, "paragraph-links"))

    # Where a passage stays: of a cluster, or of a class that is in none.
    stays = F.struct("first", "word", "start", "size")
    clustered = classes.join(clusters.withColumnRenamed("node", "set_key"), "set_key")
    spread = (clustered.groupBy("component").agg(F.min(stays).alias("stays"), F.max("last").alias("last"))
              .where("stays.first < last").select("component", "stays"))
    alone = (classes.where("first < last")
             .join(clusters.withColumnRenamed("node", "set_key"), "set_key", "left_anti")
             .select("set_key", stays.alias("stays")))
    repeats = (found.join(clustered.join(spread, "component").select("set_key", "stays").union(alone), "set_key")
               .where(document != F.col("stays.first"))
               .select("doc_id", "text_key", "word", "start", "size", "char", "stays").distinct())
    removals = _extended(_ends_of_chains(repeats), whole)

    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (removals.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.array_sort(F.collect_set("kept")).alias("kept_doc_ids"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "kept_doc_ids"))


def _shared_keys(found: DataFrame) -> DataFrame:
    """Set keys (``key``) that several documents have, and bands that several set keys have
    with the lowest of these (``low``)."""
    pairs = [F.struct(F.col("set_key").alias("key"), F.xxhash64("doc_id", "text_key").alias("of"))]
    pairs += [F.struct(F.col("bands")[k].alias("key"), F.col("set_key").alias("of")) for k in range(BANDS)]
    return (found.select(F.explode(F.array(*pairs)).alias("pair")).groupBy("pair.key")
            .agg(F.min("pair.of").alias("low"), F.max("pair.of").alias("top")).where("low < top").select("key", "low"))


def _cut(start: str, size: str) -> Column:
    """Bytes of ``text``, from the given one (the first is 1) on. Unlike characters, they need no counting."""
    return F.substring(F.col("text").cast("binary"), F.col(start), F.col(size)).cast("string")


def _ends_of_chains(repeats: DataFrame) -> DataFrame:
    """The first and the last of paragraphs that follow each other alike in both documents.

    What lies between them is shared, so only the ends are to be extended.
    """
    shift = F.col("word") - F.col("stays.word")
    in_order = Window.partitionBy("doc_id", "text_key", "stays.first").orderBy("word", "stays")
    follows = (F.col("word") - F.lag("word").over(in_order) <= SPACING) & (shift == F.lag(shift).over(in_order))
    end = F.struct("word", "start", "size", "char", "stays")
    return (repeats.withColumn("opens", F.coalesce(~follows, F.lit(True)).cast("int"))
            .withColumn("chain", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", F.col("stays.first").alias("first"), "chain")
            .agg(F.min(end).alias("low"), F.max(end).alias("high"))
            .select("doc_id", "text_key", "first", "chain",
                    F.explode(F.array_distinct(F.array("low", "high"))).alias("end"))
            .select("doc_id", "text_key", "first", "chain", "end.start", "end.size", "end.char",
                    F.col("end.stays.start").alias("kept_start"), F.col("end.stays.size").alias("kept_size")))


def _extended(ends: DataFrame, whole: DataFrame) -> DataFrame:
    """Chains with the text that they share around their ends, if that is long enough."""
    ends = stored(ends, "passage-ends")
    place = ["first", "kept_start", "kept_size"]
    kept = (ends.select(*place, "first._id", "first.text_key").distinct().join(whole, ["_id", "text_key"])
            .select(*place, _cut("kept_start", "kept_size").alias("other")))
    own = (ends.withColumn("_id", F.coalesce("doc_id", F.lit(-1))).join(whole, ["_id", "text_key"])
           .withColumn("text", _cut("start", "size")))
    shared = own.join(kept, place).select(
        "doc_id", "text_key", F.when(~F.col("first.unknown"), F.col("first._id")).alias("kept"),
        F.col("first.text_key").alias("kept_key"), "chain", "char", "text", "other")
    chain = ["doc_id", "text_key", "kept", "kept_key", "chain"]
    return (shared.mapInArrow(_shared, "doc_id long, text_key long, kept long, kept_key long, chain long, "
                                       "start int, end int")
            .groupBy(*chain).agg(F.min("start").alias("start"), F.max("end").alias("end")))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of ``text`` made up of runs that ``other`` has too, but for a few changed words."""
    for batch in slices(batches):
        own, other = Words(batch.column("text")), Words(batch.column("other"))
        # Marked by row, runs of different rows have nothing in common.
        mark = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
        runs, first = own.shingles(own.hashes(fold_case=True), RUN)
        others, first_other = other.shingles(other.hashes(fold_case=True), RUN)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        common = np.flatnonzero(np.isin(mix(runs ^ mark[row]), mix(others ^ np.repeat(mark, np.diff(first_other)))))
        common += (own.first[:-1] - first[:-1])[row[common]]
        covered = np.zeros(len(own), dtype=bool)
        for k in range(RUN):
            covered[common + k] = True
        held = np.flatnonzero(covered)
        row = np.searchsorted(own.first, held, side="right") - 1
        opens = np.flatnonzero((np.diff(held, prepend=-CHANGED - 2) > CHANGED + 1) | (np.diff(row, prepend=-1) > 0))
        low, high, row = held[opens], held[np.append(opens[1:], len(held))[:len(opens)] - 1], row[opens]
        enough = high - low + 1 >= LEAST
        low, high, row = low[enough], high[enough], row[enough]
        leads = np.concatenate(([0], np.cumsum(_LEADS[own.data])))
        origin = batch.column("char").to_numpy()[row] - leads[own.text_start[row]]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name).take(pa.array(row)).cast(pa.int64())
               for name in ("doc_id", "text_key", "kept", "kept_key", "chain")),
             pa.array(origin + leads[own.start[low]], pa.int32()), pa.array(origin + leads[own.end[high]], pa.int32())],
            names=["doc_id", "text_key", "kept", "kept_key", "chain", "start", "end"])


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes(fold_case=True)
        n = len(words)
        run = np.zeros(n, dtype=np.uint64)
        for k in range(RUN):
            run[:n - RUN + 1] = mix(run[:n - RUN + 1] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n - RUN + 1 + k])
        at = _starts(run, np.arange(n) + LEAST <= np.repeat(words.first[1:], words.counts))
        owner = np.searchsorted(words.first, at, side="right") - 1
        members = np.sort(run[at[:, None] + np.arange(PARAGRAPH - RUN + 1)], axis=1)
        again = np.zeros(members.shape, dtype=bool)
        again[:, 1:] = members[:, 1:] == members[:, :-1]
        set_key = mix(np.where(again, np.uint64(0), mix(members * np.uint64(0xA24BAED4963EE407))).sum(axis=1))

        # Where a text says the same over and over, one paragraph in ``SPACING`` words will do.
        place = at - words.first[owner]
        new = np.ones(len(at), dtype=bool)
        new[1:] = ((set_key[1:] != set_key[:-1]) | (owner[1:] != owner[:-1])
                   | (place[1:] // SPACING != place[:-1] // SPACING))
        at, owner, place, members, set_key = at[new], owner[new], place[new], members[new], set_key[new]

        bands = np.zeros((len(at), BANDS), dtype=np.uint64)
        for band, factors in enumerate(_FACTORS):
            bands[:, band] = band + 1
            for factor in factors:
                if len(at):
                    bands[:, band] = mix(bands[:, band] * np.uint64(0x9E3779B97F4A7C15)
                                         + (members * factor).min(axis=1))
        leads = np.concatenate(([0], np.cumsum(_LEADS[words.data])))
        begin = words.start[np.maximum(at - SPACING, words.first[owner])]
        finish = words.end[np.minimum(at + PARAGRAPH + SPACING, words.first[owner + 1]) - 1]
        origin = words.text_start[owner]
        numbers = [place, begin - origin + 1, finish - begin, leads[begin] - leads[origin] + 1,
                   words.start[at] - begin, words.end[at + PARAGRAPH - 1] - words.start[at]]
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()).take(rows), batch.column("text_key").take(rows),
             *(pa.array(number, pa.int32()) for number in numbers), pa.array(as_signed(set_key)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)),
                                      pa.array(as_signed(bands.ravel())))],
            names=["doc_id", "text_key", *_PLACE, "set_key", "bands"])


def _starts(rank: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Words with the lowest rank of some ``SPACING`` words in a row, of which ``whole`` marks the first."""
    low = rank.copy()
    step = 1
    while step < SPACING:  # a power of two: the lowest of 2, 4, 8 ... words from each on
        low[:-step] = np.minimum(low[:-step], low[step:])
        step *= 2
    low[~whole] = 0
    step = 1
    while step < SPACING:
        low[step:] = np.maximum(low[step:], low[:-step])
        step *= 2
    return np.flatnonzero((low == rank) & (low > 0))
