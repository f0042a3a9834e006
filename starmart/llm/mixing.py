"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target in words; a document's expected number of copies is its
source's target over its source's size. The whole part is taken as it is. The fractional
parts are rounded in pairs: of two documents, one hands words to the other, in a random
direction that keeps both expectations, until one of them is taken whole or not at all.
Each pair keeps its words together, so the source's total never moves.

Documents of similar size are paired, in groups of bounded size. Each group leaves at most
one undecided document; those are paired again in fewer groups, until one is left for each
source and size class. These last few are settled from the largest down, each making up
for what the larger ones took too much or too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import keyed_rows, stored

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Documents rounded in one group.
GROUP_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, total_share: float = 1.5, most_copies: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from rows of ``source`` and ``size``.

    Targets share ``total_share`` of all sizes by weight. No target exceeds
    ``most_copies`` times its source's size; what is cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       (place % len(weights) + 1).cast("int")))
              .withColumn("limit", most_copies * F.col("source_size")))
    # From the source that fills up first: the level at which the rest would share what is left.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (limits.withColumn("all", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (total_share * F.col("all") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                          / F.sum("weight").over(onward))
              .withColumn("turn", F.row_number().over(order)))
    # The first source that does not fill up sets the level, also among equal ones.
    level = F.min(F.when(F.col("level") < F.col("limit") / F.col("weight"), F.struct("turn", "level"))).over(
        Window.partitionBy())
    return levels.select("source", "source_size",
                         F.coalesce(F.least("limit", F.col("weight") * level["level"]), "limit").alias("target"))


def mix_sources(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``text_key``, ``size`` (words; NULL text: 0), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). The choice depends only on
    the rows and ``seed``. Further arguments go to ``source_targets``.
    """
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "mix-sizes")
    rates = sizes.join(F.broadcast(_bounded(source_targets(sizes, **targets))),
                       F.expr("source <=> of_source")).drop("of_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    units = (rates.withColumn("whole", F.floor(copies + 1e-12)).withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
             .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
             .withColumn("class", F.when(F.col("size") > 0, F.floor(F.log2(F.col("size").cast("double")))).otherwise(-1)))
    groups = units.groupBy("source", "class").agg(F.count("*").alias("n"))
    n_groups = groups.select("source", "class", F.ceil(F.col("n") / GROUP_ROWS).alias("n_groups"))
    units = (units.join(n_groups.withColumnsRenamed({"source": "_source", "class": "_class"}),
                        F.expr("source <=> _source AND class = _class")).drop("_source", "_class")
             .withColumn("group", F.pmod("draw", "n_groups")))
    done = None
    most = groups.agg(F.max("n")).first()[0] or 0
    while True:
        units = stored(units.groupBy("source", "class", "group").applyInArrow(_round_pairs, units.schema), "mix-round")
        settled = units.where("part = 0 OR part = 1")
        done = settled if done is None else done.union(settled)
        units = units.where("part > 0 AND part < 1")
        if most <= GROUP_ROWS:
            break
        most = -(-most // GROUP_ROWS)
        units = units.withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
    last = units.groupBy("source").applyInArrow(_settle, units.schema)
    return (done.union(last)
            .withColumn("copies", (F.col("whole") + F.col("part")).cast("long"))
            .select("doc_id", "text_key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` takes it.

    Rows that agree in ``doc_id`` and text are taken as copies of one of them.
    """
    key = F.coalesce("doc_id", F.lit(-1))
    copies = (mix_sources(docs, seed, **targets).groupBy(key.alias("_id"), F.col("text_key").alias("_text"))
              .agg(F.sum("copies").alias("_copies")).where("_copies > 0"))
    return (keyed_rows(docs).dropDuplicates(["_id", "_text"]).join(copies, ["_id", "_text"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*"))


def _bounded(targets: DataFrame) -> DataFrame:
    return targets.withColumnRenamed("source", "of_source")


def _round_pairs(table: pa.Table) -> pa.Table:
    """Hand words from one document to another until at most one is undecided."""
    table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
    size, part = table.column("size").to_pylist(), table.column("part").to_pylist()
    chance = (table.column("draw").to_numpy().view(np.uint64) >> np.uint64(11)) * 2.0 ** -53
    chance = chance.tolist()
    open_at = None
    for k, p in enumerate(part):
        if not 0 < p < 1:
            continue
        if size[k] == 0:
            part[k] = float(chance[k] < p)
            continue
        if open_at is None:
            open_at = k
            continue
        a, b = size[open_at], size[k]
        q = part[open_at]
        to_open, to_this = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        moved = to_open if chance[k] * (to_open + to_this) < to_this else -to_this
        q, p = q + moved / a, p - moved / b
        q, p = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (q, p))
        part[open_at], part[k] = float(q), float(p)
        open_at = open_at if 0 < q < 1 else k if 0 < p < 1 else None
    return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))


def _settle(table: pa.Table) -> pa.Table:
    """Decide a source's last documents, the largest first, so that their words add up."""
    table = table.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
    size, part = table.column("size").to_pylist(), table.column("part").to_pylist()
    chance = (int(table.column("draw")[0].as_py()) & 0xFFFFFFFF) / 2 ** 32
    owed = 0.0
    for k, p in enumerate(part):
        owed += p * size[k]
        part[k] = float(owed > size[k] * (chance if k == 0 else 0.5))
        owed -= part[k] * size[k]
    return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))
