"""Places in a total order over all rows, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

_ROW_BITS = 33  # monotonically_increasing_id puts the row's number in these


def ranked(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """The rows with their place (1, 2, 3...) in ``order``, as the new column ``name``.

    Rows are sorted in ranges, each in a task of its own; a range's first place is the
    number of rows in the ranges before it. Rows that are equal in ``order`` share a
    range, so put a key that tells rows apart last.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(F.struct("*").alias("row"), place.alias("place")), "ranked")
    part = F.shiftright("place", _ROW_BITS)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # A row for each range, so this stays small however many rows there are.
    bases = (placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
             .select("part", F.coalesce(before, F.lit(0)).alias("base")))
    within = F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    return (placed.withColumn("part", part).join(F.broadcast(bases), "part")
            .select("row.*", (F.col("base") + within + 1).alias(name)))
