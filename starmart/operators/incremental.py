"""Incremental loading: high-water marks, keyed upserts and schema following."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import ntz

WATERMARK_FLOOR = datetime(1900, 1, 1)


def high_watermark(target: DataFrame | None, column: str = "last_updated",
                   floor: datetime = WATERMARK_FLOOR) -> datetime:
    """Newest value of ``column`` in the target, or ``floor`` if there is none.

    One scalar comes back to the driver; it goes into the batch filter as a
    literal, which the optimizer pushes into the Parquet scan.
    """
    if target is None:
        return floor
    newest = target.agg(F.max(column)).first()[0]
    return newest if newest is not None else floor


def newer_than(df: DataFrame, mark: datetime, column: str = "last_updated") -> DataFrame:
    """Rows strictly newer than ``mark``; NULL, equal and older rows are skipped."""
    return df.where(F.col(column) > ntz(mark))


def without_keys(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Target rows whose key occurs in no batch row (exact equality; NULL never matches).

    Pass a batch read from a stored table: the planner then knows its size and
    filters a large target where it lies if the batch is small. For large batches
    see ``without_stored_keys``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # NULL keys never match; dropping them first also keeps them from piling
    # into one shuffle partition.
    return target.join(batch.select(*keys).dropna(how="any"), keys, "left_anti")


# Where a row lies in a stored table.
PLACE = ("_file", "_row")
# Rows whose marks are kept together, as one string of bits.
_CHUNK = 32768


def with_places(table: DataFrame) -> DataFrame:
    """Rows of a stored table, each with its place: its ``_file`` and ``_row`` in it."""
    return table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def with_marks(table: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of a stored table (as read from its Parquet files); ``_marked`` flags those at ``places``.

    The places reach every executor as one bit for each row of the table. Its rows are
    marked where they lie, however many there are.
    """
    chunk = F.floor(F.col("_row") / _CHUNK)
    # Dealt by chunk first, each string of bits is put together in one task.
    marks = (places.select("_file", chunk.alias("_chunk"), (F.col("_row") % _CHUNK).alias("_bit"))
             .repartition("_file", "_chunk").groupBy("_file", "_chunk")
             .agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_row") % _CHUNK / 8).cast("int") + 1, F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), (F.col("_row") % 8).cast("int")) == 1
    return (with_places(table).withColumn("_chunk", chunk)
            .join(F.broadcast(marks), ["_file", "_chunk"], "left")
            .select(*table.columns, F.coalesce(marked, F.lit(False)).alias("_marked")))


def without_places(table: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of a stored table, but for those at ``places`` (see ``with_marks``)."""
    return with_marks(table, places).where("NOT _marked").drop("_marked")


def without_stored_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``without_keys`` for a stored table and a batch of any size: only keys and places are shuffled."""
    if not table.inputFiles():  # an empty table may have no files
        return without_keys(table, batch, key)
    keys = batch.select(key).dropna()
    return without_places(table, with_places(table.select(key)).join(keys, key, "left_semi"))


def upsert_stored(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``upsert`` into a stored table, whose rows are not shuffled."""
    return without_stored_keys(table, batch, key).unionByName(batch)


def upsert(target: DataFrame | None, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove target rows whose key occurs in the batch, then add every batch row.

    Batch rows are not deduplicated. A NULL key in the batch removes nothing and
    a target row with a NULL key is always kept.
    """
    if target is None:
        return batch
    return without_keys(target, batch, key).unionByName(batch)


def follow_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Give the target the batch's columns: new ones NULL, dropped ones gone."""
    missing = [f for f in batch.schema.fields if f.name not in target.columns]
    for f in missing:
        target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    return target.select(*batch.columns)


def upsert_following_schema(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Keyed upsert where the stored table takes on the batch's column set."""
    if target is None:
        return batch
    return upsert(follow_schema(target, batch), batch, key)
