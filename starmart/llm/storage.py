"""Tables that a job writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet under ``spark.checkpoint.dir`` and read them back.

    This cuts the lineage: executors lost later cost no recomputation of ``df``.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` as ``row``, beside ``_id`` (``doc_id``, -1 for NULL) and ``_text``
    (hash of the text). Packed, no column of ``docs`` can clash with those of a join."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_text"))
