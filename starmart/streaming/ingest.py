"""Continuous ingestion with Structured Streaming.

Three streams, each restartable from its checkpoint:

- ``ingest_responses``: endpoint responses parsed as they arrive; rejects and
  the newest record per loan id merged into tables of a ``TableStore``.
- ``keep_latest_rows``: a stateful streaming aggregation keeping the newest
  database-feed row per loan id; each micro-batch upserts the ids it changed.
- ``count_daily_updates``: loan updates per day of ``last_updated``, each day
  closed once the event-time watermark passes it (late rows are dropped).

Micro-batches are applied with ``foreachBatch``. Every table write is a merge
that gives the same table if a batch is applied twice, so a batch replayed
after a failure (Spark replays the last uncommitted one) is neither lost nor
doubled, and the result does not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.sources import api
from starmart.sources.feeds import API_RESPONSES_SCHEMA, DB_FEED_SCHEMA, FEED_COLUMNS
from starmart.sources.store import TableStore

API_RECORDS = "raw_api_loan_data"
API_REJECTS = "raw_api_responses_rejects"
DB_LATEST = "raw_sqlsrv_loan_latest"
DAILY_UPDATES = "daily_loan_updates"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source lists a folder; a table stored as a single file is given as
    a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def newest_per_key(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row greatest by ``order`` (a partial aggregate)."""
    rest = [c for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*rest), order).alias("_r"))
            .select(key, *[F.col("_r." + c).alias(c) for c in rest]))


def merge_newest(store: TableStore, table: str, batch: DataFrame, key: str,
                 order: Column) -> int:
    """Merge a batch into a newest-row-per-key table (same result if repeated)."""
    stored = store.read(table)
    combined = batch if stored is None else stored.unionByName(batch)
    return store.replace(table, newest_per_key(combined, key, order).select(*batch.columns))


def run_stream(query_writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_responses(spark: SparkSession, source: str, store: TableStore, checkpoint: str, *,
                     max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream endpoint responses into the raw API loan table and its rejects."""
    responses = read_stream(spark, source, API_RESPONSES_SCHEMA, max_files_per_trigger)
    record_order = F.struct(F.col("requested_at"), F.col("response_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = api.classify(batch)
        merge_newest(store, API_REJECTS, api.rejects(classified), "response_id",
                     F.col("requested_at"))
        merge_newest(store, API_RECORDS, api.records(classified), "id", record_order)

    return run_stream(responses.writeStream.foreachBatch(apply), checkpoint, once)


def keep_latest_rows(spark: SparkSession, source: str, store: TableStore, checkpoint: str, *,
                     max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep the newest database-feed row per loan id (NULL ``last_updated`` lowest).

    The per-id newest row lives in the stream's state store (checkpointed);
    each micro-batch emits the ids it changed and upserts them into the table.
    """
    rows = read_stream(spark, source, DB_FEED_SCHEMA, max_files_per_trigger)
    order = F.struct(F.col("last_updated").isNotNull(), F.col("last_updated"),
                     *[F.col(c) for c in FEED_COLUMNS if c not in ("id", "last_updated")])
    latest = newest_per_key(rows, "id", order).select(*FEED_COLUMNS)

    def apply(changed: DataFrame, batch_id: int) -> None:
        stored = store.read(DB_LATEST)
        if stored is None:
            store.replace(DB_LATEST, changed)
            return
        kept = stored.join(changed.select("id"), "id", "left_anti")
        store.replace(DB_LATEST, kept.unionByName(changed))

    return run_stream(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint, once)


def count_daily_updates(spark: SparkSession, source: str, store: TableStore, checkpoint: str, *,
                        lateness: str = "2 days", max_files_per_trigger: int | None = None,
                        once: bool = True) -> StreamingQuery:
    """Loan updates per day of ``last_updated``; a day is final once the watermark passes it.

    Rows more than ``lateness`` behind the newest event time seen are dropped
    once their day is closed.
    """
    rows = read_stream(spark, source, DB_FEED_SCHEMA, max_files_per_trigger)
    counted = (rows.where(F.col("last_updated").isNotNull())
               # Wall-clock time as if it were UTC, in which the windows' days begin.
               .withColumn("event_time", F.convert_timezone(
                   F.lit("UTC"), F.current_timezone(), "last_updated").cast("timestamp"))
               .withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 day").alias("w"))
               .agg(F.count(F.lit(1)).alias("n_updates"))
               .select(F.to_date(F.convert_timezone(
                   F.current_timezone(), F.lit("UTC"), F.col("w.start").cast("timestamp_ntz"))).alias("day"), "n_updates"))

    def apply(closed: DataFrame, batch_id: int) -> None:
        if closed.isEmpty():
            return
        merge_newest(store, DAILY_UPDATES, closed, "day", F.col("n_updates"))

    return run_stream(counted.writeStream.outputMode("append").foreachBatch(apply), checkpoint, once)
