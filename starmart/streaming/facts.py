"""The loan fact kept up to date from endpoint responses as they arrive.

The stream never rewrites the fact. It keeps the newest record of each loan that has
changed since the last load, and the published fact is the loaded one without those loans,
plus their newest records. So a micro-batch costs as much as the loans changed since then.

Each batch ends by publishing which versions of the tables belong together. Readers use
the last published list, and thus see the fact and its dimensions as one whole batch left
them, never in between. Every step gives the same tables if a batch is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.parsing import ntz
from starmart.operators import conform as conform_ops
from starmart.operators.incremental import without_keys
from starmart.plans import loans
from starmart.plans.load import LoanMart
from starmart.sources import api
from starmart.sources.feeds import API_RESPONSES_SCHEMA
from starmart.streaming.ingest import API_REJECTS, merge_newest, read_stream, run_stream

# Newest record of each changed loan; records that cannot be used; table versions that belong together.
CHANGED = "stream_changed_loans"
RECORD_REJECTS = "stream_record_rejects"
PUBLISHED = "stream_published"
_ORIGIN = ("requested_at", "response_id", "position")


def stream_loan_fact(mart: LoanMart, source: str, checkpoint: str, run_ts, *,
                     max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Apply endpoint responses under ``source`` to the mart's loan fact.

    A record counts if it is newer than the staged rows that the mart was loaded from. Of
    a loan's records the one requested last wins, whatever order they arrive in; if that one
    is deleted, the loan leaves the fact. Records without an id or with a value that does
    not parse are set aside, as are unusable responses. New dimension members are added,
    stamped ``run_ts``.
    """
    mark = mart.watermark(loans.STAGING)
    responses = read_stream(mart.spark, source, API_RESPONSES_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = api.classify(batch)
        merge_newest(mart.store, API_REJECTS, api.rejects(classified), "response_id", F.col("requested_at"))
        parsed = conform_ops.conform(api.records(classified, numbered=True), conform_ops.API_FEED, keep=_ORIGIN)
        usable = (F.size(conform_ops.ERRORS) == 0) & F.col("loan_id").isNotNull()
        bad = parsed.where(~usable).withColumn("record", F.struct("response_id", "position"))
        merge_newest(mart.store, RECORD_REJECTS, bad, "record", F.col("requested_at"))
        merge_newest(mart.store, CHANGED, parsed.where(usable & (F.col("last_updated") > ntz(mark))).drop(conform_ops.ERRORS),
                     "loan_id", F.struct(*_ORIGIN))
        mart.add_members(mart.table(CHANGED), run_ts)
        publish(mart)

    return run_stream(responses.writeStream.foreachBatch(apply), checkpoint, once)


def publish(mart: LoanMart) -> None:
    """Make the current versions of the fact, its changes and its dimensions the ones readers see."""
    tables = [loans.FACT_LOAN, CHANGED, *[d.table for d in loans.DIMENSIONS]]
    rows = [(name, version) for name in tables if (version := mart.store.current_version(name))]
    mart.store.replace(PUBLISHED, mart.spark.createDataFrame(rows, "table_name string, version int").coalesce(1))


def published_table(mart: LoanMart, name: str) -> DataFrame | None:
    """A table as last published: ``fact_loan`` with the changes applied, or a dimension."""
    listed = mart.table(PUBLISHED)
    versions = {r.table_name: r.version for r in listed.collect()} if listed is not None else {}
    table = mart.store.read(name, versions.get(name))
    if name != loans.FACT_LOAN or CHANGED not in versions:
        return table
    changed = mart.store.read(CHANGED, versions[CHANGED])
    return (without_keys(table, changed, "loan_id").select(*loans.FACT_LOAN_COLUMNS)
            .unionByName(loans.with_keys_by_rule(loans.live(changed))))
