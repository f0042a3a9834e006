"""Loan facts kept in one part per issue month, so that a load rewrites only what it touches.

Loads of a long-lived mart mostly change recent loans. With a fact in monthly parts such a
load costs as much as the months it touches hold, not as much as the whole fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.incremental import without_stored_keys
from starmart.sources.store import TableStore

# Part of the loans without an issue date.
NO_MONTH = "none"


def issue_month() -> Column:
    """The part that a loan belongs to, such as ``2024-05``."""
    return F.coalesce(F.date_format("issue_date", "yyyy-MM"), F.lit(NO_MONTH))


def write_by_month(store: TableStore, name: str, fact: DataFrame, stats: dict) -> int:
    """Store a whole fact in monthly parts; returns its row count."""
    return store.replace_parts(name, fact, issue_month(), stats=stats)


def upsert_by_month(store: TableStore, name: str, replaced: DataFrame, added: DataFrame, stats: dict) -> int:
    """Remove the loans of ``replaced`` from a fact, add the rows of ``added``; returns its row count.

    A part is written anew only if it loses or gains rows. A loan whose issue month has
    changed leaves its old part.
    """
    changes = changed_months(store.read(name), replaced, added)
    touched = {month for month, (removed, new) in changes.items() if removed or new}
    rows = without_stored_keys(store.read_parts(name, touched), replaced, "loan_id").unionByName(added)
    return store.replace_parts(name, rows, issue_month(), touched, stats)


def changed_months(fact: DataFrame, replaced: DataFrame, added: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows each month loses and gains. Only ids and dates of the fact are read."""
    ids = replaced.select("loan_id").dropna().distinct()
    lost = fact.select("loan_id", "issue_date").join(ids, "loan_id", "left_semi")
    counts = (lost.select(issue_month().alias("month"), F.lit(1).alias("removed"), F.lit(0).alias("new"))
              .unionAll(added.select(issue_month(), F.lit(0), F.lit(1)))
              .groupBy("month").agg(F.sum("removed").alias("removed"), F.sum("new").alias("new")))
    return {r.month: (r.removed, r.new) for r in counts.collect()}  # a row for each month


def month_report(store: TableStore, name: str, before: dict[str, dict], changes: dict[str, tuple[int, int]]) -> DataFrame:
    """What the last load did to each month: ``issue_month`` (NULL: loans without a date),
    ``n_removed``, ``n_added``, ``n_rows`` and whether its files were ``rewritten``."""
    after = store.parts(name)
    rows = []
    for month in sorted({m for parts in (before, after) for m, p in parts.items() if p["rows"]}):
        old, new = before.get(month), after.get(month)
        rewritten = (old or {}).get("folder") != (new or {}).get("folder")
        rows.append((None if month == NO_MONTH else f"{month}-01", *changes.get(month, (0, 0)),
                     new["rows"] if new else 0, rewritten))
    table = store.spark.createDataFrame(
        rows, "issue_month string, n_removed bigint, n_added bigint, n_rows bigint, rewritten boolean")
    return table.withColumn("issue_month", F.to_date("issue_month"))
