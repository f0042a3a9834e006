"""Repairs of a stored loan mart, each safe to run again.

They act on the tables of a ``LoanMart`` between its loads. Every table is replaced
atomically, and what a repair sets aside or renames is stored beside it.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import conform as conform_ops
from starmart.operators.history import rebuild_versions, value_spans
from starmart.operators.incremental import upsert_stored, without_stored_keys
from starmart.plans import loans
from starmart.plans.load import PARSED, LoanMart

# Customer versions that a repair did not take over.
SET_ASIDE = "dim_customer_set_aside"
# Replaced category texts, each with the spelling that stands for it.
SPELLINGS = "category_spellings"
SKIPPED = "stg_loans_skipped"
RETIRED = "retired_loans"
CATEGORY_COLUMNS = ("grade", "sub_grade", "purpose", "loan_status", "term", "verification_status",
                    "address_state")


# -- customer history -----------------------------------------------------------

def repair_customers(mart: LoanMart) -> int:
    """Replace ``dim_customer`` by one unbroken history per member; returns its row count.

    Members with several current rows multiply their loans in every join. Stored versions
    that are not taken over go to ``dim_customer_set_aside`` first.
    """
    dim = loans.CUSTOMER
    stored = mart.table(dim.table).select(*dim.columns)
    rebuilt, left_over = rebuild_versions(stored, sk=dim.sk, sk_expr=dim.sk_expr(), key=dim.keys[0],
                                          attributes=dim.attributes)
    mart.store.replace(SET_ASIDE, left_over)
    return mart.store.replace(dim.table, rebuilt)


# -- loan statuses ----------------------------------------------------------------

def status_history(staged: DataFrame) -> DataFrame:
    """The dated statuses of every loan, from staged rows of any number of loads.

    Where rows of a loan have the same ``last_updated``, the database's row counts before
    the endpoint's and a deleted one before a live one.
    """
    return value_spans(
        staged, key="loan_id", at="last_updated", values=("loan_status", "is_deleted"),
        preference=(F.col("source_system").eqNullSafe("sqlserver"), F.col("is_deleted")))


# -- category spellings -------------------------------------------------------------

def standard_spellings(staged: DataFrame) -> DataFrame:
    """Each text of the category columns with its standard spelling.

    Texts that differ only in case or outer blanks are one category; the one that most live
    rows carry stands for it, on a tie the smallest. Returns ``column_name``, ``text``,
    ``standard`` and ``n_rows``.
    """
    texts = loans.live(staged).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in CATEGORY_COLUMNS])).alias("t"))
    counted = (texts.where("t.text IS NOT NULL").groupBy("t.column_name", "t.text").agg(F.count("*").alias("n_rows"))
               .withColumn("category", F.lower(F.trim("text"))))
    best = counted.groupBy("column_name", "category").agg(
        F.min(F.struct(-F.col("n_rows"), "text")).alias("best")).select("column_name", "category", F.col("best.text").alias("standard"))
    return counted.join(best, ["column_name", "category"]).select("column_name", "text", "standard", "n_rows")


def with_standard_spellings(staged: DataFrame, replaced: DataFrame) -> DataFrame:
    """Staged rows with every text that ``replaced`` lists exchanged for its standard spelling."""
    out = staged
    for c in CATEGORY_COLUMNS:
        own = replaced.where(F.col("column_name") == c).select(F.col("text").alias("_text"), F.col("standard").alias("_standard"))
        out = (out.join(own, out[c] == own["_text"], "left")
               .withColumn(c, F.coalesce("_standard", c)).drop("_text", "_standard"))
    return out


def merge_spellings(mart: LoanMart, run_ts) -> None:
    """Rebuild dimensions and facts so that each category has one member however it is spelt.

    The list of replaced texts is stored first, then the staging table with standard
    spellings, from which all marts are built. A second run finds nothing to replace.
    """
    staged = mart.table(loans.STAGING)
    mart.store.replace(SPELLINGS, standard_spellings(staged).where("text <> standard"))
    mart.store.replace(loans.STAGING, with_standard_spellings(staged, mart.table(SPELLINGS)),
                       loans.watermark_stats())
    mart.build_marts(run_ts, full_refresh=True)


# -- skipped loans ------------------------------------------------------------------

def backfill(mart: LoanMart, run_ts: datetime | str) -> int:
    """Add the loans that incremental loads have skipped; returns the number of rows staged.

    A watermark skips rows that come late, that are as old as the newest stored row or that
    have no time. Skipped loans are found by their id instead: rows of the last load's
    feeds whose loan has no row in the staging table. New members open in the dimensions,
    known ones stay as they are, and live rows are added to both facts.

    Staging is written last. A backfill that stopped on the way therefore finds the same
    loans again, and the facts replace what it had added; once it is through, it finds none.
    """
    store = mart.store
    run_ts = loans.run_time(run_ts)
    staging = mart.table(loans.STAGING)
    store.replace(PARSED, mart.parsed_feeds())
    found = conform_ops.clean_rows(without_stored_keys(mart.table(PARSED), staging, "loan_id"))
    n_staged = store.replace(SKIPPED, found.select(*staging.columns))
    if not n_staged:
        return 0
    skipped = store.read(SKIPPED)
    written = mart.add_members(skipped, run_ts)
    base = loans.fact_base_rows(skipped)
    for name, rows in ((loans.FACT_BASE, base), (loans.FACT_LOAN, mart.keyed_facts(base, mart.dimensions()))):
        # Old rows are added, so a table's mark stays what the loads have applied.
        written.append((name, store.replace(name, upsert_stored(mart.table(name), rows, "loan_id"),
                                            loans.watermark_stats(mart.watermark(name)))))
    mart.audit.record_many(written, "Incremental", run_ts.isoformat(sep=" "))
    store.replace(loans.STAGING, staging.unionByName(skipped), loans.watermark_stats(mart.watermark(loans.STAGING)))
    return n_staged


# -- vanished loans ----------------------------------------------------------------

def retire_vanished(mart: LoanMart, db_raw: DataFrame, api_raw: DataFrame) -> int:
    """Take loans out of the mart that neither feed delivers any more; returns how many.

    Both feeds must be complete extracts. Any feed row keeps its loan, also a deleted or an
    unparseable one; ids are compared as text. An empty feed is a failed extract, not the
    end of all its loans: nothing is retired then, and a warning is logged. Retired loans
    are listed in ``retired_loans``, leave both facts and are marked deleted in staging,
    which is written last so that a stopped run is completed by the next.
    """
    for name, feed in (("database", db_raw), ("endpoint", api_raw)):
        if feed.isEmpty():
            logging.getLogger(__name__).warning("the %s feed has no rows; no loan is retired", name)
            return 0
    store, staging = mart.store, mart.table(loans.STAGING)
    delivered = (db_raw.select(F.col("id").cast("string").alias("loan_id"))
                 .union(api_raw.select(F.col("id").cast("string"))))
    n_retired = store.replace(RETIRED, loans.live(staging).select("loan_id").distinct()
                              .join(delivered, "loan_id", "left_anti"))
    if not n_retired:
        return 0
    retired = store.read(RETIRED)
    for name in (loans.FACT_BASE, loans.FACT_LOAN):
        store.replace(name, without_stored_keys(mart.table(name), retired, "loan_id"),
                      loans.watermark_stats(mart.watermark(name)))
    marked = staging.join(retired.withColumn("_retired", F.lit(True)), "loan_id", "left").select(
        *[(F.col(c) | F.col("_retired").isNotNull()).alias(c) if c == "is_deleted" else c for c in staging.columns])
    store.replace(loans.STAGING, marked, loans.watermark_stats(mart.watermark(loans.STAGING)))
    return n_retired
