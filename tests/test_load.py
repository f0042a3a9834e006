"""Whole-load invariants on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import diagnostics, loans
from starmart.plans.load import PARSED, LoadInterrupted, LoanMart
from starmart.session import new_run_dir
from starmart.sources.feeds import LoanTables

MODELS = (loans.STAGING, *[d.table for d in loans.DIMENSIONS], loans.FACT_BASE, loans.FACT_LOAN)


@pytest.fixture(scope="module")
def tables(spark):
    return LoanTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeating_a_load_changes_only_the_audit_log(spark, tables):
    mart = LoanMart(spark, new_run_dir(spark, "load-test"))
    mart.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00")
    mart.load(tables.db_feed(), tables.api_feed(), "2025-07-02 02:00:00")
    before = {m: mart.table(m) for m in MODELS}
    versions = {m: mart.store.current_version(m) for m in MODELS}
    audited = mart.audit_log().count()
    result = mart.load(tables.db_feed(), tables.api_feed(), "2025-07-03 02:00:00")
    assert result.load_type == "Incremental"
    for m in MODELS:
        # Nothing changed, so no table was rewritten.
        assert mart.store.current_version(m) == versions[m], m
        assert _same_rows(before[m], mart.table(m)), m
    assert mart.audit_log().count() == audited + 9
    # Of the parsed feeds, only rows that the load stages or sets aside are stored.
    assert _same_rows(mart.table(PARSED), mart.table(loans.QUARANTINE))


def test_a_newer_deleted_row_is_applied_once(spark, tables):
    """A loan live in one feed and deleted later in the other stays as the first load left it."""
    db = tables.db_feed().limit(20).withColumn("last_updated", F.lit("2025-01-01").cast("timestamp_ntz"))
    kept = db.orderBy("id").first()["id"]
    api = tables.api_feed().limit(1).withColumns({
        "id": F.lit(str(kept)), "last_updated": F.lit("02-06-2025"), "is_deleted": F.lit("true")})
    mart = LoanMart(spark, new_run_dir(spark, "load-test"))
    mart.load(db, api, "2025-07-01 02:00:00")
    facts = {m: mart.table(m) for m in (loans.FACT_BASE, loans.FACT_LOAN)}
    for day in (2, 3):
        mart.load(db, api, f"2025-07-0{day} 02:00:00")
        for m, first in facts.items():
            assert _same_rows(first, mart.table(m)), (m, day)


def test_a_full_refresh_runs_though_its_run_time_was_used(spark, tables):
    mart = LoanMart(spark, new_run_dir(spark, "load-test"))
    mart.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00")
    some = tables.db_feed().limit(5)
    result = mart.load(some, tables.api_feed().limit(0), "2025-07-01 02:00:00", full_refresh=True)
    assert result.load_type == "Full"
    assert mart.table(loans.STAGING).count() <= 5


def test_history_stays_sound_across_loads(spark, tables):
    mart = LoanMart(spark, new_run_dir(spark, "load-test"))
    first = mart.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00")
    assert first.load_type == "Full"
    assert [r["id"] for r in first.audit_rows] == list(range(1, 10))
    mart.load(tables.db_feed(), tables.api_feed(), "2025-07-02 02:00:00")
    customers = mart.table("dim_customer")
    assert diagnostics.history_integrity(customers, "customer_sk").count() == 0
    # Fact lookups never change row counts.
    assert mart.table(loans.FACT_LOAN).count() == mart.table(loans.FACT_BASE).count()
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in mart.table("data_checks").collect()}
    assert len(report) == 23
    assert all(v == 0 for k, v in report.items() if k != ("fact_loan", "loan_id", "unique"))


def test_restart_after_stop_equals_uninterrupted_load(spark, tables):
    def fresh():
        mart = LoanMart(spark, new_run_dir(spark, "load-test"))
        mart.adopt(tables.staging_prev(), tables.customer_prev(), tables.audit_prev(),
                   "2025-04-01 02:00:13")
        return mart

    straight = fresh()
    straight.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00")
    stopped = fresh()
    facts = (loans.FACT_BASE, loans.FACT_LOAN)
    versions = [stopped.store.current_version(m) for m in facts]
    stored_max_id = stopped.audit_log().agg({"id": "max"}).first()[0]
    with pytest.raises(LoadInterrupted):
        stopped.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00",
                     stop_after="dim_term")
    # Stopped before the facts: they are still the complete earlier version.
    assert [stopped.store.current_version(m) for m in facts] == versions
    stopped.load(tables.db_feed(), tables.api_feed(), "2025-07-01 02:00:00")
    for m in MODELS:
        assert _same_rows(straight.table(m), stopped.table(m)), m
    # Every model is audited exactly once for the run.
    appended = stopped.audit_log().where(f"id > {stored_max_id}")
    per_model = {r["model_name"]: r["count"] for r in appended.groupBy("model_name").count().collect()}
    assert per_model == {m: 1 for m in MODELS if m != loans.STAGING}
