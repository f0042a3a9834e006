"""Repairs of a stored mart: their laws, on given tables and on small damaged ones."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.history import rebuild_versions, value_spans
from starmart.plans import diagnostics, jobs, loans, upkeep
from starmart.sources.feeds import CUSTOMER_DIM_SCHEMA, LoanTables
from tests.compare import normalised

DAY = [datetime(2024, 1, d) for d in range(1, 10)]


def rebuilt(dim):
    return rebuild_versions(dim, sk="customer_sk", sk_expr=loans.CUSTOMER.sk_expr(), key="customer_id",
                            attributes=loans.CUSTOMER.attributes)


def test_damaged_history_is_rebuilt(spark):
    rows = [("k", "a", "clerk", None, "RENT", DAY[0], None, True),
            ("k", "a", "cook", "1", "OWN", DAY[0], None, True),
            ("k", "a", "cook", "1", "OWN", DAY[0], None, True),
            ("x", "a", "zoo", "9", "OWN", DAY[0], DAY[1], False),
            ("k", "a", "clerk", "2", "OWN", DAY[4], DAY[5], False),  # stored as closed, yet the last
            ("k", "b", None, None, None, DAY[2], None, True),
            ("k", None, "nobody", None, None, DAY[2], None, True)]
    dim = spark.createDataFrame(rows, CUSTOMER_DIM_SCHEMA)
    fixed, left_over = rebuilt(dim)
    found = {(r.customer_id, r.valid_from): r for r in fixed.collect()}
    assert set(found) == {("a", DAY[0]), ("a", DAY[4]), ("b", DAY[2])}
    first = found["a", DAY[0]]
    assert (first.emp_title, first.emp_length, first.valid_to, first.is_current) == ("cook", "1", DAY[4], False)
    assert found["a", DAY[4]].is_current and found["a", DAY[4]].valid_to is None
    assert sorted((r.customer_id or "", r.emp_title) for r in left_over.collect()) == [
        ("", "nobody"), ("a", "clerk"), ("a", "cook"), ("a", "zoo")]
    assert rebuilt(dim.limit(0))[0].count() == 0


def test_repaired_customers_are_sound_and_stay_so(spark, sf001):
    stored = LoanTables(spark, sf001).customer_prev()
    fixed = jobs.repair_customer_history(spark, sf001)
    assert diagnostics.history_integrity(fixed, "customer_sk").count() == 0
    assert fixed.select("customer_id").distinct().count() == stored.select("customer_id").distinct().count()
    again, left_over = rebuilt(fixed)
    assert normalised(again.collect()) == normalised(fixed.collect())
    assert left_over.count() == 0


def plain_spans(rows):
    """Spans of (key, time, status, is_db), one observation after the other."""
    out = []
    for key in {r[0] for r in rows}:
        best = {}
        for _, at, status, db in (r for r in rows if r[0] == key):
            best[at] = max(best.get(at, (False, "")), (db, status or ""))
        last = None
        for at in sorted(best, key=lambda t: (t is not None, t)):
            status = best[at][1] or None
            if last is None or last[1] != status:
                last = [key, status, at, None, True]
                if out and out[-1][0] == key:
                    out[-1][3:] = [at, False]
                out.append(last)
    return sorted(map(tuple, out), key=str)


def test_spans_equal_a_plain_walk(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abcd"), rng.choice([None, *DAY]), rng.choice([None, "Current", "Late"]), rng.random() < 0.5)
            for _ in range(120)]
    table = spark.createDataFrame(rows + rows[:30], "loan string, at timestamp_ntz, status string, db boolean")
    spans = value_spans(table.repartition(5), key="loan", at="at", values=["status"], preference=[F.col("db")])
    assert sorted((tuple(r) for r in spans.collect()), key=str) == plain_spans(rows)


def test_status_history_has_one_current_row_a_loan(spark, odd):
    history = jobs.loan_status_history(spark, odd)
    by_loan = history.groupBy("loan_id").agg(F.count_if("is_current").alias("n"))
    assert by_loan.where("n <> 1").count() == 0


def test_spellings_leave_one_member_a_category(spark, odd):
    mart = jobs._mart(spark, "spellings-test")
    mart.adopt(LoanTables(spark, odd).staging_prev())
    upkeep.merge_spellings(mart, jobs.RUN_TS)
    assert mart.table(upkeep.SPELLINGS).count() > 0
    for dim in loans.INSERT_ONLY_DIMENSIONS:
        for key in dim.keys:
            texts = mart.table(dim.table).select(key).distinct().where(F.col(key).isNotNull())
            assert texts.select(F.lower(F.trim(key))).distinct().count() == texts.count()
    before = jobs.fact_loan_full(spark, odd).agg(F.count("*"), F.sum(F.col("loan_amount").cast("decimal(20,2)")))
    assert mart.table(loans.FACT_LOAN).agg(F.count("*"), F.sum(F.col("loan_amount").cast("decimal(20,2)"))).first() == before.first()
    upkeep.merge_spellings(mart, jobs.RUN_TS)
    assert mart.table(upkeep.SPELLINGS).count() == 0


def test_backfill_ends_the_same_when_stopped_and_run_again(spark, odd, monkeypatch):
    mart, _ = jobs._incremental_mart(spark, odd)
    replace = mart.store.replace

    def stop_before_staging(name, *args):
        if name == loans.STAGING:
            raise OSError("stopped for the test")
        return replace(name, *args)

    monkeypatch.setattr(mart.store, "replace", stop_before_staging)
    with pytest.raises(OSError):
        upkeep.backfill(mart, jobs.BACKFILL_TS)
    monkeypatch.setattr(mart.store, "replace", replace)
    marks = {name: mart.watermark(name) for name in (loans.STAGING, loans.FACT_BASE, loans.FACT_LOAN)}
    assert upkeep.backfill(mart, jobs.BACKFILL_TS) > 0
    assert normalised(mart.table(loans.FACT_LOAN).collect()) == normalised(jobs.backfill_skipped_loans(spark, odd).collect())
    assert marks == {name: mart.watermark(name) for name in marks}
    versions = {name: mart.store.current_version(name) for name in marks}
    assert upkeep.backfill(mart, jobs.BACKFILL_TS) == 0
    assert versions == {name: mart.store.current_version(name) for name in marks}


def test_retiring_again_or_without_a_feed_changes_nothing(spark, odd):
    t = LoanTables(spark, odd)
    mart = jobs._full_marts(spark, odd, "retire-test")
    assert upkeep.retire_vanished(mart, t.db_feed().limit(0), t.api_feed()) == 0
    assert upkeep.retire_vanished(mart, t.db_feed(), t.api_feed()) > 0
    retired = mart.table(upkeep.RETIRED)
    assert mart.table(loans.STAGING).join(retired, "loan_id").where("NOT is_deleted").count() == 0
    assert upkeep.retire_vanished(mart, t.db_feed(), t.api_feed()) == 0
