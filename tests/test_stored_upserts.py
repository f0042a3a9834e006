"""Upserts into stored tables and key lookups that leave large tables where they lie."""

from __future__ import annotations

import re

import pytest

from starmart.operators.incremental import without_keys, without_stored_keys
from starmart.operators.scd2 import apply_changes
from starmart.plans import loans
from starmart.session import new_run_dir
from starmart.sources.feeds import LoanTables
from starmart.sources.store import TableStore
from tests.test_plans import plan


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_columns(df) -> list[int]:
    return [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan(df))]


def test_fact_upsert_shuffles_no_whole_rows(spark, sf001, no_broadcast):
    staged = LoanTables(spark, sf001).staging_prev()
    store = TableStore(spark, new_run_dir(spark, "upsert-test"))
    store.replace(loans.FACT_BASE, loans.build_fact_base(staged))
    mark = loans.run_time("2024-06-01 00:00:00")
    merged = loans.incremental_fact_base(store.read(loans.FACT_BASE), staged, mark=mark)
    widths = shuffled_columns(merged)
    assert widths and max(widths) <= 3


def test_stored_keys_are_removed_as_by_a_join(spark, no_broadcast):
    store = TableStore(spark, new_run_dir(spark, "upsert-test"))
    store.replace("t", spark.range(100_000).selectExpr("nullif(cast(id % 70000 as string), '5') AS k", "id").repartition(3))
    store.replace("none", store.read("t").where("false"))
    batch = spark.range(0, 70_000, 3).selectExpr("cast(id AS string) AS k").union(spark.sql("SELECT NULL"))
    for name in ("t", "none"):
        table = store.read(name)
        kept = without_stored_keys(table, batch, "k").select("id", "k")
        assert sorted(kept.collect()) == sorted(without_keys(table, batch, "k").select("id", "k").collect())


def test_customer_keys_off_the_formula_are_looked_up(spark, sf001):
    base = loans.build_fact_base(LoanTables(spark, sf001).staging_prev())
    dims = {d.table: loans.build_dimension(base.selectExpr(
        "*", "'a' AS emp_title", "'b' AS emp_length", "'c' AS home_ownership", "'api' AS source_system"), d,
        "2025-07-01 02:00:00") for d in loans.DIMENSIONS}
    # Some members have a key of another origin, some no current row, some both kinds of key.
    odd = dims["dim_customer"].selectExpr(
        "CASE WHEN crc32(customer_id) % 5 < 2 THEN concat('old-', customer_id) ELSE customer_sk END AS customer_sk",
        "* EXCEPT (customer_sk, is_current)", "crc32(customer_id) % 7 > 0 AS is_current")
    dims["dim_customer"] = odd.union(dims["dim_customer"].where("crc32(customer_id) % 5 = 1").select(odd.columns))
    listed = loans.customer_exceptions(base, dims)
    keyed, expected = loans.build_fact_loan(base, dims, listed), loans.build_fact_loan(base, dims)
    assert listed.where("customer_sk IS NULL").count() and listed.where("customer_sk LIKE 'old-%'").count()
    assert keyed.exceptAll(expected).count() == expected.exceptAll(keyed).count() == 0


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("dim", [loans.CUSTOMER, loans.CREDIT_GRADE], ids=lambda d: d.table)
def test_stored_changes_give_the_merged_history(spark, sf001, no_broadcast, dim, null_safe):
    staged = LoanTables(spark, sf001).staging_prev()
    store = TableStore(spark, new_run_dir(spark, "merge-test"))
    known = staged.where("crc32(loan_id) % 4 > 0 AND crc32(sub_grade) % 4 > 0")
    first = loans.build_dimension(known, dim, "2025-04-01 02:00:00")
    if dim is loans.CUSTOMER:
        # Made up for the test: changed, missing and repeated attributes, and members without a current row.
        first = first.selectExpr("* EXCEPT (emp_title, is_current)", "crc32(customer_id) % 7 > 0 AS is_current",
                                 "CASE crc32(customer_id) % 5 WHEN 0 THEN 'other' WHEN 1 THEN NULL ELSE emp_title END AS emp_title")
        first = first.unionByName(first.where("crc32(customer_id) % 3 = 0")).unionByName(
            first.where("crc32(customer_id) % 11 = 0").selectExpr("* EXCEPT (emp_title)", "'third' AS emp_title"))
    store.replace("dim", first.select(*dim.columns))
    history, run_ts = store.read("dim"), "2025-07-01 02:00:00"
    changes = loans.dimension_changes(history, staged, dim, run_ts, null_safe)
    if dim is loans.CUSTOMER:
        # The history is shuffled once, without its surrogate keys and validity.
        assert plan(changes).count("dim/v00000001") == 1 and max(shuffled_columns(changes)) <= 6
    assert store.replace("changes", changes)
    merged = apply_changes(history, store.read("changes"), run_ts)
    expected = loans.merge_dimension(history, staged, dim, run_ts, null_safe)
    assert merged.exceptAll(expected).count() == expected.exceptAll(merged).count() == 0
