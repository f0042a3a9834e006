"""Type 2 merges, member choice, insert-only dimensions and fact lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import loans
from starmart.sources.feeds import STAGED_SCHEMA

T0, T1, T2 = "2025-01-01 02:00:00", "2025-04-01 02:00:00", "2025-07-01 02:00:00"


def staged(spark, rows):
    """Staged loans made up for the test (unset columns NULL, live, database feed)."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in STAGED_SCHEMA.names}
        row.update(loan_id=f"L{i}", is_deleted=False, source_system="sqlserver")
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, STAGED_SCHEMA)


def customers(df):
    return sorted(((r.customer_id, r.emp_title, r.home_ownership, str(r.valid_from),
                    str(r.valid_to), r.is_current) for r in df.collect()),
                  key=lambda row: tuple("" if v is None else str(v) for v in row))


def test_latest_attributes_choose_newest_row(spark):
    rows = staged(spark, [
        dict(loan_id="1", member_id="m", emp_title="old", last_updated=dt.datetime(2024, 1, 1)),
        dict(loan_id="2", member_id="m", emp_title="new", last_updated=dt.datetime(2024, 6, 1)),
        dict(loan_id="3", member_id="m", emp_title="undated", last_updated=None),
        dict(loan_id="9", member_id="n", emp_title="api", source_system="api",
             last_updated=dt.datetime(2024, 1, 1)),
        dict(loan_id="9", member_id="n", emp_title="db", last_updated=dt.datetime(2024, 1, 1)),
        dict(loan_id="4", member_id=None, emp_title="nobody"),
        dict(loan_id="5", member_id="gone", is_deleted=True),
    ])
    dim = loans.build_dimension(rows, loans.CUSTOMER, T0)
    got = {r.customer_id: r.emp_title for r in dim.collect()}
    assert got == {"m": "new", "n": "db"}
    assert dim.columns == list(loans.CUSTOMER.columns)


def test_two_successive_changes_keep_adjoining_history(spark):
    first = loans.build_dimension(staged(spark, [dict(member_id="m", home_ownership="RENT")]),
                                  loans.CUSTOMER, T0)
    second = loans.merge_dimension(first, staged(spark, [dict(member_id="m", home_ownership="OWN")]),
                                   loans.CUSTOMER, T1)
    third = loans.merge_dimension(second, staged(spark, [dict(member_id="m",
                                                              home_ownership="MORTGAGE")]),
                                  loans.CUSTOMER, T2)
    assert customers(third) == [
        ("m", None, "MORTGAGE", T2, "None", True),
        ("m", None, "OWN", T1, T2, False),
        ("m", None, "RENT", T0, T1, False),
    ]


def test_change_from_null_depends_on_comparison(spark):
    first = loans.build_dimension(staged(spark, [dict(member_id="m", emp_title=None)]),
                                  loans.CUSTOMER, T0)
    batch = staged(spark, [dict(member_id="m", emp_title="Nurse")])
    safe = loans.merge_dimension(first, batch, loans.CUSTOMER, T1, null_safe=True)
    unsafe = loans.merge_dimension(first, batch, loans.CUSTOMER, T1, null_safe=False)
    assert len(customers(safe)) == 2
    assert customers(unsafe) == [("m", None, None, T0, "None", True)]


def test_members_absent_or_deleted_stay_current_and_repeats_stay(spark):
    prev = loans.build_dimension(staged(spark, [dict(member_id="m", emp_title="a"),
                                                dict(member_id="k", emp_title="b")]),
                                 loans.CUSTOMER, T0)
    prev = prev.unionByName(prev.where("customer_id = 'k'"))
    merged = loans.merge_dimension(
        prev, staged(spark, [dict(member_id="m", emp_title="a", is_deleted=True)]),
        loans.CUSTOMER, T1)
    assert customers(merged) == customers(prev)


def test_several_current_rows_close_all_but_the_matching_one(spark):
    prev = spark.createDataFrame([
        ("x", "m", "a", None, None, dt.datetime(2025, 1, 1), None, True),
        ("x", "m", "b", None, None, dt.datetime(2025, 1, 1), None, True),
    ], "customer_sk string, customer_id string, emp_title string, emp_length string, "
       "home_ownership string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    merged = loans.merge_dimension(prev, staged(spark, [dict(member_id="m", emp_title="b")]),
                                   loans.CUSTOMER, T1)
    current = [r.emp_title for r in merged.where("is_current").collect()]
    assert current == ["b"] and merged.count() == 2


def test_insert_only_dimension_with_null_pair_is_stable(spark):
    rows = staged(spark, [dict(grade=None, sub_grade=None), dict(grade="A", sub_grade="A1")])
    first = loans.build_dimension(rows, loans.CREDIT_GRADE, T0)
    again = loans.merge_dimension(first, rows, loans.CREDIT_GRADE, T1)
    assert again.count() == 2
    more = loans.merge_dimension(again, staged(spark, [dict(grade="B", sub_grade="B1")]),
                                 loans.CREDIT_GRADE, T2)
    assert more.count() == 3 and more.where("is_current").count() == 3


def test_lookups_never_change_fact_rows(spark):
    rows = staged(spark, [
        dict(loan_id="1", member_id="m", grade=None, sub_grade="A1", purpose="car"),
        dict(loan_id="2", member_id="m", grade="A", sub_grade="A1", purpose="car"),
        dict(loan_id="2", member_id=None, grade="A", sub_grade="A1", purpose=None),
    ])
    dims = {d.table: loans.build_dimension(rows, d, T0) for d in loans.DIMENSIONS}
    # A defective history with two current rows for one member adds no rows.
    dims["dim_customer"] = dims["dim_customer"].unionByName(dims["dim_customer"])
    fact = loans.build_fact_loan(loans.build_fact_base(rows), dims)
    got = sorted((r.loan_id, r.customer_sk is None, r.creditgrade_sk is None, r.purpose_sk is None)
                 for r in fact.collect())
    assert got == [("1", False, True, False), ("2", False, False, False), ("2", True, False, True)]
    assert fact.columns == list(loans.FACT_LOAN_COLUMNS)
