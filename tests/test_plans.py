"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from starmart.operators.incremental import without_keys
from starmart.plans import loans, reports
from starmart.sources.feeds import LoanTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def staged(spark):
    return LoanTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).staging_prev()


def test_filters_and_columns_reach_the_scan(staged):
    text = plan(reports.current_loans_by_state(staged))
    assert "PushedFilters: [" in text and "EqualTo(loan_status,Current)" in text
    read_schema = text[text.index("ReadSchema:"):].splitlines()[0]
    assert "emp_title" not in read_schema and "loan_amount" in read_schema


def test_small_lookups_are_broadcast(staged):
    dims = {d.table: loans.build_dimension(staged, d, "2025-07-01 02:00:00")
            for d in loans.DIMENSIONS}
    text = plan(loans.build_fact_loan(loans.build_fact_base(staged), dims))
    assert text.count("BroadcastHashJoin") >= 6


def test_small_upsert_batch_is_broadcast_not_shuffled(staged):
    batch = staged.limit(10)
    text = plan(without_keys(staged, batch, "loan_id"))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_member_choice_aggregates_before_the_shuffle(staged):
    members = loans.dimension_members(loans.live(staged), loans.CUSTOMER)
    text = plan(members)
    # The aggregate runs in two steps with the shuffle between them: a member
    # with many loans is reduced in every task before anything is shuffled.
    assert "partial_max(" in text
    tree = [line.strip("+- :") for line in text.split("\n\n")[0].splitlines()[1:]]
    steps = [line.split(" (")[0] for line in tree]
    exchange = steps.index("Exchange")
    assert any(s.endswith("Aggregate") for s in steps[:exchange])
    assert any(s.endswith("Aggregate") for s in steps[exchange + 1:])
