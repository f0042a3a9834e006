"""Approximate reports within their stated error; classifier beats chance on held-out loans."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from starmart.plans import reports, risk
from starmart.session import new_run_dir
from starmart.sources.feeds import LoanTables


def _staged(spark):
    return LoanTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).staging_prev()


def test_distinct_members_within_five_percent(spark):
    staged = _staged(spark)
    exact = {r.address_state: r.n for r in staged.where("NOT is_deleted").groupBy("address_state")
             .agg(F.countDistinct("member_id").alias("n")).collect()}
    for r in reports.approx_distinct_members_by_state(staged).collect():
        assert abs(r.approx_members - exact[r.address_state]) <= 0.05 * exact[r.address_state]


def test_quantiles_within_one_percent_of_rank(spark):
    staged = _staged(spark)
    live = staged.where("NOT is_deleted AND loan_amount IS NOT NULL")
    amounts = {}
    for r in live.select("grade", "loan_amount").collect():
        amounts.setdefault(r.grade, []).append(r.loan_amount)
    for r in reports.approx_loan_amount_quantiles(staged).collect():
        values = sorted(amounts[r.grade])
        n = len(values)
        assert r.n_loans == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_classifier_beats_chance_on_held_out_loans(spark):
    assert risk.held_out_auc(_staged(spark), new_run_dir(spark, "risk-test")) > 0.5


def test_classifier_scores_every_current_loan(spark):
    staged = _staged(spark)
    scored = risk.score_current_loans(staged, new_run_dir(spark, "risk-test"))
    current = staged.where("NOT is_deleted AND loan_status = 'Current'").count()
    assert scored.count() == current
    assert scored.where("p_charged_off < 0 OR p_charged_off > 1").count() == 0
