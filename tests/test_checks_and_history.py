"""Data checks on seeded faults, and history integrity against a brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from starmart.operators.checks import duplicate_values, key_faults, null_profile, orphans
from starmart.plans import diagnostics, loans
from starmart.plans.quality import mart_checks
from tests.test_dimensions import staged
from tests.test_plans import plan

D = dt.datetime


def test_checks_find_seeded_faults(spark):
    # Keys and faults made up for the test.
    df = spark.createDataFrame([("a", "p"), ("a", "p"), ("b", None), (None, "zz")],
                               "k string, fk string")
    assert [tuple(r) for r in duplicate_values(df, "k").collect()] == [("a", 2)]
    nulls = {r.column_name: (r.null_rows, r.total_rows) for r in null_profile(df, "t").collect()}
    assert nulls == {"k": (1, 4), "fk": (1, 4)}
    parent = spark.createDataFrame([("p",)], "pk string")
    assert [r.fk for r in orphans(df, "fk", parent, "pk").collect()] == ["zz"]


def test_mart_checks_report_each_fault(spark):
    rows = staged(spark, [dict(loan_id="1", member_id="m", purpose="car"),
                          dict(loan_id="1", member_id="n", purpose="car")])
    dims = {d.table: loans.build_dimension(rows, d, "2025-01-01 00:00:00") for d in loans.DIMENSIONS}
    fact = loans.build_fact_loan(loans.build_fact_base(rows), dims)
    # One orphan key and one NULL key seeded into a dimension.
    dims["dim_purpose"] = dims["dim_purpose"].where("false")
    dims["dim_term"] = dims["dim_term"].unionByName(spark.createDataFrame(
        [(None, "x", None, None, True)],
        "term_sk string, term string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "is_current boolean"))
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in mart_checks(dims, fact).collect()}
    assert len(report) == 23
    assert report[("fact_loan", "loan_id", "unique")] == 1
    assert report[("fact_loan", "purpose_sk", "relationships")] == 2
    assert report[("dim_term", "term_sk", "not_null")] == 1
    assert sum(report.values()) == 4


def test_key_faults_tell_keys_of_any_text_apart(spark):
    keys = ["0a0b", "0A0B", "a0b", "", "x", None]
    parent = spark.createDataFrame([(k, True) for k in keys[:3] + keys[:1]], "k string, is_current boolean")
    child = spark.createDataFrame([(k,) for k in keys * 2], "c string")
    assert tuple(key_faults(parent, "k", child, "c").first()) == (1, 4)


def test_mart_checks_count_customer_keys_once(spark):
    rows = staged(spark, [dict(member_id="a", grade="A", sub_grade="A1")])
    dims = {d.table: loans.build_dimension(rows, d, "2025-07-01 02:00:00") for d in loans.DIMENSIONS}
    report = mart_checks(dims, loans.build_fact_loan(loans.build_fact_base(rows), dims))
    assert len({line for line in plan(report).splitlines() if "partial_sum(parents" in line}) == 1


def test_reconcile_finds_a_value_moved_to_another_column(spark):
    rows = [("1", "x", None), ("2", "x", "y"), ("3", None, None), ("3", None, None), (None, "x", None)]
    other = [("1", None, "x"), ("2", "x", "y"), ("3", None, None), (None, "x", None), ("4", "x", "x")]
    left, right = (spark.createDataFrame(r, "loan_id string, a string, b string") for r in (rows, other))
    found = diagnostics.reconcile(left, right)
    assert sorted(map(tuple, found.collect())) == [
        ("1", 1, 1, "changed"), ("3", 2, 1, "changed"), ("4", 0, 1, "missing")]
    wide = left.selectExpr("*", *[f"a AS c{i}" for i in range(9)])
    shuffled = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan(diagnostics.reconcile(wide, wide)))]
    assert shuffled and max(shuffled) <= 5


def _brute_force(rows):
    never = D(9999, 1, 1)
    covers = lambda r: r[1] < (r[2] or never)  # an empty span covers no moment
    out = {}
    for sk in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == sk]
        overlaps = sum(1 for a, b in itertools.combinations(mine, 2)
                       if covers(a) and covers(b)
                       and a[1] < (b[2] or never) and b[1] < (a[2] or never))
        ordered = sorted(mine, key=lambda r: (r[1], r[2] is None, r[2] or never))
        gaps = sum(1 for a, b in zip(ordered, ordered[1:]) if a[2] is not None and a[2] != b[1])
        current = sum(1 for r in mine if r[3])
        if current != 1 or overlaps or gaps:
            out[sk] = (len(mine), current, overlaps, gaps)
    return out


def test_history_integrity_matches_brute_force(spark):
    rng = random.Random(11)
    times = [D(2024, 1, 1), D(2024, 4, 1), D(2024, 7, 1), D(2024, 10, 1)]
    rows = []
    for k in range(60):
        for _ in range(rng.randint(1, 6)):
            start = rng.choice(times)
            end = rng.choice([None, None] + [t for t in times if t >= start])
            rows.append((f"k{k}", start, end, end is None and rng.random() < 0.9))
    df = spark.createDataFrame(rows, "customer_sk string, valid_from timestamp_ntz, "
                                     "valid_to timestamp_ntz, is_current boolean")
    got = {r.customer_sk: (r.n_rows, r.n_current, r.n_overlaps, r.n_gaps)
           for r in diagnostics.history_integrity(df, "customer_sk").collect()}
    assert got == _brute_force(rows)
