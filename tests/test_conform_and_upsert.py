"""Conforming feeds, quarantine, watermarks and keyed upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import conform
from starmart.operators.incremental import (follow_schema, high_watermark, newer_than, upsert,
                                            upsert_following_schema)
from starmart.sources.feeds import API_FEED_SCHEMA, DB_FEED_SCHEMA, STAGED_COLUMNS


def _db_row(**over):
    """A database-feed row made up for the test."""
    row = {c: None for c in DB_FEED_SCHEMA.names}
    row.update(id=1, issue_date="2021-13-02", last_credit_pull_date="2/3/2021",
               last_updated=dt.datetime(2025, 1, 1), member_id=7, loan_amount="12,000.00",
               is_deleted="T", term=" 60 months")
    row.update(over)
    return row


def _api_row(**over):
    """An API-feed row made up for the test."""
    row = {c: None for c in API_FEED_SCHEMA.names}
    row.update(id="2", issue_date="2-3-2021", last_updated="5-1-2025 10:30:00",
               member_id=" 12", loan_amount="1,5", is_deleted="TRUE")
    row.update(over)
    return row


def test_conformed_values_and_quarantine(spark):
    db = spark.createDataFrame([_db_row(), _db_row(id=3, dti="12.5%")], DB_FEED_SCHEMA)
    api = spark.createDataFrame([_api_row(), _api_row(id="4", issue_date="31-02-2021")],
                                API_FEED_SCHEMA)
    conformed = conform.conform_feeds(db, api)
    clean = {r.loan_id: r for r in conform.clean_rows(conformed).collect()}
    assert list(conform.clean_rows(conformed).columns) == list(STAGED_COLUMNS)
    assert set(clean) == {"1", "2"}
    assert clean["1"].issue_date == dt.datetime(2021, 2, 13)
    assert clean["1"].last_credit_pull_date == dt.datetime(2021, 2, 3)
    assert clean["1"].member_id == "7" and clean["1"].term == " 60 months"
    assert clean["1"].loan_amount == 12000.0 and clean["1"].is_deleted is True
    assert clean["2"].last_updated == dt.datetime(2025, 1, 5)
    assert clean["2"].member_id == " 12" and clean["2"].loan_amount == 15.0
    assert clean["2"].is_deleted is False and clean["2"].source_system == "api"
    failures = sorted(tuple(r) for r in conform.parse_failures(conformed).collect())
    assert failures == [("api", "4", "issue_date", "31-02-2021"), ("sqlserver", "3", "dti", "12.5%")]


def _staged(spark, rows):
    schema = "loan_id string, last_updated timestamp_ntz, v int"
    return spark.createDataFrame(rows, schema)


def test_watermark_is_strict(spark):
    target = _staged(spark, [("a", dt.datetime(2025, 3, 31), 1)])
    mark = high_watermark(target)
    assert mark == dt.datetime(2025, 3, 31)
    feed = _staged(spark, [("b", dt.datetime(2025, 3, 31), 1), ("c", None, 1),
                           ("d", dt.datetime(2025, 3, 30), 1), ("e", dt.datetime(2025, 4, 1), 1)])
    assert [r.loan_id for r in newer_than(feed, mark).collect()] == ["e"]
    assert high_watermark(None) == dt.datetime(1900, 1, 1)
    assert high_watermark(target.where("false")) == dt.datetime(1900, 1, 1)


def test_upsert_laws(spark):
    target = _staged(spark, [("a", None, 1), ("a", None, 2), ("b", None, 3), (None, None, 4)])
    batch = _staged(spark, [("a", None, 10), ("a", None, 10), ("c", None, 11), (None, None, 12)])
    out = sorted((r.loan_id or "", r.v) for r in upsert(target, batch, "loan_id").collect())
    # Every batch row, repeats kept; target rows of other keys unchanged; a
    # NULL batch key removes nothing.
    assert out == [("", 4), ("", 12), ("a", 10), ("a", 10), ("b", 3), ("c", 11)]


def test_upsert_following_batch_schema(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "loan_id string, old string, v int")
    batch = spark.createDataFrame([("b", 20, "web")], "loan_id string, v int, channel string")
    out = upsert_following_schema(target, batch, "loan_id")
    assert out.columns == ["loan_id", "v", "channel"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, None), ("b", 20, "web")]
    assert follow_schema(target, batch).columns == ["loan_id", "v", "channel"]
