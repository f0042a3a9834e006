"""Endpoint responses: parsing rules, rejects, drift; streams against batch results."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs, loans
from starmart.session import new_run_dir
from starmart.sources import api
from starmart.sources.feeds import API_RESPONSES_SCHEMA, LoanTables
from starmart.sources.store import TableStore
from starmart.streaming import facts, ingest
from tests.compare import normalised

# Responses below are made up for the test: invented loans, an HTML error page,
# a rate-limit reply and a truncated body.
GOOD_BODY = json.dumps({"page": 1, "per_page": 2, "data": [
    {"id": 10008501.0, "member_id": "1000000027", "dti": 21.02, "is_deleted": True,
     "loan_amount": "12,000.00", "installment": 4225.0, "grade": None,
     "_links": {"self": "/loans/1"}},
    {"id": "10008502", "member_id": 5000000001, "dti": 3, "is_deleted": "f"},
]})
LATER_BODY = json.dumps({"page": 1, "data": [{"id": "10008502", "dti": "4.5"}]})


def responses(spark):
    rows = [
        (1, dt.datetime(2025, 7, 1, 1), "e/page=1", 200, GOOD_BODY),
        (2, dt.datetime(2025, 7, 1, 2), "e/page=2", 429, '{"error": "rate limited"}'),
        (3, dt.datetime(2025, 7, 1, 3), "e/page=2", 200, LATER_BODY),
        (4, dt.datetime(2025, 7, 1, 4), "e/page=3", 200, '{"page": 3, "data": [{"id": 1'),
        (5, dt.datetime(2025, 7, 1, 5), "e/page=4", 200, '{"page": 4, "items": []}'),
        (6, dt.datetime(2025, 7, 1, 6), "e/page=5", 503, "<html>down</html>"),
    ]
    return spark.createDataFrame(rows, API_RESPONSES_SCHEMA)


def test_records_keep_text_as_sent(spark):
    recs = {r.id: r for r in api.records(api.classify(responses(spark))).collect()}
    assert set(recs) == {"10008501", "10008502"}
    first = recs["10008501"]
    assert first.dti == "21.02" and first.is_deleted == "true" and first.installment == "4225.0"
    assert first.loan_amount == "12,000.00" and first.grade is None and first.term is None
    second = [r for r in api.records(api.classify(responses(spark))).collect()
              if r.response_id == 1 and r.id == "10008502"][0]
    assert second.member_id == "5000000001" and second.dti == "3"


def test_numbers_elements_and_bodies_as_sent(spark):
    # Bodies made up for the test.
    bodies = ['{"data": [{"id": "1", "loan_amount": 12345678.0, "dti": 21.00, "installment": 1.5E2,'
              ' "purpose": "4.0 \\"x\\" 5"}, 7]}',
              '{"data": []} and more', '{"page": 1, "page": 2, "data": [{"id": 2.0}]}', "{'data': [{'id': 3}]}",
              '{"data": [{"grade": "it\'s \\" \'A\'", \n"id": "9"}]}']
    rows = [(k, dt.datetime(2025, 7, 1), "e", 200, body) for k, body in enumerate(bodies)]
    classified = api.classify(spark.createDataFrame(rows, API_RESPONSES_SCHEMA))
    assert {r.response_id: r.reason for r in api.rejects(classified).collect()} == {1: "invalid_json", 3: "invalid_json"}
    assert [r.grade for r in api.records(classified).where("id = '9'").collect()] == ["it's \" 'A'"]
    got = [(r.response_id, r.id, r.loan_amount, r.dti, r.installment, r.purpose)
           for r in api.records(classified).collect()]
    assert sorted(got, key=str) == sorted([
        (0, "1", "12345678.0", "21.00", "1.5E2", '4.0 "x" 5'), (0, None, None, None, None, None),
        (2, "2", None, None, None, None), (4, "9", None, None, None, None)], key=str)


def test_rejects_and_recovery(spark):
    got = {r.response_id: (r.reason, r.recovered)
           for r in api.response_errors(api.classify(responses(spark))).collect()}
    assert got == {2: ("status", True), 4: ("invalid_json", False), 5: ("no_data", False),
                   6: ("status", False)}


def test_schema_drift_counts_types(spark):
    drift = {r.key_name: r for r in api.schema_drift(api.classify(responses(spark))).collect()}
    assert drift["_links"].declared is False and drift["_links"].n_object == 1
    assert drift["dti"].n_number == 2 and drift["dti"].n_string == 1
    assert drift["grade"].n_null == 1
    assert drift["is_deleted"].n_boolean == 1 and drift["is_deleted"].n_string == 1
    assert drift["term"].declared and drift["term"].n_records == 0


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files of the same folder (a test input layout)."""
    for i in range(parts):
        df.where(F.pmod(F.hash(*df.columns), F.lit(parts)) == i).coalesce(1) \
          .write.mode("append").parquet(folder)


def test_api_stream_restarts_to_batch_result(spark):
    source = LoanTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).api_responses()
    root = new_run_dir(spark, "stream-test")
    folder_a, store = f"{root}/in", TableStore(spark, f"{root}/out")
    halves = source.randomSplit([0.5, 0.5], seed=3)
    _split(halves[0], folder_a, 3)
    cp = f"{root}/cp"
    ingest.ingest_responses(spark, folder_a, store, cp, max_files_per_trigger=1).awaitTermination()
    _split(halves[1], folder_a, 3)
    ingest.ingest_responses(spark, folder_a, store, cp, max_files_per_trigger=2).awaitTermination()
    expected = ingest.newest_per_key(api.records(api.classify(source)), "id",
                                     F.struct("requested_at", "response_id"))
    got = store.read(ingest.API_RECORDS)
    assert got.count() == expected.count()
    assert got.select("id", "response_id").exceptAll(expected.select("id", "response_id")).count() == 0


def test_db_latest_stream_matches_batch(spark):
    tables = LoanTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    feed = tables.db_feed()
    root = new_run_dir(spark, "stream-test")
    store = TableStore(spark, f"{root}/out")
    _split(feed, f"{root}/in", 4)
    ingest.keep_latest_rows(spark, f"{root}/in", store, f"{root}/cp",
                            max_files_per_trigger=1).awaitTermination()
    got = store.read(ingest.DB_LATEST)
    newest = feed.groupBy("id").agg(
        F.max(F.struct(F.col("last_updated").isNotNull(), "last_updated")).alias("m"))
    assert got.count() == newest.count()
    joined = got.join(newest, "id").where(
        ~F.col("last_updated").eqNullSafe(F.col("m.last_updated")))
    assert joined.count() == 0


def test_endpoint_source_fetches_pages_into_raw_responses(spark, tmp_path):
    from starmart.sources.rest import read_endpoint
    # Two made-up pages: one valid, one truncated.
    (tmp_path / "p1.json").write_text(json.dumps({"page": 1, "data": [{"id": "7", "dti": 2.5}]}))
    (tmp_path / "p2.json").write_text('{"page": 2, "data": [')
    store = TableStore(spark, new_run_dir(spark, "endpoint-test"))
    fetched = read_endpoint(spark, [f"file://{tmp_path}/p1.json", f"file://{tmp_path}/p2.json"])
    assert store.replace("raw_api_responses", fetched) == 2
    classified = api.classify(store.read("raw_api_responses"))
    assert [(r.id, r.dti) for r in api.records(classified).collect()] == [("7", "2.5")]
    assert [r.reason for r in api.rejects(classified).collect()] == ["invalid_json"]


def test_daily_counts_close_days_and_drop_late_rows(spark):
    from starmart.sources.feeds import DB_FEED_SCHEMA

    def rows(day_hours):
        # Database-feed rows made up for the test: only last_updated matters.
        out = []
        for i, (day, hour) in enumerate(day_hours):
            row = {c: None for c in DB_FEED_SCHEMA.names}
            row.update(id=i, last_updated=dt.datetime(2025, 7, day, hour))
            out.append(row)
        return spark.createDataFrame(out, DB_FEED_SCHEMA)

    root = new_run_dir(spark, "daily-test")
    store = TableStore(spark, f"{root}/out")
    first = rows([(1, 1), (1, 5), (2, 3), (10, 0)])
    # Arrives after the watermark (10 July minus two days) has passed 1 July.
    late = rows([(1, 9), (9, 12)])
    first.coalesce(1).write.parquet(f"{root}/in/a")
    ingest.count_daily_updates(spark, f"{root}/in/*", store, f"{root}/cp",
                               lateness="2 days").awaitTermination()
    late.coalesce(1).write.parquet(f"{root}/in/b")
    ingest.count_daily_updates(spark, f"{root}/in/*", store, f"{root}/cp",
                               lateness="2 days").awaitTermination()
    got = {r.day.day: r.n_updates for r in store.read(ingest.DAILY_UPDATES).collect()}
    # 1 and 2 July closed with their on-time rows; the late 1 July row is dropped.
    assert got[1] == 2 and got[2] == 1
    assert 10 not in got or got[10] == 1


def test_fact_stream_ends_the_same_however_it_is_cut(spark, odd, monkeypatch):
    tables = LoanTables(spark, odd)
    expected = jobs.stream_loan_fact(spark, odd)
    mart = jobs._full_marts(spark, odd, "stream-fact-test")
    _split(tables.api_responses(), f"{mart.store.root}/in", 3)

    def run():
        facts.stream_loan_fact(mart, f"{mart.store.root}/in", f"{mart.store.root}/cp", jobs.RUN_TS,
                               max_files_per_trigger=1).awaitTermination()

    # Stopped after a batch has changed tables, but before it is published.
    publish, calls = facts.publish, []

    def stop_once(mart):
        calls.append(mart)
        if len(calls) == 2:
            raise OSError("stopped for the test")
        publish(mart)

    monkeypatch.setattr(facts, "publish", stop_once)
    with pytest.raises(Exception):
        run()
    seen = facts.published_table(mart, loans.FACT_LOAN)
    assert mart.store.current_version(facts.CHANGED) == 2
    assert seen.join(mart.store.read(facts.CHANGED, 1).where("is_deleted"), "loan_id", "left_semi").count() == 0
    run()
    assert len(calls) == 4  # the stopped batch is applied again
    assert normalised(facts.published_table(mart, loans.FACT_LOAN).collect()) == normalised(expected.collect())
    for dim in loans.FACT_LOAN_KEYS:  # every key has its member
        members = facts.published_table(mart, dim.table)
        assert expected.where(f"{dim.sk} IS NOT NULL").join(members, dim.sk, "left_anti").count() == 0
