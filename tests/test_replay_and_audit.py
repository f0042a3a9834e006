"""Replayed customer history, the audit log and load counts against their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import jobs


def test_replayed_history_keeps_its_laws(spark, sf0001):
    loads = [r.asDict() for r in jobs.replay_history_integrity(spark, sf0001).orderBy("load_no").collect()]
    assert [r["load_no"] for r in loads] == [1, 2, 3, 4]
    assert loads[0]["n_closed"] == 0 and loads[0]["n_opened"] == loads[0]["n_versions"] > 0
    assert sum(r["n_closed"] for r in loads) > 0
    for before, after in zip(loads, loads[1:]):
        assert after["n_versions"] == before["n_versions"] + after["n_opened"]
        assert after["n_members"] == before["n_members"] + after["n_opened"] - after["n_closed"]

    versions = {}
    for r in jobs.scd2_replay_history(spark, sf0001).collect():
        versions.setdefault(r.customer_id, []).append(r)
    assert len(versions) == loads[-1]["n_members"]
    for rows in versions.values():
        rows.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert {r.valid_from for r in rows} <= {r["run_at"] for r in loads}
    assert all(r["n_defective"] == 0 for r in loads)


def test_audit_rows_are_appended_after_the_stored_ones(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/audit_log_prev.parquet")
    log = jobs.audit_log_append(spark, sf0001)
    last = stored.agg(F.max("id")).first()[0]
    assert sorted(map(tuple, log.where(F.col("id") <= last).collect())) == sorted(map(tuple, stored.collect()))
    added = log.where(F.col("id") > last).orderBy("id").collect()
    assert [r.id for r in added] == list(range(last + 1, last + 10))
    assert {r.load_type for r in added} == {"Full"}
    counts = {r.model_name: r.row_count for r in added}
    assert len(counts) == 9
    assert counts["fact_loan"] == jobs.fact_loan_full(spark, sf0001).count()
    assert counts["dim_customer"] == jobs.dim_customer_full(spark, sf0001).count()


def test_load_metrics_count_the_stored_tables(spark, sf0001):
    metrics = {r.model_name: r for r in jobs.load_metrics(spark, sf0001).collect()}
    assert len(metrics) == 10 and {r.load_type for r in metrics.values()} == {"Incremental"}
    assert metrics["stg_loans_union"].row_count == jobs.stage_loans_incremental(spark, sf0001).count()
    assert metrics["fact_loan"].row_count == jobs.fact_loan_incremental(spark, sf0001).count()
