"""Tables in parts: only touched parts are written, and readers see whole versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs, loans
from starmart.plans.load import LoanMart
from starmart.session import new_run_dir
from starmart.sources.feeds import LoanTables
from starmart.sources.store import TableStore
from tests.compare import normalised


def test_untouched_parts_keep_their_files(spark):
    store = TableStore(spark, new_run_dir(spark, "parts"))
    rows = spark.range(100).selectExpr("id", "CAST(id % 4 AS STRING) AS kind")
    assert store.replace_parts("t", rows, F.col("kind"), stats={"top": F.max("id")}) == 100
    before, reader = store.parts("t"), store.read("t")
    assert store.replace_parts("t", rows.where("kind = '1' AND id > 50"), F.col("kind"), {"1", "2"}) == 62
    after = store.parts("t")
    assert set(after) == {"0", "1", "3"} and after["0"] == before["0"] and after["1"]["folder"] != before["1"]["folder"]
    assert store.read("t").columns == ["id", "kind"]
    assert {r.kind for r in store.read_parts("t", {"1", "9"}).collect()} == {"1"}
    assert reader.count() == 100  # a reader of the version before still sees all of it
    with pytest.raises(Exception):
        store.replace_parts("t", rows.select("id", F.expr("assert_true(id < 0)").cast("string").alias("kind")),
                            F.col("kind"))
    assert store.row_count("t") == store.read("t").count() == 62
    assert store.replace_parts("t", rows.limit(0), F.col("kind")) == 0
    assert store.read("t").count() == 0 and store.read("t").columns == ["id", "kind"]


def test_monthly_facts_equal_those_written_whole(spark, odd):
    t = LoanTables(spark, odd)
    marts = []
    for by_month in (True, False):
        mart = LoanMart(spark, new_run_dir(spark, "monthly"), facts_by_month=by_month)
        mart.adopt(t.staging_prev(), t.customer_prev(), t.audit_prev(), jobs.PRIOR_RUN_TS)
        mart.load(t.db_feed(), t.api_feed(), jobs.RUN_TS)
        mart.load(t.db_feed(), t.api_feed(), "2025-07-02 02:00:00")  # nothing new
        marts.append(mart)
    for name in (loans.FACT_BASE, loans.FACT_LOAN):
        monthly, whole = (normalised(m.table(name).select(*marts[1].table(name).columns).collect()) for m in marts)
        assert monthly == whole
        assert marts[0].watermark(name) == marts[1].watermark(name)
        assert marts[0].store.current_version(name) == 2
