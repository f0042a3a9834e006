"""Session folder rules and recorded table statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.session import new_run_dir, shared_dir
from starmart.sources.store import TableStore


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_recorded_stats_and_their_fallback(spark):
    store = TableStore(spark, new_run_dir(spark, "stats-test"))
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2, 3, 4, 5, 6)), (2, None)], "k int, last_updated timestamp_ntz")
    store.replace("t", rows, {"max_last_updated": F.max("last_updated")})
    assert store.stats("t") == {"rows": 2, "max_last_updated": dt.datetime(2025, 1, 2, 3, 4, 5, 6)}
    assert store.row_count("t") == 2
    # A version written by other means (no stats file) is counted instead.
    rows.write.parquet(store.version_path("t", 2))
    assert store.stats("t") is None and store.row_count("t") == 2
