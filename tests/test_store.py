"""The versioned table store: atomic replacement and append-only logs."""

from __future__ import annotations

import pytest

from starmart.session import new_run_dir
from starmart.sources.store import TableStore


def test_replace_keeps_old_version_readable(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    assert store.read("t") is None and not store.exists("t")
    assert store.replace("t", spark.range(5)) == 5
    pinned = store.read("t")
    assert store.replace("t", spark.range(7)) == 7
    assert pinned.count() == 5
    assert store.read("t").count() == 7
    assert store.current_version("t") == 2


def test_failed_write_leaves_current_version(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    store.replace("t", spark.range(3))
    broken = spark.range(3).selectExpr("id", "assert_true(id < 0) AS boom")
    with pytest.raises(Exception):
        store.replace("t", broken)
    assert store.current_version("t") == 1
    assert store.read("t").count() == 3
    # The next successful write still gets a fresh version.
    store.replace("t", spark.range(4))
    assert store.read("t").count() == 4


def test_append_only_log(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    assert store.read_log("log") is None
    store.append("log", spark.range(2))
    store.append("log", spark.range(3))
    assert store.read_log("log").count() == 5


def test_hexadecimal_keys_are_stored_in_little_more_than_their_bytes(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    store.replace("t", spark.range(0, 50_000, 1, 1).selectExpr("md5(cast(id AS string)) AS k"))
    [size] = spark.read.format("binaryFile").load(f"{store.current_path('t')}/*.parquet").select("length").first()
    assert size < 50_000 * 20
