"""Relational databases through Spark's JDBC source.

Reading splits the table on a numeric column into ranges read in parallel by
the executors. Publishing writes each table under a temporary name, in
parallel, then swaps the names inside one database transaction, so dashboard
readers see either the previous set of tables or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, *, partition_column: str,
               num_partitions: int, properties: Mapping[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, split on ``partition_column`` into parallel range reads.

    The bounds are looked up first with one small aggregate query, so the
    ranges cover the table whatever its ids are; rows outside the bounds (or
    NULL) still land in the first or last range.
    """
    props = dict(properties or {})
    bounds_query = (f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                    f"FROM {table}) bounds")
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return (spark.read.option("fetchsize", str(fetch_size))
            .jdbc(url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                  numPartitions=num_partitions, properties=props))


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def publish_tables(spark: SparkSession, url: str, tables: Mapping[str, DataFrame],
                   properties: Mapping[str, str] | None = None, max_parallel: int = 8,
                   rename_sql: str = "ALTER TABLE {old} RENAME TO {new}") -> dict[str, int]:
    """Replace database tables with DataFrames; returns row counts.

    Each table is first written in full under a new name unique to this call
    (the writes run as concurrent Spark jobs). Only when every write has
    finished are the names swapped, all in one transaction: the current
    ``<name>`` is renamed aside (kept, with the same unique suffix) and the new
    table takes ``<name>``. Columns keep their types: text, 8-byte floating
    point, zone-less timestamps and booleans map to the database's own types
    through the JDBC dialect.
    """
    props = dict(properties or {})
    tag = uuid.uuid4().hex[:8]

    def write(item):
        name, df = item
        observation = Observation(f"published_{name}_{tag}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .jdbc(url, f"{name}_in_{tag}", properties=props)
        return name, int(observation.get["rows"])

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        counts = dict(pool.map(write, tables.items()))

    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        meta = conn.getMetaData()
        stored_as = (str.upper if meta.storesUpperCaseIdentifiers()
                     else str.lower if meta.storesLowerCaseIdentifiers() else str)
        for name in tables:
            existing = meta.getTables(None, None, stored_as(name), None)
            if existing.next():
                statement.executeUpdate(rename_sql.format(old=name, new=f"{name}_old_{tag}"))
            statement.executeUpdate(rename_sql.format(old=f"{name}_in_{tag}", new=name))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return counts
