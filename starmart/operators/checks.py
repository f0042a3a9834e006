"""Data checks: uniqueness, NULLs and referential integrity.

Each check returns its violations as a DataFrame (an empty result passes), so
checks compose, run on the cluster and can be counted or stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row: (value, n_rows).

    A grouped count: partial counts are combined before the shuffle, so one hot
    value costs no more than any other.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def key_faults(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Faults of a key that grows with the data, in one row: ``repeated`` and ``orphans``.

    ``repeated`` counts the values that several current parent rows have, ``orphans`` the
    child rows whose non-NULL key no parent row has. Both sides are counted per value
    before the shuffle; no rows are joined. Keys in hexadecimal text travel as bytes.
    """
    current = F.coalesce(F.col("is_current"), F.lit(False)).cast("int")
    uses = (parent.select(F.col(parent_key).alias("key"), current.alias("current"), F.lit(1).alias("parents"), F.lit(0).alias("children"))
            .unionAll(child.select(F.col(child_key), F.lit(0), F.lit(0), F.lit(1))))
    code = F.unhex("key")
    is_hex = F.coalesce(F.lower(F.hex(code)) == F.col("key"), F.lit(False))
    counts = uses.where("key IS NOT NULL").groupBy(
        F.when(is_hex, code).alias("code"), F.when(~is_hex, F.col("key")).alias("text")).agg(
        *[F.sum(c).alias(c) for c in ("current", "parents", "children")])
    return counts.agg(F.count(F.when(F.col("current") > 1, 1)).alias("repeated"),
                      F.coalesce(F.sum(F.when(F.col("parents") == 0, F.col("children"))), F.lit(0)).alias("orphans"))


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column in one pass: table_name, column_name, null_rows, total_rows."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}")
             for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"),
        F.col("_total").alias("total_rows"))


def orphans(child: DataFrame, child_keys: str | Sequence[str], parent: DataFrame,
            parent_keys: str | Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (exact equality)."""
    ck = [child_keys] if isinstance(child_keys, str) else list(child_keys)
    pk = [parent_keys] if isinstance(parent_keys, str) else list(parent_keys)
    parents = parent.select(*[F.col(p).alias(f"_pk_{i}") for i, p in enumerate(pk)]).dropna().distinct()
    cond = [child[c] == parents[f"_pk_{i}"] for i, c in enumerate(ck)]
    return child.dropna(how="any", subset=ck).join(parents, cond, "left_anti")
