"""Star-schema lookups: swap natural keys in a fact for dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def current_lookup(dim: DataFrame, keys: Sequence[str], sk: str,
                   sk_rule: Column | None = None) -> DataFrame:
    """One (natural key, surrogate key) row per member with a current row.

    Rows with a NULL key part are dropped: NULL never matches a fact key.
    Repeated current rows of one member collapse to one, so a lookup never
    adds fact rows even when a stored history is defective; the key that
    follows ``sk_rule`` (the dimension's key formula) is preferred, then the
    greatest.
    """
    current = (dim.where(F.coalesce(F.col("is_current"), F.lit(False)))
               .dropna(how="any", subset=list(keys)))
    follows_rule = (F.col(sk) == sk_rule) if sk_rule is not None else F.lit(True)
    preferred = F.struct(F.coalesce(follows_rule, F.lit(False)), F.col(sk))
    return current.groupBy(*keys).agg(F.max_by(F.col(sk), preferred).alias(sk))


def key_exceptions(fact: DataFrame, fact_key: str, dim: DataFrame, key: str, sk: str, sk_rule: Column) -> DataFrame:
    """The fact's members whose key in ``current_lookup`` is not what ``sk_rule`` gives.

    One row per such member, its key in ``sk`` (NULL: it has no current row). In a sound
    dimension these are few, and all other keys follow from the fact itself.
    """
    current = dim.where(F.coalesce(F.col("is_current"), F.lit(False)))
    regular = current.where(F.col(sk) == sk_rule).select(key).dropna()
    others = (current.where(~F.coalesce(F.col(sk) == sk_rule, F.lit(False))).dropna(subset=[key])
              .groupBy(key).agg(F.max(sk).alias(sk)))
    members = fact.select(F.col(fact_key).alias(key)).dropna().distinct()
    return members.join(regular, key, "left_anti").join(others, key, "left")


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_keys: Sequence[str],
                lookup_keys: Sequence[str],
                spread_nulls_by: str | None = None) -> DataFrame:
    """Left join ``lookup`` onto ``fact`` by exact key equality.

    The lookup must be unique on its keys (``current_lookup`` is). Its key
    columns are dropped from the result; its other columns are added.

    The planner picks the join from the lookup's measured size (file statistics,
    then runtime statistics under adaptive execution) against
    ``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffle join
    whose skewed partitions (a hot member) adaptive execution splits. Pass a
    lookup over a stored dimension, so that its size is known beforehand.

    ``spread_nulls_by`` names a fact column used to spread fact rows with a
    NULL key part over the shuffle: the first key is compared as ``'v' + key``
    on both sides, and a row with a NULL part gets ``'n' + <that column>``
    instead, which can never equal a ``'v'`` key. Without it all such rows
    would hash to one partition.
    """
    renamed = lookup
    for fk, lk in zip(fact_keys, lookup_keys):
        renamed = renamed.withColumnRenamed(lk, "_lk_" + fk)
    if spread_nulls_by is None:
        cond = [fact[fk] == renamed["_lk_" + fk] for fk in fact_keys]
        return fact.join(renamed, cond, "left").drop(*["_lk_" + fk for fk in fact_keys])
    first = fact_keys[0]
    any_null = F.lit(False)
    for fk in fact_keys:
        any_null = any_null | F.col(fk).isNull()
    left = fact.withColumn("_lk_join", F.when(
        any_null, F.concat(F.lit("n"), F.col(spread_nulls_by).cast("string")))
        .otherwise(F.concat(F.lit("v"), F.col(first).cast("string"))))
    right = renamed.withColumn("_lk_join", F.concat(F.lit("v"), F.col("_lk_" + first)))
    cond = [left["_lk_join"] == right["_lk_join"]]
    cond += [left[fk] == right["_lk_" + fk] for fk in fact_keys[1:]]
    joined = left.join(right, cond, "left")
    return joined.drop(*["_lk_" + fk for fk in fact_keys], "_lk_join")
