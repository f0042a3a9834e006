"""Validity intervals worked out from what is stored or was observed.

The type 2 merge (``starmart.operators.scd2``) extends a sound history by one load. The
functions here need no sound history: they rebuild one from damaged versions, or make one
from dated observations that come in any order and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rebuild_versions(dim: DataFrame, *, sk: str, sk_expr: Column, key: str,
                     attributes: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One unbroken history per member of a damaged type 2 dimension, and the rows left over.

    Every distinct start of a member opens one version, which ends where the next begins;
    the last is current, even if all were stored as closed. A version's attributes come
    together from one stored row: a current row before a closed one, then the greatest
    attributes (NULL lowest). The surrogate key follows ``sk_expr``, whatever was stored.

    The second table holds the stored rows not taken over, exact repeats as often as they
    are too many. Rows without a key or a start cannot be placed and are among them. Sound
    histories come back as they are, so rebuilding twice changes nothing.
    """
    fields = [sk, *attributes, "valid_to"]
    # The greatest of one struct is found on every executor before rows are shuffled.
    best = F.max(F.struct(F.coalesce("is_current", F.lit(False)).alias("current"), *attributes,
                          sk, "valid_to", "is_current"))
    chosen = (dim.where(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
              .groupBy(key, "valid_from").agg(best.alias("b")))
    taken = chosen.select(key, "valid_from", *[F.col(f"b.{c}").alias(c) for c in (*fields, "is_current")])
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    rebuilt = (taken.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
               .withColumn(sk, sk_expr))
    return rebuilt.select(*dim.columns), dim.exceptAll(taken.select(*dim.columns))


def value_spans(observations: DataFrame, *, key: str, at: str, values: Sequence[str],
                preference: Sequence[Column]) -> DataFrame:
    """Successive equal observations of each key merged into spans.

    ``at`` is an observation's time; NULL is a time of its own, before all others. Where a
    key has several observations at one time, the greatest by ``preference`` and then by
    ``values`` (NULL lowest) counts. A span runs from its first observation to the first of
    the next span; the last has no end and is current. The order of rows and repeated rows
    make no difference.

    Returns ``key``, ``values``, ``valid_from``, ``valid_to`` and ``is_current``. Only
    distinct times of a key are ordered in one task, not all of its rows.
    """
    ranked = F.struct(*[p.alias(f"p{k}") for k, p in enumerate(preference)], *values)
    seen = (observations.groupBy(key, at).agg(F.max(ranked).alias("v"))
            .select(key, F.col(at).alias("valid_from"), F.struct(*[f"v.{c}" for c in values]).alias("now")))
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag("now").over(in_time)  # a struct, so NULL only for the first observation
    starts = seen.withColumn("before", before).where(F.col("before").isNull() | (~F.col("now").eqNullSafe(F.col("before"))))
    return (starts.withColumn("valid_to", F.lead("valid_from").over(in_time))
            # Only the first start can lack a time, so no following start does.
            .select(key, *[F.col(f"now.{c}").alias(c) for c in values], "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
