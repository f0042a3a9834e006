"""Type 2 slowly changing dimensions: open, close and replace versions.

A dimension row is a version of one member: its surrogate key, natural key,
tracked attributes and ``valid_from``/``valid_to``/``is_current``. Closed
history is never rewritten. One run time stamps every row a run opens or
closes, so a closed version ends exactly where its successor starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import ntz
from starmart.operators.incremental import PLACE, with_marks, with_places

VALIDITY = ("valid_from", "valid_to", "is_current")


def open_versions(members: DataFrame, sk: str, sk_expr: Column, columns: Sequence[str],
                  run_ts) -> DataFrame:
    """Members as new current versions: (sk, columns..., run_ts, NULL, true)."""
    return members.select(
        sk_expr.alias(sk), *columns,
        ntz(run_ts).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str,
               null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[prefix + k]) if null_safe else left[k] == right[prefix + k]
             for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def attributes_differ(old: Sequence[Column], new: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any tracked attribute differs.

    Null-safe: NULL equals NULL and differs from any value. Otherwise an
    attribute differs only when both sides are non-NULL and unequal, so a change
    to or from NULL alone is not a change.
    """
    if not old:
        return F.lit(False)
    terms = [~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False))
             for o, n in zip(old, new)]
    result = terms[0]
    for t in terms[1:]:
        result = result | t
    return result


def scd2_merge(previous: DataFrame, source: DataFrame, *, sk: str, sk_expr: Column,
               keys: Sequence[str], attributes: Sequence[str], run_ts,
               null_safe: bool = True, null_keys_match: bool = False) -> DataFrame:
    """Merge one source version per member into a dimension's full history.

    - Every previous row is kept, closed history and repeated rows included.
    - A current row of a source member whose attributes differ from the source
      is closed at ``run_ts``.
    - A source member left without a current row (all closed, or new) gets one
      new version opened at ``run_ts``.
    - Members absent from the source keep their rows as they are.

    ``source`` must hold one row per member (``keys`` plus ``attributes``).
    Previous rows are joined to it by natural key, so the join never multiplies
    rows; only current rows can change.
    """
    prefix = "_src_"
    src = source.select(*[F.col(c).alias(prefix + c) for c in (*keys, *attributes)],
                        F.lit(True).alias(prefix + "present"))
    joined = previous.join(src, _key_match(previous, src, keys, prefix, null_keys_match), "left")
    changed = attributes_differ([F.col(a) for a in attributes],
                                [F.col(prefix + a) for a in attributes], null_safe)
    current = F.coalesce(F.col("is_current"), F.lit(False))
    in_source = F.coalesce(F.col(prefix + "present"), F.lit(False))
    close = current & in_source & changed
    kept_columns = [c for c in previous.columns if c not in ("valid_to", "is_current")]
    history = joined.select(
        *kept_columns,
        F.when(close, ntz(run_ts)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*previous.columns)

    still_current = (joined.where(current & in_source & ~changed)
                     .select(*[F.col(prefix + k).alias(k) for k in keys]).distinct())
    if null_keys_match:
        cond = [source[k].eqNullSafe(still_current[k]) for k in keys]
        new_members = source.join(still_current, cond, "left_anti")
    else:
        new_members = source.join(still_current, list(keys), "left_anti")
    opened = open_versions(new_members, sk, sk_expr, [*keys, *attributes], run_ts)
    return history.unionByName(opened)


def merge_changes(previous: DataFrame, source: DataFrame, *, sk: str, sk_expr: Column,
                  keys: Sequence[str], attributes: Sequence[str], run_ts,
                  null_safe: bool = True, null_keys_match: bool = False) -> DataFrame:
    """What ``scd2_merge`` changes in a stored history: versions to open and places to close.

    Opened versions have all columns of the dimension. A version to close has only its
    place (``_file`` and ``_row``, see ``with_places``). Of the history, just the keys,
    attributes and places of current rows are shuffled, once.
    """
    prefix = "_old_"
    current = with_places(previous).where("is_current").select(
        *[F.col(c).alias(prefix + c) for c in (*keys, *attributes)], *PLACE)
    differs = attributes_differ([F.col(prefix + a) for a in attributes], [F.col(a) for a in attributes], null_safe)
    found = F.col("_row").isNotNull()
    member = Window.partitionBy(*keys)
    pairs = (source.join(current, _key_match(source, current, keys, prefix, null_keys_match), "left")
             .withColumn("_stays", F.bool_or(found & ~differs).over(member))
             .withColumn("_number", F.row_number().over(member.orderBy(*PLACE))))
    # A member's first pair also stands for the version that the member may get.
    opens = ~F.col("_stays") & (F.col("_number") == 1)
    steps = F.array_compact(F.array(F.when(found & differs, F.lit(False)), F.when(opens, F.lit(True))))
    changes = pairs.select("*", F.explode(steps).alias("_opens"))
    versions = open_versions(changes, sk, sk_expr, [*keys, *attributes, *PLACE, "_opens"], run_ts)
    return versions.select(*[F.when(F.col("_opens") == (c not in PLACE), F.col(c)).alias(c)
                             for c in (sk, *keys, *attributes, *VALIDITY, *PLACE)])


def apply_changes(previous: DataFrame, changes: DataFrame, run_ts) -> DataFrame:
    """The stored history after a merge at ``run_ts``, from the stored ``merge_changes``.

    Versions are closed where they lie, and the merge need not be worked out again.
    """
    closed = F.col("_row").isNotNull()
    history = with_marks(previous, changes.where(closed)).withColumns({
        "valid_to": F.when(F.col("_marked"), ntz(run_ts)).otherwise(F.col("valid_to")),
        "is_current": F.col("is_current") & ~F.col("_marked")})
    return history.drop("_marked").unionByName(changes.where(~closed).drop(*PLACE))
