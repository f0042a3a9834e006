"""Investigations of feeds, staging and dimension history.

These answer the questions a data team asks when a load looks wrong: which
rows repeat, which values do not parse, which rows a watermark skipped, how
the feeds changed the staged loans, whether a dimension's history is sound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.parsing import ntz
from starmart.operators import conform as conform_ops
from starmart.plans import loans
from starmart.sources.feeds import FEED_COLUMNS, STAGED_COLUMNS

_NEVER = "9999-12-31 23:59:59.999999"


def latest_versions(staged: DataFrame) -> DataFrame:
    """One row per loan id: its newest staged row (deleted rows take part).

    Newest is the latest ``last_updated`` (NULL lowest), then the database feed
    before the API feed, then (so that the choice is reproducible) the greatest
    remaining row by column order. The maximum of one struct, order first, is
    combined before the shuffle, so a loan id repeated many times is reduced
    where it lies.
    """
    rest = [c for c in STAGED_COLUMNS if c not in ("loan_id", "last_updated", "source_system")]
    newest = F.max(F.struct(
        F.col("last_updated").isNotNull().alias("_dated"), "last_updated",
        (F.col("source_system") == F.lit("sqlserver")).alias("_database"), *rest, "source_system"))
    return (staged.groupBy("loan_id").agg(newest.alias("_r"))
            .select("loan_id", "_r.*").select(*STAGED_COLUMNS))


def duplicate_loan_ids(staged: DataFrame) -> DataFrame:
    """Loan ids staged more than once, with their counts per feed."""
    return (staged.groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("source_system") == "sqlserver", 1)).alias("n_sqlserver"),
                 F.count(F.when(F.col("source_system") == "api", 1)).alias("n_api"),
                 F.countDistinct("last_updated").alias("n_distinct_updated"))
            .where(F.col("n_rows") > 1)
            .withColumn("in_both_feeds", (F.col("n_sqlserver") > 0) & (F.col("n_api") > 0)))


def feed_repeats(raw: DataFrame, source_system: str, last_updated_text: Column) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) and their copy counts.

    Repeats are rare, so rows are first grouped by a 64-bit hash of all
    columns: only hashes (and partial counts) are shuffled. Full rows are then
    grouped exactly, but only those whose hash occurs more than once (hash
    collisions merely add candidates).
    """
    hashed = raw.withColumn("_h", F.xxhash64(*FEED_COLUMNS))
    candidates = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("_h"))
    return (hashed.join(candidates, "_h", "left_semi")
            .groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(source_system).alias("source_system"),
                    F.col("id").cast("string").alias("id"),
                    last_updated_text.alias("last_updated"), "n_copies"))


def raw_feed_repeats(db_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    db = feed_repeats(db_raw, "sqlserver",
                      F.date_format("last_updated", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    api = feed_repeats(api_raw, "api", F.col("last_updated"))
    return db.unionByName(api)


def raw_feed_validation(conformed: DataFrame) -> DataFrame:
    """Every raw value staging cannot parse: source_system, loan_id, column_name, raw_value."""
    return conform_ops.parse_failures(conformed)


def watermark_skipped_rows(staged_batch: DataFrame, previous: DataFrame) -> DataFrame:
    """Feed rows an incremental staging load skips: NULL, equal or late timestamps.

    A row older than the watermark is only listed when its loan is not staged
    yet (a late arrival); older versions of staged loans are expected.
    """
    mark = previous.agg(F.max("last_updated")).first()[0]
    rows = staged_batch.select("source_system", "loan_id", "last_updated")
    if mark is None:
        return rows.where(F.col("last_updated").isNull()).withColumn("reason", F.lit("null"))
    wm = ntz(mark)
    nulls = rows.where(F.col("last_updated").isNull()).withColumn("reason", F.lit("null"))
    equal = rows.where(F.col("last_updated") == wm).withColumn("reason", F.lit("equal"))
    late = (rows.where(F.col("last_updated") < wm)
            .join(previous.select("loan_id").distinct(), "loan_id", "left_anti")
            .withColumn("reason", F.lit("late")))
    return nulls.unionByName(equal).unionByName(late).select(
        "source_system", "loan_id", "last_updated", "reason")


def staging_changes(previous: DataFrame, staged_now: DataFrame) -> DataFrame:
    """Per loan id: kind of change from the stored staging to the current feeds.

    Old and new versions are each loan's newest row. Kinds: inserted, vanished,
    deleted, restored, changed, unchanged.
    """
    compared = [c for c in STAGED_COLUMNS if c not in ("loan_id", "source_system", "is_deleted")]
    old = latest_versions(previous).select(
        "loan_id", *[F.col(c).alias("o_" + c) for c in (*compared, "is_deleted")],
        F.lit(True).alias("o_present"))
    new = latest_versions(staged_now).select(
        "loan_id", *[F.col(c).alias("n_" + c) for c in (*compared, "is_deleted")],
        F.lit(True).alias("n_present"))
    both = old.join(new, "loan_id", "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col("o_" + c).eqNullSafe(F.col("n_" + c)) for c in compared])
    kind = (F.when(F.col("o_present").isNull(), "inserted")
            .when(F.col("n_present").isNull(), "vanished")
            .when(~F.col("o_is_deleted") & F.col("n_is_deleted"), "deleted")
            .when(F.col("o_is_deleted") & ~F.col("n_is_deleted"), "restored")
            .when(differs, "changed")
            .otherwise("unchanged"))
    return both.select("loan_id", kind.alias("kind"))


def staging_change_summary(previous: DataFrame, staged_now: DataFrame) -> DataFrame:
    return staging_changes(previous, staged_now).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_loans"))


def loan_status_transitions(previous: DataFrame, staged_now: DataFrame) -> DataFrame:
    """Loans per (old status, new status) for loans in both tables."""
    old = latest_versions(previous).select("loan_id", F.col("loan_status").alias("old_status"))
    new = latest_versions(staged_now).select("loan_id", F.col("loan_status").alias("new_status"))
    return (old.join(new, "loan_id").groupBy("old_status", "new_status")
            .agg(F.count(F.lit(1)).alias("n_loans")))


def customer_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Members whose live loans carry more than one attribute set."""
    triple = F.struct("emp_title", "emp_length", "home_ownership")
    return (loans.live(staged).where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.countDistinct(triple).alias("n_attribute_sets"))
            .where(F.col("n_attribute_sets") > 1))


def surrogate_key_collisions(staged: DataFrame) -> DataFrame:
    """Surrogate keys shared by two or more distinct natural keys, per dimension."""
    parts = []
    for dim in loans.DIMENSIONS:
        if dim is loans.CUSTOMER:
            members = (loans.live(staged).where(F.col("member_id").isNotNull())
                       .select(F.col("member_id").alias("customer_id")).distinct())
        else:
            members = loans.dimension_members(loans.live(staged), dim).select(*dim.keys)
        parts.append(members.groupBy(surrogate_key(*dim.keys).alias("sk"))
                     .agg(F.count(F.lit(1)).alias("n_keys"))
                     .where(F.col("n_keys") > 1)
                     .select(F.lit(dim.table).alias("dimension"), "sk", "n_keys"))
    return reduce(DataFrame.unionByName, parts)


def multiset_differences(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys whose multiset of rows differs between two tables, with row counts.

    Copies of each row are counted on both sides in one grouping, then compared per
    key. A row is told from others of its key by a 64-bit hash of its columns, so
    only keys and hashes are shuffled.
    """
    # A hash passes over NULLs; with the flags a value that moves to another column counts.
    content = F.xxhash64(*[x for c in left.columns for x in (F.col(c), F.col(c).isNull())])
    sides = (left.select(key, content.alias("_row"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
             .unionByName(right.select(key, content.alias("_row"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    rows = sides.groupBy(key, "_row").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return (rows.groupBy(key)
            .agg(F.sum("_l").alias("n_left"), F.sum("_r").alias("n_right"),
                 F.bool_or(F.col("_l") != F.col("_r")).alias("_differs"))
            .where("_differs").select(key, "n_left", "n_right"))


def reconcile(incremental: DataFrame, rebuilt: DataFrame, key: str = "loan_id") -> DataFrame:
    """Loans whose rows differ between an incremental table and a full rebuild."""
    diff = multiset_differences(incremental, rebuilt.select(*incremental.columns), key)
    kind = (F.when(F.col("n_left") == 0, "missing").when(F.col("n_right") == 0, "extra")
            .otherwise("changed"))
    return diff.select(key, F.col("n_left").alias("n_incremental"),
                       F.col("n_right").alias("n_full"), kind.alias("kind"))


# -- dimension history ---------------------------------------------------------

def versions_valid_at(dim: DataFrame, moment) -> DataFrame:
    """Rows valid at ``moment``: valid_from <= moment < valid_to (NULL: open-ended)."""
    t = ntz(moment)
    return dim.where((F.col("valid_from") <= t) &
                     (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def change_events(dim: DataFrame, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """Attribute changes from closed versions to the versions that follow them.

    A closed row O and a row N of the same key with N.valid_from = O.valid_to
    form a pair (an equi-join on key and time); each attribute that differs
    null-safely gives one event.
    """
    old = dim.where(~F.col("is_current") & F.col("valid_to").isNotNull()).select(
        F.col(key).alias("_k"), F.col("valid_to").alias("_t"),
        *[F.col(a).alias("o_" + a) for a in attributes])
    new = dim.select(F.col(key).alias("_k"), F.col("valid_from").alias("_t"),
                     *[F.col(a).alias("n_" + a) for a in attributes])
    pairs = old.join(new, ["_k", "_t"])
    events = F.explode(F.array(*[
        F.when(~F.col("o_" + a).eqNullSafe(F.col("n_" + a)),
               F.struct(F.lit(a).alias("column_name"), F.col("o_" + a).alias("old_value"),
                        F.col("n_" + a).alias("new_value")))
        for a in attributes]))
    return (pairs.select(F.col("_k").alias(key), F.col("_t").alias("changed_at"), events.alias("e"))
            .where(F.col("e").isNotNull())
            .select(key, "changed_at", "e.column_name", "e.old_value", "e.new_value"))


def history_integrity(dim: DataFrame, key: str) -> DataFrame:
    """Keys whose history breaks type 2 rules, with the counts that show it.

    n_current must be 1; n_overlaps counts unordered row pairs whose
    [valid_from, valid_to) spans intersect (an empty span intersects none);
    n_gaps counts adjacent rows (by valid_from, then valid_to with NULL last)
    where the earlier valid_to is set and differs from the next valid_from.

    Rows are first reduced to distinct (key, valid_from, valid_to) spans with
    counts. Going through a key's starts and ends in time order, each start
    meets the spans then open, so no pairs are formed.
    """
    spans = (dim.groupBy(key, "valid_from", "valid_to")
             .agg(F.count(F.lit(1)).alias("c"),
                  F.count(F.when(F.col("is_current"), 1)).alias("cur")))
    in_order = Window.partitionBy(key).orderBy("valid_from", F.col("valid_to").isNull(), "valid_to")
    starts, ends = F.col("valid_from"), F.col("valid_to")
    gaps = (F.when(ends != starts, F.col("c") - 1).otherwise(0)
            + F.when(ends != F.lead("valid_from").over(in_order), 1).otherwise(0))
    until = F.coalesce("valid_to", ntz(_NEVER))
    held = F.when(starts < until, F.col("c")).otherwise(0)
    steps = (spans.withColumn("gaps", gaps).withColumn("held", held)
             .select(key, F.explode(F.array(
                 F.struct(starts.alias("at"), F.lit(1).alias("opens"), F.col("held").alias("step"),
                          "c", "cur", "gaps"),
                 F.struct(until.alias("at"), F.lit(0).alias("opens"), (-F.col("held")).alias("step"),
                          F.lit(0).cast("bigint").alias("c"), F.lit(0).cast("bigint").alias("cur"),
                          F.lit(0).cast("bigint").alias("gaps")))).alias("e"))
             .select(key, "e.*"))
    # At the same moment spans end before others start.
    earlier = (Window.partitionBy(key).orderBy("at", "opens")
               .rowsBetween(Window.unboundedPreceding, -1))
    met = F.when(F.col("opens") == 1, F.col("step") * F.coalesce(F.sum("step").over(earlier), F.lit(0))
                 + F.expr("step * (step - 1) DIV 2")).otherwise(0)
    return (steps.withColumn("met", met).groupBy(key)
            .agg(F.sum("c").alias("n_rows"), F.sum("cur").alias("n_current"),
                 F.sum("met").alias("n_overlaps"), F.sum("gaps").alias("n_gaps"))
            .where((F.col("n_current") != 1) | (F.col("n_overlaps") > 0) | (F.col("n_gaps") > 0)))


def history_summary(dim: DataFrame, key: str, run_ts: str) -> DataFrame:
    """One row on a history as the load at ``run_ts`` left it: members, versions, those the
    load opened and closed, and the members whose history breaks type 2 rules."""
    run_at = ntz(run_ts)
    counts = dim.agg(F.countDistinct(key).alias("n_members"), F.count(F.lit(1)).alias("n_versions"),
                     F.count_if(F.col("valid_from") == run_at).alias("n_opened"),
                     F.count_if(F.col("valid_to") == run_at).alias("n_closed"))
    defective = history_integrity(dim, key).agg(F.count(F.lit(1)).alias("n_defective"))
    # Both sides are a single row.
    return counts.join(defective).select(run_at.alias("run_at"), "*")


def asof_versions(loans_df: DataFrame, dim: DataFrame, loan_key: str, dim_key: str,
                  at: str, attributes: tuple[str, ...]) -> DataFrame:
    """Each loan row with the dimension versions valid at its time ``at``.

    An equi-join on the member key with the validity range as a residual
    condition; a loan with no valid version keeps one row with NULLs.
    """
    versions = dim.select(F.col(dim_key).alias("_dk"), F.col("customer_sk"), *attributes,
                          "valid_from", F.col("valid_to").alias("_vt"))
    cond = ((loans_df[loan_key] == versions["_dk"]) &
            (versions["valid_from"] <= loans_df[at]) &
            (versions["_vt"].isNull() | (loans_df[at] < versions["_vt"])))
    return loans_df.join(versions, cond, "left").drop("_dk", "_vt")


def audit_run_summary(audit: DataFrame) -> DataFrame:
    """Audit rows grouped into runs by calendar date of load_time."""
    runs = (audit.groupBy(F.to_date("load_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("model_name").alias("n_models"),
                 F.countDistinct("load_type").alias("_n_types"),
                 F.min("load_type").alias("_type"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"),
                 F.sum("row_count").alias("total_row_count")))
    # One row per run date: the window sees only these few rows.
    previous_max = F.lag("max_id").over(Window.orderBy("run_date"))
    return runs.select(
        "run_date", "n_rows", "n_models",
        F.when(F.col("_n_types") == 1, F.col("_type")).otherwise(F.lit("Mixed")).alias("load_type"),
        "min_id", "max_id",
        (F.col("min_id") - 1 - F.coalesce(previous_max, F.lit(0))).alias("ids_skipped_before"),
        F.col("total_row_count").cast("bigint").alias("total_row_count"))


def quarantine_summary(failures: DataFrame) -> DataFrame:
    """Unparseable values per feed and column: how many values and loans."""
    return (failures.groupBy("source_system", "column_name")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.countDistinct("loan_id").alias("n_loans")))


def key_coverage(fact_loan: DataFrame) -> DataFrame:
    """Per surrogate key of the loan fact: facts without a dimension member.

    One pass over the fact: key_column, n_facts, n_missing, missing_share.
    """
    keys = [d.sk for d in loans.FACT_LOAN_KEYS]
    counts = fact_loan.agg(F.count(F.lit(1)).alias("_n"),
                           *[F.count(F.when(F.col(k).isNull(), 1)).alias(f"_m{i}")
                             for i, k in enumerate(keys)])
    pairs = ", ".join(f"'{k}', _m{i}" for i, k in enumerate(keys))
    return counts.select(
        F.expr(f"stack({len(keys)}, {pairs}) AS (key_column, n_missing)"),
        F.col("_n").alias("n_facts")).select(
        "key_column", "n_facts", "n_missing",
        (F.col("n_missing") / F.col("n_facts")).alias("missing_share"))


def column_change_counts(previous: DataFrame, staged_now: DataFrame) -> DataFrame:
    """Per staged column: loans (in both tables) whose newest version changes it.

    Columns compare null-safely; source_system is left out. One aggregate pass
    over the joined newest versions, then one row per column (zeros included).
    """
    columns = [c for c in STAGED_COLUMNS if c not in ("loan_id", "source_system")]
    old = latest_versions(previous).select("loan_id", *[F.col(c).alias("o_" + c) for c in columns])
    new = latest_versions(staged_now).select("loan_id", *[F.col(c).alias("n_" + c) for c in columns])
    both = old.join(new, "loan_id")
    counts = both.agg(*[F.count(F.when(~F.col("o_" + c).eqNullSafe(F.col("n_" + c)), 1))
                        .alias(f"_c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(columns))
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, n_loans)"))
