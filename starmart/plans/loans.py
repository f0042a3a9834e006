"""The consumer-loan star schema: staging, seven dimensions and two facts.

This is the only module that names loan columns. Every model is a function from
DataFrames to a DataFrame; storing, auditing and ordering them is
``starmart.plans.load``'s job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import BAD_STATUSES, GOOD_STATUSES, status_category, surrogate_key
from starmart.functions.parsing import ntz
from starmart.operators import conform as conform_ops
from starmart.operators.incremental import high_watermark, newer_than, upsert, without_stored_keys
from starmart.operators.scd2 import merge_changes, open_versions, scd2_merge
from starmart.operators.star import current_lookup, key_exceptions, lookup_join

STAGING = "stg_loans_union"
QUARANTINE = "stg_loans_rejects"
FACT_BASE = "fact_base"
FACT_LOAN = "fact_loan"

FACT_BASE_COLUMNS = (
    "loan_id", "member_id", "grade", "sub_grade", "purpose", "loan_status", "term",
    "verification_status", "address_state", "annual_income", "loan_amount", "int_rate",
    "installment", "total_acc", "total_payment", "dti", "issue_date", "last_payment_date",
    "next_payment_date", "last_credit_pull_date", "last_updated", "is_deleted",
)
FACT_MEASURES_AND_DATES = (
    "annual_income", "loan_amount", "int_rate", "installment", "total_payment", "total_acc",
    "dti", "issue_date", "last_payment_date", "next_payment_date", "last_updated",
)


@dataclass(frozen=True)
class Dimension:
    """One dimension: its table, surrogate key, natural key and tracked attributes."""

    table: str
    sk: str
    keys: tuple[str, ...]
    fact_keys: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    null_keys_are_members: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.sk, *self.keys, *self.attributes, "valid_from", "valid_to", "is_current")

    def sk_expr(self) -> Column:
        return surrogate_key(*self.keys)


CUSTOMER = Dimension("dim_customer", "customer_sk", ("customer_id",), ("member_id",),
                     ("emp_title", "emp_length", "home_ownership"))
CREDIT_GRADE = Dimension("dim_creditgrade", "creditgrade_sk", ("grade", "sub_grade"),
                         ("grade", "sub_grade"), null_keys_are_members=True)
LOAN_STATUS = Dimension("dim_loanstatus", "loanstatus_sk", ("loan_status",), ("loan_status",),
                        ("loan_status_category",))
LOCATION = Dimension("dim_location", "location_sk", ("address_state",), ("address_state",))
PURPOSE = Dimension("dim_purpose", "purpose_sk", ("purpose",), ("purpose",))
TERM = Dimension("dim_term", "term_sk", ("term",), ("term",))
VERIFICATION = Dimension("dim_verification", "verification_sk", ("verification_status",),
                         ("verification_status",))

# Build order of the dimensions.
DIMENSIONS = (CUSTOMER, CREDIT_GRADE, LOAN_STATUS, LOCATION, PURPOSE, TERM, VERIFICATION)
INSERT_ONLY_DIMENSIONS = DIMENSIONS[1:]
# Surrogate key columns of fact_loan, in its column order.
FACT_LOAN_KEYS = (CUSTOMER, PURPOSE, CREDIT_GRADE, LOAN_STATUS, TERM, VERIFICATION, LOCATION)
FACT_LOAN_COLUMNS = ("loan_id", *[d.sk for d in FACT_LOAN_KEYS], *FACT_MEASURES_AND_DATES)


@dataclass(frozen=True)
class StatusRule:
    """Which loan statuses count as good and bad loans (exact text)."""

    good: tuple[str, ...] = GOOD_STATUSES
    bad: tuple[str, ...] = BAD_STATUSES


DEFAULT_STATUS_RULE = StatusRule()


# -- staging -----------------------------------------------------------------

def conform_feeds(db_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """Both feeds in the staged layout with their parse errors (see conform)."""
    return conform_ops.conform_feeds(db_raw, api_raw)


def stage_full(conformed: DataFrame) -> DataFrame:
    """Staging on a first load: every clean feed row, repeats and deletes kept."""
    return conform_ops.clean_rows(conformed)


def staging_batch(conformed: DataFrame, mark: datetime) -> DataFrame:
    """Clean feed rows strictly newer than the staging watermark ``mark``."""
    return newer_than(conform_ops.clean_rows(conformed), mark)


def new_or_rejected(conformed: DataFrame, mark: datetime) -> DataFrame:
    """Feed rows that an incremental load stages or sets aside."""
    return conformed.where((F.size(conform_ops.ERRORS) > 0) | (F.col("last_updated") > ntz(mark)))


def fact_batch(staged: DataFrame, mark: datetime, propagate_deletes: bool = True) -> DataFrame:
    """Staged rows that an incremental fact load applies (newer than ``mark``)."""
    increment = newer_than(staged, mark)
    return increment if propagate_deletes else live(increment)


def stage_incremental(conformed: DataFrame, previous: DataFrame | None,
                      mark: datetime | None = None) -> DataFrame:
    """Staging on a later load.

    The batch is the clean feed rows strictly newer than the stored table's
    newest ``last_updated`` (1900-01-01 if empty; pass ``mark`` if it is
    already known); it replaces stored rows with the same loan id. Rows with
    NULL, equal or older timestamps are skipped, even for loans not yet staged.
    """
    mark = mark if mark is not None else high_watermark(previous)
    return upsert(previous, staging_batch(conformed, mark), "loan_id")


def live(staged: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return staged.where(~F.col("is_deleted"))


# -- dimensions --------------------------------------------------------------

def latest_attributes(rows: DataFrame, key: str, attributes: Sequence[str],
                      key_alias: str | None = None) -> DataFrame:
    """One row per non-NULL key with the attributes of its newest row.

    Newest is the latest ``last_updated`` (NULL lowest), then the greatest
    ``loan_id`` text, then the database feed before the API feed, then the
    greatest attributes (NULL lowest). The maximum of one struct is an ordinary
    aggregate with a partial step before the shuffle, so a member holding a
    large share of all loans is reduced on every executor first and never
    gathered into one task.
    """
    newest = F.max(F.struct(
        F.col("last_updated").alias("_updated"),
        F.col("loan_id").alias("_loan"),
        (F.col("source_system") == F.lit("sqlserver")).alias("_from_db"),
        *attributes))
    return (rows.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(key_alias or key))
            .agg(newest.alias("_a"))
            .select(key_alias or key, *[F.col("_a." + a).alias(a) for a in attributes]))


def dimension_members(staged_live: DataFrame, dim: Dimension,
                      rule: StatusRule = DEFAULT_STATUS_RULE) -> DataFrame:
    """One source row per dimension member from live staged rows."""
    if dim is CUSTOMER:
        return latest_attributes(staged_live, "member_id", dim.attributes, "customer_id")
    members = staged_live.select(*[F.col(f).alias(k) for f, k in zip(dim.fact_keys, dim.keys)])
    if not dim.null_keys_are_members:
        members = members.dropna(how="any")
    members = members.distinct()
    if dim is LOAN_STATUS:
        members = members.withColumn(
            "loan_status_category", status_category("loan_status", rule.good, rule.bad))
    return members


def category_members(staged: DataFrame) -> DataFrame:
    """The keys of all members of the six small dimensions, from one pass over the live rows.

    Columns ``dimension``, ``key_1`` and ``key_2``; ``members_of`` picks a dimension's own.
    """
    keys = [F.struct(F.lit(d.table).alias("dimension"), F.col(d.fact_keys[0]).alias("key_1"),
                     (F.col(d.fact_keys[1]) if len(d.fact_keys) > 1 else F.lit(None).cast("string")).alias("key_2"))
            for d in INSERT_ONLY_DIMENSIONS]
    return live(staged).select(F.explode(F.array(*keys)).alias("k")).select("k.*").distinct()


def members_of(categories: DataFrame, dim: Dimension) -> DataFrame:
    """Rows with the fact keys of one dimension's members, as ``category_members`` stored them."""
    return categories.where(F.col("dimension") == dim.table).select(
        *[F.col(f"key_{k}").alias(name) for k, name in enumerate(dim.fact_keys, start=1)], F.lit(False).alias("is_deleted"))


def build_dimension(staged: DataFrame, dim: Dimension, run_ts,
                    rule: StatusRule = DEFAULT_STATUS_RULE) -> DataFrame:
    """First build: every member of the live staged rows as a current version."""
    members = dimension_members(live(staged), dim, rule)
    return open_versions(members, dim.sk, dim.sk_expr(), [*dim.keys, *dim.attributes], run_ts)


def merge_dimension(previous: DataFrame, staged: DataFrame, dim: Dimension, run_ts,
                    null_safe: bool = True, rule: StatusRule = DEFAULT_STATUS_RULE) -> DataFrame:
    """Later build: type 2 merge of the live staged members into the stored history."""
    members = dimension_members(live(staged), dim, rule)
    return scd2_merge(previous.select(*dim.columns), members, sk=dim.sk, sk_expr=dim.sk_expr(),
                      keys=dim.keys, attributes=dim.attributes, run_ts=run_ts,
                      null_safe=null_safe, null_keys_match=dim.null_keys_are_members)


def dimension_changes(previous: DataFrame, staged: DataFrame, dim: Dimension, run_ts,
                      null_safe: bool = True) -> DataFrame:
    """What ``merge_dimension`` changes in a stored dimension (see ``merge_changes``)."""
    return merge_changes(previous, dimension_members(live(staged), dim), sk=dim.sk, sk_expr=dim.sk_expr(),
                         keys=dim.keys, attributes=dim.attributes, run_ts=run_ts,
                         null_safe=null_safe, null_keys_match=dim.null_keys_are_members)


def new_members(previous: DataFrame, staged: DataFrame, dim: Dimension, run_ts) -> DataFrame:
    """Members of the live staged rows without a current row in ``previous``, as versions opened now."""
    known = previous.where("is_current").select(*[F.col(k).alias("_known_" + k) for k in dim.keys]).distinct()
    members = dimension_members(live(staged), dim)
    same = [members[k].eqNullSafe(known["_known_" + k]) for k in dim.keys]
    return open_versions(members.join(known, same, "left_anti"), dim.sk, dim.sk_expr(),
                         [*dim.keys, *dim.attributes], run_ts)


# -- facts -------------------------------------------------------------------

def fact_base_rows(staged: DataFrame) -> DataFrame:
    """Live staged loans in fact_base's 22 columns."""
    return live(staged).select(*FACT_BASE_COLUMNS)


def build_fact_base(staged: DataFrame) -> DataFrame:
    return fact_base_rows(staged)


def customer_exceptions(facts: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Members of the facts whose customer key is not the one of the key formula."""
    return key_exceptions(facts, "member_id", dims[CUSTOMER.table], "customer_id", CUSTOMER.sk, CUSTOMER.sk_expr())


def with_surrogate_keys(facts: DataFrame, dims: Mapping[str, DataFrame],
                        exceptions: DataFrame | None = None) -> DataFrame:
    """fact_loan's 19 columns: each natural key swapped for its dimension's key.

    Keys come from current rows by exact text; no match (or a NULL key part)
    gives NULL. Lookups never add or drop fact rows. With the stored
    ``customer_exceptions`` of the facts only those few members are looked up;
    large facts then need no shuffle.
    """
    out = facts
    for dim in FACT_LOAN_KEYS:
        if dim is CUSTOMER and exceptions is not None:
            listed = exceptions.select("customer_id", F.col(dim.sk).alias("_listed_sk"), F.lit(True).alias("_listed"))
            by_rule = F.when(F.col("member_id").isNotNull(), surrogate_key("member_id"))
            out = (lookup_join(out, listed, dim.fact_keys, dim.keys, spread_nulls_by="loan_id")
                   .withColumn(dim.sk, F.when(F.col("_listed"), F.col("_listed_sk")).otherwise(by_rule)))
            continue
        lookup = current_lookup(dims[dim.table], dim.keys, dim.sk, dim.sk_expr())
        # Only the customer lookup can grow with the data; the other six hold
        # category values and are broadcast by the planner's size check.
        spread = "loan_id" if dim is CUSTOMER else None
        out = lookup_join(out, lookup, dim.fact_keys, dim.keys, spread_nulls_by=spread)
    return out.select(*FACT_LOAN_COLUMNS)


def with_keys_by_rule(facts: DataFrame) -> DataFrame:
    """fact_loan's 19 columns with keys worked out from the natural keys, without a lookup.

    Equal to ``with_surrogate_keys`` where every member has a current row under its rule.
    """
    keys = {d.sk: F.when(reduce(and_, [F.col(k).isNotNull() for k in d.fact_keys]), surrogate_key(*d.fact_keys))
            for d in FACT_LOAN_KEYS}
    return facts.withColumns(keys).select(*FACT_LOAN_COLUMNS)


def build_fact_loan(fact_base: DataFrame, dims: Mapping[str, DataFrame],
                    exceptions: DataFrame | None = None) -> DataFrame:
    return with_surrogate_keys(fact_base.where(~F.col("is_deleted")), dims, exceptions)


def fact_increment(staged: DataFrame, previous_fact: DataFrame | None,
                   mark: datetime | None = None) -> tuple[DataFrame, datetime]:
    """Staged rows newer than the fact's own watermark (deleted rows included)."""
    mark = mark if mark is not None else high_watermark(previous_fact)
    return newer_than(staged, mark), mark


def incremental_fact_base(previous: DataFrame | None, staged: DataFrame,
                          propagate_deletes: bool = True,
                          mark: datetime | None = None) -> DataFrame:
    """Upsert newer staged loans into the stored fact_base.

    With ``propagate_deletes`` a loan soft-deleted in the increment leaves the
    fact; without it only live increment rows replace stored rows, so a loan
    deleted after it was loaded stays until a full rebuild.
    """
    increment, _ = fact_increment(staged, previous, mark)
    if not propagate_deletes:
        increment = live(increment)
    added = fact_base_rows(increment)
    if previous is None:
        return added
    kept = without_stored_keys(previous, increment, "loan_id")
    return kept.select(*FACT_BASE_COLUMNS).unionByName(added)


def incremental_fact_loan(previous: DataFrame | None, staged: DataFrame,
                          dims: Mapping[str, DataFrame],
                          propagate_deletes: bool = True,
                          mark: datetime | None = None,
                          exceptions: DataFrame | None = None) -> DataFrame:
    """Upsert newer live loans into the stored fact_loan with keys from the current dimensions."""
    increment, _ = fact_increment(staged, previous, mark)
    if not propagate_deletes:
        increment = live(increment)
    added = with_surrogate_keys(fact_base_rows(increment), dims, exceptions)
    if previous is None:
        return added
    kept = without_stored_keys(previous, increment, "loan_id")
    return kept.select(*FACT_LOAN_COLUMNS).unionByName(added)


def watermark_stats(applied: datetime | None = None) -> dict:
    """Statistics recorded with tables that have a watermark column.

    ``applied`` is the newest ``last_updated`` the table takes account of, if that may be
    newer than its own rows.
    """
    newest = F.max("last_updated")
    return {"max_last_updated": newest if applied is None else F.greatest(newest, ntz(applied))}


def run_time(value) -> datetime:
    """A run time from a datetime or text."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))



WIDE_VIEW_COLUMNS = (
    "loan_id", "customer_id", "emp_title", "emp_length", "home_ownership", "purpose", "grade",
    "sub_grade", "loan_status", "loan_status_category", "term", "verification_status",
    "address_state", "annual_income", "dti", "installment", "int_rate", "loan_amount",
    "total_acc", "total_payment", "issue_date", "last_payment_date", "next_payment_date",
    "last_updated",
)


def wide_view(fact_base: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Each live loan with the columns of its current dimension rows (NULL if unmatched).

    The same exact-text lookups as the loan fact, carrying the dimensions'
    natural keys and attributes instead of their surrogate keys.
    """
    natural = {k for d in FACT_LOAN_KEYS for k in d.fact_keys}
    out = fact_base.where(~F.col("is_deleted")).select(
        *[F.col(c).alias("_f_" + c) if c in natural else F.col(c) for c in FACT_BASE_COLUMNS])
    for dim in FACT_LOAN_KEYS:
        lookup = (dims[dim.table].where(F.coalesce(F.col("is_current"), F.lit(False)))
                  .select(*[F.col(k).alias("_j_" + k) for k in dim.keys], *dim.keys,
                          *dim.attributes)
                  .dropna(how="any", subset=["_j_" + k for k in dim.keys])
                  .dropDuplicates(["_j_" + k for k in dim.keys]))
        out = lookup_join(out, lookup, ["_f_" + k for k in dim.fact_keys],
                          ["_j_" + k for k in dim.keys],
                          spread_nulls_by="loan_id" if dim is CUSTOMER else None)
    return out.select(*WIDE_VIEW_COLUMNS)
