"""Conform raw feeds to the staged layout, setting unparseable rows aside.

A conformed feed is one projection (no shuffle): ids to text, dates and
measures parsed, the deletion flag normalised, the source tagged. Every parsed
value is checked: a non-NULL raw value that does not parse is recorded in an
``_errors`` array column. ``clean_rows`` and ``rejected_rows`` then give the
clean rows and the quarantined ones from the same plan, so one bad value holds
back one row instead of failing the load or storing a silent NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import parsing
from starmart.sources.feeds import MEASURE_COLUMNS, STAGED_COLUMNS

ERRORS = "_errors"


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the staged layout."""

    source_system: str
    id_column: str = "id"
    key_parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    date_parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    measures: Sequence[str] = MEASURE_COLUMNS
    deleted_column: str = "is_deleted"


DB_FEED = FeedSpec(
    source_system="sqlserver",
    key_parsers={"loan_id": lambda c: parsing.id_text(c), "member_id": parsing.id_text},
    date_parsers={
        "issue_date": parsing.year_day_month_date,
        "last_credit_pull_date": parsing.month_day_year_date,
        "last_payment_date": parsing.month_day_year_date,
        "next_payment_date": parsing.month_day_year_date,
    },
)

API_FEED = FeedSpec(
    source_system="api",
    key_parsers={"loan_id": lambda c: c.cast("string"),
                 "member_id": lambda c: c.cast("string")},
    date_parsers={
        "issue_date": parsing.day_month_year_date,
        "last_credit_pull_date": parsing.day_month_year_date,
        "last_payment_date": parsing.day_month_year_date,
        "next_payment_date": parsing.day_month_year_date,
        "last_updated": parsing.day_month_year_date,
    },
)


def conform(raw: DataFrame, spec: FeedSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Staged columns plus ``_errors`` (array of column_name/raw_value structs), and those to ``keep``."""
    parsed: dict[str, Column] = {}
    checks: list[Column] = []
    for name in STAGED_COLUMNS:
        source = spec.id_column if name == "loan_id" else name
        if name == "source_system":
            parsed[name] = F.lit(spec.source_system)
        elif name in spec.key_parsers:
            parsed[name] = spec.key_parsers[name](F.col(source))
        elif name in spec.date_parsers:
            value = spec.date_parsers[name](F.col(source))
            parsed[name] = value
            checks.append(_check(source, value))
        elif name in spec.measures:
            value = parsing.clean_number(F.col(source))
            parsed[name] = value
            checks.append(_check(source, value))
        elif name == "is_deleted":
            parsed[name] = parsing.deleted_flag(F.col(spec.deleted_column))
        else:
            parsed[name] = F.col(source)
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return raw.select(*[parsed[n].alias(n) for n in STAGED_COLUMNS], errors.alias(ERRORS), *keep)


def _check(raw_name: str, value: Column) -> Column:
    raw = F.col(raw_name)
    return F.when(parsing.unparseable(raw, value),
                  F.struct(F.lit(raw_name).alias("column_name"),
                           raw.cast("string").alias("raw_value")))


def clean_rows(conformed: DataFrame) -> DataFrame:
    """Rows whose every value parsed, in the staged layout."""
    return conformed.where(F.size(ERRORS) == 0).drop(ERRORS)


def rejected_rows(conformed: DataFrame) -> DataFrame:
    """Quarantine: the staged row plus the values that failed to parse."""
    return conformed.where(F.size(ERRORS) > 0)


def parse_failures(conformed: DataFrame) -> DataFrame:
    """One row per unparseable value: source_system, loan_id, column_name, raw_value."""
    return (rejected_rows(conformed)
            .select("source_system", "loan_id", F.explode(ERRORS).alias("e"))
            .select("source_system", "loan_id", "e.column_name", "e.raw_value"))


def conform_feeds(db_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """Both feeds conformed and unioned by name (duplicates kept)."""
    return conform(db_raw, DB_FEED).unionByName(
        conform(api_raw, API_FEED))
