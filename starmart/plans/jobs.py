"""Runnable jobs over a folder of loan tables.

Every job takes a Spark session and the folder holding the loan tables
(``sqlsrv_loan_data``, ``api_loan_data``, ``api_responses``, ``stg_loans_prev``,
``dim_customer_prev``, ``audit_log_prev`` as ``<name>.parquet``) and returns a
DataFrame. Jobs that write tables do so in a fresh warehouse folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they stored.

Run times are fixed per job (``RUN_TS``) so that repeated runs give the same
validity stamps; a scheduler would pass the real run time to ``LoanMart.load``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import ntz
from starmart.operators import conform as conform_ops
from starmart.operators.incremental import upsert_stored
from starmart.operators.scd2 import open_versions, scd2_merge
from starmart.plans import diagnostics, loans, monthly, reports, risk, upkeep
from starmart.operators.checks import duplicate_values, null_profile, orphans
from starmart.plans.load import CHECK_REPORT, RAW_DB, LoadInterrupted, LoanMart, run_concurrently
from starmart.session import new_run_dir
from starmart.sources import api
from starmart.sources.feeds import LoanTables
from starmart.streaming import facts, ingest

# Run time of the load each job performs.
RUN_TS = "2025-07-01 02:00:00"
# Run time of a repair after that load.
BACKFILL_TS = "2025-07-01 06:00:00"
# Stamp of state rebuilt from the stored staging table (the previous load's run).
PRIOR_RUN_TS = "2025-04-01 02:00:13"


def _tables(spark: SparkSession, folder: str) -> LoanTables:
    return LoanTables(spark, folder)


def _mart(spark: SparkSession, label: str) -> LoanMart:
    return LoanMart(spark, new_run_dir(spark, label))


def _stored_dimensions(spark: SparkSession, staged: DataFrame) -> dict[str, DataFrame]:
    """First builds of all dimensions, stored so that joins know their size."""
    mart = _mart(spark, "dimensions")
    run_concurrently([lambda d=d: mart.store.replace(d.table, loans.build_dimension(staged, d, RUN_TS))
                      for d in loans.DIMENSIONS])
    return mart.dimensions()


def _staged_feeds(t: LoanTables) -> DataFrame:
    """Clean staged rows of both feeds (unparseable rows set aside)."""
    return conform_ops.clean_rows(loans.conform_feeds(t.db_feed(), t.api_feed()))


# -- staging -------------------------------------------------------------------

def stage_loans_full(spark: SparkSession, folder: str) -> DataFrame:
    """First staging load: both feeds conformed, tagged, unioned and stored."""
    t = _tables(spark, folder)
    mart = _mart(spark, "stage-full")
    mart.stage(t.db_feed(), t.api_feed(), RUN_TS, full_refresh=True)
    return mart.table(loans.STAGING)


def stage_loans_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Later staging load: feed rows newer than the stored staging's watermark upserted by loan id."""
    t = _tables(spark, folder)
    mart = _mart(spark, "stage-incremental")
    mart.adopt(t.staging_prev())
    mart.stage(t.db_feed(), t.api_feed(), RUN_TS)
    return mart.table(loans.STAGING)


def raw_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-feed value that staging cannot parse."""
    t = _tables(spark, folder)
    return diagnostics.raw_feed_validation(loans.conform_feeds(t.db_feed(), t.api_feed()))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed upsert of the staged API feed into the stored staging table, written atomically."""
    t = _tables(spark, folder)
    mart = _mart(spark, "upsert")
    mart.adopt(t.staging_prev())
    batch = conform_ops.clean_rows(conform_ops.conform(t.api_feed(), conform_ops.API_FEED))
    merged = upsert_stored(mart.table(loans.STAGING), batch, "loan_id")
    mart.store.replace(loans.STAGING, merged)
    return mart.table(loans.STAGING)


def extract_db_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the database loan table into the raw layer, replacing the previous snapshot."""
    t = _tables(spark, folder)
    mart = _mart(spark, "extract")
    mart.store.replace(RAW_DB, t.db_feed())
    return mart.table(RAW_DB)


# -- dimensions ----------------------------------------------------------------

def _dimension_full(spark: SparkSession, folder: str, dim: loans.Dimension) -> DataFrame:
    t = _tables(spark, folder)
    mart = _mart(spark, dim.table)
    rows = mart.store.replace(dim.table, loans.build_dimension(t.staging_prev(), dim, RUN_TS))
    mart.audit.record(dim.table, "Full", rows)
    return mart.table(dim.table)


def dim_customer_full(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, first build: one current row per member, latest attributes."""
    return _dimension_full(spark, folder, loans.CUSTOMER)


def dim_creditgrade_full(spark: SparkSession, folder: str) -> DataFrame:
    """Credit grade dimension over (grade, sub_grade) pairs, NULL pairs included."""
    return _dimension_full(spark, folder, loans.CREDIT_GRADE)


def dim_loanstatus_full(spark: SparkSession, folder: str) -> DataFrame:
    """Loan status dimension with its good/bad/other category."""
    return _dimension_full(spark, folder, loans.LOAN_STATUS)


def dim_location_full(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension, first build over live staged loans."""
    return _dimension_full(spark, folder, loans.LOCATION)


def dim_purpose_full(spark: SparkSession, folder: str) -> DataFrame:
    """Loan purpose dimension, first build over live staged loans."""
    return _dimension_full(spark, folder, loans.PURPOSE)


def dim_term_full(spark: SparkSession, folder: str) -> DataFrame:
    """Loan term dimension (kept as text), first build over live staged loans."""
    return _dimension_full(spark, folder, loans.TERM)


def dim_verification_full(spark: SparkSession, folder: str) -> DataFrame:
    """Income verification dimension, first build over live staged loans."""
    return _dimension_full(spark, folder, loans.VERIFICATION)


def _customer_merge(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    t = _tables(spark, folder)
    mart = _mart(spark, "dim-customer-merge")
    mart.store.replace(loans.CUSTOMER.table, t.customer_prev())
    merged = loans.merge_dimension(mart.table(loans.CUSTOMER.table), t.staging_prev(),
                                   loans.CUSTOMER, RUN_TS, null_safe=null_safe)
    rows = mart.store.replace(loans.CUSTOMER.table, merged)
    mart.audit.record(loans.CUSTOMER.table, "Incremental", rows)
    return mart.table(loans.CUSTOMER.table)


def dim_customer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 merge of the customer dimension (null-safe comparison)."""
    return _customer_merge(spark, folder, null_safe=True)


def dim_customer_incremental_not_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Customer merge where a change to or from NULL alone is not a change."""
    return _customer_merge(spark, folder, null_safe=False)


def dim_loanstatus_recategorize(spark: SparkSession, folder: str,
                                good_statuses: tuple[str, ...] = ("Fully Paid", "Current",
                                                                  "In Grace Period")) -> DataFrame:
    """Re-run the loan status dimension after its category rule changed."""
    t = _tables(spark, folder)
    mart = _mart(spark, "dim-loanstatus-recategorize")
    staged = t.staging_prev()
    mart.store.replace(loans.LOAN_STATUS.table,
                       loans.build_dimension(staged, loans.LOAN_STATUS, PRIOR_RUN_TS))
    rule = loans.StatusRule(good=tuple(good_statuses))
    merged = loans.merge_dimension(mart.table(loans.LOAN_STATUS.table), staged,
                                   loans.LOAN_STATUS, RUN_TS, rule=rule)
    rows = mart.store.replace(loans.LOAN_STATUS.table, merged)
    mart.audit.record(loans.LOAN_STATUS.table, "Incremental", rows)
    return mart.table(loans.LOAN_STATUS.table)


def _replayed_history(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    """Run time of each of four quarterly loads, and the customer history as it left it."""
    mart = _mart(spark, "scd2-replay")
    staged = loans.live(_tables(spark, folder).staging_prev())
    dim = loans.CUSTOMER
    history = []
    for cutoff in ("2024-07-01", "2024-10-01", "2025-01-01", "2025-04-01"):
        run_ts = f"{cutoff} 02:00:00"
        rows = staged.where(F.col("last_updated") < ntz(f"{cutoff} 00:00:00"))
        members = loans.dimension_members(rows, dim)
        if not history:
            built = open_versions(members, dim.sk, dim.sk_expr(), [*dim.keys, *dim.attributes],
                                  run_ts)
        else:
            built = scd2_merge(mart.table(dim.table), members, sk=dim.sk, sk_expr=dim.sk_expr(),
                               keys=dim.keys, attributes=dim.attributes, run_ts=run_ts)
        # Each load is stored, which also cuts the plan's lineage between loads.
        mart.store.replace(dim.table, built)
        history.append((run_ts, mart.table(dim.table)))
    return history


def scd2_replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """A year of customer history rebuilt by replaying four quarterly loads."""
    return _replayed_history(spark, folder)[-1][1]


def replay_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Members, versions and broken histories after each of the four replayed loads."""
    return reduce(DataFrame.union, [
        diagnostics.history_summary(dim, "customer_id", run_ts)
        .select(F.lit(number).alias("load_no"), "*")
        for number, (run_ts, dim) in enumerate(_replayed_history(spark, folder), start=1)])


# -- the incremental load on stored state ----------------------------------------

def _incremental_mart(spark: SparkSession, folder: str, **load_options):
    t = _tables(spark, folder)
    mart = _mart(spark, "incremental")
    mart.adopt(t.staging_prev(), t.customer_prev(), t.audit_prev(), PRIOR_RUN_TS)
    result = mart.load(t.db_feed(), t.api_feed(), RUN_TS, **load_options)
    return mart, result


def load_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """A later load on stored state; returns the audit rows it appended."""
    mart, result = _incremental_mart(spark, folder)
    return _audit_rows(mart, result)


def _audit_rows(mart: LoanMart, result) -> DataFrame:
    ids = [r["id"] for r in result.audit_rows]
    return mart.audit_log().where(F.col("id").isin(ids))


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load type and row count after the write of the ten models of an incremental load."""
    mart, result = _incremental_mart(spark, folder)
    return mart.metrics(result)


def insert_only_dims_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The six insert-only dimensions after an incremental load, in one long table."""
    mart, _ = _incremental_mart(spark, folder)
    parts = []
    for dim in loans.INSERT_ONLY_DIMENSIONS:
        key_2 = (F.col(dim.keys[1]) if len(dim.keys) > 1
                 else F.col(dim.attributes[0]) if dim.attributes else F.lit(None).cast("string"))
        parts.append(mart.table(dim.table).select(
            F.lit(dim.table).alias("dimension"), F.col(dim.sk).alias("sk"),
            F.col(dim.keys[0]).alias("key_1"), key_2.alias("key_2"),
            "valid_from", "valid_to", "is_current"))
    return reduce(DataFrame.unionByName, parts)


def fact_base_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """fact_base after an incremental load (newer loans upserted, deletes propagated)."""
    mart, _ = _incremental_mart(spark, folder)
    return mart.table(loans.FACT_BASE)


def fact_loan_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """fact_loan after an incremental load, keys from the dimensions after the load."""
    mart, _ = _incremental_mart(spark, folder)
    return mart.table(loans.FACT_LOAN)


def fact_incremental_keep_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """fact_loan after an incremental load where later soft deletes keep loaded loans."""
    mart, _ = _incremental_mart(spark, folder, propagate_deletes=False)
    return mart.table(loans.FACT_LOAN)


def reconcile_incremental_vs_full(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose incrementally kept base-fact rows differ from a full rebuild."""
    mart, _ = _incremental_mart(spark, folder)
    rebuilt = loans.build_fact_base(mart.table(loans.STAGING))
    return diagnostics.reconcile(mart.table(loans.FACT_BASE), rebuilt)


# -- full builds over the stored staging table -------------------------------------

def _full_marts(spark: SparkSession, folder: str, label: str,
                audit_log: DataFrame | None = None) -> LoanMart:
    t = _tables(spark, folder)
    mart = _mart(spark, label)
    mart.adopt(t.staging_prev(), audit_log=audit_log)
    mart.build_marts(RUN_TS, full_refresh=True)
    return mart


def fact_base_full(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the base fact over the stored staging table."""
    t = _tables(spark, folder)
    mart = _mart(spark, "fact-base")
    rows = mart.store.replace(loans.FACT_BASE, loans.build_fact_base(t.staging_prev()))
    mart.audit.record(loans.FACT_BASE, "Full", rows)
    return mart.table(loans.FACT_BASE)


def fact_loan_full(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the loan fact over the stored staging table."""
    return _full_marts(spark, folder, "fact-loan").table(loans.FACT_LOAN)


def audit_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Nine first builds over the stored staging table, audited onto the stored log."""
    t = _tables(spark, folder)
    return _full_marts(spark, folder, "audit-append", audit_log=t.audit_prev()).audit_log()


def loan_mart_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan fact joined back to its current dimension rows."""
    t = _tables(spark, folder)
    staged = t.staging_prev()
    return loans.wide_view(loans.build_fact_base(staged), _stored_dimensions(spark, staged))


# -- the whole load --------------------------------------------------------------

def _full_load(spark: SparkSession, folder: str) -> tuple[LoanMart, object]:
    t = _tables(spark, folder)
    mart = _mart(spark, "load-full")
    result = mart.load(t.db_feed(), t.api_feed(), RUN_TS)
    return mart, result


def load_mart_full(spark: SparkSession, folder: str) -> DataFrame:
    """A first load into an empty warehouse; returns its audit rows."""
    mart, result = _full_load(spark, folder)
    return _audit_rows(mart, result)


def mart_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 data tests over the mart a first load builds."""
    mart, _ = _full_load(spark, folder)
    return mart.table(CHECK_REPORT)


# -- generic checks on stored tables -------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values of key columns of the stored tables that occur more than once."""
    t = _tables(spark, folder)
    customers = t.customer_prev()
    targets = [("stg_loans_prev", "loan_id", t.staging_prev()),
               ("dim_customer_prev", "customer_sk", customers),
               ("dim_customer_prev_current", "customer_sk", customers.where("is_current"))]
    return reduce(DataFrame.unionByName, [
        duplicate_values(df, col).select(F.lit(name).alias("table_name"),
                                         F.lit(col).alias("column_name"), "value", "n_rows")
        for name, col, df in targets])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column of the stored staging and customer tables."""
    t = _tables(spark, folder)
    return null_profile(t.staging_prev(), "stg_loans_prev").unionByName(
        null_profile(t.customer_prev(), "dim_customer_prev"))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Live staged loans whose member has no row in the stored customer dimension."""
    t = _tables(spark, folder)
    child = loans.live(t.staging_prev())
    return orphans(child, "member_id", t.customer_prev(), "customer_id").select(
        "loan_id", "member_id", "source_system")


# -- investigations ---------------------------------------------------------------

def latest_loan_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest staged row of each loan id across both feeds."""
    return diagnostics.latest_versions(_staged_feeds(_tables(spark, folder)))


def duplicate_loan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Loan ids staged more than once, with counts per feed."""
    return diagnostics.duplicate_loan_ids(_staged_feeds(_tables(spark, folder)))


def raw_feed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed rows delivered more than once, identical in every column."""
    t = _tables(spark, folder)
    return diagnostics.raw_feed_repeats(t.db_feed(), t.api_feed())


def watermark_skipped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows an incremental staging load skips (NULL, equal or late timestamps)."""
    t = _tables(spark, folder)
    return diagnostics.watermark_skipped_rows(_staged_feeds(t), t.staging_prev())


def staging_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How the current feeds change the stored staging table, by kind of change."""
    t = _tables(spark, folder)
    return diagnostics.staging_change_summary(t.staging_prev(), _staged_feeds(t))


def loan_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per (stored status, current status) pair."""
    t = _tables(spark, folder)
    return diagnostics.loan_status_transitions(t.staging_prev(), _staged_feeds(t))


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose live loans disagree on their customer attributes."""
    return diagnostics.customer_attribute_conflicts(_tables(spark, folder).staging_prev())


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys shared by distinct natural keys, per dimension."""
    return diagnostics.surrogate_key_collisions(_tables(spark, folder).staging_prev())


def scd2_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose stored history breaks type 2 rules."""
    return diagnostics.history_integrity(_tables(spark, folder).customer_prev(), "customer_sk")


def customer_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer history as attribute change events."""
    return diagnostics.change_events(_tables(spark, folder).customer_prev(), "customer_sk",
                                     loans.CUSTOMER.attributes)


def customer_dimension_asof(spark: SparkSession, folder: str,
                            moment: str = "2024-11-15 00:00:00") -> DataFrame:
    """Customer versions valid at ``moment``."""
    return diagnostics.versions_valid_at(_tables(spark, folder).customer_prev(), moment)


def loan_customer_asof(spark: SparkSession, folder: str,
                       since: str = "2024-07-01 00:00:00") -> DataFrame:
    """Recently updated loans with the customer version valid at their last update."""
    t = _tables(spark, folder)
    recent = (loans.live(t.staging_prev())
              .where(F.col("member_id").isNotNull() &
                     (F.col("last_updated") >= ntz(since)))
              .select("loan_id", "member_id", "last_updated"))
    joined = diagnostics.asof_versions(recent, t.customer_prev(), "member_id", "customer_id",
                                       "last_updated", loans.CUSTOMER.attributes)
    return joined.select("loan_id", "member_id", "last_updated", "customer_sk", "emp_title",
                         "emp_length", "home_ownership", "valid_from")


def audit_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored audit log summarised per load run (calendar date)."""
    return diagnostics.audit_run_summary(_tables(spark, folder).audit_prev())


# -- reports ----------------------------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_tables(spark, folder).staging_prev())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


portfolio_by_status_category = _report(reports.portfolio_by_status_category)
monthly_issuance_by_grade = _report(reports.monthly_issuance_by_grade)
bad_loan_rate_by_sub_grade = _report(reports.bad_loan_rate_by_sub_grade)
current_loans_by_state = _report(reports.current_loans_by_state)
top_members_by_amount = _report(reports.top_members_by_amount)
profile_by_purpose = _report(reports.profile_by_purpose)
term_verification_mix = _report(reports.term_verification_mix)
vintage_performance = _report(reports.vintage_performance)
rolling_issuance_by_state = _report(reports.rolling_issuance_by_state)
first_loan_cohorts = _report(reports.first_loan_cohorts)
approx_distinct_members_by_state = _report(reports.approx_distinct_members_by_state)
approx_loan_amount_quantiles = _report(reports.approx_loan_amount_quantiles)


# -- endpoint responses --------------------------------------------------------------

def ingest_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten usable endpoint responses into the raw API table; store rejects aside."""
    t = _tables(spark, folder)
    mart = _mart(spark, "api-ingest")
    classified = api.classify(t.api_responses())
    mart.store.replace("raw_api_responses_rejects", api.rejects(classified))
    mart.store.replace("raw_api_loan_records", api.records(classified))
    return mart.table("raw_api_loan_records")


def api_response_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable endpoint responses, why, and whether a later retry succeeded."""
    return api.response_errors(api.classify(_tables(spark, folder).api_responses()))


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and JSON value types the endpoint's loan records carry."""
    return api.schema_drift(api.classify(_tables(spark, folder).api_responses()))


# -- streams ------------------------------------------------------------------------

def _stream_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_api_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint responses streamed into the raw API table kept current per loan id."""
    t = _tables(spark, folder)
    mart = _mart(spark, "stream-api")
    _stream_to_end(ingest.ingest_responses(spark, t.path("api_responses"), mart.store,
                                           f"{mart.store.root}/_checkpoints/api_ingest"))
    return mart.table(ingest.API_RECORDS)


def stream_db_feed_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The database feed streamed into a table of the newest row per loan id."""
    t = _tables(spark, folder)
    mart = _mart(spark, "stream-db")
    _stream_to_end(ingest.keep_latest_rows(spark, t.path("sqlsrv_loan_data"), mart.store,
                                           f"{mart.store.root}/_checkpoints/db_latest"))
    return mart.table(ingest.DB_LATEST)


def stream_daily_updates_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of loan updates per day, each day closed after a lateness allowance."""
    t = _tables(spark, folder)
    mart = _mart(spark, "stream-daily")
    _stream_to_end(ingest.count_daily_updates(spark, t.path("sqlsrv_loan_data"), mart.store,
                                              f"{mart.store.root}/_checkpoints/daily"))
    stored = mart.table(ingest.DAILY_UPDATES)
    if stored is None:
        return spark.createDataFrame([], "day date, n_updates bigint")
    return stored


def stream_loan_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The loan fact with endpoint responses streamed into it."""
    t = _tables(spark, folder)
    mart = _full_marts(spark, folder, "stream-fact")
    _stream_to_end(facts.stream_loan_fact(mart, t.path("api_responses"),
                                          f"{mart.store.root}/_checkpoints/loan_fact", RUN_TS))
    return facts.published_table(mart, loans.FACT_LOAN)


# -- risk ------------------------------------------------------------------------------

def default_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of charge-off for each live loan still being repaid."""
    return risk.score_current_loans(_tables(spark, folder).staging_prev(),
                                    new_run_dir(spark, "risk-model"))


# -- reruns and restarts ------------------------------------------------------------------

def load_mart_rerun_noop(spark: SparkSession, folder: str,
                         second_run_ts: str = "2025-07-02 02:00:00") -> DataFrame:
    """The same incremental load run twice; returns the second run's audit rows."""
    t = _tables(spark, folder)
    mart = _mart(spark, "rerun")
    mart.adopt(t.staging_prev(), t.customer_prev(), t.audit_prev(), PRIOR_RUN_TS)
    mart.load(t.db_feed(), t.api_feed(), RUN_TS)
    second = mart.load(t.db_feed(), t.api_feed(), second_run_ts)
    return _audit_rows(mart, second)


def load_mart_restart_after_failure(spark: SparkSession, folder: str,
                                    stop_after: str = loans.STAGING) -> DataFrame:
    """An incremental load stopped after ``stop_after``, then run again to the end.

    Returns the final loan fact, which equals that of an uninterrupted run.
    """
    t = _tables(spark, folder)
    mart = _mart(spark, "restart")
    mart.adopt(t.staging_prev(), t.customer_prev(), t.audit_prev(), PRIOR_RUN_TS)
    try:
        mart.load(t.db_feed(), t.api_feed(), RUN_TS, stop_after=stop_after)
    except LoadInterrupted:
        pass
    mart.load(t.db_feed(), t.api_feed(), RUN_TS)
    return mart.table(loans.FACT_LOAN)


# -- monitoring --------------------------------------------------------------------------

def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable raw values per feed and column, with how many loans they hold back."""
    t = _tables(spark, folder)
    failures = diagnostics.raw_feed_validation(loans.conform_feeds(t.db_feed(), t.api_feed()))
    return diagnostics.quarantine_summary(failures)


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loan facts (first build over the stored staging) lacking each dimension key."""
    staged = _tables(spark, folder).staging_prev()
    return diagnostics.key_coverage(
        loans.build_fact_loan(loans.build_fact_base(staged), _stored_dimensions(spark, staged)))


def staging_column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged column, how many loans the current feeds change in it."""
    t = _tables(spark, folder)
    return diagnostics.column_change_counts(t.staging_prev(), _staged_feeds(t))


def incremental_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 data tests over the mart as an incremental load on stored state leaves it."""
    mart, _ = _incremental_mart(spark, folder)
    return mart.table(CHECK_REPORT)


# -- repairs -------------------------------------------------------------------------------

def repair_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension repaired into one unbroken history per member."""
    mart = _mart(spark, "repair-customers")
    mart.store.replace(loans.CUSTOMER.table, _tables(spark, folder).customer_prev())
    upkeep.repair_customers(mart)
    return mart.table(loans.CUSTOMER.table)


def loan_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated statuses of every loan, from the stored staging table and the current feeds."""
    t = _tables(spark, folder)
    mart = _mart(spark, "status-history")
    mart.store.replace("loan_status_history", upkeep.status_history(t.staging_prev().unionByName(_staged_feeds(t))))
    return mart.table("loan_status_history")


def merge_category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The loan fact with one key for each category, however its text is spelt."""
    mart = _mart(spark, "merge-spellings")
    mart.adopt(_tables(spark, folder).staging_prev())
    upkeep.merge_spellings(mart, RUN_TS)
    return mart.table(loans.FACT_LOAN)


def backfill_skipped_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The loan fact after an incremental load, with the loans that its watermark skipped."""
    mart, _ = _incremental_mart(spark, folder)
    upkeep.backfill(mart, BACKFILL_TS)
    return mart.table(loans.FACT_LOAN)


def retire_vanished_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The loan fact without loans that both feeds have dropped unmarked."""
    t = _tables(spark, folder)
    mart = _full_marts(spark, folder, "retire")
    upkeep.retire_vanished(mart, t.db_feed(), t.api_feed())
    return mart.table(loans.FACT_LOAN)


# -- facts in monthly parts -----------------------------------------------------------------

def fact_loan_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What an incremental load does to each issue month of a loan fact kept in monthly parts."""
    t = _tables(spark, folder)
    mart = LoanMart(spark, new_run_dir(spark, "monthly"), facts_by_month=True)
    mart.adopt(t.staging_prev(), t.customer_prev(), t.audit_prev(), PRIOR_RUN_TS)
    before, previous = mart.store.parts(loans.FACT_LOAN), mart.table(loans.FACT_LOAN)
    mart.load(t.db_feed(), t.api_feed(), RUN_TS)
    batch = mart.table(f"{loans.FACT_LOAN}_batch")
    changes = {} if batch is None else monthly.changed_months(previous, batch, loans.live(batch))
    return monthly.month_report(mart.store, loans.FACT_LOAN, before, changes)
