"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans import reference_sql as ref
from tests.compare import assert_same

CASES = {
    "stage_loans_full": (jobs.stage_loans_full, ref.STAGE_LOANS_FULL),
    "stage_loans_incremental": (jobs.stage_loans_incremental, ref.STAGE_LOANS_INCREMENTAL),
    "raw_feed_validation": (jobs.raw_feed_validation, ref.RAW_FEED_VALIDATION),
    "upsert_by_key": (jobs.upsert_by_key, ref.UPSERT_BY_KEY),
    "extract_db_feed": (jobs.extract_db_feed, ref.EXTRACT_DB_FEED),
    "dim_customer_full": (jobs.dim_customer_full, ref.DIM_CUSTOMER_FULL),
    "dim_creditgrade_full": (jobs.dim_creditgrade_full, ref.DIM_CREDITGRADE_FULL),
    "dim_loanstatus_full": (jobs.dim_loanstatus_full, ref.DIM_LOANSTATUS_FULL),
    "dim_location_full": (jobs.dim_location_full, ref.DIM_LOCATION_FULL),
    "dim_purpose_full": (jobs.dim_purpose_full, ref.DIM_PURPOSE_FULL),
    "dim_term_full": (jobs.dim_term_full, ref.DIM_TERM_FULL),
    "dim_verification_full": (jobs.dim_verification_full, ref.DIM_VERIFICATION_FULL),
    "dim_customer_incremental": (jobs.dim_customer_incremental, ref.DIM_CUSTOMER_INCREMENTAL),
    "dim_customer_incremental_not_null_safe": (jobs.dim_customer_incremental_not_null_safe,
                                               ref.DIM_CUSTOMER_INCREMENTAL_NOT_NULL_SAFE),
    "dim_loanstatus_recategorize": (jobs.dim_loanstatus_recategorize,
                                    ref.DIM_LOANSTATUS_RECATEGORIZE),
    "insert_only_dims_incremental": (jobs.insert_only_dims_incremental,
                                     ref.INSERT_ONLY_DIMS_INCREMENTAL),
    "fact_base_full": (jobs.fact_base_full, ref.FACT_BASE_FULL),
    "fact_loan_full": (jobs.fact_loan_full, ref.FACT_LOAN_FULL),
    "fact_base_incremental": (jobs.fact_base_incremental, ref.FACT_BASE_INCREMENTAL),
    "fact_loan_incremental": (jobs.fact_loan_incremental, ref.FACT_LOAN_INCREMENTAL),
    "fact_incremental_keep_deletes": (jobs.fact_incremental_keep_deletes,
                                      ref.FACT_INCREMENTAL_KEEP_DELETES),
    "reconcile_incremental_vs_full": (jobs.reconcile_incremental_vs_full,
                                      ref.RECONCILE_INCREMENTAL_VS_FULL),
    "loan_mart_wide_view": (jobs.loan_mart_wide_view, ref.LOAN_MART_WIDE_VIEW),
    "mart_data_checks": (jobs.mart_data_checks, ref.MART_DATA_CHECKS),
    "check_unique": (jobs.check_unique, ref.CHECK_UNIQUE),
    "check_not_null": (jobs.check_not_null, ref.CHECK_NOT_NULL),
    "check_relationships": (jobs.check_relationships, ref.CHECK_RELATIONSHIPS),
    "portfolio_by_status_category": (jobs.portfolio_by_status_category,
                                     ref.PORTFOLIO_BY_STATUS_CATEGORY),
    "monthly_issuance_by_grade": (jobs.monthly_issuance_by_grade, ref.MONTHLY_ISSUANCE_BY_GRADE),
    "bad_loan_rate_by_sub_grade": (jobs.bad_loan_rate_by_sub_grade, ref.BAD_LOAN_RATE_BY_SUB_GRADE),
    "current_loans_by_state": (jobs.current_loans_by_state, ref.CURRENT_LOANS_BY_STATE),
    "top_members_by_amount": (jobs.top_members_by_amount, ref.TOP_MEMBERS_BY_AMOUNT),
    "profile_by_purpose": (jobs.profile_by_purpose, ref.PROFILE_BY_PURPOSE),
    "term_verification_mix": (jobs.term_verification_mix, ref.TERM_VERIFICATION_MIX),
    "vintage_performance": (jobs.vintage_performance, ref.VINTAGE_PERFORMANCE),
    "rolling_issuance_by_state": (jobs.rolling_issuance_by_state, ref.ROLLING_ISSUANCE_BY_STATE),
    "first_loan_cohorts": (jobs.first_loan_cohorts, ref.FIRST_LOAN_COHORTS),
    "customer_attribute_conflicts": (jobs.customer_attribute_conflicts,
                                     ref.CUSTOMER_ATTRIBUTE_CONFLICTS),
    "surrogate_key_collisions": (jobs.surrogate_key_collisions, ref.SURROGATE_KEY_COLLISIONS),
    "customer_dimension_asof": (jobs.customer_dimension_asof, ref.CUSTOMER_DIMENSION_ASOF),
    "customer_change_events": (jobs.customer_change_events, ref.CUSTOMER_CHANGE_EVENTS),
    "loan_customer_asof": (jobs.loan_customer_asof, ref.LOAN_CUSTOMER_ASOF),
    "scd2_history_integrity": (jobs.scd2_history_integrity, ref.SCD2_HISTORY_INTEGRITY),
    "audit_run_summary": (jobs.audit_run_summary, ref.AUDIT_RUN_SUMMARY),
    "duplicate_loan_ids": (jobs.duplicate_loan_ids, ref.DUPLICATE_LOAN_IDS),
    "raw_feed_repeats": (jobs.raw_feed_repeats, ref.RAW_FEED_REPEATS),
    "latest_loan_versions": (jobs.latest_loan_versions, ref.LATEST_LOAN_VERSIONS),
    "watermark_skipped_rows": (jobs.watermark_skipped_rows, ref.WATERMARK_SKIPPED_ROWS),
    "staging_change_summary": (jobs.staging_change_summary, ref.STAGING_CHANGE_SUMMARY),
    "loan_status_transitions": (jobs.loan_status_transitions, ref.LOAN_STATUS_TRANSITIONS),
    "api_response_errors": (jobs.api_response_errors, ref.API_RESPONSE_ERRORS),
    "quarantine_summary": (jobs.quarantine_summary, ref.QUARANTINE_SUMMARY),
    "ingest_api_responses": (jobs.ingest_api_responses, ref.INGEST_API_RESPONSES),
    "api_schema_drift": (jobs.api_schema_drift, ref.API_SCHEMA_DRIFT),
    "fact_key_coverage": (jobs.fact_key_coverage, ref.FACT_KEY_COVERAGE),
    "staging_column_changes": (jobs.staging_column_changes, ref.STAGING_COLUMN_CHANGES),
    "incremental_check_report": (jobs.incremental_check_report, ref.INCREMENTAL_CHECK_REPORT),
    "repair_customer_history": (jobs.repair_customer_history, ref.REPAIR_CUSTOMER_HISTORY),
    "loan_status_history": (jobs.loan_status_history, ref.LOAN_STATUS_HISTORY),
    "merge_category_spellings": (jobs.merge_category_spellings, ref.MERGE_CATEGORY_SPELLINGS),
    "backfill_skipped_loans": (jobs.backfill_skipped_loans, ref.BACKFILL_SKIPPED_LOANS),
    "fact_loan_month_refresh": (jobs.fact_loan_month_refresh, ref.FACT_LOAN_MONTH_REFRESH),
    "stream_loan_fact": (jobs.stream_loan_fact, ref.STREAM_LOAN_FACT),
    "retire_vanished_loans": (jobs.retire_vanished_loans, ref.RETIRE_VANISHED_LOANS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
