"""Declared schemas and readers for the raw loan feeds and stored loan tables.

Raw schemas are declared, never inferred: an inferred schema changes with the
data (a column of digits turns into a number, JSON inference sorts columns by
name) and silently changes what the staging parsers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, IntegerType)

# The 26 columns both raw feeds carry, in the database table's order.
FEED_COLUMNS = (
    "id", "address_state", "application_type", "emp_length", "emp_title", "grade",
    "home_ownership", "issue_date", "last_credit_pull_date", "last_payment_date",
    "next_payment_date", "last_updated", "loan_status", "member_id", "purpose", "sub_grade",
    "term", "verification_status", "annual_income", "dti", "installment", "int_rate",
    "loan_amount", "total_acc", "total_payment", "is_deleted",
)

DATE_COLUMNS = ("issue_date", "last_credit_pull_date", "last_payment_date", "next_payment_date")
MEASURE_COLUMNS = ("annual_income", "dti", "installment", "int_rate", "loan_amount",
                   "total_acc", "total_payment")
CATEGORY_COLUMNS = ("address_state", "application_type", "emp_length", "emp_title", "grade",
                    "home_ownership", "loan_status", "purpose", "sub_grade", "term",
                    "verification_status")

_DB_TYPES = {"id": LongType(), "member_id": LongType(), "last_updated": TimestampNTZType()}

DB_FEED_SCHEMA = StructType([StructField(c, _DB_TYPES.get(c, StringType()), True)
                             for c in FEED_COLUMNS])
API_FEED_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS])

# Staged layout: feed columns with typed dates and measures, then the source tag.
STAGED_COLUMNS = tuple(c if c != "id" else "loan_id" for c in FEED_COLUMNS) + ("source_system",)


def _staged_type(name: str):
    if name in DATE_COLUMNS or name == "last_updated":
        return TimestampNTZType()
    if name in MEASURE_COLUMNS:
        return DoubleType()
    if name == "is_deleted":
        return BooleanType()
    return StringType()


STAGED_SCHEMA = StructType([StructField(c, _staged_type(c), True) for c in STAGED_COLUMNS])

CUSTOMER_DIM_SCHEMA = StructType([
    StructField("customer_sk", StringType()), StructField("customer_id", StringType()),
    StructField("emp_title", StringType()), StructField("emp_length", StringType()),
    StructField("home_ownership", StringType()), StructField("valid_from", TimestampNTZType()),
    StructField("valid_to", TimestampNTZType()), StructField("is_current", BooleanType()),
])

AUDIT_LOG_SCHEMA = StructType([
    StructField("id", LongType()), StructField("model_name", StringType()),
    StructField("load_type", StringType()), StructField("row_count", LongType()),
    StructField("load_time", TimestampNTZType()),
])

API_RESPONSES_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("requested_at", TimestampNTZType()),
    StructField("endpoint", StringType()), StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])


def read_db_feed(spark: SparkSession, path: str) -> DataFrame:
    """The database loan extract (ids as bigint, ``last_updated`` a timestamp)."""
    return spark.read.schema(DB_FEED_SCHEMA).parquet(path)


def read_api_feed(spark: SparkSession, path: str) -> DataFrame:
    """The flattened API loan extract (every column text)."""
    return spark.read.schema(API_FEED_SCHEMA).parquet(path)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """A stored staging table."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def read_customer_dim(spark: SparkSession, path: str) -> DataFrame:
    """A stored customer dimension."""
    return spark.read.schema(CUSTOMER_DIM_SCHEMA).parquet(path)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored audit log."""
    return spark.read.schema(AUDIT_LOG_SCHEMA).parquet(path)


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Raw HTTP responses of the loan endpoint."""
    return spark.read.schema(API_RESPONSES_SCHEMA).parquet(path)


class LoanTables:
    """Readers for the loan tables kept as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def db_feed(self) -> DataFrame:
        return read_db_feed(self.spark, self.path("sqlsrv_loan_data"))

    def api_feed(self) -> DataFrame:
        return read_api_feed(self.spark, self.path("api_loan_data"))

    def api_responses(self) -> DataFrame:
        return read_api_responses(self.spark, self.path("api_responses"))

    def staging_prev(self) -> DataFrame:
        return read_staged(self.spark, self.path("stg_loans_prev"))

    def customer_prev(self) -> DataFrame:
        return read_customer_dim(self.spark, self.path("dim_customer_prev"))

    def audit_prev(self) -> DataFrame:
        return read_audit_log(self.spark, self.path("audit_log_prev"))
