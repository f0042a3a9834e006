"""The mart's data tests: unique, not_null and relationships (23 in all)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import duplicate_values, key_faults
from starmart.operators.star import lookup_join
from starmart.plans.loans import CUSTOMER, DIMENSIONS, FACT_LOAN, FACT_LOAN_KEYS

CHECK_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


def _row(df_with_failures: DataFrame, table: str, column: str, check: str) -> DataFrame:
    return df_with_failures.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("bigint").alias("failures"))


def mart_checks(dims: Mapping[str, DataFrame], fact_loan: DataFrame) -> DataFrame:
    """One row per test: table_name, column_name, check_name, failures, passed.

    - unique: distinct non-NULL key values in more than one row (dimensions:
      current rows only);
    - not_null: NULL rows, over all rows;
    - relationships: fact rows whose non-NULL key matches no dimension row,
      closed rows counting as parents. The lookups of the six small dimensions run
      in one pass over the fact, followed by one aggregate.
    """
    parts = []
    small = [d for d in FACT_LOAN_KEYS if d is not CUSTOMER]
    # Customer keys grow with the data: they are counted, not joined, once for both of their tests.
    customers = key_faults(dims[CUSTOMER.table], CUSTOMER.sk, fact_loan, CUSTOMER.sk)
    parts.append(customers.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(CUSTOMER.sk).alias("column_name"),
                 F.lit(check).alias("check_name"), F.col(faults).cast("bigint").alias("failures"))
        for table, check, faults in ((CUSTOMER.table, "unique", "repeated"), (FACT_LOAN, "relationships", "orphans"))
    ])).alias("t")).select("t.*"))
    for dim in DIMENSIONS:
        table = dims[dim.table]
        if dim is not CUSTOMER:
            current = table.where(F.coalesce(F.col("is_current"), F.lit(False)))
            parts.append(_row(duplicate_values(current, dim.sk).agg(F.count(F.lit(1)).alias("failures")),
                              dim.table, dim.sk, "unique"))
        parts.append(_row(table.agg(F.count(F.when(F.col(dim.sk).isNull(), 1)).alias("failures")),
                          dim.table, dim.sk, "not_null"))
    parts.append(_row(duplicate_values(fact_loan, "loan_id").agg(F.count(F.lit(1)).alias("failures")),
                      FACT_LOAN, "loan_id", "unique"))
    probed = fact_loan.select("loan_id", *[d.sk for d in small])
    for i, dim in enumerate(small):
        parents = (dims[dim.table].select(F.col(dim.sk).alias(f"_parent_{i}"))
                   .dropna().distinct().withColumn(f"_found_{i}", F.lit(True)))
        probed = lookup_join(probed, parents, [dim.sk], [f"_parent_{i}"])
    # One pass over the fact for the six orphan counts and the NULL ids.
    orphan_counts = probed.agg(
        F.count(F.when(F.col("loan_id").isNull(), 1)).alias("null_ids"),
        *[F.count(F.when(F.col(d.sk).isNotNull() & F.col(f"_found_{i}").isNull(), 1))
          .alias(f"o{i}") for i, d in enumerate(small)])
    parts.append(_row(orphan_counts.select(F.col("null_ids").alias("failures")),
                      FACT_LOAN, "loan_id", "not_null"))
    for i, dim in enumerate(small):
        parts.append(_row(orphan_counts.select(F.col(f"o{i}").alias("failures")),
                          FACT_LOAN, dim.sk, "relationships"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
