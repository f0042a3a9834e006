"""Dashboard and risk reports over staged loans.

Each report takes the staging table (or the facts derived from it) and returns
one aggregate. Loans are the live staged rows, each row counting once as the
loan fact holds them. Sums and means of money are computed on exact decimals
and returned as doubles, so a total does not depend on the order in which
partitions were added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import status_category
from starmart.plans.loans import live

# Exact type for summing measures (six decimals covers every measure's text).
EXACT = "decimal(38,6)"


def exact_sum(column: str) -> Column:
    """Sum ignoring NULLs, on exact decimals; NULL if every value is NULL."""
    return F.sum(F.col(column).cast(EXACT)).cast("double")


def exact_mean(column: str) -> Column:
    """Arithmetic mean ignoring NULLs, from an exact sum; NULL if none."""
    return F.sum(F.col(column).cast(EXACT)).cast("double") / F.count(F.col(column))


def month_start(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def portfolio_by_status_category(staged: DataFrame) -> DataFrame:
    """Count, amount lent, amount repaid and mean rate per loan status category."""
    return (live(staged)
            .groupBy(status_category("loan_status", null_stays_null=True).alias("loan_status_category"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 exact_sum("loan_amount").alias("total_loan_amount"),
                 exact_sum("total_payment").alias("total_payment"),
                 exact_mean("int_rate").alias("avg_int_rate")))


def monthly_issuance_by_grade(staged: DataFrame) -> DataFrame:
    """Loans issued and amount lent per issue month and grade."""
    return (live(staged).where(F.col("issue_date").isNotNull())
            .groupBy(month_start("issue_date").alias("issue_month"), "grade")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 exact_sum("loan_amount").alias("total_loan_amount")))


def bad_loan_rate_by_sub_grade(staged: DataFrame) -> DataFrame:
    """Share of charged-off loans per sub-grade."""
    return (live(staged).where(F.col("sub_grade").isNotNull())
            .groupBy("sub_grade")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.count(F.when(F.col("loan_status") == "Charged Off", 1)).alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans")))


def current_loans_by_state(staged: DataFrame) -> DataFrame:
    """Count, amount lent and amount repaid of loans being repaid, per state."""
    return (live(staged).where(F.col("loan_status") == "Current")
            .groupBy("address_state")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 exact_sum("loan_amount").alias("total_loan_amount"),
                 exact_sum("total_payment").alias("total_payment")))


def top_members_by_amount(staged: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` members by total amount borrowed (ties: member id ascending).

    Per-member totals are a grouped aggregate (partial sums before the
    shuffle); the top rows are then taken per partition and merged, so no
    task ever sorts the whole table.
    """
    totals = (live(staged).where(F.col("member_id").isNotNull())
              .groupBy("member_id")
              .agg(F.count(F.lit(1)).alias("n_loans"),
                   F.coalesce(exact_sum("loan_amount"), F.lit(0.0)).alias("total_loan_amount")))
    order = [F.col("total_loan_amount").desc(), F.col("member_id").asc()]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                       "member_id", "n_loans", "total_loan_amount")


def profile_by_purpose(staged: DataFrame) -> DataFrame:
    """Count and mean income, debt-to-income ratio and rate per purpose."""
    return (live(staged).groupBy("purpose")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 exact_mean("annual_income").alias("avg_annual_income"),
                 exact_mean("dti").alias("avg_dti"),
                 exact_mean("int_rate").alias("avg_int_rate")))


def term_verification_mix(staged: DataFrame) -> DataFrame:
    """Loans per (term, verification status) and each cell's share of all loans."""
    cells = live(staged).groupBy("term", "verification_status").agg(
        F.count(F.lit(1)).alias("n_loans"))
    # The window runs over the aggregated cells only (a handful of rows).
    total = F.sum("n_loans").over(Window.partitionBy())
    return cells.withColumn("share", F.col("n_loans") / total)


def vintage_performance(staged: DataFrame) -> DataFrame:
    """Fully paid and charged-off loans per issue year."""
    return (live(staged).where(F.col("issue_date").isNotNull())
            .groupBy(F.year("issue_date").alias("issue_year"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.count(F.when(F.col("loan_status") == "Fully Paid", 1)).alias("n_fully_paid"),
                 F.count(F.when(F.col("loan_status") == "Charged Off", 1)).alias("n_charged_off"))
            .withColumn("charged_off_rate", F.col("n_charged_off") / F.col("n_loans")))


def rolling_issuance_by_state(staged: DataFrame, months: int = 3) -> DataFrame:
    """Monthly amount lent per state and its trailing ``months``-month total.

    Loans are first reduced to one row per (state, month); the trailing window
    then runs over those few rows per state, with a range frame on a month
    index so months without loans count as zero.
    """
    monthly = (live(staged).where(F.col("issue_date").isNotNull())
               .groupBy("address_state", month_start("issue_date").alias("month"))
               .agg(F.coalesce(exact_sum("loan_amount"), F.lit(0.0)).alias("amount")))
    index = F.year("month") * 12 + F.month("month")
    frame = (Window.partitionBy("address_state").orderBy(index)
             .rangeBetween(-(months - 1), Window.currentRow))
    return monthly.withColumn(
        "trailing_3m", F.sum(F.col("amount").cast(EXACT)).over(frame).cast("double"))


def first_loan_cohorts(staged: DataFrame) -> DataFrame:
    """Members per month of their first loan, and all their loans."""
    per_member = (live(staged)
                  .where(F.col("member_id").isNotNull() & F.col("issue_date").isNotNull())
                  .groupBy("member_id")
                  .agg(F.min("issue_date").alias("first_issue"), F.count(F.lit(1)).alias("n")))
    return (per_member.groupBy(month_start("first_issue").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("n_members"), F.sum("n").alias("n_loans")))


def approx_distinct_members_by_state(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact loan count and HyperLogLog++ distinct-member estimate per state."""
    return (live(staged).groupBy("address_state")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members")))


def approx_loan_amount_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amount per grade.

    ``percentile_approx`` keeps a bounded-size summary per group; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy)
    return (live(staged).where(F.col("loan_amount").isNotNull())
            .groupBy("grade")
            .agg(F.count(F.lit(1)).alias("n_loans"), q.alias("q"))
            .select("grade", "n_loans", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
