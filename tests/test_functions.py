"""Column functions: feed parsers, deletion flag, surrogate keys, status category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import keys, parsing


def _one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_year_day_month_dates(spark):
    got = _one_column(spark, ["2021-11-02", "2021-13-02", None, "2021-13-02 00:00:00.0000000",
                              "02/30/2021", "2021-31-02", ""], parsing.year_day_month_date)
    assert got == [dt.datetime(2021, 2, 11), dt.datetime(2021, 2, 13), None,
                   dt.datetime(2021, 2, 13), None, None, None]


def test_month_day_year_dates(spark):
    got = _one_column(spark, ["02/03/2021", "2/3/2021", "2021-02-03", "2/30/2021", "2/3/2021x"],
                      parsing.month_day_year_date)
    assert got == [dt.datetime(2021, 2, 3), dt.datetime(2021, 2, 3), None, None, None]


def test_day_month_year_dates(spark):
    got = _one_column(spark, ["02-03-2021", "2-3-2021 10:30:00", "31-02-2021", "2021-03-02",
                              "", None], parsing.day_month_year_date)
    assert got == [dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 2), None, None, None, None]


def test_clean_number(spark):
    got = _one_column(spark, ["1,234.50", "1,5", "16777217", "12.5%", "", "N/A", "$1,000.00",
                              "-3.25", "9.9.9", None], parsing.clean_number)
    assert got == [1234.5, 15.0, 16777217.0, None, None, None, None, -3.25, None, None]


def test_unparseable_flags_only_non_null_failures(spark):
    df = spark.createDataFrame([("12.5%",), (None,), ("7",)], "v string")
    got = [r[0] for r in df.select(parsing.unparseable("v", parsing.clean_number("v"))).collect()]
    assert got == [True, False, False]


def test_deleted_flag(spark):
    got = _one_column(spark, ["T", "1", "true", "True", "t", "TRUE", "yes", "f", None],
                      parsing.deleted_flag)
    assert got == [True, True, True, True, True, False, False, False, False]


def test_id_text_of_whole_numbers(spark):
    assert _one_column(spark, [12345678], parsing.id_text, "bigint") == ["12345678"]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("B", "B2"), (None, None), ("A-1", "2"), ("A", "1-2")],
                               "g string, s string")
    got = [r[0] for r in df.select(keys.surrogate_key("g", "s")).collect()]
    assert got[0] == "559f004c20adbded1745df8dc05e302a"
    # The separator is not escaped, so these two keys coincide.
    assert got[2] == got[3]
    one_null = spark.createDataFrame([(None,)], "m string").select(keys.surrogate_key("m"))
    assert one_null.first()[0] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_status_category(spark):
    got = _one_column(spark, ["Current", "Fully Paid", "Charged Off", "current", " Current", None],
                      keys.status_category)
    assert got == ["Good Loan", "Good Loan", "Bad Loan", "Other", "Other", "Other"]
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(keys.status_category("v", null_stays_null=True)).first()[0] is None


def test_a_trailing_newline_does_not_parse(spark):
    row = spark.createDataFrame([("12.5\n", "1/2/2025\n", "1-2-2025\n")], "n string, m string, d string").select(
        parsing.clean_number("n"), parsing.month_day_year_date("m"), parsing.day_month_year_date("d")).first()
    assert tuple(row) == (None, None, None)
