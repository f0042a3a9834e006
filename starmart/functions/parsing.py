"""Column expressions that turn raw feed text into typed values.

All of them are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage code generation. Each parser returns NULL for NULL input and NULL
for text it cannot parse; ``unparseable`` tells the two apart so a load can set
bad rows aside instead of failing or silently storing NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mark a row as deleted; everything else, NULL included, means live.
DELETED_TEXTS = ("1", "true", "True", "t", "T")

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DMY = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})( .*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _midnight(year: Column, month: Column, day: Column) -> Column:
    """timestamp_ntz at midnight, NULL for impossible dates such as 31 February."""
    return F.try_make_timestamp_ntz(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0))


def id_text(c: Column | str) -> Column:
    """An integer id (bigint) as decimal text, NULL kept."""
    c = _col(c)
    return F.when(c.isNull(), None).otherwise(c.cast("string"))


def year_day_month_date(c: Column | str) -> Column:
    """Database ``issue_date``: characters 1-4, 9-10 and 6-7 are year, month, day.

    Anything after the tenth character (such as `` 00:00:00.0000000``) is ignored.
    """
    text = _col(c).cast("string")
    year = F.substring(text, 1, 4)
    month = F.substring(text, 9, 2)
    day = F.substring(text, 6, 2)
    shaped = F.concat_ws("-", year, month, day).rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z")
    return F.when(shaped, _midnight(year, month, day))


def month_day_year_date(c: Column | str) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day, as midnight."""
    text = _col(c).cast("string")
    parts = F.split(text, "/")
    return F.when(text.rlike(_MDY), _midnight(parts[2], parts[0], parts[1]))


def day_month_year_date(c: Column | str) -> Column:
    """``d-M-yyyy``, optionally followed by a blank and ignored text, as midnight."""
    text = _col(c).cast("string")
    parts = F.split(F.substring_index(text, " ", 1), "-")
    return F.when(text.rlike(_DMY), _midnight(parts[2], parts[1], parts[0]))


def clean_number(c: Column | str) -> Column:
    """Delete every comma, then read a plain decimal number as a double.

    ``'12,000.00'`` gives 12000.0 and ``'1,5'`` gives 15.0; ``'12.5%'``, ``'N/A'``
    and empty text give NULL (see ``unparseable``).
    """
    text = F.replace(_col(c).cast("string"), F.lit(","), F.lit(""))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def deleted_flag(c: Column | str) -> Column:
    """True only for the texts in ``DELETED_TEXTS``; never NULL."""
    return F.coalesce(_col(c).cast("string").isin(*DELETED_TEXTS), F.lit(False))


def unparseable(raw: Column | str, parsed: Column) -> Column:
    """True when a non-NULL raw value did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def ntz(value) -> Column:
    """A timestamp_ntz literal from a datetime or ``'yyyy-MM-dd HH:mm:ss'`` text.

    Going through text keeps the driver's local time zone out of the value and
    lets the optimizer fold the literal and push filters on it into the scan.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
