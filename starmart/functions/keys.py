"""Surrogate keys and derived categories for the loan dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL key part before hashing; it must stay exactly this
# text so that keys match tables built earlier.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Loan status category rule: statuses counted as good, and as bad; exact text.
GOOD_STATUSES = ("Fully Paid", "Current")
BAD_STATUSES = ("Charged Off",)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the key parts as text joined by ``-``.

    A NULL part becomes ``NULL_KEY_TEXT`` first, so a key with NULL parts still
    hashes (and differs from one with empty text). The separator is not
    escaped: ('A-1', '2') and ('A', '1-2') get the same key.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def status_category(c: Column | str, good: Sequence[str] = GOOD_STATUSES,
                    bad: Sequence[str] = BAD_STATUSES, null_stays_null: bool = False) -> Column:
    """'Good Loan', 'Bad Loan' or 'Other' by exact text of the loan status."""
    status = F.col(c) if isinstance(c, str) else c
    category = (F.when(status.isin(*good), F.lit("Good Loan"))
                .when(status.isin(*bad), F.lit("Bad Loan"))
                .otherwise(F.lit("Other")))
    if null_stays_null:
        category = F.when(status.isNotNull(), category)
    return category
