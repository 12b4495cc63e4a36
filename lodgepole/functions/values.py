"""Small column expressions shared by several tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nights(check_in: str = "check_in", check_out: str = "check_out") -> Column:
    """Calendar days from check-in to check-out."""
    return F.datediff(F.col(check_out), F.col(check_in))


def valid_checkout(check_in: str = "check_in", check_out: str = "check_out") -> Column:
    """The valid_checkout rule: check-out strictly after check-in.  A NULL date fails.

    The result is never NULL, so it can be used both to keep and to count rows.
    """
    return F.coalesce(F.col(check_out) > F.col(check_in), F.lit(False))


def is_live(is_deleted: str = "is_deleted") -> Column:
    """A review counts only when its soft-delete flag is exactly false; NULL is not false.

    Written as an equality so Parquet scans can skip row groups on it; the comparison is
    NULL for a NULL flag, which a filter or count_if treats as not live.
    """
    return F.col(is_deleted) == F.lit(False)


def normalized_status(status: str = "status") -> Column:
    """Status without surrounding white space and in lower case, so 'Cancelled ' equals 'cancelled'."""
    return F.lower(F.regexp_replace(F.col(status), r"^\s+|\s+$", ""))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a date or timestamp (session time zone)."""
    return F.trunc(F.to_date(ts), "month")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)
