"""Numeric cleaning shared by reports and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; infinities are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def finite_or_null(col: Column | str) -> Column:
    """NaN and +/-infinity become null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def rate() -> Column:
    """The engagement rate with NaN read as missing."""
    return nan_to_null("engagement_rate_pct")


def sum_or_zero(col: Column | str) -> Column:
    """A sum where nulls count as 0 and an all-null group gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, den)
