"""Posting-time parts. Sessions run in UTC (see ``session.ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first; their 1-based place is the day number.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_utc(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("int")


def day_name(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_c(ts)) >= 5


def month(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM")


def minute_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm', minutes truncated."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm")
