"""Time expressions with warehouse semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to the hour first, so 00:59 to 01:01 counts one
    hour, unlike Spark's elapsed-time ``timestamp_diff``.
    """
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def parse_instant(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS Z") -> Column:
    """Text carrying a UTC offset such as ``-0530`` as an instant."""
    col = F.lit(text) if isinstance(text, str) else text
    return F.to_timestamp(col, fmt)
