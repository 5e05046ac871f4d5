"""Strict parsing of timestamp text.

Spark's own cast accepts many shapes (``2021-1-5``, a ``T`` separator, a zone).
The exports promise one shape, ``yyyy-MM-dd`` with an optional
``HH:mm:ss[.ffffff]``; anything else, or a date that does not exist, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY_OR_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Text layout used when times travel as JSON text.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_time_text(c: Column | str, require_time: bool = False) -> Column:
    """Parse timestamp text to TIMESTAMP_NTZ; NULL for text of any other shape."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = DATE_AND_TIME if require_time else DATE_ONLY_OR_TIME
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def time_text(c: Column | str, fmt: str = TIME_TEXT_FORMAT) -> Column:
    """Format a timestamp as text (microseconds by default)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, fmt)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-free time to another, in days of 24 hours whatever the session's zone."""

    def of_day(t: Column) -> Column:
        return (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")

    return F.datediff(end, start).cast("long") * 86_400_000_000 + of_day(end) - of_day(start)
