"""Small NULL-aware column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: Column | str) -> Column:
    """True when the text is present and not the empty string (spaces count as text)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def null_if_blank(c: Column | str) -> Column:
    """The text, or NULL when it is the empty string; used for join keys."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
