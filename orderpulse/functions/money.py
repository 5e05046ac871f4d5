"""Money arithmetic: exact sums in decimal, half-up rounding to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision for summing doubles exactly: 28 integer and 10 fractional digits.
EXACT = "decimal(38,10)"


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column carried out in decimal, so the total is exact."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half-up (away from zero) to ``places`` and return a double; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast(EXACT), places).cast("double")


# Counts enter divisions as whole decimals, so a quotient keeps enough scale
# (at least 10 places) to be rounded only once.
COUNT = "decimal(20,0)"


def ratio(numerator: Column | str, denominator: Column | str, places: int, scale: float = 1) -> Column:
    """``scale * numerator / denominator`` rounded half-up to ``places`` as a
    double; NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    num = num.cast(EXACT)
    if scale != 1:
        num = num * F.lit(scale).cast(COUNT)
    return F.round(F.try_divide(num, den.cast(COUNT)), places).cast("double")
