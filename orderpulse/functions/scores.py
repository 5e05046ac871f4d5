"""Review score resolution.

The first batch load wrote the score under the key ``col4``; later loads use
``review_score``, sometimes as 0 next to a legacy ``col4``. The resolved score is
``review_score`` unless it is absent or 0, and ``col4`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_score(review_score: Column | str, legacy_score: Column | str) -> Column:
    """``review_score`` unless NULL or 0, then the legacy value (which may be NULL)."""
    rs = F.col(review_score) if isinstance(review_score, str) else review_score
    legacy = F.col(legacy_score) if isinstance(legacy_score, str) else legacy_score
    return F.coalesce(F.when(rs != 0, rs), legacy)


def truncated_score(score: Column | str) -> Column:
    """The score truncated toward zero to an integer, NULL when absent or out of range."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.between(-2147483648.0, 2147483647.0), s).try_cast("int")
