"""Helpfulness votes: which reviews carry a usable ratio, and the ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_votes(num: str = "helpful_num", den: str = "helpful_den") -> Column:
    """True when the votes give a ratio in [0, 1]: 0 <= num <= den, den > 0.

    Null counts make the condition false, never null.
    """
    n, d = F.col(num), F.col(den)
    return F.coalesce(
        n.isNotNull() & d.isNotNull() & (n >= 0) & (d > 0) & (n <= d), F.lit(False))


def vote_problem(num: str = "helpful_num", den: str = "helpful_den") -> Column:
    """Why the votes give no ratio, or null when they do."""
    n, d = F.col(num), F.col(den)
    return (F.when(n.isNull() | d.isNull(), F.lit("missing"))
            .when(n < 0, F.lit("negative"))
            .when(d <= 0, F.lit("no_votes"))
            .when(n > d, F.lit("over")))


def helpfulness_ratio(num: str = "helpful_num", den: str = "helpful_den") -> Column:
    """``num / den`` as a double; null where the denominator is zero."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def rank_key(value: Column | str, digits: int = 9) -> Column:
    """A mean rounded for ordering, so near-equal means sort the same way."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, digits)
