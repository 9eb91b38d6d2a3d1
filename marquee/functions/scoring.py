"""Scores and rating predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star ratings: half stars from 0.5 to 5.0.
VALID_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recommend_score(rating: str | Column, votes: str | Column) -> Column:
    """Rating plus the natural log of one more than the vote count.

    The 32-bit rating is widened to double; votes are widened to 64 bits so the ``+ 1``
    cannot overflow. NULL input or negative votes give NULL.
    """
    r = _col(rating).cast("double")
    v = _col(votes).cast("long")
    return F.when(r.isNotNull() & (v >= 0), r + F.ln(v + F.lit(1)))


def valid_star_rating(c: str | Column) -> Column:
    """True for a half-star rating from 0.5 to 5.0; False for NULL, NaN and anything else."""
    c = _col(c)
    return F.coalesce(c.isin(*VALID_STARS) & ~F.isnan(c), F.lit(False))
