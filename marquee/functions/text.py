"""Text functions for matching titles and reading list-valued catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_title(c: str | Column) -> Column:
    """Match key of a title: full Unicode lower-casing, then outer U+0020 spaces removed.

    Tabs, no-break spaces, accents and composed versus decomposed forms stay distinct, so
    ``Café`` and ``Cafe`` are different titles while `` CAFÉ `` and ``café`` are one.
    """
    return F.trim(F.lower(_col(c)))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Distinct, non-empty pieces of a separated list, each trimmed of U+0020 spaces.

    A NULL list gives an empty array. Text keeps its case.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), sep), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
