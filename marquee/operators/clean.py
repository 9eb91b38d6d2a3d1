"""Cleaning raw deliveries into typed lake tables, and quarantining what does not clean.

Cleaning keeps the named columns, drops rows missing a required field (tested on the raw
text, before typing) and types the numeric and date columns with strict parsers, so a
malformed value becomes NULL instead of failing the job. Repeated rows stay repeated:
cleaning never de-duplicates. Every step is a projection or a filter, so cleaning is a
single narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import (
    blank_to_null,
    is_decimal_text,
    is_int32_text,
    missing,
    parse_double,
    parse_float32,
    parse_int32,
    parse_long_date,
)

BASICS_COLUMNS = ("tconst", "titleType", "primaryTitle", "startYear", "genres")
RATINGS_COLUMNS = ("tconst", "averageRating", "numVotes")
CATALOG_COLUMNS = (
    "show_id", "title", "type", "release_year", "date_added", "rating", "duration", "listed_in",
)


def empty_to_null(c: str | Column) -> Column:
    """Text with the empty string read as NULL (the catalog's notion of missing)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def conform(
    df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    types: Mapping[str, Callable[[Column], Column]],
    null_text: Callable[[Column], Column] = blank_to_null,
) -> DataFrame:
    """Keep ``columns`` in order, drop rows missing a ``required`` one, then type columns.

    ``null_text`` reads the raw text (turning the delivery's missing markers into NULL);
    ``types`` maps a column to the parser that types it. The presence test runs on the
    raw text, before typing, so a malformed number keeps its row with a NULL value.
    """
    out = df.select(*[null_text(F.col(c)).alias(c) for c in columns])
    if required:
        out = out.dropna(how="any", subset=list(required))
    return out.select(*[types[c](F.col(c)).alias(c) if c in types else F.col(c) for c in columns])


def clean_basics(raw: DataFrame) -> DataFrame:
    """Typed basics: five columns, all required, ``startYear`` as a 32-bit integer."""
    return conform(raw, BASICS_COLUMNS, BASICS_COLUMNS, {"startYear": parse_int32})


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Typed ratings: three columns, all required; rating as a 32-bit float, votes as int."""
    return conform(
        raw,
        RATINGS_COLUMNS,
        RATINGS_COLUMNS,
        {"averageRating": parse_float32, "numVotes": parse_int32},
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog: eight columns; title and year required; year typed; date parsed.

    Empty text counts as NULL in every kept column; ``\\N`` has no special meaning here.
    """
    return conform(
        raw,
        CATALOG_COLUMNS,
        ("title", "release_year"),
        {"release_year": parse_int32, "date_added": parse_long_date},
        null_text=empty_to_null,
    )


def _reasons(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: Sequence[Column]) -> DataFrame:
    """One row per input row and failed check, carrying the ``keep`` columns."""
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return df.select(*keep, F.explode(flagged).alias("reason"))


def basics_reasons(raw: DataFrame) -> DataFrame:
    """Rejected or flagged basics rows: ``missing_required`` and ``bad_start_year``."""
    any_missing = None
    for c in BASICS_COLUMNS:
        any_missing = missing(c) if any_missing is None else any_missing | missing(c)
    year = F.col("startYear")
    checks = [
        ("missing_required", any_missing),
        ("bad_start_year", ~missing(year) & ~is_int32_text(year)),
    ]
    out = _reasons(raw, checks, [F.col("tconst"), year.alias("raw_start_year")])
    return out.select("tconst", "reason", "raw_start_year")


def ratings_reasons(raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Rejected ratings rows: missing, malformed rating or votes, or pointing at no title."""
    any_missing = missing("tconst") | missing("averageRating") | missing("numVotes")
    rating = F.col("averageRating")
    value = parse_double(rating)
    known = basics_raw.select(F.col("tconst").alias("_known")).distinct()
    flagged = raw.join(known, raw["tconst"] == known["_known"], "left")
    checks = [
        ("missing_required", any_missing),
        (
            "bad_rating",
            ~missing(rating)
            & ~(is_decimal_text(rating) & F.coalesce((value >= 1.0) & (value <= 10.0), F.lit(False))),
        ),
        ("bad_votes", ~missing("numVotes") & ~is_int32_text("numVotes", signed=False)),
        ("orphan", F.col("_known").isNull()),
    ]
    out = _reasons(
        flagged,
        checks,
        [F.col("tconst"), rating.alias("raw_rating"), F.col("numVotes").alias("raw_votes")],
    )
    return out.select("tconst", "reason", "raw_rating", "raw_votes")


def catalog_reasons(raw: DataFrame) -> DataFrame:
    """Catalog rows lacking title or year, or with an unreadable year or added date."""
    title = empty_to_null("title")
    year = empty_to_null("release_year")
    added = empty_to_null("date_added")
    rows = raw.select(
        "show_id",
        F.col("title").alias("_title"),
        F.col("release_year").alias("_year"),
        F.col("date_added").alias("_added"),
        title.alias("t"),
        year.alias("y"),
        added.alias("d"),
    )
    checks = [
        ("missing_title", F.col("t").isNull()),
        ("missing_release_year", F.col("y").isNull()),
        ("bad_release_year", F.col("y").isNotNull() & ~is_int32_text("y")),
        ("bad_date_added", F.col("d").isNotNull() & parse_long_date("d").isNull()),
    ]
    out = _reasons(rows, checks, [F.col("show_id"), F.col("_title"), F.col("_year"), F.col("_added")])
    raw_value = (
        F.when(F.col("reason") == "missing_title", F.col("_title"))
        .when(F.col("reason") == "bad_date_added", F.col("_added"))
        .otherwise(F.col("_year"))
    )
    return out.select("show_id", "reason", raw_value.alias("raw_value"))
