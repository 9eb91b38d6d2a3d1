"""Matching reference titles to catalog shows, and ranking the matches.

The two sources share no key; they meet on the normalized title text. A title held by m
rows on one side and n on the other gives m x n matches, and a handful of titles (remakes,
generic episode names) are very common, so the match runs through ``salted_join`` with
copies folded first. The score is ``rating + ln(votes + 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.scoring import recommend_score
from marquee.functions.text import normalize_title, split_list
from marquee.operators.ids import dense_index
from marquee.operators.joins import WEIGHT, fold_copies, salted_join, unfold_copies
from marquee.sources.lake import checkpoint_root

RANKED_COLUMNS = (
    "title", "averageRating", "numVotes", "recommend_score",
    "release_year", "rating", "duration", "genres", "listed_in",
)


RATED_COLUMNS = ("tconst", "titleType", "primaryTitle", "startYear", "genres", "averageRating", "numVotes")
RATED_WEIGHT = WEIGHT + "_rated"


def rated_titles_folded(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct rows of the title-rating join with their multiplicity in ``RATED_WEIGHT``.

    Repeated rows are folded into counts on both sides before the shuffle, so a title
    delivered many times costs one row per distinct row. Rows sharing a title key are
    copies, so after folding each key holds one basics row and the join cannot be skewed
    from that side; the ratings side holds a few rows per key, and adaptive skew handling
    splits any partition that still grows too large.
    """
    lw, rw = WEIGHT + "_l", WEIGHT + "_r"
    left = fold_copies(basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres"), lw)
    right = fold_copies(ratings.select("tconst", "averageRating", "numVotes"), rw)
    joined = left.join(right, "tconst", "inner")
    return joined.select(*RATED_COLUMNS, (F.col(lw) * F.col(rw)).alias(RATED_WEIGHT))


def rated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cleaned basics joined to cleaned ratings on ``tconst`` (inner; repeats multiply)."""
    return unfold_copies(rated_titles_folded(basics, ratings), RATED_WEIGHT)


def rank_order(columns: Sequence[str] = RANKED_COLUMNS) -> list[Column]:
    """Score descending, then every other column ascending, NULLs last."""
    return [F.col("recommend_score").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns if c != "recommend_score"
    ]


def match_ranked(
    rated: DataFrame,
    catalog: DataFrame,
    by_year: bool = False,
    rows_per_salt: int = 200_000,
) -> DataFrame:
    """Unsorted ranked rows: one per matching (rated row, catalog row) pair.

    ``rated`` is the title-rating join, plain or folded (with ``RATED_WEIGHT``). ``by_year``
    also requires the basics start year to equal the catalog release year.
    """
    weighted = RATED_WEIGHT in rated.columns
    left = rated.select(
        normalize_title("primaryTitle").alias("_key"),
        *([F.col("startYear").alias("_year")] if by_year else []),
        "averageRating",
        "numVotes",
        "genres",
        *([RATED_WEIGHT] if weighted else []),
    )
    right = catalog.select(
        normalize_title("title").alias("_key"),
        *([F.col("release_year").alias("_year")] if by_year else []),
        "title",
        "release_year",
        "rating",
        "duration",
        "listed_in",
    )
    on = ["_key", "_year"] if by_year else ["_key"]
    left = left.dropna(subset=on)
    right = right.dropna(subset=on)
    lw, rw = WEIGHT + "_l", WEIGHT + "_r"
    if weighted:
        keys = [c for c in left.columns if c != RATED_WEIGHT]
        folded_left = left.groupBy(*keys).agg(F.sum(RATED_WEIGHT).alias(lw))
    else:
        folded_left = fold_copies(left, lw)
    # Hot-key detection and the join both read the folded rows; materialize them once.
    checkpoint_root(rated.sparkSession)
    folded_left = folded_left.checkpoint(eager=True)
    joined = salted_join(folded_left, fold_copies(right, rw), on, "inner", rows_per_salt=rows_per_salt)
    scored = joined.select(
        "title",
        "averageRating",
        "numVotes",
        recommend_score("averageRating", "numVotes").alias("recommend_score"),
        "release_year",
        "rating",
        "duration",
        "genres",
        "listed_in",
        lw,
        rw,
    )
    return unfold_copies(scored, [lw, rw])


def rank_titles(basics: DataFrame, ratings: DataFrame, catalog: DataFrame, by_year: bool = False) -> DataFrame:
    """Ranked matches, best first (score descending; ties by the other columns)."""
    return match_ranked(rated_titles_folded(basics, ratings), catalog, by_year=by_year).orderBy(*rank_order())


def top_n(ranked: DataFrame, n: int | None = 200, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in rank order with their 1-based ``position`` (all when None).

    With a limit this plans as a single top-k (``TakeOrderedAndProject``): each task keeps
    its best ``n`` and only those reach the final merge. Without one, positions come from
    the distributed dense numbering.
    """
    order = list(order) if order is not None else rank_order(ranked.columns)
    if n is not None:
        best = ranked.orderBy(*order).limit(n)
        # n rows at most: numbering them in one partition is bounded by n.
        w = Window.orderBy(*order)
        return best.coalesce(1).select(F.row_number().over(w).cast("int").alias("position"), *ranked.columns)
    numbered = dense_index(ranked, order, "position", start=1)
    return numbered.select("position", *ranked.columns)


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    columns: Sequence[str],
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based ``position``.

    ``row_number() <= k`` plans as a window group limit: every task keeps only its best
    ``k`` rows per group before the shuffle, so a group's size never reaches one task.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    out = rows.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return out.select(*group, "position", *columns)


def explode_categories(df: DataFrame, column: str = "listed_in", name: str = "category") -> DataFrame:
    """One row per (row, distinct category named in ``column``)."""
    return df.select("*", F.explode(split_list(column)).alias(name))


def match_titles(basics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Crosswalk of distinct (tconst, show_id) pairs with equal normalized titles."""
    left = basics.select(
        "tconst", normalize_title("primaryTitle").alias("normalized_title"), F.col("startYear").alias("start_year")
    ).dropDuplicates()
    right = catalog.select(
        "show_id", normalize_title("title").alias("normalized_title"), "release_year"
    ).dropDuplicates()
    checkpoint_root(basics.sparkSession)
    left = left.dropna(subset=["normalized_title"]).checkpoint(eager=True)
    joined = salted_join(left, right, ["normalized_title"], "inner")
    # Rows sharing a key are copies, so after removing repeated rows each tconst and each
    # show_id holds one row on its side, and every joined pair appears once.
    return joined.select("tconst", "show_id", "normalized_title", "start_year", "release_year")


def best_matches(rated: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each matched catalog show, the one reference title it most likely is.

    The nearest start year wins, then the most votes, the best rating and the first key; missing values come last. Whatever the number of
    namesakes, a title keeps only its best row per start year, and those meet the distinct release years of its shows, so no
    pairs of shows and titles are made.
    """
    named = rated.select(normalize_title("primaryTitle").alias("_key"), *(c for c in RATED_COLUMNS if c not in ("titleType", "genres"))).dropna(subset=["_key"])
    votes, stars = F.col("numVotes"), F.col("averageRating")
    order = F.struct(votes.isNull().alias("no_votes"), (-votes.cast("long")).alias("votes"), stars.isNull().alias("no_stars"), (-stars).alias("stars"), "tconst")
    by_year = named.groupBy("_key", "startYear").agg(F.min(F.struct(order.alias("order"), "primaryTitle", "averageRating", "numVotes")).alias("best"))
    counts = named.select("_key", "tconst").distinct().groupBy("_key").agg(F.count("*").alias("candidates"))
    shows = catalog.where("show_id is not null").select(normalize_title("title").alias("_key"), "show_id", "title", "release_year").distinct()
    gap = F.abs(F.col("startYear").cast("long") - F.col("release_year"))
    choice = F.struct(gap.isNull().alias("no_gap"), gap.alias("gap"), "best", "startYear")
    chosen = shows.select("_key", "release_year").distinct().join(by_year, "_key").groupBy("_key", "release_year").agg(F.min(choice).alias("c"))
    chosen = chosen.join(counts, "_key").withColumnsRenamed({"_key": "_of", "release_year": "_released"})
    out = shows.join(chosen, (F.col("_key") == F.col("_of")) & F.col("release_year").eqNullSafe(F.col("_released")))
    best = F.col("c.best")
    return out.select(
        "show_id", "title", "release_year", best["order"]["tconst"].alias("tconst"), best["primaryTitle"].alias("primary_title"),
        F.col("c.startYear").alias("start_year"), F.col("c.gap").alias("year_gap"), best["averageRating"].alias("averageRating"),
        best["numVotes"].alias("numVotes"), recommend_score(best["averageRating"], best["numVotes"]).alias("recommend_score"), "candidates",
    )
