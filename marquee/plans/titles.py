"""Jobs over the two title sources: cleaning, validation, matching, ranking and rollups.

Every job takes the session and the folder holding the landed raw tables, and returns its
result as a DataFrame. Jobs that own a lake table write it first and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scoring import recommend_score
from marquee.functions.text import normalize_title
from marquee.operators import clean as C
from marquee.operators import titles as T
from marquee.operators.descriptions import most_similar
from marquee.operators.spelling import nearest_titles
from marquee.plans.lake import RAW_BASICS, RAW_CATALOG, RAW_RATINGS, raw, save


def _basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_basics(raw(spark, tables_dir, RAW_BASICS))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_ratings(raw(spark, tables_dir, RAW_RATINGS))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_catalog(raw(spark, tables_dir, RAW_CATALOG))


def ranked_rows(spark: SparkSession, tables_dir: str, by_year: bool = False) -> DataFrame:
    """Unsorted ranked matches over freshly cleaned inputs."""
    rated = T.rated_titles_folded(_basics(spark, tables_dir), _ratings(spark, tables_dir))
    return T.match_ranked(rated, _catalog(spark, tables_dir), by_year=by_year)


# -- cleaning -----------------------------------------------------------------------


def clean_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw title delivery into the typed basics table and return it."""
    return save(_basics(spark, tables_dir), tables_dir, "basics")


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw ratings delivery into the typed ratings table and return it."""
    return save(_ratings(spark, tables_dir), tables_dir, "ratings")


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw catalog delivery into the typed catalog table and return it."""
    return save(_catalog(spark, tables_dir), tables_dir, "catalog")


def validate_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted basics and a quarantine of rejected or flagged rows; return the quarantine."""
    raw_basics = raw(spark, tables_dir, RAW_BASICS)
    save(C.clean_basics(raw_basics), tables_dir, "basics")
    return save(C.basics_reasons(raw_basics), tables_dir, "basics_quarantine")


def validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a quarantine of missing, malformed or orphan rating rows and return it."""
    reasons = C.ratings_reasons(raw(spark, tables_dir, RAW_RATINGS), raw(spark, tables_dir, RAW_BASICS))
    return save(reasons, tables_dir, "ratings_quarantine")


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accepted catalog and a quarantine of its problem rows; return the quarantine."""
    raw_catalog = raw(spark, tables_dir, RAW_CATALOG)
    save(C.clean_catalog(raw_catalog), tables_dir, "catalog")
    return save(C.catalog_reasons(raw_catalog), tables_dir, "catalog_quarantine")


# -- matching and ranking -----------------------------------------------------------


def rank_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: rank catalog titles matched to rated reference titles, best first.

    Writes the ranked table in rank order, one range of ranks per file, and returns it in that order.
    """
    ranked = save(ranked_rows(spark, tables_dir).orderBy(*T.rank_order()), tables_dir, "ranked")
    return ranked.orderBy(*T.rank_order())


def rank_titles_by_title_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked matches that also agree on the release year, best first."""
    return ranked_rows(spark, tables_dir, by_year=True).orderBy(*T.rank_order())


def top_ranked_titles(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The best ``n`` ranked matches with their positions."""
    return T.top_n(ranked_rows(spark, tables_dir), n)


def rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned basics joined to cleaned ratings on the title key."""
    return T.rated_titles(_basics(spark, tables_dir), _ratings(spark, tables_dir))


def match_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk of reference titles and catalog shows with equal normalized titles."""
    return T.match_titles(_basics(spark, tables_dir), _catalog(spark, tables_dir))


def best_match_per_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each matched catalog show, the one reference title it most likely is; written as a table."""
    rated = T.rated_titles_folded(_basics(spark, tables_dir), _ratings(spark, tables_dir))
    return save(T.best_matches(rated, _catalog(spark, tables_dir)), tables_dir, "best_matches")


def unmatched_catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog shows whose normalized title matches no cleaned reference title."""
    keys = _basics(spark, tables_dir).select(normalize_title("primaryTitle").alias("normalized_title")).distinct()
    shows = (
        _catalog(spark, tables_dir)
        .select("show_id", "title", normalize_title("title").alias("normalized_title"))
        .distinct()
    )
    return shows.join(keys, "normalized_title", "left_anti").select("show_id", "title", "normalized_title")


def suggest_title_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For unmatched catalog shows, the reference titles that are spelled almost the same."""
    known = _basics(spark, tables_dir).select(normalize_title("primaryTitle").alias("suggested_title")).dropna().distinct()
    return nearest_titles(unmatched_catalog_titles(spark, tables_dir), known)


def similar_shows_from_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each catalog show, the ten shows with the most similar descriptions."""
    shows = raw(spark, tables_dir, RAW_CATALOG).where("show_id is not null")
    texts = shows.groupBy(F.col("show_id").alias("id")).agg(F.max("description").alias("text"))
    names = {"id": "show_id", "other": "similar_show_id"}
    return most_similar(texts).withColumnsRenamed(names)


def best_title_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog show with a scored match, the highest score of its matches: show_id, title_score."""
    rated = T.rated_titles_folded(_basics(spark, tables_dir), _ratings(spark, tables_dir))
    score = F.max(recommend_score("averageRating", "numVotes")).alias("title_score")
    best = rated.groupBy(normalize_title("primaryTitle").alias("key")).agg(score).dropna()
    shows = _catalog(spark, tables_dir).select("show_id", normalize_title("title").alias("key")).dropna().distinct()
    return shows.join(best, "key").groupBy("show_id").agg(F.max("title_score").alias("title_score"))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating keys naming no reference title, with their number of rating rows."""
    ratings = raw(spark, tables_dir, RAW_RATINGS).groupBy("tconst").agg(F.count(F.lit(1)).alias("rating_rows"))
    keys = raw(spark, tables_dir, RAW_BASICS).select("tconst").distinct()
    return ratings.join(keys, "tconst", "left_anti").select("tconst", "rating_rows")


def title_match_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shared normalized title: rows on each side of the match and their product."""
    rated = T.rated_titles_folded(_basics(spark, tables_dir), _ratings(spark, tables_dir))
    left = rated.groupBy(normalize_title("primaryTitle").alias("normalized_title")).agg(
        F.sum(T.RATED_WEIGHT).cast("long").alias("reference_rows")
    )
    right = _catalog(spark, tables_dir).groupBy(normalize_title("title").alias("normalized_title")).agg(
        F.count(F.lit(1)).alias("catalog_rows")
    )
    joined = left.join(right, "normalized_title", "inner")
    return joined.select(
        "normalized_title",
        "reference_rows",
        "catalog_rows",
        (F.col("reference_rows") * F.col("catalog_rows")).alias("joined_rows"),
    )


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized titles held by two or more distinct reference titles, with their year span."""
    basics = _basics(spark, tables_dir).select(
        "tconst", normalize_title("primaryTitle").alias("normalized_title"), "startYear"
    )
    titles = basics.groupBy("normalized_title", "tconst").agg(
        F.min("startYear").alias("_first"), F.max("startYear").alias("_last")
    )
    groups = titles.groupBy("normalized_title").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )
    return groups.filter(F.col("title_count") >= 2)


# -- rollups ------------------------------------------------------------------------


def category_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog shows per listed category and show type."""
    rows = T.explode_categories(_catalog(spark, tables_dir).select("show_id", "type", "listed_in"))
    return rows.groupBy("category", "type").agg(F.countDistinct("show_id").alias("shows"))


def genre_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reference titles per genre and title type."""
    basics = _basics(spark, tables_dir)
    genres = F.filter(F.split("genres", ","), lambda g: g != F.lit(""))
    rows = basics.select("tconst", "titleType", F.explode(F.array_distinct(genres)).alias("genre"))
    return rows.groupBy("genre", "titleType").agg(F.countDistinct("tconst").alias("titles"))


def catalog_additions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shows added to the catalog per calendar month and show type."""
    catalog = _catalog(spark, tables_dir).filter(F.col("date_added").isNotNull())
    return catalog.groupBy(F.trunc("date_added", "month").alias("month"), "type").agg(
        F.countDistinct("show_id").alias("shows")
    )


def catalog_additions_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shows added to the catalog per calendar month and listed category."""
    catalog = _catalog(spark, tables_dir).filter(F.col("date_added").isNotNull())
    rows = T.explode_categories(catalog.select("show_id", "date_added", "listed_in"))
    return rows.groupBy(F.trunc("date_added", "month").alias("month"), "category").agg(
        F.countDistinct("show_id").alias("shows")
    )


def ratings_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated reference titles per release decade and title type."""
    rated = T.rated_titles_folded(_basics(spark, tables_dir), _ratings(spark, tables_dir)).filter(
        F.col("startYear").isNotNull()
    )
    w = F.col(T.RATED_WEIGHT)
    rating = F.col("averageRating").cast("double")
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    return rated.groupBy(decade.alias("decade"), "titleType").agg(
        F.sum(w).cast("long").alias("rated_rows"),
        (F.sum(rating * w) / F.sum(F.when(rating.isNotNull(), w))).alias("mean_rating"),
        F.sum(F.col("numVotes").cast("long") * w).alias("total_votes"),
    )


def top_titles_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each catalog category, the ``k`` best ranked matches."""
    rows = T.explode_categories(ranked_rows(spark, tables_dir))
    order = [F.col("recommend_score").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("title", "averageRating", "numVotes", "release_year", "rating", "duration", "genres")
    ]
    return T.top_per_group(rows, ["category"], order, k, ["title", "recommend_score", "release_year", "genres"])


def top_titles_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each catalog release year, the ``k`` best ranked matches."""
    rows = ranked_rows(spark, tables_dir).filter(F.col("release_year").isNotNull())
    order = [F.col("recommend_score").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("title", "averageRating", "numVotes", "rating", "duration", "genres", "listed_in")
    ]
    return T.top_per_group(rows, ["release_year"], order, k, ["title", "recommend_score", "genres"])


def category_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog category: ranked rows naming it, and their mean and best score."""
    rows = T.explode_categories(ranked_rows(spark, tables_dir).select("recommend_score", "listed_in"))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("ranked_rows"),
        F.avg("recommend_score").alias("mean_score"),
        F.max("recommend_score").alias("best_score"),
    )


