"""Jobs over the viewing event log: validation, de-duplication, interactions and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean as C
from marquee.operators import events as E
from marquee.operators import viewing as V
from marquee.plans.lake import RAW_CATALOG, RAW_EVENTS, raw, save, saved_for_inputs


# Reference SQL (DuckDB, raw tables as views) for the accepted-events table that
# validate_view_events writes beside its quarantine: one row per valid event.
ACCEPTED_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, show_id, rating, event_time, received_at, device
FROM view_ratings v
WHERE user_id IS NOT NULL AND show_id IS NOT NULL
  AND (rating IS NULL OR (rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND NOT isnan(rating)))
  AND EXISTS (SELECT 1 FROM catalog_titles c WHERE c.show_id = v.show_id)
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, RAW_EVENTS)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_catalog(raw(spark, tables_dir, RAW_CATALOG))


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit interactions (latest valid rating per viewer and show) for these inputs.

    The interactions table written for these inputs is reused when it exists; otherwise it
    is built from the event log and written first, so the jobs that start from it read a
    materialized table instead of rebuilding it from the raw log.
    """
    return saved_for_inputs(spark, tables_dir, "interactions") or save(E.build_interactions(_events(spark, tables_dir)), tables_dir, "interactions")


def validate_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted events (one per event_id) and a quarantine of problem rows; return the quarantine."""
    folded = E.fold_events(_events(spark, tables_dir)).persist()
    catalog_ids = raw(spark, tables_dir, RAW_CATALOG).select("show_id").distinct()
    save(E.accepted_events(folded, catalog_ids), tables_dir, "events")
    quarantine = save(E.event_reasons(folded, catalog_ids), tables_dir, "events_quarantine")
    folded.unpersist()
    return quarantine


def dedupe_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with redelivered copies removed; nothing else is filtered."""
    return E.dedupe_events(_events(spark, tables_dir)).select(*E.EVENT_COLUMNS)


def build_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one explicit interaction per (viewer, show): the latest valid rating."""
    return save(E.build_interactions(_events(spark, tables_dir)), tables_dir, "interactions")


def implicit_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per (viewer, show) pair, rated or not."""
    return E.implicit_interactions(_events(spark, tables_dir))


def show_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per show: views, valid ratings given, and their mean, lowest and highest value."""
    return E.show_rating_stats(_events(spark, tables_dir))


def show_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows ranked by distinct viewers, then views, then show id, with 1-based positions."""
    return E.show_popularity(_events(spark, tables_dir))


def show_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct viewers per show and UTC day of viewing."""
    return E.show_daily_views(_events(spark, tables_dir))


def device_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct viewers per UTC day and device, device names cleaned."""
    return E.device_daily_views(_events(spark, tables_dir))


def trending_shows_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week, the ten shows whose views grew most over the week before."""
    return V.trending_shows(_events(spark, tables_dir))


def watch_next_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each show, the ten shows that viewers most often watch right after it."""
    return V.next_shows(_events(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and largest delay per arrival-delay bucket, for choosing lateness limits."""
    return E.late_arrival_profile(_events(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer: events, valid ratings, distinct shows, and first and last viewing time."""
    return E.user_activity_summary(_events(spark, tables_dir))


def index_show_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the show dictionary: dense item ids, most watched first."""
    return save(E.index_show_ids(_events(spark, tables_dir)), tables_dir, "show_dictionary")


def assign_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the viewer dictionary: dense 32-bit indexes in ascending id order."""
    return save(E.assign_user_ids(_events(spark, tables_dir)), tables_dir, "user_dictionary")


def user_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer and catalog category: rated shows and their mean rating."""
    return E.user_category_affinity(interactions(spark, tables_dir), _catalog(spark, tables_dir))


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """Flatten per-user lists of (show, rating) structs into one row per element."""
    return E.flatten_recommendations(lists).select(
        F.col("user_id"), F.col("show_id"), F.col("rating")
    )


def viewer_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For viewers grouped by the month they first watched, how many come back in each later month."""
    return V.retention(_events(spark, tables_dir))
