"""Approximate, sampled and pairwise jobs over the viewing event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cooccurrence as CO
from marquee.operators import events as E
from marquee.operators import sketches as S
from marquee.plans import events as PE
from marquee.plans.lake import RAW_EVENTS, raw

FAN_RATING = 4.0


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, RAW_EVENTS)


def approx_distinct_viewers_per_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per show (HyperLogLog++, about 2% relative error)."""
    return S.distinct_viewers_per_show(_events(spark, tables_dir))


def approx_daily_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active viewers per UTC day across the service."""
    return S.daily_distinct_viewers(_events(spark, tables_dir))


def approx_rating_quantiles_per_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each show's valid ratings, with the exact number of ratings."""
    return S.rating_quartiles_per_show(_events(spark, tables_dir))


def approx_top_shows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most viewed shows from bounded-memory heavy-hitter summaries."""
    return S.top_shows(_events(spark, tables_dir), n)


def sample_view_events_per_show(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                                seed: int = 42) -> DataFrame:
    """A reproducible per-event sample (5% by default) of the de-duplicated log."""
    return S.sample_events(_events(spark, tables_dir), fraction, seed).select(*E.EVENT_COLUMNS)


def approx_similar_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show pairs with strongly overlapping audiences (Jaccard of at least 0.45)."""
    return S.similar_audiences(_events(spark, tables_dir))


def cooccurrence_similar_shows(spark: SparkSession, tables_dir: str, min_common: int = 10) -> DataFrame:
    """Exact common-fan counts (rating of at least 4.0) for show pairs with ``min_common`` or more."""
    interactions = PE.interactions(spark, tables_dir)
    fans = interactions.filter(F.col("rating") >= FAN_RATING).select("user_id", "show_id")
    return CO.common_fans(fans, min_common).select("show_a", "show_b", "common_fans")
