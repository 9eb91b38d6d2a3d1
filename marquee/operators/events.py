"""Operators over the viewing event log.

The log is large and skewed (one show holds a tenth of the rows, one shared account a
hundredth), and about one event in a hundred is delivered twice. Every rollup therefore
de-duplicates on ``event_id`` first and then aggregates with Spark's partial (map-side)
aggregation, so a hot show or viewer is combined inside each task before the shuffle and
never lands whole in one task. Windows run only over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.scoring import valid_star_rating
from marquee.functions.text import split_list
from marquee.operators.ids import dense_index
from marquee.operators.joins import WEIGHT, fold_copies, salted_join

EVENT_COLUMNS = ("event_id", "user_id", "show_id", "rating", "event_time", "received_at", "device")
DIMENSION_BROADCAST_ROWS = 2_000_000
MICROS_PER_DAY = 86_400_000_000


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: redelivered copies are identical rows, so removing
    duplicate rows keeps exactly one copy of each event.

    Grouping on whole rows is a hash aggregation with map-side combining (keeping one value
    per column would need a sort-based aggregation for the text columns), so a heavily
    redelivered event collapses inside each task before the shuffle. Callers project the
    columns they need first; ``event_id`` must be among them.
    """
    return events.distinct()


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "inner",
                   max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is small.

    The dimension's row count is checked first; past ``max_broadcast_rows`` the join is a
    shuffle join with the fact side's hot keys salted.
    """
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    return salted_join(fact, dim, on, how)


def fold_events(events: DataFrame) -> DataFrame:
    """One row per event with ``_copies``, the number of times it was delivered.

    Copies are identical rows, so this is a single hash aggregation on whole rows, combined
    map-side; both the accepted events and the quarantine come from it.
    """
    return fold_copies(events.select(*EVENT_COLUMNS))


def _flag_events(folded: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    known = catalog_ids.select("show_id", F.lit(True).alias("_known"))
    rows = join_dimension(folded, known, ["show_id"], "left")
    checks = [
        ("missing_user", F.col("user_id").isNull()),
        ("missing_show", F.col("show_id").isNull()),
        ("unknown_show", F.col("show_id").isNotNull() & F.col("_known").isNull()),
        ("bad_rating", F.col("rating").isNotNull() & ~valid_star_rating("rating")),
    ]
    flags = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull())
    return rows.select(*EVENT_COLUMNS, WEIGHT, flags.alias("_reasons"))


def event_reasons(folded: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Quarantine rows from folded events: one per delivered row and failed check, plus one
    ``duplicate`` per copy beyond the first.

    ``catalog_ids`` holds the known ``show_id`` values (one column, distinct).
    """
    flagged = _flag_events(folded, catalog_ids)
    extra = F.array_repeat(F.lit("duplicate"), (F.col(WEIGHT) - 1).cast("int"))
    per_copy = F.flatten(F.array_repeat(F.col("_reasons"), F.col(WEIGHT).cast("int")))
    return flagged.select("event_id", F.explode(F.concat(per_copy, extra)).alias("reason"))


def accepted_events(folded: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Events with no quarantine reason, one per ``event_id``."""
    flagged = _flag_events(folded, catalog_ids)
    return flagged.filter(F.size("_reasons") == 0).select(*EVENT_COLUMNS)


def rating_events(events: DataFrame) -> DataFrame:
    """De-duplicated events with both ids and a valid star rating."""
    return dedupe_events(events.select("event_id", "user_id", "show_id", "rating", "event_time")).filter(
        F.col("user_id").isNotNull() & F.col("show_id").isNotNull() & valid_star_rating("rating")
    )


def build_interactions(events: DataFrame) -> DataFrame:
    """One explicit (viewer, show) interaction per pair: the latest valid rating.

    Latest means largest ``event_time``, ties by larger ``event_id``; ``rating_events``
    counts the pair's valid rating events.
    """
    latest = F.max(F.struct("event_time", "event_id", "rating"))
    agg = rating_events(events).groupBy("user_id", "show_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("rating_events")
    )
    return agg.select(
        "user_id",
        "show_id",
        F.col("_l.rating").alias("rating"),
        F.col("_l.event_time").alias("rated_at"),
        "rating_events",
    )


def implicit_interactions(events: DataFrame) -> DataFrame:
    """Views per (viewer, show) pair with the first and last viewing time."""
    ev = dedupe_events(events.select("event_id", "user_id", "show_id", "event_time")).filter(
        F.col("user_id").isNotNull() & F.col("show_id").isNotNull()
    )
    return ev.groupBy("user_id", "show_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("event_time").alias("first_viewed"),
        F.max("event_time").alias("last_viewed"),
    )


def show_rating_stats(events: DataFrame) -> DataFrame:
    ev = dedupe_events(events.select("event_id", "show_id", "rating")).filter(F.col("show_id").isNotNull())
    valid = F.when(valid_star_rating("rating"), F.col("rating"))
    return ev.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(valid).alias("rated"),
        F.avg(valid).alias("mean_rating"),
        F.min(valid).alias("min_rating"),
        F.max(valid).alias("max_rating"),
    )


def show_popularity(events: DataFrame) -> DataFrame:
    """Distinct viewers and views per show, with a 1-based position by popularity.

    Counted in two aggregation levels, (show, viewer) then show, each combined map-side,
    instead of a distinct count that doubles the rows.
    """
    ev = dedupe_events(events.select("event_id", "user_id", "show_id")).filter(F.col("show_id").isNotNull())
    pairs = ev.groupBy("show_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_show = pairs.groupBy("show_id").agg(
        F.count("user_id").alias("viewers"), F.sum("_n").cast("long").alias("views")
    )
    order = [F.col("viewers").desc(), F.col("views").desc(), F.col("show_id").asc()]
    return dense_index(per_show, order, "position", start=1).select("show_id", "viewers", "views", "position")


def show_daily_views(events: DataFrame) -> DataFrame:
    ev = dedupe_events(events.select("event_id", "user_id", "show_id", "event_time")).filter(
        F.col("show_id").isNotNull()
    )
    pairs = ev.groupBy("show_id", utc_day("event_time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("show_id", "day").agg(
        F.sum("_n").cast("long").alias("views"), F.count("user_id").alias("viewers")
    )


def normalize_device(c: str | Column) -> Column:
    """Device name as lower case without outer white space; NULL or blank reads as unknown."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(d.isNull() | (d == F.lit("")), F.lit("unknown")).otherwise(d)


def device_daily_views(events: DataFrame) -> DataFrame:
    """Views and distinct viewers per UTC day of viewing and normalized device."""
    ev = dedupe_events(events.select("event_id", "user_id", "device", "event_time"))
    return ev.groupBy(utc_day("event_time").alias("day"), normalize_device("device").alias("device")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("viewers")
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Events and the largest delay (whole seconds, rounded down) per arrival-delay bucket.

    Buckets: early (negative delay), under_1m, under_1h, under_1d and over_1d.
    """
    ev = dedupe_events(events.select("event_id", "event_time", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    second = 1_000_000
    bucket = (
        F.when(delay_us < 0, F.lit("early"))
        .when(delay_us < 60 * second, F.lit("under_1m"))
        .when(delay_us < 3600 * second, F.lit("under_1h"))
        .when(delay_us < 86400 * second, F.lit("under_1d"))
        .otherwise(F.lit("over_1d"))
    )
    return (
        ev.select(bucket.alias("bucket"), delay_us.alias("_d"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("events"), F.max("_d").alias("_max"))
        .select("bucket", "events", F.floor(F.col("_max") / F.lit(second)).cast("long").alias("max_delay_seconds"))
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per viewer: events, valid ratings, distinct shows, first and last viewing time.

    Aggregated per (viewer, show) first and then per viewer, so a heavy viewer is spread
    over its shows in the first shuffle and combined map-side in the second.
    """
    ev = dedupe_events(events.select("event_id", "user_id", "show_id", "rating", "event_time")).filter(
        F.col("user_id").isNotNull()
    )
    pairs = ev.groupBy("user_id", "show_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(valid_star_rating("rating"), F.lit(1))).alias("_r"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("events"),
        F.sum("_r").cast("long").alias("rated"),
        F.count("show_id").alias("shows"),
        F.min("_first").alias("first_event"),
        F.max("_last").alias("last_event"),
    )


def index_show_ids(events: DataFrame) -> DataFrame:
    """Dense item ids for watched shows: most rows first, ties by show_id (code points)."""
    counts = (
        events.select("show_id")
        .filter(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    order = [F.col("row_count").desc(), F.col("show_id").asc()]
    return dense_index(counts, order, "item_id").select("show_id", "item_id", "row_count")


def assign_user_ids(events: DataFrame) -> DataFrame:
    """Dense 32-bit indexes for 64-bit viewer ids, in ascending id order."""
    users = events.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return dense_index(users, [F.col("user_id").asc()], "user_index").select("user_id", "user_index")


def show_categories(catalog: DataFrame) -> DataFrame:
    """Distinct (show_id, category) pairs from a cleaned catalog (copies of a show are identical)."""
    # Rows sharing a show_id are copies, so distinct rows are one per show (a hash aggregation).
    shows = catalog.select("show_id", "listed_in").filter(F.col("show_id").isNotNull()).distinct()
    return shows.select("show_id", F.explode(split_list("listed_in")).alias("category")).distinct()


def user_category_affinity(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per viewer and catalog category: rated shows and their mean rating."""
    rows = join_dimension(interactions.select("user_id", "show_id", "rating"), show_categories(catalog), ["show_id"])
    return rows.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("rated_shows"), F.avg("rating").alias("mean_rating")
    )


def flatten_recommendations(lists: DataFrame, list_column: str = "recommendations") -> DataFrame:
    """One row per list element: the row's other columns followed by the element's fields.

    Empty and NULL lists give no row.
    """
    keep = [c for c in lists.columns if c != list_column]
    return lists.select(*keep, F.inline(list_column))
