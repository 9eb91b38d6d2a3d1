"""How viewing moves: shows that gain views from week to week, shows watched one after another, and viewers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.events import dedupe_events, utc_day
from marquee.operators.titles import top_per_group


def trending_shows(events: DataFrame, k: int = 10) -> DataFrame:
    """Per week (named by its Monday, UTC) the ``k`` shows that gained most views over the week before.

    Each week's count is also booked to the following week as its starting point, so one
    aggregation compares the two weeks without a join.
    """
    viewed = dedupe_events(events.select("event_id", "show_id", "event_time").dropna(subset=["show_id", "event_time"]))
    counts = viewed.groupBy(F.trunc(utc_day("event_time"), "week").alias("week"), "show_id").agg(F.count("*").alias("n"))
    booked = F.explode(
        F.array(
            F.struct(F.col("week").alias("week"), F.col("n").alias("views"), F.lit(0).cast("long").alias("before")),
            F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("views"), F.col("n").alias("before")),
        )
    )
    weeks = counts.select("show_id", booked.alias("b")).groupBy("b.week", "show_id")
    grown = weeks.agg(F.sum("b.views").alias("views"), F.sum(F.col("b.views") - F.col("b.before")).alias("growth")).where("growth > 0")
    order = [F.col("growth").desc(), F.col("views").desc(), F.col("show_id").asc()]
    return top_per_group(grown, ["week"], order, k, ["show_id", "views", "growth"])


def next_shows(events: DataFrame, k: int = 10) -> DataFrame:
    """Per show the ``k`` shows that viewers most often watch right after it.

    A viewer's events are ordered within each day, and the days are then linked by their last
    and first shows. A shared account with a large part of the log is so spread over its days.
    """
    events = events.select("event_id", "user_id", "show_id", "event_time").dropna(subset=["user_id", "show_id"])
    viewed = dedupe_events(events).withColumn("day", utc_day("event_time"))
    in_day = Window.partitionBy("user_id", "day").orderBy("event_time", "event_id")
    inside = viewed.select("show_id", F.lead("show_id").over(in_day).alias("next_show_id"))
    event = F.struct("event_time", "event_id", "show_id")
    days = viewed.groupBy("user_id", "day").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    over_days = Window.partitionBy("user_id").orderBy("day")
    between = days.select(F.col("last.show_id").alias("show_id"), F.lead("first.show_id").over(over_days).alias("next_show_id"))
    steps = inside.unionByName(between).where("show_id <> next_show_id")
    counts = steps.groupBy("show_id", "next_show_id").agg(F.count("*").alias("steps"))
    return top_per_group(counts, ["show_id"], [F.col("steps").desc(), F.col("next_show_id").asc()], k, ["next_show_id", "steps"])


def retention(events: DataFrame) -> DataFrame:
    """For viewers grouped by the month they first watched (UTC), how many are active so many months later."""
    months = events.where("user_id is not null").select("user_id", F.trunc(utc_day("event_time"), "month").alias("month")).distinct()
    joined = months.groupBy("user_id").agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    later = F.explode(F.transform("months", lambda m: F.months_between(m, F.col("first_month")).cast("int"))).alias("months_later")
    counts = joined.select("first_month", later).groupBy("first_month", "months_later").agg(F.count("*").alias("active_viewers"))
    totals = counts.where("months_later = 0").select("first_month", F.col("active_viewers").alias("all_viewers"))
    shares = counts.join(totals, "first_month").withColumn("retention", F.col("active_viewers") / F.col("all_viewers"))
    return shares.select("first_month", "months_later", "active_viewers", "all_viewers", "retention")
