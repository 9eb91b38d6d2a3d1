"""Streaming and merge jobs over the landed event log.

Each job keeps its checkpoint and tables in a lake folder tied to the path of its input
(not to the input's content), so a rerun resumes where the last one stopped and new files
landing in the folder are consumed incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.events import EVENT_COLUMNS
from marquee.operators.merge import merge_events
from marquee.plans.lake import RAW_EVENTS, raw
from marquee.sources import lake
from marquee.sources.raw import table_path
from marquee.streaming import events as S


def _job(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{lake.job_dir(spark, 'streams', tables_dir.rstrip('/'))}/{name}"


def stream_ingest_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event log into an event table, once per event_id; return the table."""
    source = table_path(tables_dir, RAW_EVENTS)
    return S.ingest(spark, source, _job(spark, tables_dir, "ingest")).select(*EVENT_COLUMNS)


def stream_show_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly views per show by event time, one-day lateness limit."""
    source = table_path(tables_dir, RAW_EVENTS)
    return S.hourly_views(spark, source, _job(spark, tables_dir, "hourly_views"))


def stream_show_rating_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming running count and mean of valid ratings per show."""
    source = table_path(tables_dir, RAW_EVENTS)
    return S.running_ratings(spark, source, _job(spark, tables_dir, "running_ratings"))


def stream_late_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming split of events behind the lateness limit into a quarantine table."""
    source = table_path(tables_dir, RAW_EVENTS)
    return S.late_quarantine(spark, source, _job(spark, tables_dir, "late_quarantine"))


def upsert_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the event delivery into the lasting event table by event_id; return the table."""
    events = raw(spark, tables_dir, RAW_EVENTS)
    table = _job(spark, tables_dir, "event_table")
    return merge_events(events, table, lake.files_tag(spark, table_path(tables_dir, RAW_EVENTS))).select(*EVENT_COLUMNS)
