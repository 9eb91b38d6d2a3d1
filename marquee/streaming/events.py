"""Structured Streaming jobs over the viewing event log.

The log is read with the file stream source, and all files that landed since the last run are
dealt over at most ``BATCHES_PER_RUN`` micro-batches, so a log of many files takes no more steps than one of few. Every sink is a batch table (``sources.lake``) written from
``foreachBatch`` under the micro-batch id: a batch that already committed is skipped when
Spark replays it after a restart, and the query's checkpoint records which batches were
planned, so stopping and restarting at any point neither loses nor double-counts events.

* ``ingest``: appends each new event once. Copies are dropped inside the batch, and ids
  already in the table are found by probing the table, within the batch's arrival-time
  span (copies share their arrival time), with the batch's ids.
* ``hourly_views`` and ``running_ratings``: each batch's new events are summed per key and
  appended as increments; the result adds the increments up. No watermark drops events, so
  the order in which files land does not matter.
* ``late_quarantine``: judges every ingested event, in arrival order over the whole table,
  against the largest event time received before it minus one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.scoring import valid_star_rating
from marquee.operators.arrival import with_prior_max
from marquee.sources import lake

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("show_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("device", T.StringType()),
    ]
)
LATENESS_SECONDS = 86_400
BATCHES_PER_RUN = 8


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source reads folders; a single landed file is read through a glob naming only it."""
    fs, jpath = lake._jvm_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_events(spark: SparkSession, path: str, batches: int = BATCHES_PER_RUN) -> DataFrame:
    """The event log as a stream that takes at most ``batches`` micro-batches, of as many files each."""
    path = _stream_path(spark, path)
    files = len(spark.read.schema(EVENT_SCHEMA).parquet(path).inputFiles())
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest(spark: SparkSession, source: str, job_dir: str) -> DataFrame:
    """Append every new event of the stream once to the event table; return the table."""
    table = f"{job_dir}/events"

    _run(read_events(spark, source).writeStream.foreachBatch(_appender(table)), f"{job_dir}/checkpoint")
    return lake.read_batches(spark, table, EVENT_SCHEMA)


def _appender(table: str, schema: T.StructType = EVENT_SCHEMA):
    """Writer of a micro-batch that appends its new events, with the columns of ``schema``, to the event table once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*schema.fieldNames())
        micros = F.unix_micros("received_at")
        low, high = batch.agg(F.min(micros), F.max(micros)).first()
        new = batch.distinct()
        if low is not None:
            # Copies of an event are identical, so an already written copy has the same
            # arrival time: only table rows in this batch's arrival span are probed, a
            # range the Parquet statistics prune.
            span = F.col("received_at").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
            known = lake.read_batches(batch.sparkSession, table, schema, (low, high)).filter(span).select("event_id")
            new = new.join(known, "event_id", "left_anti")
        lake.append_batch(new.select(*schema.fieldNames()), table, str(batch_id), None if low is None else (low, high))
        # Only the newest batch can be asked for again by itself.
        lake.merge_batches(batch.sparkSession, table, schema, keep=[str(batch_id)], order="received_at")

    return write


def _add_increments(spark: SparkSession, source: str, job_dir: str, table: str, schema: str, columns: list[str], summarize) -> None:
    """Append ``summarize(new events)`` of every micro-batch to ``table``; it sees the ids of events and ``columns``.

    A batch's new events are read back from the event table, so a batch that is replayed
    after a stop between the two writes gives the same increments.
    """
    events = f"{job_dir}/events"
    held = T.StructType([f for f in EVENT_SCHEMA if f.name in ("event_id", "received_at", *columns)])
    ingest_batch = _appender(events, held)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id)
        s = batch.sparkSession
        new = s.read.schema(held).parquet(lake.committed_batches(s, events)[str(batch_id)])
        lake.append_batch(summarize(new), table, str(batch_id))
        lake.merge_batches(s, table, schema)

    _run(read_events(spark, source).writeStream.foreachBatch(write), f"{job_dir}/checkpoint")


HOURLY_SCHEMA = "show_id string, window_start timestamp, views long"


def hourly_views(spark: SparkSession, source: str, job_dir: str) -> DataFrame:
    """Views per show and one-hour window of event time; every event with a show counts once, however late."""
    table = f"{job_dir}/hourly"

    def summarize(events: DataFrame) -> DataFrame:
        by = events.filter(F.col("show_id").isNotNull()).groupBy("show_id", F.window("event_time", "1 hour").alias("w"))
        return by.agg(F.count(F.lit(1)).alias("views")).select("show_id", F.col("w.start").alias("window_start"), "views")

    _add_increments(spark, source, job_dir, table, HOURLY_SCHEMA, ["show_id", "event_time"], summarize)
    return lake.read_batches(spark, table, HOURLY_SCHEMA).groupBy("show_id", "window_start").agg(F.sum("views").alias("views"))


RUNNING_SCHEMA = "show_id string, ratings long, rating_sum double"


def running_ratings(spark: SparkSession, source: str, job_dir: str) -> DataFrame:
    """Running count and mean of valid ratings per show."""
    table = f"{job_dir}/state"

    def summarize(events: DataFrame) -> DataFrame:
        rated = events.filter(F.col("show_id").isNotNull() & valid_star_rating("rating"))
        return rated.groupBy("show_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))

    _add_increments(spark, source, job_dir, table, RUNNING_SCHEMA, ["show_id", "rating"], summarize)
    state = lake.read_batches(spark, table, RUNNING_SCHEMA).groupBy("show_id")
    state = state.agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))
    return state.select("show_id", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


def split_late(events: DataFrame, prior_max_micros: int | None) -> tuple[DataFrame, DataFrame]:
    """(on time, late) events of one arrival batch.

    An event's lateness limit is the largest event time among events received strictly
    before it (in earlier batches or earlier in this one) minus one day; events older
    than their limit are late and carry the limit and how far behind it they were.
    """
    scanned = with_prior_max(events, prior_max_micros)
    limit = F.col("max_before") - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
    is_late = F.coalesce(F.col("event_time") < limit, F.lit(False))
    late = scanned.filter(is_late).select(
        *EVENT_SCHEMA.fieldNames(),
        limit.alias("lateness_limit"),
        F.floor((F.unix_micros(limit) - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("long").alias(
            "behind_seconds"
        ),
    )
    on_time = scanned.filter(~is_late).select(*EVENT_SCHEMA.fieldNames())
    return on_time, late


def late_quarantine(spark: SparkSession, source: str, job_dir: str) -> DataFrame:
    """Divert events behind the lateness limit into a quarantine table; return the quarantine.

    New events are ingested first; then every event is judged in arrival order against
    everything received before it, whichever file it came in. Late events and the
    accepted rest replace the tables of the run before.
    """
    on_time, late = split_late(ingest(spark, source, job_dir), None)
    lake.write_table(on_time, f"{job_dir}/accepted")
    return lake.save_and_reload(late, f"{job_dir}/quarantine")
