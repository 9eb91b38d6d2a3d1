"""Lateness of each event relative to everything that arrived before it.

An event is late when its event time is more than the lateness limit behind the largest
event time among events received strictly before it. That needs a running maximum over
arrival order, which a window without partitioning would compute in one task. Instead it
is a two-pass distributed scan:

1. range-partition and sort the events by ``received_at`` (equal arrival times land in one
   partition) and keep that layout with a reliable checkpoint;
2. take each partition's largest event time (one row per partition), and turn those into
   the carry-in of each partition on the driver: the largest event time of all earlier
   partitions (and of anything seen before this input, ``prior_max``);
3. inside each partition, over Arrow batches, the running maximum of earlier arrival times
   combined with the carry-in gives every event its limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.lake import checkpoint_root

_NONE = np.iinfo(np.int64).min


def _prefix_max(carry: dict[int, int], names: list[str]):
    """Running maximum of earlier arrivals over a partition sorted by arrival time; the columns ``names`` pass through as they are.

    Batches are processed as they come; an arrival instant split across two batches is
    merged, so events with equal arrival times never count as earlier than each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, last_key, last_max = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if running is None:
                running = carry.get(batch["_p"][0].as_py(), _NONE)
            arrived, times = (pc.fill_null(batch[c], _NONE).to_numpy() for c in ("_arrived", "_t"))
            starts = np.flatnonzero(np.append(True, arrived[1:] != arrived[:-1]))
            group_max = np.maximum.reduceat(times, starts)
            if last_key is not None and arrived[0] == last_key:
                group_max[0] = max(group_max[0], last_max)
            elif last_key is not None:
                running = max(running, last_max)
            before = np.concatenate([[running], np.maximum.accumulate(np.maximum(group_max, running))[:-1]])
            running, last_key, last_max = int(before[-1]), int(arrived[-1]), int(group_max[-1])
            before = np.repeat(before, np.diff(np.append(starts, len(arrived))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(before)], [*names, "_before"])

    return run


def with_prior_max(events: DataFrame, prior_max_micros: int | None = None) -> DataFrame:
    """Add ``max_before``: the largest event time of events received strictly earlier.

    ``prior_max_micros`` is the largest event time (microseconds since the epoch) seen
    before ``events``, for example in earlier micro-batches; ``max_before`` is NULL when
    nothing arrived earlier.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    micros = events.select(
        "*",
        F.unix_micros("received_at").alias("_arrived"),
        F.unix_micros("event_time").alias("_t"),
    )
    laid_out = (
        micros.repartitionByRange("_arrived")
        .sortWithinPartitions("_arrived")
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = sorted(
        (r["_p"], r["_m"]) for r in laid_out.groupBy("_p").agg(F.max("_t").alias("_m")).collect()
    )
    carry, running = {}, _NONE if prior_max_micros is None else int(prior_max_micros)
    for p, m in per_part:
        carry[int(p)] = running
        if m is not None:
            running = max(running, int(m))
    schema = T.StructType([*events.schema.fields, T.StructField("_before", T.LongType())])
    scanned = laid_out.mapInArrow(_prefix_max(carry, events.columns), schema)
    before = F.when(F.col("_before") != F.lit(_NONE), F.timestamp_micros("_before"))
    return scanned.select(*events.columns, before.alias("max_before"))
