"""Steps over rows in order within a group, where one group may be far larger than a task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import saved


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, from 0, in the order of each integer ``group``; rows without a group are left out.

    Rows are sorted over all tasks, so a group may span many. Each task counts on its own; what the
    groups that span tasks had before is one small row per task.
    """
    keys = [group, *order]
    schema = T.StructType([*rows.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("position", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, n = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch[group].to_numpy()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            place = np.arange(len(ids)) - np.repeat(starts, sizes)
            if ids[0] == last:
                place[: sizes[0]] += n
            last, n = ids[-1], int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ids), part, np.int32)), pa.array(place)], schema.names)

    ordered = rows.where(F.col(group).isNotNull()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(ordered.mapInArrow(count, schema), "numbered")
    ends = placed.groupBy("_part").agg(
        F.min(group).alias("first"), F.max(group).alias("last"), F.max_by("position", F.struct(group, "position")).alias("place")
    )
    earlier, last, n = [], None, 0
    for e in ends.orderBy("_part").collect():
        if e.first == last:
            earlier.append((e._part, e.first, n))
        n = e.place + 1 + (n if e.first == e.last == last else 0)
        last = e.last
    if not earlier:
        return placed.drop("_part")
    carried = placed.sparkSession.createDataFrame(earlier, f"_part int, {group} long, _earlier long")
    out = placed.join(F.broadcast(carried), ["_part", group], "left")
    return out.select(*rows.columns, (F.col("position") + F.coalesce("_earlier", F.lit(0))).alias("position"))


def digests(pieces: DataFrame, group: str, order: str, separator: str) -> DataFrame:
    """SHA-256 (``group``, ``sha256``) of each group's ``piece`` texts in ``order``, joined by ``separator``.

    A digest reads its text in order, so a group passes through one task, but as a sorted stream that is never held.
    """
    between = separator.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for own, piece in zip(batch[group].to_pylist(), batch["piece"].to_pylist()):
                data = piece.encode("utf-8", "surrogatepass")
                if sha is not None and own == key:
                    sha.update(between + data)
                    continue
                if sha is not None:
                    done.append((key, sha.hexdigest()))
                key, sha = own, hashlib.sha256(data)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], [group, "sha256"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], kinds[0]), pa.array([sha.hexdigest()])], [group, "sha256"])

    rows = pieces.select(group, order, "piece")
    kind = rows.schema[group].dataType
    kinds = [pa.string() if isinstance(kind, T.StringType) else pa.int64(), pa.string()]
    schema = T.StructType([T.StructField(group, kind), T.StructField("sha256", T.StringType())])
    return rows.repartition(group).sortWithinPartitions(group, order).mapInArrow(read, schema)
