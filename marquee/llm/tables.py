"""Shared steps of the corpus operators: written intermediate tables and grouped Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.sources.lake import lake_root


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared lake folder and return the written rows.

    Later steps restart from these files when an executor is lost, and never compute
    the rows a second time. The files stay until the folder is cleaned.
    """
    path = f"{lake_root(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Regroup a partition sorted by integer ``keys`` into tables of about ``rows`` rows that never cut a group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        new = _starts(table, keys)
        cut = int(new[-1])
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    change[0] = True
    for key in keys:
        col = table[key].to_numpy()
        change[1:] |= col[1:] != col[:-1]
    return np.flatnonzero(change)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each group of a table sorted by ``keys``."""
    return _starts(table, keys)
