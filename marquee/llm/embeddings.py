"""Near-duplicate vectors by lattice hashing.

Vectors are scaled to length one and projected at random to eight dimensions, several times;
each projection is decoded to the nearest point of the E8 lattice. Near vectors fall in the
same cell or in neighbouring ones, so each vector is filed in its own cell and looks into
the nearest neighbouring cells as well. Inside a cell the cosine in double precision decides.

Equal vectors are filed once, with their number. A cell with many vectors is dealt in blocks
over several tasks. A pair that meets in several cells counts in the first of them, so tasks
hand on link counts and a spanning tree, never pairs.

Only vectors with equal labels are compared. Vectors that are null, zero or hold a null or
a non-finite number, and rows without a label, link with nothing. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, local_components
from marquee.llm.tables import group_starts, saved, whole_groups

MIN_COSINE = 0.98
TABLES = 12
PROBES = 5
SCALE = 4.8
BLOCK = 2000


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: the steps from a point to its neighbours."""
    pairs = [[a * (i == p) + b * (i == q) for i in range(8)] for p, q in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [v for v in product((0.5, -0.5), repeat=8) if v.count(-0.5) % 2 == 0]
    return np.array(pairs + halves, float)


def _even_points(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    odd = near.sum(axis=1) % 2 != 0
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.arange(len(x))
    near[rows[odd], worst[odd]] += np.where(off[rows, worst] < 0, -1, 1)[odd]
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point to each row: an even integer point, or one shifted by a half in all places."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares may overflow or vanish
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def cells(units: np.ndarray, label: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Keys of each vector's own cell (first) and its nearest neighbours: vectors x tables x (1 + probes)."""
    steps = shortest_vectors()
    mix = np.random.default_rng(1).integers(1, 2**63, 10, dtype=np.uint64) | np.uint64(1)
    out = np.empty((len(units), tables, 1 + probes), np.uint64)
    for t in range(tables):
        turn = np.random.default_rng(100 + t).standard_normal((units.shape[1], 8)) * SCALE / 8**0.5
        x = units @ turn
        own = nearest_points(x)
        close = np.argpartition(-(x - own) @ steps.T, probes, axis=1)[:, :probes] if probes else np.zeros((len(x), 0), int)
        points = np.concatenate([own[:, None], own[:, None] + steps[close]], axis=1)
        key = ((2 * points).astype(np.int64).view(np.uint64) * mix[:8]).sum(axis=2, dtype=np.uint64)
        key += label.astype(np.int64).view(np.uint64)[:, None] * mix[8] + np.uint64(t + 1) * mix[9]
        key ^= key >> np.uint64(31)
        out[:, t] = key * mix[0]
    return out.view(np.int64)


def _matrix(column) -> np.ndarray:
    """Arrow lists as rows of a double matrix, short ones filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Key of the first cell in which each pair of vectors meets, given the cells of both."""
    none = np.int64(2**63 - 1)
    left = np.where((b == a[:, :, :1]).any(axis=2), a[:, :, 0], none)
    right = np.where((a == b[:, :, :1]).any(axis=2), b[:, :, 0], none)
    meet = np.minimum(left, right)
    return meet[np.arange(len(a)), (meet != none).argmax(axis=1)]


def _cell_links(ids, weight, units, label, home, part, key, low, high, min_cosine):
    """Link counts and tree edges of one cell, or of one pair of its blocks."""
    counts, edges_a, edges_b = np.zeros(len(ids), np.int64), [], []
    for at in range(0, len(ids), BLOCK):
        rows = slice(at, at + BLOCK)
        near = units[rows] @ units.T >= min_cosine
        near &= (home[rows, None] | home) & (label[rows, None] == label)
        near &= (np.minimum(part[rows, None], part) == low) & (np.maximum(part[rows, None], part) == high)
        a, b = np.nonzero(near)
        a += at
        a, b = a[a < b], b[a < b]
        if not len(a):
            continue
        used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        filed = cells(units[used], label[used])
        first = _in_parts(filed, place[: len(a)], place[len(a) :])
        new = first == key
        np.add.at(counts, a[new], weight[b[new]])
        np.add.at(counts, b[new], weight[a[new]])
        edges_a.append(a[new])
        edges_b.append(b[new])
    if not edges_a:
        return counts, np.arange(len(ids))
    return counts, local_components(len(ids), np.concatenate(edges_a), np.concatenate(edges_b))


def _in_parts(filed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.concatenate([_first_meeting(filed[a[i : i + 50_000]], filed[b[i : i + 50_000]]) for i in range(0, len(a), 50_000)])


def links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between written, different vectors (``id``, ``label``, ``embedding``, ``size``).

    Returns ``id``, ``linked`` (the sizes of the vectors first met in some cell) and ``root``, a
    vector of the same component.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = cells(unit(_matrix(batch["embedding"])), batch["label"].to_numpy())
                own = np.zeros(keys.shape, bool)
                own[:, :, 0] = True
                ids = np.repeat(batch["id"].to_numpy(), keys[0].size)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel()), pa.array(own.ravel())], ["id", "cell", "home"])

    filed = saved(classes.select("id", "label", "embedding").mapInArrow(file, "id long, cell long, home boolean"), "cells")
    shared = filed.groupBy("cell").agg(F.count("*").alias("n"), F.max("home").alias("any")).where("n > 1 and any")
    rows = filed.join(shared.select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "cell")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    rows = rows.withColumn("part", part).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("id", "cell", "home", "part", F.least("part", "_k").alias("low"), F.greatest("part", "_k").alias("high"))
    keys = ["cell", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 20_000):
            starts = group_starts(table, keys)
            col = {c: table[c].to_numpy() for c in ("id", "size", "label", "home", "part", *keys)}
            units = unit(_matrix(table["embedding"]))
            out = []
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                own = slice(a, b)
                ids = col["id"][own]
                counts, root = _cell_links(
                    ids, col["size"][own], units[own], col["label"][own], col["home"][own], col["part"][own],
                    col["cell"][a], col["low"][a], col["high"][a], min_cosine,
                )
                some = counts > 0
                out.append((ids[some], counts[some], ids[root[some]]))
            arrays = [pa.array(np.concatenate(x)) for x in zip(*out)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "linked", "root"])

    full = rows.join(classes, "id").repartition(*keys).sortWithinPartitions(*keys, "id")
    return full.mapInArrow(compare, "id long, linked long, root long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vec_id``, ``embedding``, ``label``: ``n_links``, ``component_id`` (the smallest vec_id reachable) and ``kept``."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda x: x != 0)
    rows = saved(vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), F.coalesce(usable, F.lit(False)).alias("usable")), "vectors")
    same = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("size"), F.min("vec_id").alias("low"))
    classes = saved(same.select(F.monotonically_increasing_id().alias("id"), "*"), "classes")
    found = saved(links(classes.drop("low"), min_cosine), "links")
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    member = classes.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id"))
    member = saved(member.select("label", "embedding", "low", "group", (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "members")
    lowest = member.groupBy("group").agg(F.min("low").alias("component_id"))
    member = member.join(lowest, "group").select("label", "embedding", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = rows.where("usable").join(member, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
