"""Near-duplicate documents by SimHash fingerprints.

Texts get 64-bit fingerprints of their word shingles; documents link when their
fingerprints differ in few bits, and a component of links is one group of near copies.
Only different fingerprints are compared. Five fields of bits make ten pairs of fields;
two fingerprints that differ in at most three bits agree on one pair at least, so a hash
shuffle by each pair of fields brings every link together exactly. Inside a task a
hierarchical index in Gray order finds the links: neighbours share long bit patterns,
upper nodes hold the shared patterns, lower nodes only what is new, and a search adds up
the differences on its way down and drops a node with all its rows once there are too many.
Tasks hand on a spanning tree of their links, never all pairs.

A null text has no words, as an empty one; both have fingerprint zero. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components, local_components
from marquee.llm.tables import group_starts, saved, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FAN_OUT = 8
FIELDS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
FRONTIER = 4_000_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint: a bit is set if it is set in over half the shingles' hashes."""
    from xxhash import xxh64_intdigest as xxh64

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 500_000):
        part = tokens[at : at + 500_000 + words - 1] if count > 1 else tokens
        shingles = zip(*(part[i:] for i in range(words))) if len(part) >= words else [part]
        hashes = np.array([xxh64(b" ".join(s), SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (as a signed long) in place of ``text``."""
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(*others, F.lit(0).cast("long").alias("fp")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(fps, pa.int64())], [*others, "fp"])

    return docs.mapInArrow(run, schema)


def gray_rank(fp: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray sequence, where neighbours differ in one bit."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints that lie group by group, each group in Gray order."""

    def __init__(self, fp: np.ndarray, starts: np.ndarray):
        full = np.uint64(2**64 - 1)
        self.levels = [{"pattern": fp, "mask": np.full(len(fp), full), "first": np.arange(len(fp))}]
        low = high = fp
        first, group = np.arange(len(fp)), np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(fp))))
        while len(low) > len(starts) or len(self.levels) == 1:
            at = np.arange(len(low)) - np.searchsorted(group, group)
            heads = np.flatnonzero(at % FAN_OUT == 0)
            low, high = np.bitwise_and.reduceat(low, heads), np.bitwise_or.reduceat(high, heads)
            mask = ~(low ^ high)  # the bits that all rows below share
            sizes = np.diff(np.append(heads, len(first)))
            child = self.levels[-1]
            child["mask"] = child["mask"] & ~np.repeat(mask, sizes)  # the parent holds the others
            first, group = first[heads], group[heads]
            self.levels.append({"pattern": low, "mask": mask, "first": first, "child": heads, "sizes": sizes})

    def links(self, top: np.ndarray, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, earlier row of its group) within ``max_bits``; ``top``: each query's root node."""
        fp = self.levels[0]["pattern"]
        node = top
        level = self.levels[-1]
        diff = np.bitwise_count((fp[queries] ^ level["pattern"][node]) & level["mask"][node]).astype(np.int16)
        for depth in range(len(self.levels) - 1, -1, -1):
            keep = (diff <= max_bits) & (self.levels[depth]["first"][node] < queries)
            queries, node, diff = queries[keep], node[keep], diff[keep]
            if not depth:
                return queries, node
            level, below = self.levels[depth], self.levels[depth - 1]
            sizes = level["sizes"][node]
            ends = np.cumsum(sizes)
            step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
            node = np.repeat(level["child"][node], sizes) + step
            queries, diff = np.repeat(queries, sizes), np.repeat(diff, sizes)
            diff = diff + np.bitwise_count((fp[queries] ^ below["pattern"][node]) & below["mask"][node])
        raise AssertionError


def group_links(fp: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, smallest linked row of its group) for every row that is not its group's own smallest."""
    sizes = np.diff(np.append(starts, len(fp)))
    rows = np.repeat(sizes > 1, sizes)
    if not rows.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = sizes[sizes > 1]
    fp, back = fp[rows], np.flatnonzero(rows)
    starts = np.cumsum(sizes) - sizes
    index = GrayIndex(fp, starts)
    group = np.repeat(np.arange(len(starts)), sizes)
    label = np.arange(len(fp))
    block = np.cumsum(sizes[group]) // FRONTIER  # bounds the pairs that a search may hold
    for queries in np.split(np.arange(len(fp)), np.flatnonzero(np.diff(block)) + 1):
        a, b = index.links(group[queries], queries, max_bits)
        if len(a):
            label = local_components(len(fp), np.concatenate([a, np.arange(len(fp))]), np.concatenate([b, label]))
    far = np.flatnonzero(label != np.arange(len(fp)))
    return back[far], back[label[far]]


def near_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints of column ``fp`` within ``max_bits`` bits."""
    if max_bits > len(FIELDS) - 2:
        raise ValueError("at most three bits: two of the five fields must stay equal")
    masks = [sum(((1 << n) - 1) << at for at, n in pair) for pair in combinations(FIELDS, 2)]
    keys = F.array(*(F.col("fp").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)) for m in masks))
    rows = fps.select("fp").distinct().select("fp", F.posexplode(keys).alias("fields", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["fields", "bits"]):
            starts = group_starts(table, ["fields", "bits"])
            fp = table["fp"].to_numpy().view("u8")
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(fp))))
            fp = fp[np.lexsort((gray_rank(fp), group))]
            a, b = group_links(fp, starts, max_bits)
            signed = fp.view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(signed[a]), pa.array(signed[b])], ["a", "b"])

    dealt = rows.repartition("fields", "bits").sortWithinPartitions("fields", "bits")
    return dealt.mapInArrow(run, "a long, b long")


def with_groups(found: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``group``, the same value for all rows whose fingerprints ``fp`` are connected, to written rows."""
    groups = connected_components(near_fingerprints(found, max_bits))
    groups = saved(groups.select(F.col("node").alias("fp"), F.col("component").alias("_group")), "groups")
    return found.join(groups, "fp", "left").withColumn("group", F.coalesce("_group", "fp")).drop("_group")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, signed fingerprint ``fp`` and ``component_id``, the smallest doc_id reachable over links.

    A row with a null doc_id takes part in the links; its group's id is the smallest known one.
    """
    found = saved(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), words), "fingerprints")
    grouped = saved(with_groups(found, max_bits), "grouped")
    lowest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "group").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Of each group of near copies the row with the smallest doc_id, with its columns as they came."""
    row = F.struct(*docs.columns).alias("row")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row_id"), row), "rows")
    texts = rows.select("row_id", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text"))
    grouped = with_groups(saved(fingerprints(texts, words), "fingerprints"), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id")).alias("first")
    kept = saved(grouped.groupBy("group").agg(first).select("first.row_id"), "kept")
    # One plan at every size: the rows are dealt by id, never held against a broadcast list of all kept ids.
    return rows.join(kept.hint("shuffle_hash"), "row_id", "left_semi").select("row.*")
