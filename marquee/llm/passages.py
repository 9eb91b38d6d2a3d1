"""Find passages that repeat across or within documents, and cut all but one copy of each.

Lines are paragraphs; long lines are cut further where their own words say so, so that a
passage falls into the same paragraphs wherever it stands. Paragraphs get MinHash values of
their five-word shingles. Bands of these values, tuned to miss hardly any pair of similarity
0.8, bring candidates together; the exact Jaccard similarity decides. Paragraphs connected
by such links are one component, whose first copy stays. Neighbouring repeated paragraphs
of a document form one stretch, and only stretches of ``MIN_WORDS`` words or more count, so
common short lines do not.

Words are runs of characters other than ASCII white space, numbered from 0. Null and empty
texts have none. Rows that repeat are copies of each other. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import group_starts, saved, whole_groups

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 6, 3
REACH = 6
MIN_WORDS = 20
MAX_GAP = 8
BROADCAST_ROWS = 2_000_000  # 16 bytes each

_MIX = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words."""
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k : len(hashes) - n + 1 + k]) * _MIX[k]
        out ^= out >> np.uint64(29)
    return out


def paragraph_starts(hashes: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """First words of the paragraphs: of lines, and where a pair of words has the least hash within ``REACH``."""
    if len(hashes) <= 2 * REACH + 2:
        return line_starts
    pairs = _combined(hashes, 2)
    span = np.lib.stride_tricks.sliding_window_view(pairs, 2 * REACH + 1)
    least = np.flatnonzero(pairs[REACH : len(pairs) - REACH] == span.min(axis=1)) + REACH
    return np.union1d(line_starts, least)


def paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of at least five words: document row and id, place, a hash of the content, and its shingles."""
    from xxhash import xxh3_64_intdigest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("row_id", "doc_id", "first", "words", "content", "shingles")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                row += 1
                words: list[bytes] = []
                lines = [0]
                for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
                    words += line.split()
                    lines.append(len(words))
                if len(words) < SHINGLE:
                    continue
                hashes = np.array([xxh3_64_intdigest(w) for w in words], np.uint64)
                starts = paragraph_starts(hashes, np.unique(lines[:-1]))
                starts = starts[starts < len(words)]
                sizes = np.diff(np.append(starts, len(words)))
                starts, sizes = starts[sizes >= SHINGLE], sizes[sizes >= SHINGLE]
                grams = (_combined(hashes, SHINGLE) >> np.uint64(32)).astype(np.uint32)
                for a, n in zip(starts.tolist(), sizes.tolist()):
                    own = grams[a : a + n - SHINGLE + 1]
                    out["row_id"].append(row)
                    out["doc_id"].append(doc_id)
                    out["first"].append(a)
                    out["words"].append(n)
                    out["shingles"].append(raw := own.tobytes())
                    out["content"].append(xxh3_64_intdigest(raw) - 2**63)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds)], list(out))

    schema = "row_id long, doc_id long, first long, words long, content long, shingles binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def band_keys(shingles: list[bytes]) -> np.ndarray:
    """Keys of each paragraph's bands of MinHash values."""
    values = np.frombuffer(b"".join(shingles), np.uint32).astype(np.uint64)
    sizes = np.array([len(s) // 4 for s in shingles])
    starts = np.cumsum(sizes) - sizes
    keys = np.empty((len(shingles), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(shingles), band + 1, np.uint64)
        for r in range(BAND_ROWS):
            mixed = (values + _MIX[8 + band * BAND_ROWS + r]) * _MIX[30 + band * BAND_ROWS + r]
            mixed ^= mixed >> np.uint64(32)
            key = (key ^ np.minimum.reduceat(mixed * _MIX[7], starts)) * _MIX[6]
        keys[:, band] = key ^ (key >> np.uint64(31))
    return keys.view(np.int64)


def _colliding(found: DataFrame) -> DataFrame:
    """(key, content) of different contents that share a band."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                content, at = np.unique(batch["content"].to_numpy(), return_index=True)
                shingles = batch["shingles"].take(pa.array(at)).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(band_keys(shingles).ravel()), pa.array(np.repeat(content, BANDS))], ["key", "content"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"]):
            key, content = table["key"].to_numpy(), table["content"].to_numpy()
            new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))
            key, content = key[new], content[new]
            many = np.append(key[1:] == key[:-1], False)
            many[1:] |= many[:-1].copy()
            yield pa.RecordBatch.from_arrays([pa.array(key[many]), pa.array(content[many])], ["key", "content"])

    rows = found.select("content", "shingles").mapInArrow(file, "key long, content long")
    return rows.repartition("key").sortWithinPartitions("key", "content").mapInArrow(shared, "key long, content long")


def _sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is written and has few rows; else the join shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similar_contents(found: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Edges ``a``, ``b`` that connect all different contents that share a band and are similar enough."""
    met = saved(_colliding(found), "bands")
    wanted = saved(met.select("content").distinct(), "wanted")
    texts = found.join(_sized(wanted), "content").groupBy("content").agg(F.first("shingles").alias("shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], 50_000):
            ids = table["content"].to_pylist()
            sets = [frozenset(np.frombuffer(s, np.uint32).tolist()) for s in table["shingles"].to_pylist()]
            starts, links = group_starts(table, ["key"]), []
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                groups: list[list[int]] = []  # connected rows so far
                for i in range(a, b):
                    own, near, rest = sets[i], [i], []
                    for group in groups:
                        other = next((j for j in group if (c := len(own & sets[j])) >= least * (len(own) + len(sets[j]) - c)), None)
                        if other is None:
                            rest.append(group)
                        else:
                            links.append((ids[i], ids[other]))
                            near += group
                    groups = [*rest, near]
            cols = list(zip(*links)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], ["a", "b"])

    rows = met.join(texts, "content").repartition("key").sortWithinPartitions("key", "content")
    return rows.select("key", "content", "shingles").mapInArrow(compare, "a long, b long")


def repeated_passages(docs: DataFrame, least: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of repeated paragraphs: ``row_id``, ``doc_id``, ``first_word``, ``n_words``, ``original_doc_id``, ``removed``.

    The copy with the smallest doc_id (then place) is the original and stays.
    """
    found = saved(paragraphs(docs), "paragraphs")
    groups = connected_components(saved(similar_contents(found, least), "similar"))
    copies = found.groupBy("content").count().where("count > 1").select("content")
    contents = groups.select(F.col("node").alias("content"), "component").unionByName(copies.select("content", F.lit(None).cast("long").alias("component")))
    contents = contents.groupBy("content").agg(F.coalesce(F.max("component"), F.col("content")).alias("component"))
    places = saved(found.drop("shingles").join(_sized(saved(contents, "contents")), "content").drop("content"), "places")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id", "first")).alias("original")
    places = places.join(places.groupBy("component").agg(first), "component")
    by = Window.partitionBy("row_id").orderBy("first")
    end = F.lag(F.col("first") + F.col("words")).over(by)
    opens = F.when(F.coalesce(F.col("first") - end <= MAX_GAP, F.lit(False)), 0).otherwise(1)
    # Kept and removed paragraphs do not share a stretch.
    kept = (F.col("original.row_id") == F.col("row_id")) & (F.col("original.first") == F.col("first"))
    places = places.withColumn("removed", ~kept).withColumn("_opens", opens)
    places = places.withColumn("_opens", F.when(F.lag("removed").over(by) != F.col("removed"), 1).otherwise(F.col("_opens")))
    runs = places.withColumn("_run", F.sum("_opens").over(by)).groupBy("row_id", "doc_id", "_run", "removed")
    runs = runs.agg(
        F.min("first").alias("first_word"), (F.max(F.col("first") + F.col("words")) - F.min("first")).alias("n_words"),
        F.min("original.doc_id").alias("original_doc_id"),
    )
    return runs.where(F.col("n_words") >= min_words).select("row_id", "doc_id", "first_word", "n_words", "original_doc_id", "removed")


def without_words(text: str, stretches: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches of words (first word, number of words)."""
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for first, n in sorted(stretches):
        out.append(text[at : places[first][0]])
        at = places[first + n - 1][1]
    return "".join([*out, text[at:]])
