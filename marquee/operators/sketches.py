"""Approximate and sampled views of the event log, with bounded memory per key.

* Distinct viewers: HyperLogLog++ (``approx_count_distinct``), a few kilobytes per key,
  merged map-side.
* Quartiles: Greenwald-Khanna summaries (``percentile_approx``), merged map-side.
* Most viewed shows: Misra-Gries heavy-hitter summaries built per partition over Arrow
  batches and merged (Agarwal et al., "Mergeable Summaries", 2012): with ``m`` counters
  every estimate is at most ``N / (m + 1)`` below the true count.
* Sampling: a keep/drop decision from a seeded hash of the event id, so the sample is the
  same however the log is split and copies of an event are kept or dropped together.
* Similar audiences: MinHash signatures as ``min`` aggregates (map-side combined, so a
  huge audience never sits in one task), banded locality-sensitive hashing for
  candidates, then the exact Jaccard of each candidate pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.scoring import valid_star_rating
from marquee.operators.events import dedupe_events, utc_day
from marquee.sources.lake import checkpoint_root

HLL_RELATIVE_SD = 0.02
QUANTILE_ACCURACY = 10_000


def distinct_viewers_per_show(events: DataFrame, rsd: float = HLL_RELATIVE_SD) -> DataFrame:
    ev = events.select("show_id", "user_id").filter(F.col("show_id").isNotNull() & F.col("user_id").isNotNull())
    return ev.groupBy("show_id").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("viewers_estimate")
    )


def daily_distinct_viewers(events: DataFrame, rsd: float = HLL_RELATIVE_SD) -> DataFrame:
    ev = events.select("user_id", "event_time").filter(F.col("user_id").isNotNull())
    return ev.groupBy(utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("viewers_estimate")
    )


def rating_quartiles_per_show(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    ev = dedupe_events(events.select("event_id", "show_id", "rating")).filter(
        F.col("show_id").isNotNull() & valid_star_rating("rating")
    )
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return ev.groupBy("show_id").agg(F.count(F.lit(1)).alias("rated"), q.alias("_q")).select(
        "show_id", "rated", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def _misra_gries(capacity: int):
    schema = pa.schema([("show_id", pa.string()), ("count", pa.int64())])

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        # A counter that falls to zero stays while there is room, so equal shows do not vanish together.
        return (counts - cut).clip(lower=0).nlargest(capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            shows = batch.column("show_id").to_pandas()
            summary = reduce(summary.add(shows.value_counts(), fill_value=0).astype("int64"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(summary.index.astype(str), pa.string()), pa.array(summary.values, pa.int64())], schema=schema
        )

    return run


def top_shows(events: DataFrame, n: int = 100, counters: int = 4000) -> DataFrame:
    """The ``n`` most viewed shows from per-partition Misra-Gries summaries.

    Each partition keeps at most ``counters`` counters whatever its size; merged estimates
    undercount by at most ``N / (counters + 1)``.
    """
    ev = dedupe_events(events.select("event_id", "show_id")).filter(F.col("show_id").isNotNull())
    summaries = ev.select("show_id").mapInArrow(_misra_gries(counters), "show_id string, count long")
    merged = summaries.groupBy("show_id").agg(F.sum("count").alias("views_estimate"))
    return merged.orderBy(F.col("views_estimate").desc(), F.col("show_id").asc()).limit(n)


def hash_unit(key, seed: int):
    """Uniform value in [0, 1) from a seeded 64-bit hash of ``key``."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def sample_events(events: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Each event kept independently with probability ``fraction``, decided by its id.

    Filtering comes before de-duplication, so only the sample is shuffled.
    """
    kept = events.filter(F.col("show_id").isNotNull() & (hash_unit(F.col("event_id"), seed) < F.lit(fraction)))
    return dedupe_events(kept)


def minhash_signatures(pairs: DataFrame, key: str, member: str, num_hashes: int) -> DataFrame:
    """Per ``key``, an array of ``num_hashes`` MinHash values of its ``member`` set."""
    mins = [F.min(F.xxhash64(F.col(member), F.lit(j))).alias(f"_h{j}") for j in range(num_hashes)]
    sig = pairs.groupBy(key).agg(*mins)
    return sig.select(key, F.array(*[F.col(f"_h{j}") for j in range(num_hashes)]).alias("signature"))


def similar_audiences(
    events: DataFrame,
    min_viewers: int = 20,
    min_jaccard: float = 0.45,
    bands: int = 30,
    rows_per_band: int = 4,
) -> DataFrame:
    """Show pairs whose audiences overlap strongly, with their exact Jaccard similarity.

    Candidates are pairs sharing at least one LSH band bucket (probability
    ``1 - (1 - J**rows_per_band)**bands``: 0.98 at J = 0.6 with the defaults); each
    candidate's intersection is then counted exactly by probing the larger audience with
    the smaller one's members.
    """
    pairs = events.select("show_id", "user_id").filter(F.col("show_id").isNotNull() & F.col("user_id").isNotNull())
    audience = pairs.distinct()
    large = audience.groupBy("show_id").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_viewers)
    # The audiences are read by several later steps; materialize them once.
    checkpoint_root(events.sparkSession)
    members = audience.join(large.select("show_id"), "show_id", "left_semi").checkpoint(eager=True)
    sizes = members.groupBy("show_id").agg(F.count(F.lit(1)).alias("size"))
    sig = minhash_signatures(members, "show_id", "user_id", bands * rows_per_band)
    buckets = sig.select(
        "show_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("signature", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    left = buckets.select(F.col("show_id").alias("show_a"), "band", "bucket")
    right = buckets.select(F.col("show_id").alias("show_b"), "band", "bucket")
    candidates = (
        left.join(right, ["band", "bucket"]).filter(F.col("show_a") < F.col("show_b")).select("show_a", "show_b").distinct()
    )
    sized = (
        candidates.join(sizes.select(F.col("show_id").alias("show_a"), F.col("size").alias("size_a")), "show_a")
        .join(sizes.select(F.col("show_id").alias("show_b"), F.col("size").alias("size_b")), "show_b")
    )
    small_first = sized.select(
        "show_a", "show_b", "size_a", "size_b",
        F.when(F.col("size_a") <= F.col("size_b"), F.col("show_a")).otherwise(F.col("show_b")).alias("probe"),
        F.when(F.col("size_a") <= F.col("size_b"), F.col("show_b")).otherwise(F.col("show_a")).alias("target"),
    )
    probe = small_first.join(members.select(F.col("show_id").alias("probe"), "user_id"), "probe")
    hits = probe.join(
        members.select(F.col("show_id").alias("target"), "user_id"), ["target", "user_id"], "left_semi"
    )
    inter = hits.groupBy("show_a", "show_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("inter"))
    jac = inter.select(
        "show_a", "show_b",
        (F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))).alias("jaccard"),
    )
    return jac.filter(F.col("jaccard") >= min_jaccard)
