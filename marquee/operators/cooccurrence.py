"""Exact co-occurrence counts as a blocked sparse matrix product.

With A the viewer-by-show fan matrix, the common-fan counts are the entries of AᵀA. A
self-join on the viewer would emit every pair of a viewer's shows, and a viewer who is a fan
of thousands of shows would put millions of pairs into one task. Instead shows are cut
into blocks of ``block_size`` and viewers into hash buckets; each (show block I, show block
J, viewer bucket) group holds the fan entries of its viewers for the shows of I and J and
computes its part of A_Iᵀ A_J, counting show pairs per chunk of viewers before anything
leaves the task. Partial counts are then summed per show pair with map-side combining.
Memory per task is bounded by the group size and the chunk's pair budget; one viewer adds
at most block_size² pairs to a chunk, whatever their activity.

An entry only goes to groups for which its viewer has shows on both sides, so a viewer of few
shows adds few rows, however many blocks there are. Shows with fewer fans than a pair needs
take no part.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import salted_join

_OUT = "show_a string, show_b string, n long"


def _block_product(max_pairs: int):
    """Partial A_Iᵀ A_J of one (block I, block J, viewer bucket) group as sparse counts.

    Viewers are taken in chunks whose pair count stays under ``max_pairs``; within a chunk
    the product is a merge of the two blocks' fan entries on the viewer, counted per show
    pair before anything leaves the task.
    """

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(key[0]), int(key[1])
        left = pdf.loc[pdf["block"] == bi, ["user_id", "show_id"]]
        right = left if bi == bj else pdf.loc[pdf["block"] == bj, ["user_id", "show_id"]]
        empty = pd.DataFrame({"show_a": pd.Series(dtype=str), "show_b": pd.Series(dtype=str),
                              "n": pd.Series(dtype="int64")})
        if left.empty or right.empty:
            return empty
        per_user = left["user_id"].value_counts().mul(right["user_id"].value_counts(), fill_value=0)
        per_user = per_user[per_user > 0].sort_index()
        if per_user.empty:
            return empty
        chunk = (per_user.cumsum() // max(1, max_pairs)).astype("int64")
        parts = []
        for _, users in chunk.groupby(chunk):
            ids = users.index
            a = left[left["user_id"].isin(ids)]
            b = right[right["user_id"].isin(ids)]
            pairs = a.merge(b, on="user_id", suffixes=("_a", "_b"))
            if bi == bj:
                pairs = pairs[pairs["show_id_a"] < pairs["show_id_b"]]
                lo, hi = pairs["show_id_a"], pairs["show_id_b"]
            else:
                swap = pairs["show_id_a"] > pairs["show_id_b"]
                lo = pairs["show_id_a"].where(~swap, pairs["show_id_b"])
                hi = pairs["show_id_b"].where(~swap, pairs["show_id_a"])
            counted = pd.DataFrame({"show_a": lo.to_numpy(), "show_b": hi.to_numpy()}).value_counts()
            parts.append(counted)
        total = pd.concat(parts).groupby(level=[0, 1]).sum()
        out = total.reset_index()
        out.columns = ["show_a", "show_b", "n"]
        return out

    return run


def group_entries(fans: DataFrame, blocks: int, buckets: int) -> DataFrame:
    """The ``fans`` rows of every (``bi``, ``bj``, ``bucket``) group, each with the ``block`` of its show."""
    tagged = fans.select(
        "user_id",
        "show_id",
        F.pmod(F.xxhash64("show_id"), F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    partners = tagged.groupBy("user_id").agg(F.collect_set("block").alias("partners"))
    return salted_join(tagged, partners, ["user_id"]).withColumn("partner", F.explode("partners")).select(
        F.least("block", "partner").alias("bi"),
        F.greatest("block", "partner").alias("bj"),
        "bucket",
        "user_id",
        "show_id",
        "block",
    )


def common_fans(
    fans: DataFrame,
    min_common: int = 10,
    block_size: int = 2048,
    rows_per_group: int = 200_000,
    max_pairs: int = 2_000_000,
) -> DataFrame:
    """Unordered show pairs (show_a < show_b) with at least ``min_common`` common fans.

    ``fans`` holds distinct (user_id, show_id) pairs.
    """
    liked = fans.groupBy("show_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_common)
    n_shows, n_fans = liked.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    fans = salted_join(fans, liked.select("show_id"), ["show_id"])
    blocks = max(1, math.ceil(n_shows / block_size))
    buckets = max(1, math.ceil(n_fans * 2 / (blocks * rows_per_group)))
    spread = group_entries(fans, blocks, buckets)
    partial = spread.groupBy("bi", "bj", "bucket").applyInPandas(
        lambda key, pdf: _block_product(max_pairs)(key, pdf), _OUT
    )
    totals = partial.groupBy("show_a", "show_b").agg(F.sum("n").alias("common_fans"))
    return totals.filter(F.col("common_fans") >= min_common)
