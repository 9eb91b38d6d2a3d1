"""Prefix trie of conversations, with totals over every subtree.

A node stands for the first turns that its conversations share. Its id comes from running sums of hashes of
(depth, role, text), so the nodes of a conversation of any length are found by sums over chunks of it.

Subtree totals follow a centroid decomposition of the forest of parent edges. In each round every component chooses a
pivot: the lowest node with at least the largest power of two that fits in the component's weight. Totals of what lies
below the pivot are added to all nodes on the way from it to the top. The pivot goes, and what is left falls into
components of less than that power of two, so there are at most as many rounds as the total weight has
bits, however deep the trie is. A node weighs as much as conversations pass through it.

Null roles and texts are empty. Turns are taken in order of ``turn``, nulls first, equal ones by role and text. Rows without a
conversation are left out; without conversations there is no node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.ordered import digests, numbered
from marquee.llm.tables import saved

CHUNK = 10_000


def _node(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(" ", depth.cast("string"), *(s.cast("string") for s in sums)).cast("binary"))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node on the path of every conversation: ``conv_id``, ``depth``, ``node``, ``up`` (the node above), the ``chars`` of its last
    text, and how many nodes are ``left`` from it to the end of the conversation."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = numbered(rows, "conv_id", ["turn", "role", "text"]).withColumn("depth", F.col("position") + 1)
    # Two hashes of 64 bits each; as decimals their sums don't overflow.
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(20,0)").alias(f"h{seed}") for seed in (0, 1)]
    rows = saved(rows.select("conv_id", "depth", F.length("text").cast("long").alias("chars"), *hashes), "turn-hashes")
    chunked = rows.withColumn("chunk", F.floor(F.col("depth") / CHUNK))
    chunks = chunked.groupBy("conv_id", "chunk").agg(F.sum("h0").alias("c0"), F.sum("h1").alias("c1"), F.count("*").alias("n"))
    of_conv = Window.partitionBy("conv_id")
    earlier = of_conv.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(20,0)")
    chunks = chunks.select(
        "conv_id", "chunk", *(F.coalesce(F.sum(f"c{i}").over(earlier), zero).alias(f"b{i}") for i in (0, 1)), F.sum("n").over(of_conv).alias("length")
    )
    here = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = chunked.withColumns({f"s{i}": F.sum(f"h{i}").over(here) for i in (0, 1)}).join(chunks, ["conv_id", "chunk"])
    s = [F.col(f"s{i}") + F.col(f"b{i}") for i in (0, 1)]
    paths = sums.select(
        "conv_id", "depth", _node(F.col("depth"), *s).alias("node"), _node(F.col("depth") - 1, *(s[i] - F.col(f"h{i}") for i in (0, 1))).alias("up"),
        "chars", (F.col("length") - F.col("depth") + 1).alias("left"),
    )
    lengths = chunks.select("conv_id", "length").distinct()
    every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").union(lengths.select("conv_id")).distinct()
    top = _node(F.lit(0), zero, zero)
    roots = every.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("node"), F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("chars"),
        (F.coalesce("length", F.lit(0)) + 1).alias("left"),
    )
    return paths.unionByName(roots)


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """For every ``node``, the sums of ``values`` over the nodes of its subtree, itself included.

    ``nodes`` has ``node``, ``conv_id`` (one conversation through it), ``depth``, ``weight`` (the weights of its subtree together) and the values.
    """
    steps = saved(_split(nodes.select("node", "conv_id", "depth", "weight", *values, F.lit("").alias("component")), paths, 0), "split")
    rounds = [steps]
    while not (rest := steps.where("not is_pivot")).isEmpty():
        left = rest.select("node", "conv_id", "depth", F.col("next_weight").alias("weight"), *values, F.col("next").alias("component"))
        steps = saved(_split(left, paths, len(rounds)), "split")
        rounds.append(steps)
    every = reduce(DataFrame.unionByName, rounds)
    below = every.where("is_below or is_pivot").groupBy("round", "component").agg(*(F.sum(v).alias(v) for v in values))
    on_path = every.where("on_path").select("round", "component", "node")
    return on_path.join(below, ["round", "component"]).groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def _split(nodes: DataFrame, paths: DataFrame, nth: int) -> DataFrame:
    """Choose each component's pivot, and say for each node where it lies from there and which component is its next."""
    bits = F.length(F.bin("weight"))
    place = F.struct(bits.alias("bits"), (-F.col("weight")).alias("least"), F.col("node").alias("at"), F.col("depth").alias("low"))
    pivots = nodes.groupBy("component").agg(F.max(place).alias("pivot")).select("component", "pivot.*")
    # Nodes with as many bits of weight as the pivot are those from it to the top.
    rows = nodes.join(pivots, "component").withColumn("on_path", bits == F.col("bits"))
    deeper = ~F.col("on_path") & (F.col("depth") > F.col("low"))
    # A deeper node is below the pivot if its conversation goes through the pivot; other nodes look up their own row.
    rows = rows.withColumns({"deeper": deeper, "seek": F.when(deeper, F.col("low") + 1).otherwise(F.col("depth"))})
    way = paths.select("conv_id", F.col("depth").alias("seek"), F.col("node").alias("under"), "up")
    rows = rows.join(way, ["conv_id", "seek"]).withColumn("is_below", F.col("deeper") & F.col("up").eqNullSafe(F.col("at")))
    return rows.select(
        *nodes.columns, F.lit(nth).alias("round"), "on_path", "is_below", (F.col("node") == F.col("at")).alias("is_pivot"),
        F.when(F.col("is_below"), F.col("under")).otherwise(F.col("component")).alias("next"),
        F.when(F.col("on_path"), F.col("weight") + F.col("least")).otherwise(F.col("weight")).alias("next_weight"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); ``conversations`` also names those without turns.

    ``node`` and ``up`` are the ids of a node and of the one above it. ``conv_id`` is the smallest conversation through the
    node, ``parent_conv_id`` that of the node above. ``n_convs`` counts conversations, ``n_children`` the nodes right below, ``n_leaves``
    childless nodes of the subtree, and ``saved_tokens`` the characters that its nodes spare by holding shared turns once.
    ``ends_sha256`` is the digest of the ids of the conversations that end here, in order.
    """
    paths = saved(conversation_paths(turns, conversations), "paths")
    nodes = paths.groupBy("node", "up", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("left").alias("weight")
    )
    nodes = saved(nodes, "nodes")
    above = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    owners = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, "node", "left").join(owners, "up", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}
    nodes = saved(nodes.withColumns(own), "linked-nodes")
    totals = subtree_totals(nodes, paths, list(own))
    ends = digests(paths.where("left = 1").select("node", "conv_id", F.col("conv_id").cast("string").alias("piece")), "node", "conv_id", ",")
    out = nodes.drop(*own).join(totals, "node").join(ends, "node", "left")
    return out.select(
        "node", "up", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *own,
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
