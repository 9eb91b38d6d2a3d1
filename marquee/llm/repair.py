"""Repair of conversations: the cheapest edits that give a conversation a legal structure.

A legal conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. Edits are
keep (K), rerole (R), delete (D) and insert (I), each at a cost; turns that are blank or repeat an earlier one must go, and
a truncated turn that stays costs extra. Of equally cheap repairs the one with the least audit, its edits' letters in order, is taken.

A conversation reaches the planner as one byte per turn, many conversations at a time. Costs to the end are found layer by
layer. The arcs that lie on cheapest ways are then ranked by the audits that begin with them, over lengths that double at each
step; pointers double along, and the least ranked arc of the start leads through them to its whole path.

A null role or text is empty. Turns are taken in order of ``turn``, nulls first, equal ones by role and text. Rows without a
conversation are left out; an empty table gives no conversations. The audit has a letter for each turn, so a conversation's letters fit
in one row; its texts need not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.ordered import numbered
from marquee.llm.tables import saved

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"  # any other initial has the next number
LETTERS = b"DIKR"  # in ASCII order
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 40
# State after a turn with the role that must follow, and after a kept turn by its initial (-1: not allowed).
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
SPACE = r"[\x20\x09-\x0D]"

PLAN = "cost long, audit string, illegal long, made array<struct<position: long, role: string>>"


def _after_row(codes: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Cost to the end of deleting, keeping and reroling a turn (last axis), from each state before it."""
    initial, fault = codes // 4, codes % 4
    stays = np.where((fault == 1) | (fault == 2), NEVER, np.where(fault == 3, TRUNCATED, 0))[:, None]
    kept = KEPT[:, initial].T
    keep = np.where(kept < 0, NEVER, np.take_along_axis(later, np.maximum(kept, 0), axis=1)) + stays
    return np.stack([DELETE + later, keep, REROLE + later[:, FOLLOWS] + stays], axis=2)


def _inserted(costs: np.ndarray) -> np.ndarray:
    """Least costs when up to two turns may be inserted first."""
    once = costs[:, FOLLOWS]
    return np.minimum(costs, np.minimum(INSERT + once, 2 * INSERT + once[:, FOLLOWS]))


def plan_repairs(conversations: list[np.ndarray]) -> list[tuple[int, str, list[tuple[int | None, int]]]]:
    """Cost, audit, and the turns made (place of the old turn or None, state after it) of conversations of like length."""
    sizes = np.array([len(c) for c in conversations])
    by_size = np.argsort(-sizes, kind="stable")
    first = np.cumsum(sizes + 1) - sizes - 1  # layer before the first turn of each conversation
    codes = np.zeros(int((sizes + 1).sum()), np.int64)
    for at, own in zip(first, conversations):
        codes[at : at + len(own)] = own
    layers = len(codes)
    cost = np.zeros((layers, 4), np.int64)
    ends = first + sizes
    cost[ends] = _inserted(np.array([[0, NEVER, NEVER, 0]]))
    options = np.full((layers, 4, 3), NEVER, np.int64)
    for back in range(1, int(sizes.max(initial=0)) + 1):
        own = by_size[: np.searchsorted(-sizes[by_size], -back, side="right")]
        at = ends[own] - back
        options[at] = _after_row(codes[at], cost[at + 1])
        cost[at] = _inserted(options[at].min(axis=2))

    # Arcs in the order of LETTERS, with the node (layer and state) that each leads to.
    layer, state = np.repeat(np.arange(layers), 4), np.tile(np.arange(4), layers)
    after = np.minimum(layer + 1, layers - 1) * 4
    to = np.stack([after + state, layer * 4 + FOLLOWS[state], after + np.maximum(KEPT[state, codes[layer] // 4], 0), after + FOLLOWS[state]], axis=1)
    best, flat = cost.ravel(), options.reshape(-1, 3)
    price = np.stack([flat[:, 0], INSERT + best[to[:, 1]], flat[:, 1], flat[:, 2]], axis=1)
    node, letter = np.nonzero((price == best[:, None]) & (best < NEVER)[:, None])
    # A last arc stands for the end of the audit and leads to itself.
    to, end = to[node, letter], len(node)
    lead = np.searchsorted(node, np.arange(layers * 4))
    has = np.append(node, -1)[lead] == np.arange(layers * 4)
    lead = np.where(has, lead, end)
    rank, pointers = np.append(letter + 1, 0), [np.append(lead[to], end)]
    while (pointers[-1] != end).any():
        then = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[then], return_inverse=True)[1]
        pointers.append(then[then])
    start = first * 4 + START
    count = np.where(has[start], np.searchsorted(node, start, side="right") - lead[start], 0)
    chosen = np.full(len(start), end)
    for k in range(int(count.max(initial=0))):
        more = np.flatnonzero(count > k)
        arc = lead[start[more]] + k
        chosen[more] = np.where((chosen[more] == end) | (rank[arc] < rank[chosen[more]]), arc, chosen[more])
    path = chosen[:, None]
    for jump in reversed(pointers):
        path = np.stack([path, jump[path]], axis=2).reshape(len(path), -1)
    out = []
    for i, arcs in enumerate(path):
        arcs = arcs[arcs != end]
        letters = letter[arcs]
        places, states = node[arcs] // 4 - first[i], to[arcs] % 4
        made = [(None if c == 1 else p, -1 if c == 2 else s) for c, p, s in zip(letters.tolist(), places.tolist(), states.tolist()) if c]
        out.append((int(cost[first[i], START]), bytes(LETTERS[c] for c in letters.tolist()).decode(), made))
    return out


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order (``position``) with their first ``fault``: blank, duplicate, truncated or none (empty)."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = numbered(rows, "conv_id", ["turn", "role", "text"])
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("same")
    keys = saved(rows.select("conv_id", "position", same), "turn-keys")
    firsts = keys.groupBy("conv_id", "same").agg(F.min("position").alias("first"))
    again = keys.join(firsts, ["conv_id", "same"]).where("position > first").select("conv_id", "position", F.lit(True).alias("again"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated").otherwise("")
    )
    return rows.join(again, ["conv_id", "position"], "left").withColumn("fault", fault).drop("again")


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each conversation of ``with_faults``: counts of faults, missing turn numbers (``gaps``), pairs of roles that may not
    follow each other (``illegal``), the ``cost`` and ``audit`` of the repair, and the turns it leaves (``made``)."""
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS)) - 1
    initial = F.when((F.col("role") == "") | (initial < 0), len(INITIALS)).otherwise(initial)
    fault = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    code = F.struct("position", (initial * 4 + fault).cast("int").alias("code"))
    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in FAULTS[1:]),
        F.transform(F.sort_array(F.collect_list(code)), lambda c: c["code"]).alias("codes"),
    )
    kept = [c for c in found.columns if c != "codes"]
    schema = f"conv_id long, gaps long, blank long, duplicate long, truncated long, {PLAN}"
    made_type = pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())]))
    roles = {-1: None, USER: "user", ASSISTANT: "assistant"}

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = [c.values.to_numpy().astype(np.int64) for c in batch["codes"]]
            plans, width = [None] * len(codes), np.array([len(c).bit_length() for c in codes])
            for bits in np.unique(width):
                own = np.flatnonzero(width == bits)
                for i, found in zip(own, plan_repairs([codes[i] for i in own])):
                    plans[i] = found
            legal = np.zeros((4, 4), bool)
            legal[[0, 1, 2], [1, 2, 1]] = True
            illegal = [int((~legal[c[:-1] // 4, c[1:] // 4]).sum()) for c in codes]
            made = [[{"position": p, "role": roles[s]} for p, s in m] for _, _, m in plans]
            cols = [pa.array([p[0] for p in plans], pa.int64()), pa.array([p[1] for p in plans]), pa.array(illegal, pa.int64()), pa.array(made, made_type)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *cols], [*kept, "cost", "audit", "illegal", "made"])

    return found.mapInArrow(plan, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``place``, ``role``, ``text``) of the repaired conversations."""
    made = plans.select("conv_id", F.posexplode("made").alias("place", "new"))
    made = made.select("conv_id", "place", F.col("new.position").alias("position"), F.col("new.role").alias("new_role"))
    old = turns.select("conv_id", "position", "role", "text")
    rows = made.where("position is not null").join(old, ["conv_id", "position"])
    rows = rows.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return rows.unionByName(made.where("position is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))
