import hashlib
import random
from collections import defaultdict

from marquee.llm import ordered, trie


def brute_force(turns, conversations):
    """Nodes by comparing all beginnings of all conversations."""
    of = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            of[conv].append((turn is not None, turn or 0, role or "", text or ""))
    full = {c: tuple(t[2:] for t in sorted(of[c])) for c in {*of, *conversations} - {None}}
    members = defaultdict(list)
    for c, path in full.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if full[c] == path)
        out.add((
            min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below), len(childless), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_trie_equals_brute_force_on_shared_turns(spark):
    # Made-up turns of few kinds, so that many beginnings are shared; also nulls, repeated turns and a deep conversation.
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "user", "assistant", None]), rng.choice(["a", "é😀", "a", None])) for c in range(60) for t in range(rng.randrange(7))]
    turns += [(3, None, "user", "a"), (5, 1, "user", "a"), (5, 1, "user", "a"), (None, 0, "user", "a"), *((70 + t // 90, t, "user", "a") for t in range(180))]
    conversations = [*range(60), 99, None]
    rows = spark.createDataFrame([(*r, 1) for r in turns], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.prefix_trie(rows, ids).select(*COLUMNS).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(turns, conversations)


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(rows, rows.select("conv_id")).count() == 0


def test_positions_in_groups_that_span_tasks(spark):
    rows = spark.range(0, 50_000, 1, 8).selectExpr("if(id < 40000, 1L, id) as conv", "id * 7919 % 50021 as turn")
    got = ordered.numbered(rows, "conv", ["turn"])
    assert got.where("conv = 1").agg({"position": "max"}).first()[0] == 39_999
    by_turn = [r.turn for r in got.where("conv = 1").orderBy("position").collect()]
    assert by_turn == sorted(by_turn) and got.where("conv <> 1 and position <> 0").count() == 0
