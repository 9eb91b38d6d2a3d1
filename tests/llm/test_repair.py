import heapq
import random

import numpy as np
import pytest

from marquee.llm import repair
from marquee.llm.repair import FAULTS, plan_repairs


def cheapest(codes):
    """Least (cost, audit) by a search over all edits."""
    legal = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in "ua":
            if role in legal[last]:
                heapq.heappush(heap, (cost + 5, audit + "I", at, role))
        if at < len(codes):
            initial, fault = "sua?"[codes[at] // 4], FAULTS[codes[at] % 4]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                if initial in legal[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, initial))
                for role in "ua":
                    if role in legal[last]:
                        heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, role))


def test_plans_equal_a_search_over_all_edits():
    rng = random.Random(4)
    several = [np.array([rng.choice([0, 4, 8, 12]) + rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(rng.randrange(11))], int) for _ in range(600)]
    for codes, (cost, audit, _) in zip(several, plan_repairs(several)):
        assert (cost, audit) == cheapest(codes)


@pytest.fixture(scope="module")
def plans(spark):
    # Made-up chat turns with faults.
    rows = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", " \n"),
        (2, 0, "assistant", "Who is there?"), (2, 1, "assistant", "Me."), (3, 0, None, None), (None, 0, "user", "Lost."),
        (4, 0, "user", "One."), (4, 1, "assistant", "no stop"),
    ]
    turns = repair.with_faults(spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn int, role string, text string, position int"))
    return turns, repair.repair_plans(turns)


def test_repaired_turns_and_counts(plans):
    turns, found = plans
    got = {r.conv_id: r for r in found.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].duplicate, got[1].blank, got[1].illegal) == ("KKKDD", 4, 2, 1, 1, 1)
    assert (got[2].audit, got[2].cost, got[2].illegal) == ("RK", 1, 1)
    assert (got[3].audit, got[3].cost) == ("D", 2)
    assert (got[4].audit, got[4].cost, got[4].truncated) == ("DD", 4, 1)
    made = [(r.conv_id, r.role, r.text) for r in repair.repaired_turns(turns, found).orderBy("conv_id", "place").collect()]
    assert made == [
        (1, "system", "Be kind."), (1, "user", "Hello!"), (1, "assistant", "Hello."), (2, "user", "Who is there?"), (2, "assistant", "Me."),
    ]


def test_one_very_long_conversation(spark):
    turns = spark.range(20_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = repair.repair_plans(repair.with_faults(turns)).first()
    assert (row.audit, row.cost) == ("K" * 20_000, 0)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_plans(repair.with_faults(turns)).count() == 0
