import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import cooccurrence as CO
from marquee.operators import sketches as S
from tests.conftest import data_dir


def _events(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/view_ratings.parquet")


def test_distinct_viewer_estimates_within_ten_percent(spark):
    ev = _events(spark)
    exact = {r[0]: r[1] for r in ev.filter(F.col("user_id").isNotNull() & F.col("show_id").isNotNull())
             .groupBy("show_id").agg(F.countDistinct("user_id")).collect()}
    est = {r[0]: r[1] for r in S.distinct_viewers_per_show(ev).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] and est[k] >= 1 for k in exact)


def test_top_shows_within_bounds(spark):
    ev = _events(spark).dropDuplicates(["event_id"]).filter(F.col("show_id").isNotNull())
    exact = Counter({r[0]: r[1] for r in ev.groupBy("show_id").count().collect()})
    n_total = sum(exact.values())
    got = {r[0]: r[1] for r in S.top_shows(_events(spark), 100, counters=200).collect()}
    c100 = sorted(exact.values(), reverse=True)[99]
    assert len(got) == 100
    assert all(abs(got[s] - exact[s]) <= 0.001 * n_total or got[s] <= exact[s] for s in got)
    assert all(exact[s] >= c100 - 0.002 * n_total for s in got)
    assert all(s in got for s, c in exact.items() if c > c100 + 0.002 * n_total)


def test_sample_is_reproducible_and_sized(spark):
    ev = _events(spark)
    a = {r[0] for r in S.sample_events(ev).select("event_id").collect()}
    b = {r[0] for r in S.sample_events(ev.repartition(5)).select("event_id").collect()}
    assert a == b
    n = ev.select("event_id").distinct().count()
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1
    per_show = ev.dropDuplicates(["event_id"]).filter(F.col("show_id").isNotNull()).groupBy("show_id").count()
    kept = S.sample_events(ev).groupBy("show_id").agg(F.count(F.lit(1)).alias("k"))
    rows = per_show.join(kept, "show_id", "left").fillna(0, ["k"]).collect()
    assert all(abs(r["k"] - 0.05 * r["count"]) <= 4 * math.sqrt(0.0475 * r["count"]) + 1 for r in rows)


def test_similar_audiences_against_brute_force(spark):
    # Made-up audiences: pairs of shows built to overlap strongly, plus unrelated shows.
    rows = []
    for g in range(6):
        base = list(range(g * 100, g * 100 + 60))
        for u in base:
            rows.append((u, f"a{g}"))
        for u in base[: 40 + g * 3] + list(range(g * 100 + 60, g * 100 + 70)):
            rows.append((u, f"b{g}"))
    for s in range(10):
        for u in range(s * 37, s * 37 + 25):
            rows.append((u + 5000, f"z{s}"))
    df = spark.createDataFrame(rows, "user_id long, show_id string")
    aud = defaultdict(set)
    for u, s in rows:
        aud[s].add(u)
    shows = sorted(s for s in aud if len(aud[s]) >= 20)
    exact = {}
    for i, a in enumerate(shows):
        for b in shows[i + 1:]:
            j = len(aud[a] & aud[b]) / len(aud[a] | aud[b])
            exact[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in S.similar_audiences(df).collect()}
    assert all(exact[p] >= 0.45 and abs(got[p] - exact[p]) <= 0.05 for p in got)
    strong = [p for p, j in exact.items() if j >= 0.6]
    assert strong and sum(p in got for p in strong) >= 0.9 * len(strong)


def test_common_fans_blocked_product_against_brute_force(spark):
    # Made-up fan pairs with one viewer who is a fan of every show.
    rows = {(u, f"s{(u * 7 + k) % 23}") for u in range(60) for k in range(4)} | {(999, f"s{s}") for s in range(23)}
    df = spark.createDataFrame(sorted(rows), "user_id long, show_id string")
    by_user = defaultdict(set)
    for u, s in rows:
        by_user[u].add(s)
    want = Counter()
    for shows in by_user.values():
        for a in shows:
            for b in shows:
                if a < b:
                    want[(a, b)] += 1
    want = {p: n for p, n in want.items() if n >= 3}
    got = {(r[0], r[1]): r[2] for r in CO.common_fans(df, 3, block_size=5, rows_per_group=20, max_pairs=30).collect()}
    assert got == want


def test_fans_of_few_shows_join_few_groups(spark):
    fans = spark.range(400).selectExpr("id div 2 user_id", "concat('s', id) show_id")
    assert CO.group_entries(fans, 50, 1).count() <= 2 * fans.count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quartiles_within_rank_bounds(spark, sf):
    stars = {0.5 * i for i in range(1, 11)}
    ev = spark.read.parquet(data_dir(sf) + "/view_ratings.parquet").dropDuplicates(["event_id"])
    ratings = defaultdict(list)
    for r in ev.select("show_id", "rating").collect():
        if r["show_id"] is not None and r["rating"] in stars:
            ratings[r["show_id"]].append(r["rating"])
    got = {r["show_id"]: r for r in S.rating_quartiles_per_show(spark.read.parquet(data_dir(sf) + "/view_ratings.parquet")).collect()}
    assert set(got) == set(ratings)
    for show, values in ratings.items():
        values.sort()
        n = len(values)
        assert got[show]["rated"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[show][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_distinct_viewers_within_ten_percent(spark, sf):
    ev = spark.read.parquet(data_dir(sf) + "/view_ratings.parquet")
    from marquee.operators.events import utc_day

    exact = {r[0]: r[1] for r in ev.filter(F.col("user_id").isNotNull())
             .groupBy(utc_day("event_time")).agg(F.countDistinct("user_id")).collect()}
    est = {r[0]: r[1] for r in S.daily_distinct_viewers(ev).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
