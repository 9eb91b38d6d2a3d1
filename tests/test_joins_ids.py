from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from marquee.operators.ids import dense_index
from marquee.operators.joins import fold_copies, salted_join, unfold_copies


@pytest.fixture(scope="module")
def sides(spark):
    # One key holds most left rows (with copies), some keys are NULL or absent on one side.
    left = [("hot", i % 7) for i in range(500)] + [("hot", 1)] * 50 + [("a", 1), ("b", 2), (None, 3), ("c", 4)]
    right = [("hot", 10), ("hot", 11), ("a", 12), ("a", 13), (None, 14), ("d", 15)]
    return (spark.createDataFrame(left, "k string, x int"), spark.createDataFrame(right, "k string, y int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(sides, how):
    left, right = sides
    want = Counter(tuple(r) for r in left.join(right, "k", how).collect())
    got = Counter(tuple(r) for r in salted_join(left, right, ["k"], how, rows_per_salt=20).collect())
    assert got == want


def test_fold_unfold_round_trip(sides):
    left, _ = sides
    again = unfold_copies(fold_copies(left))
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in left.collect())


def test_dense_index_is_dense_and_split_independent(spark):
    keys = spark.createDataFrame([(k,) for k in range(1000, 0, -3)], "k long")
    one = {r["k"]: r["i"] for r in dense_index(keys.coalesce(1), [F.col("k")], "i").collect()}
    many = {r["k"]: r["i"] for r in dense_index(keys.repartition(7), [F.col("k")], "i").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(len(one)))
    assert [one[k] for k in sorted(one)] == list(range(len(one)))


def test_frequency_index_agrees_with_string_indexer(spark):
    from marquee.operators.events import index_show_ids

    rows = [("s1",)] * 3 + [("s10",)] * 2 + [("s2",)] * 2 + [("s3",)] + [(None,)]
    df = spark.createDataFrame(rows, "show_id string")
    ours = {r["show_id"]: r["item_id"] for r in index_show_ids(df).collect()}
    model = StringIndexer(inputCol="show_id", outputCol="i", stringOrderType="frequencyDesc").fit(
        df.filter(F.col("show_id").isNotNull())
    )
    assert ours == {label: i for i, label in enumerate(model.labels)}


def test_dense_index_refuses_ids_past_32_bits(spark):
    from marquee.operators.ids import INT32_MAX

    keys = spark.createDataFrame([(k,) for k in range(5)], "k long")
    ok = dense_index(keys, [F.col("k")], "i", start=INT32_MAX - 4).collect()
    assert sorted(r["i"] for r in ok) == list(range(INT32_MAX - 4, INT32_MAX + 1))
    with pytest.raises(OverflowError):
        dense_index(keys, [F.col("k")], "i", start=INT32_MAX - 3)


def test_late_arrival_bucket_boundaries(spark):
    import datetime as dt

    from marquee.operators.events import late_arrival_profile

    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    delays = {1: -0.5, 2: 0, 3: 59.999999, 4: 60, 5: 3599.5, 6: 3600, 7: 86399, 8: 86400, 9: 90000.7}
    rows = [(i, t0, t0 + dt.timedelta(seconds=d)) for i, d in delays.items()] + [(2, t0, t0)]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp")
    got = {r["bucket"]: (r["events"], r["max_delay_seconds"]) for r in late_arrival_profile(df).collect()}
    assert got == {
        "early": (1, -1),
        "under_1m": (2, 59),
        "under_1h": (2, 3599),
        "under_1d": (2, 86399),
        "over_1d": (2, 90000),
    }


def test_latest_rating_breaks_time_ties_by_event_id(spark):
    import datetime as dt

    from marquee.operators.events import build_interactions

    t = dt.datetime(2024, 5, 1)
    # Made-up events: one pair rated three times, two at the same instant; an invalid
    # rating and a copy of an event must not count.
    rows = [
        (1, 7, "s1", 3.0, t, t), (2, 7, "s1", 4.5, t + dt.timedelta(hours=1), t),
        (3, 7, "s1", 2.0, t + dt.timedelta(hours=1), t), (3, 7, "s1", 2.0, t + dt.timedelta(hours=1), t),
        (4, 7, "s1", 4.25, t + dt.timedelta(hours=2), t), (5, 7, "s1", float("nan"), t + dt.timedelta(hours=3), t),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_id long, show_id string, rating double, event_time timestamp, received_at timestamp")
    (row,) = build_interactions(df).collect()
    assert (row["rating"], row["rated_at"], row["rating_events"]) == (2.0, t + dt.timedelta(hours=1), 3)


def test_rows_with_many_copies_are_dealt_in_chunks(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 250_001), ("c", 0), (None, 3)], "k string, _copies long")
    got = unfold_copies(rows, chunk=1000)
    assert {r.k: r["count"] for r in got.groupBy("k").count().collect()} == {"a": 1, "b": 250_001, None: 3}
    tasks = got.where("k = 'b'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1


def test_null_keys_are_spread_in_outer_joins(spark):
    left = spark.range(5000).selectExpr("if(id < 4000, null, id) as k", "id")
    right = spark.range(4500, 6000).selectExpr("id as k", "id * 2 as v")
    for how in ("left", "left_anti", "inner"):
        got, want = salted_join(left, right, ["k"], how, rows_per_salt=100), left.join(right, ["k"], how)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()
