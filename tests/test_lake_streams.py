import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marquee.sources import lake
from marquee.streaming import events as S
from tests.conftest import data_dir


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_table_versions_replace(spark):
    path = _fresh("lake-") + "/t"
    lake.write_table(spark.range(3), path)
    lake.write_table(spark.range(5), path)
    assert lake.read_table(spark, path).count() == 5


def test_batch_table_is_idempotent(spark):
    path = _fresh("batches-") + "/b"
    assert lake.append_batch(spark.range(3), path, "1")
    assert not lake.append_batch(spark.range(3), path, "1")
    assert lake.read_batches(spark, path, "id long").count() == 3


def _split_log(spark, folder, parts):
    """Write the small log as several files in received_at order, one per micro-batch."""
    events = spark.read.parquet(data_dir("sf0.001") + "/view_ratings.parquet")
    rows = events.orderBy("received_at", "event_id").collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, events.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return events


def test_stream_ingest_resumes_without_duplicates(spark):
    root = _fresh("stream-")
    src = f"{root}/src"
    os.makedirs(src)
    events = _split_log(spark, src, 3)
    first = S.ingest(spark, f"{src}/part00[01]", f"{root}/job")
    again = S.ingest(spark, f"{src}/part00[012]", f"{root}/job")
    assert again.count() == events.select("event_id").distinct().count()
    assert again.select("event_id").distinct().count() == again.count()
    assert first.count() <= again.count()


def test_late_quarantine_uses_earlier_batches(spark):
    root = _fresh("late-")
    src = f"{root}/src"
    os.makedirs(src)
    events = _split_log(spark, src, 4)
    q = S.late_quarantine(spark, f"{src}/part*", f"{root}/job")
    accepted = lake.read_table(spark, f"{root}/job/accepted")
    assert q.count() + accepted.count() == events.select("event_id").distinct().count()
    assert q.filter(F.col("event_time") >= F.col("lateness_limit")).count() == 0


def test_split_late_against_brute_force(spark):
    import datetime as dt

    events = spark.read.parquet(data_dir("sf0.001") + "/view_ratings.parquet").dropDuplicates(["event_id"])
    on_time, late = S.split_late(events, None)
    got = {r["event_id"] for r in late.collect()}
    rows = sorted(events.collect(), key=lambda r: r["received_at"])
    best, want, i = None, set(), 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j]["received_at"] == rows[i]["received_at"]:
            j += 1
        for r in rows[i:j]:
            if best is not None and r["event_time"] < best - dt.timedelta(days=1):
                want.add(r["event_id"])
        for r in rows[i:j]:
            best = r["event_time"] if best is None or r["event_time"] > best else best
        i = j
    assert got == want and want
    assert on_time.count() + len(got) == len(rows)


class _FileSender:
    """Stands in for a search service: appends each bulk request to a file."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, uuid.uuid4().hex + ".ndjson")

    def __call__(self, lines):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def _shuffled_log(spark, folder, parts):
    """Write the small log as files that each mix early and late arrivals."""
    events = spark.read.parquet(data_dir("sf0.001") + "/view_ratings.parquet")
    events.repartition(parts, F.xxhash64("event_id", "received_at")).write.parquet(f"{folder}/part0")
    return events


@pytest.mark.parametrize("layout", [lambda *a: _split_log(*a, 4), lambda *a: _split_log(*a, 1), lambda *a: _shuffled_log(*a, 4)], ids=["ordered", "single", "shuffled"])
def test_streams_do_not_depend_on_the_file_layout(spark, layout):
    from collections import Counter, defaultdict

    root = _fresh("streams-")
    src = f"{root}/src"
    os.makedirs(src)
    events = layout(spark, src)
    rows = {r["event_id"]: r for r in events.collect()}.values()

    hourly = {(r["show_id"], r["window_start"]): r["views"] for r in S.hourly_views(spark, f"{src}/part*", f"{root}/h").collect()}
    total = Counter()
    for r in rows:
        if r["show_id"] is not None:
            total[(r["show_id"], r["event_time"].replace(minute=0, second=0, microsecond=0))] += 1
    assert hourly == total
    late = {r["event_id"] for r in S.late_quarantine(spark, f"{src}/part*", f"{root}/q").collect()}
    assert late == {r["event_id"] for r in S.split_late(events.dropDuplicates(["event_id"]), None)[1].collect()}

    running = {r["show_id"]: (r["ratings"], r["mean_rating"]) for r in
               S.running_ratings(spark, f"{src}/part*", f"{root}/r").collect()}
    stars = {0.5 * i for i in range(1, 11)}
    want = defaultdict(list)
    for r in rows:
        if r["show_id"] is not None and r["rating"] in stars:
            want[r["show_id"]].append(r["rating"])
    assert set(running) == set(want)
    assert all(running[s][0] == len(v) and abs(running[s][1] - sum(v) / len(v)) < 1e-9 for s, v in want.items())
    again = {r["show_id"]: r["ratings"] for r in S.running_ratings(spark, f"{src}/part*", f"{root}/r").collect()}
    assert again == {s: n for s, (n, _) in running.items()}


def test_merge_takes_files_that_landed_since(spark):
    from marquee.plans.streams import upsert_view_events

    root = _fresh("landed-")
    events = spark.read.parquet(data_dir("sf0.001") + "/view_ratings.parquet")
    half = F.col("event_id") % 2 == 0
    events.filter(half).write.parquet(f"{root}/view_ratings.parquet")
    first = upsert_view_events(spark, root).count()
    events.filter(~half).write.mode("append").parquet(f"{root}/view_ratings.parquet")
    merged = upsert_view_events(spark, root)
    assert first < merged.count() == events.select("event_id").distinct().count()


def test_new_delivery_replaces_the_table_at_its_path(spark):
    from marquee.plans import lake as L

    root = _fresh("delivery-")
    spark.range(3).write.parquet(f"{root}/title_basics.parquet")
    L.save(spark.range(3), root, "t")
    place = L.table(spark, root, "t")
    assert L.saved_for_inputs(spark, root, "t").count() == 3
    spark.range(5).write.mode("append").parquet(f"{root}/title_basics.parquet")
    assert L.saved_for_inputs(spark, root, "t") is None
    L.save(spark.range(5), root, "t")
    assert L.table(spark, root, "t") == place and lake.read_table(spark, place).count() == 5


def test_a_probe_opens_only_batches_in_its_range(spark, tmp_path):
    path = f"{tmp_path}/spans"
    for i in range(4):
        lake.append_batch(spark.range(i * 10, i * 10 + 10), path, f"b{i}", (i * 10, i * 10 + 9))
    lake.append_batch(spark.range(3), path, "unknown")
    assert set(lake.committed_batches(spark, path, (12, 25))) == {"b1", "b2", "unknown"}
    assert lake.read_batches(spark, path, "id long").count() == 43


def test_merged_batches_keep_rows_ids_and_ranges(spark, tmp_path):
    path, most = f"{tmp_path}/t", 0
    for i in range(30):
        assert lake.append_batch(spark.range(i * 10, i * 10 + 10), path, str(i), (i * 10, i * 10 + 9))
        lake.merge_batches(spark, path, "id long", keep=[str(i)], order="id", at_once=3)
        most = max(most, len(lake.batch_folders(spark, path)[1]))
    assert most <= 9
    assert sorted(r.id for r in lake.read_batches(spark, path, "id long").collect()) == list(range(300))
    assert not any(lake.append_batch(spark.range(1), path, str(i)) for i in range(30))
    assert lake.committed_batches(spark, path)["29"].split("/")[-1].startswith("batch-29~")
    near = lake.read_batches(spark, path, "id long", (295, 299))
    assert {r.id for r in near.where("id >= 295").collect()} == set(range(295, 300)) and near.count() < 300


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/t"
    for i in range(4):
        lake.append_batch(spark.range(i, i + 1), path, str(i))
    touch = lake.touch

    def stop(session, file, text=""):
        if f"/{lake.MERGES}/" in file:
            raise RuntimeError("stopped")
        touch(session, file, text)

    monkeypatch.setattr(lake, "touch", stop)
    with pytest.raises(RuntimeError):
        lake.merge_batches(spark, path, "id long", at_once=2)
    monkeypatch.undo()
    assert lake.read_batches(spark, path, "id long").count() == 4
    assert lake.merge_batches(spark, path, "id long", at_once=2) and lake.read_batches(spark, path, "id long").count() == 4


def test_streams_give_the_same_result_over_merged_batches(spark, odd, tmp_path, monkeypatch):
    events = spark.read.parquet(f"{odd}/view_ratings.parquet")
    events.repartitionByRange(7, "received_at").write.parquet(f"{tmp_path}/landed")
    want = sorted(map(tuple, S.running_ratings(spark, f"{tmp_path}/landed", f"{tmp_path}/plain").collect()))
    monkeypatch.setattr(lake, "MERGED_AT_ONCE", 2)
    got = sorted(map(tuple, S.running_ratings(spark, f"{tmp_path}/landed", f"{tmp_path}/merged").collect()))
    assert lake.batch_folders(spark, f"{tmp_path}/merged/events")[0] > 0 and [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in want])


@pytest.mark.parametrize("stream", [S.ingest, S.late_quarantine, S.hourly_views, S.running_ratings])
def test_many_small_files_take_few_steps(spark, odd, tmp_path, stream):
    events = spark.read.parquet(f"{odd}/view_ratings.parquet").limit(300)
    events.repartition(20).write.parquet(f"{tmp_path}/landed")
    stream(spark, f"{tmp_path}/landed", f"{tmp_path}/job").collect()
    table = f"{tmp_path}/job/events"
    assert len(lake.committed_batches(spark, table)) <= S.BATCHES_PER_RUN
    held = lake.read_batches(spark, table, S.EVENT_SCHEMA)
    assert held.count() == held.select("event_id").distinct().count() == events.select("event_id").distinct().count()


def test_sums_keep_only_the_columns_they_need(spark, odd, tmp_path):
    for stream, column in ((S.hourly_views, "event_time"), (S.running_ratings, "rating")):
        job = f"{tmp_path}/{column}"
        stream(spark, f"{odd}/view_ratings.parquet", job)
        folder = next(iter(lake.committed_batches(spark, f"{job}/events").values()))
        assert set(spark.read.parquet(folder).columns) == {"event_id", "received_at", "show_id", column}


def test_late_events_keep_their_values(spark):
    # Made-up events, each two days older than the one before; "not a number" must stay apart from no rating.
    rows = spark.range(4).selectExpr(
        "id AS event_id", "id AS user_id", "'s' AS show_id", "CASE id WHEN 1 THEN double('NaN') WHEN 3 THEN 2.5D END AS rating",
        "timestamp_seconds(1700000000 - id * 172800) AS event_time", "timestamp_seconds(1700000000 + id) AS received_at", "'tv' AS device",
    )
    late = {r.event_id: r.rating for r in S.split_late(rows, None)[1].collect()}
    assert set(late) == {1, 2, 3} and str(late[1]) == "nan" and late[2] is None and late[3] == 2.5
