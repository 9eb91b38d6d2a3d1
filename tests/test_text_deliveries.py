"""Jobs that start from text files instead of Parquet."""

import csv
import datetime as dt

import pytest
from marquee.plans import titles
from marquee.plans.lake import table
from marquee.sources.lake import current_version
from marquee.sources.raw import read_csv, read_landed, read_tsv, write_csv, write_tsv


def write_lines(path, columns, rows):
    cell = lambda v: "\\N" if v is None else v
    lines = ["\t".join(columns), *("\t".join(cell(r[c]) for c in columns) for r in rows)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_files_bind_by_their_own_headers(spark, tmp_path):
    rows = [{"tconst": f"tt{i}", "averageRating": "8.1", "numVotes": "100"} for i in range(4)]
    write_lines(tmp_path / "a.tsv", ["tconst", "averageRating", "numVotes"], rows[:2])
    write_lines(tmp_path / "b.tsv", ["numVotes", "tconst", "averageRating"], rows[2:3])
    write_lines(tmp_path / "c.tsv", ["tconst", "averageRating"], rows[3:])
    got = {r.tconst: (r.averageRating, r.numVotes) for r in read_tsv(spark, str(tmp_path)).collect()}
    assert got == {"tt0": ("8.1", "100"), "tt1": ("8.1", "100"), "tt2": ("8.1", "100"), "tt3": ("8.1", None)}


def test_ranking_from_text_equals_ranking_from_parquet(spark, sf001, tmp_path):
    for name in ("title_basics", "title_ratings"):
        landed = read_landed(spark, sf001, name)
        rows, half = landed.collect(), landed.count() // 2
        (tmp_path / f"{name}.tsv").mkdir()
        write_lines(tmp_path / f"{name}.tsv" / "part-1.tsv", landed.columns, rows[:half])
        write_lines(tmp_path / f"{name}.tsv" / "part-2.tsv", landed.columns[::-1], rows[half:])
    catalog = read_landed(spark, sf001, "catalog_titles")
    with open(tmp_path / "catalog_titles.csv", "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerows([catalog.columns, *catalog.collect()])
    want, got = titles.rank_titles(spark, sf001), titles.rank_titles(spark, str(tmp_path))
    assert got.count() > 10 and got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_ranked_table_is_written_in_rank_order(spark, sf001):
    want = [r.recommend_score for r in titles.rank_titles(spark, sf001).collect()]
    saved = spark.read.parquet(current_version(spark, table(spark, sf001, "ranked")))
    files = sorted(saved.inputFiles())
    assert [r.recommend_score for f in files for r in spark.read.parquet(f).collect()] == want


def test_written_files_read_back_unchanged(spark, tmp_path):
    rows = [(" outer ", "a,b"), ('"quoted" text', "two\nlines"), (None, ""), ("x", None), ("\\", 'say ""'), ("# no comment", "a\tb")]
    given = spark.createDataFrame(rows, "b string, a string")
    write_csv(given, f"{tmp_path}/csv")
    write_csv(given.select("a", "b"), f"{tmp_path}/csv")
    assert sorted(map(str, read_csv(spark, f"{tmp_path}/csv").select("b", "a").collect())) == sorted(map(str, given.collect() * 2))
    write_tsv(given, f"{tmp_path}/tsv")
    got = {tuple(r) for r in read_tsv(spark, f"{tmp_path}/tsv").collect()}
    assert got == {(" outer ", "a,b"), (None, None), ("x", None), ("\\", 'say ""')}
