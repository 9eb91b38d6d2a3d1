import math
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.operators import clean as C
from marquee.operators import titles as T
from marquee.sources.raw import read_csv, read_tsv
from tests.fixtures import write_fixture_files


@pytest.fixture(scope="module")
def raw_tables(spark):
    paths = write_fixture_files(tempfile.mkdtemp(prefix="marquee-fixtures-"))
    return (
        read_tsv(spark, paths["basics.tsv"]),
        read_tsv(spark, paths["ratings.tsv"]),
        read_csv(spark, paths["catalog.csv"]),
    )


def test_readers_bind_by_name_and_keep_quotes(raw_tables):
    basics, ratings, catalog = raw_tables
    assert basics.count() == 8 and ratings.count() == 8 and catalog.count() == 9
    row = basics.filter(F.col("tconst") == "tt7").first()
    assert row["primaryTitle"] == '"Open Quote' and row["startYear"] == "2005"
    s10 = catalog.filter(F.col("show_id") == "s10").first()
    assert s10["title"] == "CAFÉ, LATE" and s10["extra"] == 'say "hi",\ntwice'


def test_gzipped_tsv_reads_like_plain(spark):
    import gzip
    import os

    from tests.fixtures import BASICS_TSV

    folder = tempfile.mkdtemp(prefix="marquee-gz-")
    path = os.path.join(folder, "basics.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(BASICS_TSV)
    df = read_tsv(spark, path)
    assert df.count() == 8 and df.filter(F.col("startYear").isNull()).count() == 1


def test_cleaning_drops_and_types(raw_tables):
    basics, ratings, catalog = raw_tables
    b = {r["tconst"]: r for r in C.clean_basics(basics).collect()}
    assert sorted(b) == ["tt1", "tt2", "tt4", "tt5", "tt6", "tt7", "tt8"]
    assert b["tt6"]["startYear"] is None and b["tt7"]["primaryTitle"] == '"Open Quote'
    r = {x["tconst"]: x for x in C.clean_ratings(ratings).collect()}
    assert "tt7" not in r and "tt9" in r and len(r) == 7
    c = {x["show_id"]: x for x in C.clean_catalog(catalog).collect()}
    assert sorted(c) == ["s1", "s10", "s2", "s3", "s4", "s5", "s8"]
    assert c["s3"]["date_added"] is None and c["s5"]["date_added"] is None
    assert str(c["s4"]["date_added"]) == "2017-08-04" and c["s5"]["release_year"] is None
    assert c["s4"]["rating"] is None


def test_rank_titles_fixture_rows(raw_tables):
    basics, ratings, catalog = raw_tables
    ranked = T.rank_titles(C.clean_basics(basics), C.clean_ratings(ratings), C.clean_catalog(catalog)).collect()
    got = [(r["title"], round(r["averageRating"], 4), r["numVotes"], round(r["recommend_score"], 6),
            r["release_year"], r["rating"], r["genres"]) for r in ranked]
    assert got == [
        (" BLUE HARBOR ", 8.1, 999, 15.007756, 1999, "PG-13", "Drama,Crime"),
        ("CAFÉ, LATE", 7.5, 99, 12.10517, 2010, "PG", "Romance"),
        (" BLUE HARBOR ", 6.5, 9, 8.802585, 1999, "PG-13", "Comedy"),
        ("Bad Year", 6.5, 9, 8.802585, None, "R", "Horror"),
        ("Zero Votes", 7.0, 0, 7.0, 2020, None, "Short"),
    ]


def test_top_n_ties_at_the_cut(raw_tables):
    basics, ratings, catalog = raw_tables
    ranked = T.match_ranked(T.rated_titles(C.clean_basics(basics), C.clean_ratings(ratings)), C.clean_catalog(catalog))
    top = T.top_n(ranked, 3).collect()
    assert [r["position"] for r in top] == [1, 2, 3]
    assert top[2]["title"] == " BLUE HARBOR " and top[2]["genres"] == "Comedy"


def test_score_guards(spark):
    df = spark.createDataFrame([(8.1, 999), (7.0, -3), (None, 5), (5.0, 2147483647)], "r float, v int")
    from marquee.functions.scoring import recommend_score

    got = [x[0] for x in df.select(recommend_score("r", "v")).collect()]
    assert got[1] is None and got[2] is None
    assert math.isclose(got[0], 8.100000381469727 + math.log(1000))
    assert math.isclose(got[3], 5.0 + math.log(2147483648.0))


def test_salted_title_match_equals_plain_match(spark):
    from collections import Counter

    from tests.conftest import data_dir

    folder = data_dir("odd")
    basics = C.clean_basics(spark.read.parquet(folder + "/title_basics.parquet"))
    ratings = C.clean_ratings(spark.read.parquet(folder + "/title_ratings.parquet"))
    catalog = C.clean_catalog(spark.read.parquet(folder + "/catalog_titles.parquet"))
    rated = T.rated_titles(basics, ratings)
    salted = Counter(tuple(r) for r in T.match_ranked(rated, catalog, rows_per_salt=2).collect())
    plain = Counter(tuple(r) for r in T.match_ranked(rated, catalog).collect())
    assert salted == plain and sum(plain.values()) > 0
