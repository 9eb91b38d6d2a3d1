import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import factors as M


def test_catalog_recommendations_shape(spark):
    rows = [("s1", "A", 1999), ("s10", "B", 2000), ("s2", "C", 2001), ("s3", "D", 2002), ("s3", "D", 2002),
            (None, "E", 2003)]
    catalog = spark.createDataFrame(rows, "show_id string, title string, release_year int").select(
        "show_id", "title", F.lit(None).cast("string").alias("type"), "release_year",
        F.lit(None).cast("date").alias("date_added"), F.lit(None).cast("string").alias("rating"),
        F.lit(None).cast("string").alias("duration"), F.lit(None).cast("string").alias("listed_in"),
    )
    recs, items = M.catalog_recommendations(catalog, k=10)
    assert {r["show_id"]: r["item_id"] for r in items.collect()} == {"s3": 0, "s1": 1, "s10": 2, "s2": 3}
    lists = {r["user_id"]: r["recommendations"] for r in recs.collect()}
    assert sorted(lists) == [0, 1, 2, 3, 4]
    for recs_of_user in lists.values():
        scores = [e["rating"] for e in recs_of_user]
        assert len(recs_of_user) == 4 and len({e["item_id"] for e in recs_of_user}) == 4
        assert scores == sorted(scores, reverse=True) and min(scores) >= 0


def test_catalog_lists_come_without_sorting_all_pairs(spark, sf001, monkeypatch):
    from marquee.operators.clean import clean_catalog

    monkeypatch.setattr(M.ALSModel, "recommendForAllUsers", None)
    catalog = clean_catalog(spark.read.parquet(f"{sf001}/catalog_titles.parquet"))
    recs, items = M.catalog_recommendations(catalog, k=3)
    assert recs.count() == catalog.where("show_id is not null").count()
    assert recs.where(f"size(recommendations) != {min(3, items.count())}").count() == 0


def _training_pairs(spark, folder):
    from marquee.operators.events import build_interactions

    return build_interactions(spark.read.parquet(folder + "/view_ratings.parquet")).collect()
