"""Titles that differ from another title in a few letters only.

Two texts within ``n`` edits of each other share at least one of ``n + 1`` pieces of either
text, moved by at most ``n`` places. Reference titles are stored under their pieces, wanted
titles look up every place where such a piece could lie, and only titles that meet on a piece
have their distance computed. No near title is missed and no table of all pairs is built.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_EDITS = 2
# A title may have one edit for each so many letters.
LETTERS_PER_EDIT = 5
KEY = ["edits", "size", "part", "piece"]


@F.pandas_udf(StringType())
def bare_form(titles: pd.Series) -> pd.Series:
    """Titles without accents: canonical decomposition less its non-spacing marks."""

    def bare(title: str | None) -> str | None:
        if title is None or title.isascii():
            return title
        return "".join(c for c in unicodedata.normalize("NFD", title) if unicodedata.category(c) != "Mn")

    return titles.map(bare)


def _pieces(size: Column, edits: Column) -> Column:
    """The ``edits + 1`` pieces of a text of ``size`` letters: (part, start from 0, letters), nearly equal in length."""
    short = F.floor(size / (edits + 1)).cast("int")
    n_short = edits + 1 - size % (edits + 1)
    return F.transform(
        F.sequence(F.lit(0), edits),
        lambda i: F.struct(
            i.alias("part"),
            (i * short + F.greatest(F.lit(0), i - n_short)).alias("start"),
            (short + F.when(i >= n_short, 1).otherwise(0)).alias("letters"),
        ),
    )


def nearest_titles(wanted: DataFrame, titles: DataFrame) -> DataFrame:
    """For each row of ``wanted`` (show_id, title, normalized_title) its nearest ``suggested_title`` rows of ``titles``.

    Near means at most ``MAX_EDITS`` edits, and one edit for ``LETTERS_PER_EDIT`` letters of the
    wanted title. All titles at the smallest distance are returned; rows without any are left out.
    """
    size = F.length("bare")
    known = titles.select("suggested_title", bare_form("suggested_title").alias("bare")).withColumn("size", size)
    # The edits that a wanted title of nearly this size may have.
    least, most = (F.least(F.lit(MAX_EDITS), F.floor(s / LETTERS_PER_EDIT)).cast("int") for s in (F.greatest(F.lit(0), F.col("size") - MAX_EDITS), F.col("size") + MAX_EDITS))
    known = known.withColumn("edits", F.explode(F.sequence(least, most)))
    known = known.select("suggested_title", F.col("bare").alias("known"), "edits", "size", F.explode(_pieces(F.col("size"), F.col("edits"))).alias("p"))
    known = known.select("suggested_title", "known", "edits", "size", "p.part", F.substring("known", F.col("p.start") + 1, F.col("p.letters")).alias("piece"))

    asked = wanted.select("show_id", "title", bare_form("normalized_title").alias("bare")).where("bare is not null")
    asked = asked.withColumn("edits", F.least(F.lit(MAX_EDITS), F.floor(size / LETTERS_PER_EDIT)).cast("int"))
    asked = asked.withColumn("size", F.explode(F.sequence(size - F.col("edits"), size + F.col("edits"))))
    asked = asked.withColumn("p", F.explode(_pieces(F.col("size"), F.col("edits"))))
    first = F.col("p.start")
    asked = asked.withColumn("at", F.explode(F.sequence(first - F.col("edits"), first + F.col("edits"))))
    asked = asked.where((F.col("at") >= 0) & (F.col("at") + F.col("p.letters") <= size))
    asked = asked.select("show_id", "title", "bare", "edits", "size", "p.part", F.substring("bare", F.col("at") + 1, F.col("p.letters")).alias("piece")).distinct()

    met = asked.join(known, KEY).withColumn("distance", F.levenshtein("bare", "known", MAX_EDITS))
    near = met.where("distance between 0 and edits").select("show_id", "title", "suggested_title", "distance").distinct()
    nearest = F.min("distance").over(Window.partitionBy("show_id", "title"))
    return near.withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
