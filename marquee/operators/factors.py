"""Matrix factorization: fitting, errors, and factors for new viewers.

Training uses Spark MLlib's ALS (alternating least squares, Zhou et al. 2008) with a fixed
seed. Keys are mapped to dense 32-bit indexes first (``operators.ids``), because ALS needs
them and viewer ids are 64-bit. ``operators.toplists`` finds the best items by the learned factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ids import dense_index
from marquee.operators.toplists import top_lists
from marquee.sources.lake import checkpoint_root

FACTOR_DEFAULTS = {"rank": 10, "maxIter": 10, "regParam": 0.1, "seed": 42}


def index_keys(rows: DataFrame, key: str, index: str) -> DataFrame:
    """Dictionary of the distinct non-NULL ``key`` values to dense indexes in key order."""
    keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    return dense_index(keys, [F.col(key).asc()], index)


def fit_factors(
    training: DataFrame,
    user: str = "user_index",
    item: str = "item_index",
    rating: str = "rating",
    implicit: bool = False,
    alpha: float = 1.0,
    num_blocks: int | None = None,
    **params,
) -> ALSModel:
    """Fit non-negative ALS on (user index, item index, rating) rows.

    Defaults: rank 10, 10 iterations, regularization 0.1, seed 42. Users and items are cut
    into ``num_blocks`` blocks each, by default one per two cores and at least 10; the start
    values, and so the last digits of a fit, depend on that number. The session's
    checkpoint folder cuts the iteration lineage every 10 iterations.
    """
    checkpoint_root(training.sparkSession)
    settings = dict(FACTOR_DEFAULTS)
    settings.update(params)
    als = ALS(
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        nonnegative=True,
        implicitPrefs=implicit,
        alpha=alpha,
        coldStartStrategy="drop",
        checkpointInterval=10,
        **settings,
    )
    blocks = num_blocks or max(10, training.sparkSession.sparkContext.defaultParallelism // 2)
    return als.setNumUserBlocks(blocks).setNumItemBlocks(blocks).fit(training)


def keyed_factors(model: ALSModel, users: DataFrame, items: DataFrame,
                  user_key: str, item_key: str) -> tuple[DataFrame, DataFrame]:
    """User and item factors keyed by the original ids: (key, features)."""
    uf = model.userFactors.join(users, F.col("id") == F.col("user_index")).select(user_key, "features")
    itf = model.itemFactors.join(items, F.col("id") == F.col("item_index")).select(item_key, "features")
    return uf, itf


def dot(a: str, b: str):
    """Dot product of two equal-length float arrays, as a double."""
    return F.aggregate(
        F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def rmse(predictions: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: root mean square error of ``prediction`` against ``label``."""
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


# ---------------------------------------------------------------------------
# Recommendations from the catalog alone.

CATALOG_ROW_ORDER = ("show_id", "title", "type", "release_year", "date_added", "rating", "duration", "listed_in")


def catalog_recommendations(catalog: DataFrame, k: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(recommendations, item dictionary) from a cleaned catalog with one invented user per row.

    Each row with a show_id is one user, numbered 0 to n-1 by its columns in order
    (NULLs last); it rates its own show 1.0. Items are the distinct show ids numbered by
    descending row count, ties by show_id. The recommendations hold, per user,
    ``min(k, items)`` (item_id, rating) structs, best first; seen items are not excluded.
    """
    rows = catalog.filter(F.col("show_id").isNotNull())
    users = dense_index(rows, [F.col(c).asc_nulls_last() for c in CATALOG_ROW_ORDER], "user_id")
    counts = rows.groupBy("show_id").agg(F.count(F.lit(1)).alias("_n"))
    items = dense_index(counts, [F.col("_n").desc(), F.col("show_id").asc()], "item_id").select("show_id", "item_id")
    training = users.join(items, "show_id").select("user_id", "item_id", F.lit(1.0).alias("rating"))
    model = fit_factors(training, user="user_id", item="item_id", rating="rating", seed=seed)
    named = lambda factors, key: factors.select(F.col("id").alias(key), "features")
    top = top_lists(named(model.userFactors, "user_id"), named(model.itemFactors, "item_id"), k)
    rated = F.transform("top", lambda e: F.struct(e["item_id"].alias("item_id"), e["score"].cast("float").alias("rating")))
    return top.select("user_id", rated.alias("recommendations")), items


def fold_in(ratings: DataFrame, items: DataFrame, user: str, item: str, reg: float = FACTOR_DEFAULTS["regParam"]) -> DataFrame:
    """Factors (``user``, ``features``) of viewers the model was not fitted on, from their ``rating`` rows and fixed item factors.

    A viewer's factors are the non-negative vector that minimizes the squared errors plus ``reg`` times the number of ratings
    times its squared length, as in training. Only sums of products of factors are kept per viewer, which combine inside the tasks, so the number
    of ratings of one viewer doesn't matter. Ratings of items without factors are left out, and so are viewers without other ratings.
    """
    first = items.select(F.size("features").alias("n")).first()
    rank = first.n if first else 0
    x = [F.col("features")[i].cast("double") for i in range(rank)]
    squares = [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(rank) for j in range(i + 1)]
    sums = ratings.join(items, item).groupBy(user).agg(F.count("*").alias("n"), *squares, *(F.sum(x[i] * F.col("rating")).alias(f"b{i}") for i in range(rank)))
    kind = T.StructType([ratings.schema[user], T.StructField("features", T.ArrayType(T.FloatType()))])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch[name].to_numpy().astype(float)
            a = np.empty((batch.num_rows, rank, rank))
            for i in range(rank):
                for j in range(i + 1):
                    a[:, i, j] = a[:, j, i] = column(f"s{i}_{j}")
                a[:, i, i] += reg * column("n")
            found = non_negative_solutions(a, np.stack([column(f"b{i}") for i in range(rank)], axis=1))
            features = pa.ListArray.from_arrays(np.arange(0, found.size + 1, rank, dtype=np.int32), found.astype(np.float32).ravel())
            yield pa.RecordBatch.from_arrays([batch[user], features], [user, "features"])

    return sums.mapInArrow(solve, kind)


def non_negative_solutions(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9, sweeps: int = 20_000) -> np.ndarray:
    """For each positive definite ``a`` and each ``b`` the x >= 0 with the least x'ax / 2 - b'x, one coordinate at a time."""
    x = np.zeros_like(b)
    rows = np.arange(len(b))
    for _ in range(sweeps):
        if not len(rows):
            break
        own, most = x[rows], np.zeros(len(rows))
        for i in range(b.shape[1]):
            new = np.maximum(0, own[:, i] + (b[rows, i] - np.einsum("ij,ij->i", a[rows, i], own)) / a[rows, i, i])
            most = np.maximum(most, np.abs(new - own[:, i]))
            own[:, i] = new
        x[rows] = own
        rows = rows[most > tolerance]
    return x
