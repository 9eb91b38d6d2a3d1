"""Skew-safe equi-joins.

A join key held by a large share of the rows sends all of them to one task. Two measures
keep such joins balanced without changing their result:

* **Copies are folded first.** Identical rows are grouped with a multiplicity before the
  shuffle (``fold_copies``) and expanded again after the join (``unfold_copies``), so a
  key whose rows are mostly copies costs one row per distinct row.
* **Hot keys are salted.** Keys whose row count on the left side passes a threshold are
  found with an aggregate; their left rows are spread over several salts by a hash of the
  row, and the matching right rows are replicated once per salt. Every left row still
  meets every right row of its key exactly once, so inner, left-outer, semi and anti
  joins give the same rows as the plain join. The hot-key list holds the ``MOST_HOT_KEYS`` heaviest
  keys at most and is broadcast. A key past that bound has less than one row in ``MOST_HOT_KEYS`` of the
  table, so it can't weigh on one task. Rows with a NULL key match nothing and are spread by their content.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "_copies"
SALT = "_salt"
SALTS = "_salts"
COPIES_PER_CHUNK = 100_000
MOST_HOT_KEYS = 100_000
NULL_SALTS = 1 << 16


def fold_copies(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """One row per distinct row, with the number of copies in ``weight``.

    The aggregation combines map-side, so a row repeated a billion times is shuffled as a
    handful of partial counts.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def unfold_copies(df: DataFrame, weight: str | Sequence[str] = WEIGHT, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Expand rows back to their multiplicity (the product of the ``weight`` columns).

    A row with many copies is first cut into chunks of at most ``chunk`` copies, which are dealt over the tasks, so neither
    a row nor a task ever holds all copies of one row. Rows with fewer copies stay where they are.
    """
    weights = [weight] if isinstance(weight, str) else list(weight)
    n = None
    for w in weights:
        n = F.col(w) if n is None else n * F.col(w)
    keep = [c for c in df.columns if c not in weights]
    copies = lambda rows: rows.select(*keep, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one")).drop("_one")
    counted = df.withColumn("_n", n.cast("long"))
    many = counted.where(F.col("_n") > chunk)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(chunk).cast("long")))
    chunks = many.select(*keep, "_n", starts.alias("_start")).withColumn("_n", F.least(F.col("_n") - F.col("_start"), F.lit(chunk)))
    # A fixed number of partitions, as adaptive execution would join these small rows again before they expand.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = chunks.repartition(tasks, F.xxhash64(F.col("_start"), *keep)).drop("_start")
    return copies(counted.where(F.col("_n") <= chunk)).unionByName(copies(dealt))


def hot_keys(
    df: DataFrame,
    on: Sequence[str],
    rows_per_salt: int,
    max_hot_keys: int = MOST_HOT_KEYS,
) -> DataFrame:
    """Keys of ``df`` holding more than ``rows_per_salt`` rows, with their salt counts.

    At most ``max_hot_keys`` keys (the heaviest) are returned, gathered on the driver and
    handed back as a small DataFrame suitable for broadcasting.
    """
    spark = df.sparkSession
    heavy = (
        df.dropna(subset=on).groupBy(*on)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > rows_per_salt)
        .orderBy(F.col("_n").desc())
        .limit(max_hot_keys)
        .select(*on, F.ceil(F.col("_n") / F.lit(rows_per_salt)).cast("int").alias(SALTS))
    )
    rows = heavy.collect()
    schema = heavy.schema
    return spark.createDataFrame(rows, schema)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 200_000,
    max_hot_keys: int = MOST_HOT_KEYS,
) -> DataFrame:
    """``left.join(right, on, how)`` with the hot keys of ``left`` spread over salts.

    ``how`` may be inner, left (outer), left_semi or left_anti. The salt for a left row is
    a hash of its whole content, so it is the same when a task is re-run.
    """
    on = list(on)
    hot = F.broadcast(hot_keys(left, on, rows_per_salt, max_hot_keys))
    left_cols = left.columns
    salted_left = (
        left.join(hot, on, "left")
        .withColumn(
            SALT,
            F.when(
                F.col(SALTS).isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.col(SALTS)),
            )
            .when(reduce(lambda a, b: a | b, (F.col(c).isNull() for c in on)), F.pmod(F.xxhash64(*left_cols), F.lit(NULL_SALTS)))
            .otherwise(F.lit(0)).cast("int"),
        )
        .drop(SALTS)
    )
    salted_right = (
        right.join(hot, on, "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(F.col(SALTS).isNotNull(), F.sequence(F.lit(0), F.col(SALTS) - 1)).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop(SALTS)
    )
    return salted_left.join(salted_right, on + [SALT], how).drop(SALT)
