"""Dense, deterministic integer ids.

Factorization needs ids in a dense 32-bit range, and a data team needs the same id for
the same key however the input was split. A global ``row_number`` would run in one task
and a label dictionary would sit on the driver, so ids are assigned the distributed way:

1. range-partition and sort the keys by the requested order (``orderBy``),
2. tag each row with its partition and position inside the partition
   (``monotonically_increasing_id`` after the sort), and materialize that once with a
   reliable ``checkpoint`` so the sampled range bounds are never recomputed,
3. count rows per partition (one small row per partition), turn the counts into start
   offsets on the driver, broadcast them and add them to the in-partition positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.lake import checkpoint_root

INT32_MAX = 2**31 - 1
_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: Sequence[Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order`` (which must be a total order).

    Raises ``OverflowError`` when the ids would leave the 32-bit range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted(
        (r["_p"], r["_n"]) for r in tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], start
    for p, n in counts:
        offsets.append((int(p), int(running)))
        running += int(n)
    if running - 1 > INT32_MAX:
        raise OverflowError(f"{running - start} keys do not fit 32-bit ids starting at {start}")
    off = spark.createDataFrame(offsets, "_p long, _off long")
    out = tagged.join(F.broadcast(off), part == F.col("_p"), "inner")
    return out.withColumn(name, (F.col("_off") + local).cast("int")).drop("_mid", "_p", "_off")
