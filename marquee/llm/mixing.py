"""Mix the sources of a corpus to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the characters over its present
share. A document appears as often as a Poisson draw of that mean says; the draw inverts the
distribution at a number hashed from the document, so it is the same on every run and for
every repeated task. The copies are then shuffled over the whole output.

Rows without a source count as one source. Null and empty texts have no characters and
follow the rate of their source. Equal rows are drawn alike. An empty table gives an empty
result. If ``copy`` is a column already, it is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

TEMPERATURE = 0.7


def _uniform(*cols: Column) -> Column:
    """A number in [0, 1) from the hash of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """Per source: ``chars``, target ``share`` and mean repetition ``rate``.

    With ``weights`` (any positive numbers per source) the sources named there share the output
    in that proportion and others are left out; else shares follow the present sizes to
    the power ``temperature``, which lifts small sources. The output is as large as the input.
    """
    size = F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")
    sizes = saved(docs.groupBy("source").agg(size), "sizes")
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(temperature))
        sizes = sizes.withColumn("weight", weight)
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source")
    total = sizes.where("chars > 0").agg(F.sum("chars"), F.sum("weight")).first()
    if not total[0]:
        return sizes.select("source", "chars", F.lit(0.0).alias("share"), F.lit(1.0).alias("rate"))
    share = F.when(F.col("chars") > 0, F.col("weight") / total[1]).otherwise(0.0)
    rate = F.when(F.col("chars") > 0, F.col("share") * total[0] / F.col("chars")).otherwise(1.0)
    return sizes.withColumn("share", share).select("source", "chars", "share", rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... until what remains is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])).otherwise(F.array(F.lit(1.0)))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE, seed: int = 7) -> DataFrame:
    """``docs`` with each row repeated by its draw, shuffled, and its number among them in ``copy`` (from 1)."""
    rates = source_rates(docs, weights, temperature).where("rate > 0")
    steps = saved(rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")), "rates")
    columns = [c for c in docs.columns if c != "copy"]
    draw = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = docs.join(steps, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_draw", draw)
    times = F.size(F.filter("_steps", lambda s: s <= F.col("_draw")))
    copies = rows.withColumn("_times", times).where("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    place = F.xxhash64(F.lit(seed + 1), "_draw", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place", "doc_id").select(*columns, "copy")
