"""Allow and block pages by URL rules over hosts and paths.

A rule fits its host and all subdomains when the URL's path starts with the rule's path; the
longest fitting rule decides. Each address is expanded into its host suffixes and path
prefixes. Expressions meet the rules in an equi-join on a short hash prefix, and the full
digest confirms a hit. Addresses are judged once per distinct host and beginning of path.

A null URL, or one without ``://``, has an empty host and path; no rule fits it. Pages that
no rule fits get the default verdict. Pages may repeat. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_DIGITS = 8

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table of host, path and verdict (allow or block)."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of column ``url``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(F.col("_rest"), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.expr("substring(_rest, length(host) + 1)"), r"^[^?#]*", 0)
    df = pages.withColumn("_rest", F.coalesce(rest, F.lit(""))).withColumn("host", host).withColumn("path", path)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return df.withColumn("host", F.translate("host", upper, lower)).drop("_rest")


def _hashed(df: DataFrame, expression: Column) -> DataFrame:
    return df.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, HASH_DIGITS))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` or null, and the ``verdict``.

    Of two rules of the same length the one with the longer host decides; if a rule is given
    with both verdicts, it blocks.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    pages = with_address(pages.select("page_id", "url")).drop("url").withColumn("_start", F.substring("path", 1, max([0, *lengths])))
    sites = pages.select("host", "_start").distinct()
    # Only suffixes with as many labels as some rule's host can fit, so a host of very many labels costs no more.
    labels = sorted(r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect() if r[0] and r[0] > 0)
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in labels))) if labels else F.array(F.lit(""))
    starts = F.array_distinct(F.array(*(F.substring("_start", 1, n) for n in lengths))) if lengths else F.array(F.lit(""))
    parts = sites.withColumn("_suffix", F.explode(suffixes)).withColumn("_prefix", F.explode(starts))
    parts = _hashed(parts, F.concat("_suffix", "_prefix")).select("host", "_start", "digest", "short")
    named = rules.withColumn("rule", F.concat("host", "path"))
    order = F.struct(F.length("rule"), F.length("host"), F.col("verdict") == "block", "rule", "verdict").alias("best")
    named = _hashed(named, F.col("rule")).select(F.col("digest").alias("rule_digest"), "short", order)
    hits = parts.join(named, "short").where(F.col("digest") == F.col("rule_digest"))
    best = hits.groupBy("host", "_start").agg(F.max("best").alias("best"))
    return pages.join(best, ["host", "_start"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
