"""Quality rules for documents: counts per text, fixed rules, and robust outliers per language and source.

Every text is measured by built-in expressions. Documents that pass the fixed rules are then
compared with their peers, the documents of the same language and source: a minimum
covariance determinant estimate gives the centre and spread of the bulk of each peer group,
and a document far from it by Mahalanobis distance is rejected. The compared statistics are
rates (word length, symbols, capitals and punctuation per word), drawn towards their median over
all compared documents for short texts, so neither a long nor a short document is an outlier for its length.

A null text has no words and fails the fixed rules. Null languages or sources are peers of
each other. Documents with fewer than ``MIN_PEERS`` peers are compared with all documents of
their language, or if those are too few, with all documents; if even those are, only the fixed rules decide.
Outliers are found as long as they are under half of such a group. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

MIN_PEERS = 200
BULK = 0.5
STEPS = 3
PULL_WORDS = 60
# Smallest spread of each compared rate, so that peers who all agree do not make every other value an outlier.
FLOOR = 0.06
# Squared distance, scaled to the chi-squared median of four dimensions, beyond which a document is rejected.
MAX_DISTANCE = 120.0
MEDIAN_CHI2 = 3.357

WORD = r"[^\x20\x09-\x0D]+"
RATES = ("word_chars", "n_symbols", "n_capitals", "n_marks")
DIMS = range(len(RATES))
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _sum(cols) -> Column:
    return reduce(lambda a, b: a + b, cols)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``STATS`` and ``base_failed``; columns of these names are replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns(
        {"_words": F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), "_lines": F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))}
    )
    words = F.col("_words")
    following = [lambda i, k=k: F.get(words, i + k) for k in range(1, WINDOW_WORDS)]
    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    df = df.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long"),
            "n_marks": F.regexp_count(t, F.lit(r"\p{Punct}")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.transform(heads, lambda w, i: F.xxhash64(w, *(f(i) for f in following))),
        }
    ).drop("_words", "_lines")
    # Only texts with a repeated window sort their windows to find which words those cover.
    some = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(some, placed)).drop("_windows")
    p = F.col("_placed")
    twice = lambda e, k: F.coalesce(F.get(p, k - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == e["h"], F.lit(False))
    df = df.withColumn("_at", F.sort_array(F.transform(F.filter(p, twice), lambda e: e["i"]))).drop("_placed")
    at = F.col("_at")
    covered = F.transform(at, lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS))))
    repeats = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    df = df.withColumn("n_repeat_words", repeats).drop("_at")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed)


def usual_rates(df: DataFrame) -> list[float]:
    """Median of each rate per word over the documents of ``df``."""
    middle = df.where("n_words > 0").agg(*(F.percentile_approx(F.col(c) / F.col("n_words"), 0.5) for c in RATES)).first()
    return [m or 0.0 for m in middle]


def _with_rates(df: DataFrame, usual: list[float]) -> DataFrame:
    """Add ``x0`` to ``x3``, the compared rates per word on a scale where their spread is even; short texts are drawn to ``usual``."""
    rate = [(F.col(c) + PULL_WORDS * u) / (F.col("n_words") + PULL_WORDS) for c, u in zip(RATES, usual)]
    return df.withColumns({f"x{i}": F.sqrt(r) for i, r in enumerate(rate)})


def _distance(df: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance under centre ``m*`` and Cholesky factor ``l**``."""
    z: list[Column] = []
    for i in DIMS:
        df = df.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - _sum([F.lit(0.0), *(F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i))])) / F.col(f"l{i}{i}"))
        z.append(F.col(f"z{i}"))
    return df.withColumn("d2", _sum(c * c for c in z)).drop(*(f"z{i}" for i in DIMS))


def _cholesky(df: DataFrame) -> DataFrame:
    """Replace covariance columns ``c**`` (lower triangle) by their Cholesky factor ``l**``."""
    for i in DIMS:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - _sum([F.lit(0.0), *(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))])
            if i == j:
                df = df.withColumn(f"l{i}{i}", F.sqrt(F.greatest(rest, F.lit(FLOOR**2))))
            else:
                df = df.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}"))
    return df.drop(*(f"c{i}{j}" for i in DIMS for j in range(i + 1)))


def _peers(df: DataFrame, lang: str, source: str) -> DataFrame:
    """For each language and source (``of_lang``, ``of_source``), the group to compare with (``peers``) and all ``groups`` it is in."""
    by = (F.col(lang).alias("of_lang"), F.col(source).alias("of_source"))
    counts = saved(df.groupBy(*by).agg(F.count("*").alias("n")), "counts")
    pooled = counts.groupBy(F.col("of_lang").alias("pool_lang")).agg(F.sum("n").alias("pool"))
    # A null leaves no trace in the JSON text, so the two kinds of names need different beginnings.
    own, language = F.to_json(F.struct("of_lang", "of_source")), F.concat(F.lit("language "), F.to_json(F.struct("of_lang")))
    name = F.when(F.col("n") >= MIN_PEERS, own).when(F.col("pool") >= MIN_PEERS, language).otherwise("all")
    joined = counts.join(pooled, F.col("of_lang").eqNullSafe(F.col("pool_lang")))
    return joined.select("of_lang", "of_source", name.alias("peers"), F.array(own, language, F.lit("all")).alias("groups"))


def bulk_estimates(rates: DataFrame) -> DataFrame:
    """Centre and spread of the bulk of each group in ``peers`` over ``x0`` to ``x3``.

    Starts from medians and quartiles; each step keeps the nearest ``BULK`` of the rows and
    takes their mean and covariance, which lowers the covariance determinant. Rows meet in
    partial aggregates only. ``scale`` brings squared distances to the chi-squared median.
    """
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in DIMS]
    first = rates.groupBy("peers").agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= MIN_PEERS)
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOOR))
    params = first.select(
        "peers",
        *(F.col(f"q{i}")[1].alias(f"m{i}") for i in DIMS),
        *((spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in DIMS for j in range(i + 1)),
    )
    for step in range(STEPS + 1):
        params = saved(params, "estimates")
        near = _distance(rates.join(params, "peers"))
        cut = near.groupBy("peers").agg(F.percentile_approx("d2", [BULK, 0.5], 1000).alias("cut"))
        if step == STEPS:
            scale = F.lit(MEDIAN_CHI2) / F.greatest(F.col("cut")[1], F.lit(MEDIAN_CHI2 / 4))
            return saved(params.join(cut.select("peers", scale.alias("scale")), "peers"), "estimates")
        cut = saved(cut, "cuts")
        bulk = near.join(cut, "peers").where(F.col("d2") <= F.col("cut")[0])
        params = _cholesky(
            bulk.groupBy("peers").agg(
                *(F.avg(f"x{i}").alias(f"m{i}") for i in DIMS),
                *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in DIMS for j in range(i + 1)),
            )
        )
    raise AssertionError


def judged(stats: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance`` (squared, null without enough peers) and ``kept`` to written, measured documents."""
    same = F.col(lang).eqNullSafe(F.col("of_lang")) & F.col(source).eqNullSafe(F.col("of_source"))
    compared = stats.where("not base_failed")
    usual = usual_rates(compared)
    peers = saved(_peers(compared, lang, source), "peers")
    # Only groups that some documents are compared with get an estimate.
    members = peers.select("of_lang", "of_source", F.explode("groups").alias("peers")).join(peers.select("peers").distinct(), "peers")
    rates = _with_rates(compared, usual).join(members, same).select("peers", *(f"x{i}" for i in DIMS))
    model = saved(peers.drop("groups").join(bulk_estimates(saved(rates, "rates")), "peers", "left").drop("peers"), "model")
    out = _with_rates(stats, usual).join(model, same, "left")
    out = _distance(out).withColumn("distance", F.col("d2") * F.col("scale"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return out.select(*(stats[c] for c in stats.columns), "distance", kept.alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the measured counts, and the verdict of every document."""
    stats = measured(docs.select(F.col("doc_id").cast("long"), "lang", "source", "text")).drop("text")
    return judged(saved(stats, "measured"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns as they came."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    kept = judged(saved(measured(rows, "row.text"), "measured"), "row.lang", "row.source").where("kept")
    return kept.select("row.*")
