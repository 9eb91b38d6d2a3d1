import math
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing, urls
from tests.conftest import data_dir

# Invented addresses at the edges of the rules.
URLS = [
    None, "", "no scheme", "http://", "http://org", "http://org/", "HTTP://Sub.Example.ORG/en/12?x=/es/", "x://example.org/en/2", "x://example.org/es",
    "x://example.org/es/a#b", "x://notexample.org/es/", "x://a.b.com/fr/1", "x://a.com/de/", "x://com/de/x://org/", "x://É.com/DE/", "x://org?/", "x://a..com/de/",
    "x://y\nz.com/de/\n?", "x://example.org:80/es/", "a b://c.org/#://d",
]


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


@pytest.mark.parametrize("rules", [urls.RULES, [*urls.RULES, ("com", "/de/", "allow"), ("b.com", "/", "block"), ("com", "", "block")]])
def test_verdicts_match_trying_every_rule(spark, rules):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("page_id", "url")
    pages = pages.unionByName(spark.createDataFrame([(None if i == 4 else 10**6 + i % 9, u) for i, u in enumerate(URLS)], pages.schema))
    got = urls.filter_urls(pages, urls.rules_table(spark, rules)).collect()
    want = [(r.page_id, *plain_verdict(r.url, rules)) for r in pages.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert urls.filter_urls(pages.limit(0), urls.rules_table(spark, rules)).count() == 0


def test_hosts_of_very_many_labels(spark):
    pages = spark.createDataFrame([(i, "http://" + f"a{i}." * 100_000 + "com/de/") for i in range(20)], "page_id long, url string")
    assert {r.rule for r in urls.filter_urls(pages, urls.rules_table(spark, urls.RULES)).select("rule").collect()} == {"com/de/"}


def test_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert urls.filter_urls(pages, urls.rules_table(spark, urls.RULES).limit(0)).first().verdict == "allow"


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 2.5, 40.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        want, total = [], 0.0
        for k in range(len(steps)):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
            want.append(total)
        assert steps == pytest.approx(want, abs=1e-9) and steps[-1] == pytest.approx(1.0, abs=1e-9)


def test_mix_meets_target_shares(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 30 == 0, "small").alias("source"))
    got = dict(mixing.mixed(rows, {"big": 1, "small": 3}).groupBy("source").count().collect())
    total = 21_000
    assert set(got) == {"big", "small"}
    assert abs(got["big"] - total / 4) < 5 * (total / 4) ** 0.5 and abs(got["small"] - 0.75 * total) < 5 * (0.75 * total * 21) ** 0.5
    assert dict(mixing.mixed(rows, {"big": 1, "small": 3}).groupBy("source").count().collect()) == got
    shares = {r.source: r.share for r in mixing.source_rates(rows).collect()}
    assert sum(shares.values()) == pytest.approx(1) and shares["small"] > 1 / 30


def test_mix_of_odd_rows(odd_docs):
    got = mixing.mixed(odd_docs).collect()
    known = {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert got and {(r.doc_id, r.text) for r in got} <= known and all(r.copy >= 1 for r in got)
    assert mixing.mixed(odd_docs.limit(0)).count() == 0
