"""Find and mask personal data: fixed patterns, and identifiers found through their contexts.

Fixed patterns give e-mail addresses, IP addresses, card and phone numbers. Those hits are
seeds of a bootstrap: the two words before a hit are a lexical pattern, and patterns and
the identifiers after them form a graph. Scores go back and forth over the graph: a pattern
is trusted as far as what follows it is known to be personal, an identifier as far as its
patterns are trusted. So identifiers found after one pattern make a second one trusted, which
finds more. Trusted patterns then mark identifiers that no fixed pattern covers.

Places count code points, ends are exclusive. All steps are built-in expressions and joins.
A null text counts as empty and has no spans. Rows may repeat; each is searched. An empty table
gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import saved

KINDS = ("email", "ip", "card", "phone", "other")
OTHER = KINDS.index("other")
# Possessive repeats and look-behinds keep the search linear in the text; the matches are
# the leftmost ones of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 64
ROUNDS = 20
SETTLED = 0.01
MIN_SEEDS = 3
MIN_INFLUENCE = 0.5
MIN_TRUST = 0.7
MASKS = {kind: f"<{kind}>" for kind in KINDS}


def _holds(text: Column, kind: str) -> Column:
    """Quick test that spares most texts the search for ``kind``."""
    return {"email": text.contains("@"), "phone": text.contains("+"), "other": text.rlike("[0-9@]")}.get(kind, text.rlike("[0-9]"))


def _valid(kind: Column | str, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    card, phone = F.regexp_replace(value, "[ -]", ""), F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.when(F.length(card).between(16, 19), F.call_function("luhn_check", card)).otherwise(False),
        "phone": F.length(phone).between(8, 15),
    }
    if isinstance(kind, str):
        return checks.get(kind, F.lit(True))
    out = F.lit(True)
    for name, check in checks.items():
        out = F.when(kind == KINDS.index(name), check).otherwise(out)
    return out


def _parts(text: Column, kind: str, merge) -> Column:
    """``merge(gap, match)`` over the matches of ``kind`` and the text before each; the last gap has no match."""
    pattern = F.lit(PATTERNS[kind])
    return F.zip_with(F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0)), merge)


def _matches(docs: DataFrame, text: str) -> DataFrame:
    """Every match in every text: ``row_id``, ``kind``, ``start``, ``end``, ``value`` and ``before``."""
    t = F.col(text)

    def hits(k: int, kind: str) -> Column:
        def hit(gap: Column, value: Column) -> Column:
            before = F.right(gap, F.lit(CONTEXT_CHARS + 1))
            return F.struct(F.lit(k).alias("kind"), F.length(gap).alias("gap"), before.alias("before"), value.alias("value"))

        def with_context(parts: Column) -> Column:
            """Text before a match goes on across earlier matches; each of those and its gap have two characters or more."""

            def whole(h: Column, i: Column) -> Column:
                n = F.least(i, F.lit(CONTEXT_CHARS // 2 + 1))
                earlier = F.transform(F.slice(parts, i - n + 1, n), lambda e: F.concat(e["before"], e["value"]))
                longer = F.right(F.concat(F.array_join(earlier, ""), h["before"]), F.lit(CONTEXT_CHARS + 1))
                short = (F.length(h["before"]) <= CONTEXT_CHARS) & (i > 0)
                return h.withField("before", F.when(short, longer).otherwise(h["before"]))

            return F.transform(F.filter(parts, lambda h: h["value"].isNotNull()), whole)

        # The array binds the parts to a name, so they are found once and not once per match.
        return F.when(_holds(t, kind), F.get(F.transform(F.array(_parts(t, kind, hit)), with_context), F.lit(0)))

    found = [hits(k, kind) for k, kind in enumerate(KINDS)]
    empty = F.array().cast("array<struct<kind:int,gap:int,before:string,value:string>>")
    return docs.withColumn("hits", F.concat(*(F.coalesce(f, empty) for f in found)))


def _context(before: Column) -> Column:
    """The last two words before a match in lower case; null if there are not two."""
    line = F.translate(before, "\n\t\r", "   ")
    # Only a longer text can have lost the beginning of its first word.
    uncut = F.when(F.length(line) > CONTEXT_CHARS, F.regexp_replace(line, "^[^ ]+", "")).otherwise(line)
    words = F.split(F.lower(F.trim(uncut)), " +")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def _uncovered(places: DataFrame) -> DataFrame:
    """Candidates that no valid fixed match overlaps."""
    fixed = F.col("kind") < OTHER
    # Both frames grow row by row, so a text with very many matches takes linear time.
    so_far = lambda order: Window.partitionBy("row_id").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max(F.when(fixed, F.col("end"))).over(so_far(F.col("start").asc()))
    after = F.min(F.when(fixed, F.col("start"))).over(so_far(F.col("start").desc()))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return places.withColumn("_free", free).where((F.col("kind") == OTHER) & F.col("_free")).drop("_free")


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns (``context``) that nearly always precede personal data, with their ``trust``.

    ``seen`` has context, value and known (1 for a value that a fixed pattern found). Values that a supported pattern
    finds support other patterns in the next round, until no trust changes by more than ``SETTLED``.
    """
    pairs = seen.where("context is not null").groupBy("context", "value").agg(F.max("known").cast("double").alias("known"))
    # A pattern with fewer values can never have enough support.
    sizes = pairs.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_SEEDS)
    graph = saved(pairs.join(sizes, "context"), "patterns")
    score, last = graph.withColumn("score", F.col("known")), None
    for _ in range(ROUNDS):
        support = score.where("score > 0").groupBy("context").agg(F.sum("score").alias("support"), F.first("n").alias("n"))
        trust = support.select("context", "support", (F.col("support") / (F.col("n") + 1)).alias("trust"))
        trust = saved(trust.where((F.col("support") >= MIN_SEEDS) & (F.col("trust") >= MIN_INFLUENCE)).drop("support"), "trust")
        if last is not None:
            both = trust.join(last.withColumnRenamed("trust", "before"), "context", "full")
            change = F.abs(F.coalesce("trust", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
            if both.where(change > SETTLED).isEmpty():
                break
        last = trust
        values = graph.join(trust, "context").groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("belief"))
        believed = F.coalesce(F.col("belief") * F.col("belief"), F.lit(0.0))
        score = graph.join(values, "value", "left").withColumn("score", F.greatest("known", believed))
    return trust.where(F.col("trust") >= MIN_TRUST)


def personal_spans(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(documents, spans): the written rows of ``docs`` without text, and all spans by ``row_id``.

    Spans have ``kind`` (its place in ``KINDS``), ``start`` and ``end``.
    """
    others = [c for c in docs.columns if c != text]
    rows = saved(_matches(docs, text).select(F.monotonically_increasing_id().alias("row_id"), *others, "hits"), "matches")
    each = rows.select("row_id", F.posexplode("hits").alias("n", "hit")).select("row_id", "n", "hit.*")
    done = F.sum(F.col("gap").cast("long") + F.length("value")).over(Window.partitionBy("row_id", "kind").orderBy("n"))
    places = each.withColumn("end", done).withColumn("start", F.col("end") - F.length("value")).where(_valid(F.col("kind"), F.col("value")))
    # An identifier is a word without the punctuation around it.
    opening, closing = F.lit("([{<\"'"), F.lit(".,;:!?)]}>\"'")
    other = F.col("kind") == OTHER
    places = places.withColumn("value", F.when(other, F.rtrim("value", closing)).otherwise(F.col("value")))
    places = places.withColumn("end", F.when(other, F.col("start") + F.length("value")).otherwise(F.col("end")))
    places = places.withColumn("value", F.when(other, F.ltrim("value", opening)).otherwise(F.col("value")))
    places = places.withColumn("start", F.when(other, F.col("end") - F.length("value")).otherwise(F.col("start")))
    places = saved(places.select("row_id", "kind", "start", "end", "value", _context(F.col("before")).alias("context")), "places")
    fixed, free = places.where(F.col("kind") < OTHER), saved(_uncovered(places), "candidates")
    seen = fixed.select("context", "value", F.lit(1).alias("known")).unionByName(free.select("context", "value", F.lit(0).alias("known")))
    new = free.join(trusted_patterns(seen), "context")
    spans = fixed.select("row_id", "kind", "start", "end").unionByName(new.select("row_id", "kind", "start", "end"))
    return rows.drop("hits"), spans


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the fixed spans, and all spans as text."""
    rows, spans = personal_spans(docs.select(F.col("doc_id").cast("long"), "text"))
    by_row = spans.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    all_spans = rows.join(by_row, "row_id", "left").withColumn("spans", F.coalesce("spans", empty))

    def count(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")

    counts = [count(k) for k in range(len(KINDS))]
    fixed = spans_text(F.filter("spans", lambda s: s["kind"] < OTHER))
    return all_spans.select("doc_id", *counts[:OTHER], F.sha2(fixed, 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), counts[OTHER])


def _mask_fixed(text: Column, kind: str) -> Column:
    def piece(gap: Column, value: Column) -> Column:
        shown = F.when(value.isNotNull() & _valid(kind, value), F.lit(MASKS[kind])).otherwise(F.coalesce(value, F.lit("")))
        return F.concat(gap, shown)

    def mask(t: Column) -> Column:
        return F.when(_holds(t, kind), F.array_join(_parts(t, kind, piece), "")).otherwise(t)

    # The array binds the text to a name: one kind's result enters the next once, not once per use.
    return F.get(F.transform(F.array(text), mask), F.lit(0))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the name of its kind, as ``<email>``."""
    keyed = docs.select(F.sha2("text", 256).alias("key"), "text")
    rows, spans = personal_spans(keyed)
    found = spans.where(F.col("kind") == OTHER).join(rows, "row_id").groupBy("key")
    found = saved(found.agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_found")), "found")
    # The row travels as one struct, so that no column of the input can clash with those added here.
    df = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"), F.sha2("text", 256).alias("key")).join(found, "key", "left")
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    step = lambda acc, s: F.struct(s["end"].alias("at"), F.concat(acc["out"], cut(acc["at"], s["start"]), F.lit(MASKS["other"])).alias("out"))
    whole = F.aggregate("_found", start, step, lambda acc: F.concat(acc["out"], cut(acc["at"], F.length(text).cast("long"))))
    df = df.withColumn("text", F.when(F.col("_found").isNotNull(), whole).otherwise(text))
    for kind in KINDS[:OTHER]:
        df = df.withColumn("text", _mask_fixed(F.col("text"), kind))
    return df.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
