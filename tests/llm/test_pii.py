import hashlib
import random
import re

from marquee.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented identifiers at the edges of the patterns.
EDGES = [
    "a@b.c", "x a@b@c.d e@f.g.h%i@j.k", "1.2.3.4.5.6.7.8", "256.1.1.1 001.02.3.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (555) 010-9999.", "+1 ((( +44 20 7946 0018", "é😀 a.b@c-d.ee 10.0.0.1", "4111111111111111" * 3, "a@b.c" * 5, "1 " * 4000, "x@" * 3000, "+" * 999 + "12345678", None, "",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_fixed_patterns_match_a_plain_search(spark, documents, odd_docs):
    edges = spark.createDataFrame(list(enumerate(EDGES)), "doc_id long, text string")
    for docs in (edges, documents, odd_docs):
        texts = docs.select("doc_id", "text").collect()
        got = sorted((r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pii.personal_data_report(docs).collect())
        want = []
        for r in texts:
            spans = plain_spans(r.text)
            counts = [sum(s.startswith(k + ":") for s in spans) for k in PLAIN]
            want.append((hashlib.sha256(",".join(spans).encode()).hexdigest(), *counts))
        assert got == sorted(want)
    assert pii.personal_data_report(odd_docs.limit(0)).count() == 0


def bootstrap_docs(spark):
    """Made-up letters: most numbers after "reach me" are phone numbers, one is in a form no pattern knows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(5))
    rows = [(i, f"{word()} {word()} please reach me +1 555 010 {1000 + i} {word()}") for i in range(12)]
    rows += [(20, f"{word()} {word()} please reach me (0049-30x7781)."), (21, f"{word()} {word()} sold in 2024 {word()}"), (22, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_contexts_of_known_data_find_unknown_identifiers(spark):
    docs = bootstrap_docs(spark)
    got = {r.doc_id: r for r in pii.personal_data_report(docs).collect()}
    text = docs.where("doc_id = 20").first().text
    at = text.index("0049")
    assert got[20].spans == f"other:{at}:{at + 12}" and got[20].n_other == 1
    assert got[21].spans == "" and got[0].n_phone == 1 and got[0].n_other == 0


def test_found_identifiers_teach_new_contexts(spark):
    # Made-up letters: six identifiers follow "reach me" like the phone numbers there, and again "badge number", which no phone number follows.
    rows = [(i, f"please reach me +1 555 010 {1000 + i} now") for i in range(20)]
    rows += [(100 + i, f"please reach me K-77{i}x now") for i in range(6)] + [(200 + i, f"her badge number K-77{i}x today") for i in range(6)]
    rows += [(300, "his badge number Z-9012 today")] + [(400 + i, f"it was sold in {1990 + i} or so") for i in range(20)]
    got = {r.doc_id: r.n_other for r in pii.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, n in got.items() if n} == {*range(100, 106), *range(200, 206), 300}


def test_contexts_reach_the_start_of_a_text_and_across_earlier_matches(spark):
    # Made-up records; identifiers stand at the start of a text or close behind other numbers.
    rows = [(i, f"Reach me +1 555 010 {1000 + i} now") for i in range(20)]
    rows += [(30, "Reach me X-12377"), (31, "born 1980, reach me AB123"), (32, "born 1980 AB123")]
    got = {r.doc_id: r.spans for r in pii.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[30], got[31], got[32]) == ("other:9:16", "other:20:25", "")
    texts = ["a1 b2 c3 d4", "x" * 70 + " one 7", "x" * 70 + " one two 7", "one 7"]
    hits = pii._matches(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    seen = hits.selectExpr("text", "explode(hits) hit").where("hit.kind = 4").select("text", "hit.value", pii._context(pii.F.col("hit.before")).alias("context"))
    assert {(r.text[:2], r.value, r.context) for r in seen.collect()} == {
        ("a1", "a1", None), ("a1", "b2", None), ("a1", "c3", "a1 b2"), ("a1", "d4", "b2 c3"), ("xx", "7", None), ("xx", "7", "one two"), ("on", "7", None),
    }


def test_masked_text(spark, odd_docs):
    got = {r.doc_id: r.text for r in pii.masked(bootstrap_docs(spark)).collect()}
    assert got[0].split()[-2] == "<phone>" and got[20].endswith("reach me (<other>).") and "2024" in got[21] and got[22] is None
    text = "a a@b.cd, 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-9999 or 999.1.1.1"
    rows = spark.createDataFrame([(1, text, 3, 4, 5, 6)], "doc_id long, text string, key int, _key int, _found int, row int")
    assert pii.masked(rows).first() == (1, "a <email>, <ip> <card> <phone> or 999.1.1.1", 3, 4, 5, 6)
    assert pii.masked(odd_docs).schema.names == odd_docs.schema.names
    assert sorted(map(str, pii.masked(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
