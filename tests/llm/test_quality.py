import random
import re

import pytest

from marquee.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_match_a_plain_count(documents, odd_docs):
    for docs in (documents, odd_docs):
        got = quality.measured(docs.select("doc_id", "text")).collect()
        assert len(got) == docs.count()
        for r in got:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(r.text), r.doc_id


@pytest.mark.parametrize("every", [3, 6])
def test_outliers_among_peers_go_and_others_stay(spark, every):
    # Invented prose, and shouted or symbol-ridden versions of it: a third or a sixth of one large and several small sources.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8)))
    rows, bad = [], set()
    for i in range(2400):
        words = [word() for _ in range(rng.choice([15, 80, 400]))]
        place = rng.randrange(every)
        if not place:
            bad.add(i)
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + "###" for w in words]
        text = " ".join(words)
        rows.append((i, text if i in bad else text.capitalize(), rng.choice(["en", None]), rng.choice(["big", "big", f"s{i % 20}"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality.quality_report(docs).collect()}
    assert {i for i, kept in got.items() if not kept} == bad


def test_documents_that_fail_the_fixed_rules_do_not_count_against_others(spark):
    # Invented prose beside even more short scraps.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.choice([12, 40, 200]))) + ".", "en", "web") for i in range(800)]
    rows += [(800 + i, "#### $$$$ !!!!! %%% WIN", "en", "web") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.quality_report(docs).where("kept").count() == 800


def test_a_small_source_is_judged_by_the_language_or_all_documents(spark):
    # Invented prose in one large source; two small ones, of the same and of another language, hold some junk.
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8))) for _ in range(80))
    rows = [(i, text(), "en", "big") for i in range(600)]
    rows += [(1000 + i, text(), "en", None) for i in range(50)] + [(2000 + i, text(), "xx", "small") for i in range(50)]
    bad = {1000, 1001, 2000, 2001}
    rows = [(i, " ".join(w + "###" for w in t.split()) if i in bad else t, lang, source) for i, t, lang, source in rows]
    got = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == 700 and {r.doc_id for r in got if not r.kept} == bad


def test_kept_documents_keep_their_columns(odd_docs):
    good = quality.good_documents(odd_docs)
    assert good.schema == odd_docs.schema
    want = sorted(r.text for r in odd_docs.collect() if not plain_counts(r.text)[-1])
    assert sorted(r.text for r in good.collect()) == want
    assert quality.good_documents(odd_docs.limit(0)).count() == 0


def test_labelled_documents(spark, documents):
    got = {r.doc_id: r for r in quality.quality_report(documents).collect()}
    assert len(got) == documents.count()
    assert all(not r.kept for r in got.values() if r.base_failed)
