import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import passages
from marquee.llm.components import connected_components


def prose(rng, n, start=0):
    return " ".join("".join(rng.choice("aeioutnrslmd") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    # Invented prose; passages of 51 to 150 words stand somewhere in otherwise different documents.
    rng = random.Random(6)
    short = prose(rng, 12)
    rows, planted = [], []
    for i in range(200):
        rows.append((i, f"{short}\n{prose(rng, 200)}\n{prose(rng, 90)}"))
    for i in range(100):
        passage = prose(rng, rng.randint(51, 150))
        ids = [1000 + 3 * i + k for k in range(3)]
        planted.append(ids)
        for doc_id in ids:
            rows.append((doc_id, f"{prose(rng, rng.randint(0, 90))} {passage} {prose(rng, rng.randint(0, 90))}"))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id for r in got}
    assert not found & set(range(200))
    assert np.mean([set(ids) <= found for ids in planted]) > 0.95
    assert all(r.original_doc_id // 3 == r.doc_id // 3 or (r.original_doc_id - 1000) // 3 == (r.doc_id - 1000) // 3 for r in got)
    assert sum(not r.removed for r in got) >= 95


def test_similar_contents_match_comparing_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        words = prose(rng, 40).split()
        for k in range(4):
            other = [w if rng.random() > 0.01 * k else "new" for w in words]
            rows.append((len(rows), " ".join(other)))
    found = passages.saved(passages.paragraphs(spark.createDataFrame(rows, "doc_id long, text string")), "test")
    sets = {r.content: set(np.frombuffer(r.shingles, np.uint32).tolist()) for r in found.collect()}
    ids = sorted(sets)
    similar = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    groups = {r.node: r.component for r in connected_components(passages.similar_contents(found)).collect()}
    assert similar and np.mean([a in groups and groups[a] == groups.get(b) for a, b in similar]) > 0.97


def test_odd_rows_and_removal(spark, odd_docs):
    got = passages.repeated_passages(odd_docs).collect()
    assert {r.doc_id for r in got} >= {17, 18} and {r.doc_id for r in got} <= {9, 16, 17, 18}
    assert passages.repeated_passages(odd_docs.limit(0)).count() == 0
    assert passages.without_words("a  b c\nd e ", [(1, 2), (4, 1)]) == "a  \nd  "
