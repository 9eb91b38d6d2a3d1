import numpy as np
import pytest

from marquee.llm import toxicity
from marquee.llm.toxicity import BlockMaxIndex

# Invented texts: "grobian" and "flegel" stand for insults.
CALM = ["the ship left the harbour at noon", "she read a long letter by the window", "rain fell on the quiet market square"]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(300):
        insult = i % 5 == 0
        text = CALM[i % 3] + (f" you {'grobian' if i % 2 else 'flegelhaft'} number {i % 7}" if insult else f" number {i % 7}")
        rows.append((i, text, int(insult)))
    return spark.createDataFrame([*rows, (None, None, 0), (7, "no label", None)], "doc_id long, text string, toxic int")


def test_nearest_vectors_equal_those_of_a_full_scan():
    rng = np.random.default_rng(1)
    vectors = []
    for _ in range(900):
        terms = np.sort(rng.choice(40, rng.integers(1, 8), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    full = np.zeros((900, 40))
    for row, (terms, weights) in zip(full, vectors):
        row[terms] = weights
    index = BlockMaxIndex(vectors, 40)
    for terms, weights in vectors[::13]:
        places, cosines = index.nearest(terms, weights, 15)
        every = full[:, terms] @ weights
        assert np.allclose(np.sort(every)[::-1][:15], cosines)
        assert np.allclose(every[places], cosines)


def test_insults_score_high_also_in_forms_not_seen(spark, labelled):
    docs = spark.createDataFrame(
        [(1, CALM[0], "x"), (2, "what a grobian he is", "x"), (3, "such flegelei at the harbour", "x"), (4, None, "x"), (5, "", None), (5, "", None)],
        "doc_id long, text string, evidence string",
    )
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labelled).collect()}
    assert got[1].score < 0.1 and got[2].score > 0.7 and got[3].score > 0.7
    assert got[4].score == got[5].score == pytest.approx(60.5 / 302)
    assert got[2].evidence[0].toxic_share == 1 and got[2].evidence[0].doc_id % 5 == 0


def test_no_labels_and_no_documents(spark, labelled, odd_docs):
    got = toxicity.toxicity(odd_docs, labelled.where("toxic is null")).collect()
    assert len(got) == odd_docs.count() and {r.score for r in got} == {0.5}
    assert toxicity.toxicity(odd_docs.where("false"), labelled).count() == 0


def test_held_out_documents(spark, documents, labelled):
    labels = labelled.sparkSession.read.parquet(documents.inputFiles()[0].replace("documents", "labels"))
    rows = documents.join(labels, "doc_id")
    learn, held = rows.where("crc32(cast(doc_id as string)) % 3 <> 1"), rows.where("crc32(cast(doc_id as string)) % 3 = 1")
    got = toxicity.toxicity(held.select("doc_id", "text", "toxic"), learn).collect()
    found = [r.toxic for r in got if r.score >= 0.7]
    assert sum(found) >= 0.95 * len(found) and sum(found) >= 0.4 * sum(r.toxic or 0 for r in got)
