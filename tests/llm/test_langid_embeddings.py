import numpy as np
from pyspark.sql import functions as F

from marquee.llm import embeddings, langid
from marquee.llm.queries import document_language
from tests.conftest import data_dir
from tests.llm.test_simhash import components


def test_held_out_accuracy(spark, sf01, documents):
    got = document_language(spark, sf01).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(got) > 250
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_and_many_languages(spark, odd_docs):
    # Made-up languages that differ in their letters.
    rng = np.random.default_rng(1)
    letters = {f"l{i}": rng.choice(list("abcdefghijklmnopqrstuvwxyzäöüéñ"), 9, False) for i in range(9)}
    write = lambda lang: " ".join("".join(rng.choice(letters[lang], 5)) for _ in range(60))
    rows = [(lang, write(lang)) for lang in letters for _ in range(12)]
    decoder = langid.fit(spark.createDataFrame([*rows, (None, "x"), ("l1", None)], "lang string, text string"))
    assert np.mean([decoder(write(lang))[0] == lang for lang in letters for _ in range(20)]) > 0.95
    got = langid.predict(odd_docs, decoder)
    assert got.count() == odd_docs.count()
    empty = got.where("doc_id in (0, 1, 2, 14)").collect()
    assert {(r.lang_pred, r.score) for r in empty} == {("und", 0.0)}
    nothing = langid.fit(spark.createDataFrame([], "lang string, text string"))
    assert nothing("some text") == ("und", 0.0, False)
    one = langid.fit(spark.createDataFrame([("xx", "abc")], "lang string, text string"))
    assert one("some text")[0] == "xx"


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 8)) * 2
    near = embeddings.nearest_points(x)
    steps = embeddings.shortest_vectors()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    own = ((x - near) ** 2).sum(axis=1)
    others = ((x[:, None] - near[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (own <= others + 1e-9).all() and (own <= 1 + 1e-9).all()


def brute(rows, least=embeddings.MIN_COSINE):
    ok = [r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding) for r in rows]
    width = max(len(r.embedding or []) for r in rows)
    m = np.array([[*r.embedding, *[0] * (width - len(r.embedding))] if o else [1.0] + [0] * (width - 1) for r, o in zip(rows, ok)], float)
    m /= np.abs(m).max(axis=1, keepdims=True)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    ok, label = np.array(ok), np.array([r.label if r.label is not None else -1 for r in rows])
    near = (m @ m.T >= least) & ok & ok[:, None] & (label == label[:, None])
    np.fill_diagonal(near, False)
    group = components(range(len(rows)), np.argwhere(near))
    low = {}
    for i, g in group.items():
        if rows[i].vec_id is not None:
            low[g] = min(low.get(g, rows[i].vec_id), rows[i].vec_id)
    return sorted((r.vec_id is None, r.vec_id, int(n), low.get(group[i])) for i, (r, n) in enumerate(zip(rows, near.sum(axis=1))))


def test_links_match_comparing_all_vectors(spark):
    given = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 64))
    rows = [(10**6 + i, (centres[i % 40] * rng.uniform(0.1, 9) + 0.0).tolist(), 1) for i in range(120)]
    rows += [(2 * 10**6 + i, (centres[i % 3] + rng.normal(size=64) * 0.11).tolist(), i % 2) for i in range(500)]
    rows += [(5, None, 1), (6, [0.0] * 64, 1), (7, [float("nan")] * 64, 1), (8, [None, 1.0], 1), (9, [1.0, 0.0], 1), (11, [1.0], 1), (11, [1.0], 1), (12, [1e30, 0.0], None), (13, [1e30], 1)]
    docs = given.unionByName(spark.createDataFrame(rows, given.schema))
    got = sorted((r.vec_id is None, r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(docs).collect())
    want = brute(docs.collect())
    assert len(got) == len(want)
    found, there = sum(r[2] for r in got), sum(r[2] for r in want)
    assert 0.99 * there <= found <= there, (found, there)
    assert np.mean([a[3] == b[3] for a, b in zip(got, want)]) > 0.995
    assert embeddings.near_duplicate_vectors(docs.limit(0)).count() == 0


def test_large_cells_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 30)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(size=16) * 0.09).tolist(), 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [r.n_links for r in embeddings.near_duplicate_vectors(docs).orderBy("vec_id").collect()]
    want = [w[2] for w in brute(docs.collect())]
    assert all(g <= w for g, w in zip(got, want)) and sum(got) > 0.98 * sum(want)
