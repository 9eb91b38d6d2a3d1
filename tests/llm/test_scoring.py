import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import scoring
from marquee.llm.packing import Encoder
from marquee.llm.queries import document_scores, tokenizer_path


def check_base(rows, texts, training):
    counts = Counter()
    for text in training:
        counts.update([*scoring.words_of(text), b""])
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for doc_id, text in texts:
        words = [*scoring.words_of(text), b""]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        want[(doc_id, len(words), sum(w in counts for w in words), total, round(base, 4))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want


def test_documents(spark, sf01, documents, monkeypatch):
    rows = document_scores(spark, sf01).collect()
    texts = documents.select("doc_id", "text").collect()
    out = {r.doc_id: crc32(str(r.doc_id).encode()) % 7 == 2 for r in texts}
    assert {r.doc_id: r.held_out for r in rows} == out
    training = [r.text for r in texts if not out[r.doc_id]]
    check_base(rows, texts, training)
    # Untrained, the layer knows little more than how frequent each id is.
    monkeypatch.setattr(scoring, "ROUNDS", 0)
    monkeypatch.setattr(scoring._common, "__defaults__", (50,))
    plain = document_scores(spark, sf01).collect()
    check_base(plain, texts, training)
    assert sum(r.score for r in rows if r.held_out) > 0.95 * sum(r.score for r in plain if r.held_out)


def test_odd_rows(odd_docs):
    rows = scoring.score_texts(odd_docs.select("doc_id", "text"), odd_docs.where("doc_id > 4"), tokenizer_path()).collect()
    check_base(rows, odd_docs.select("doc_id", "text").collect(), [r.text for r in odd_docs.where("doc_id > 4").collect()])
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    nothing = scoring.score_texts(odd_docs.select("doc_id", "text"), odd_docs.limit(0), tokenizer_path()).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 and r.train_tokens == 0 for r in nothing)
    assert scoring.score_texts(odd_docs.limit(0).select("doc_id", "text"), odd_docs, tokenizer_path()).count() == 0


def test_windows_score_every_token_once():
    for n in (0, 1, 14, 15, 16, 17, 31, 32, 33, 200):
        ids = np.arange(n, dtype=np.uint16) % 90
        spans, goals = scoring.windows_of(ids, 500)
        assert goals[goals <= 500].tolist() == [*ids.tolist(), 500]
        for span, goal in zip(spans, goals):
            assert span[-scoring.SCORED + 1 :].tolist() == goal[:-1].tolist()


def small_model(rng):
    ids = scoring.Ids(rng.integers(0, 1000, 400))
    model = scoring.Attention(ids, np.ones(scoring.CLASSES))
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    model.w["own"], model.w["nodes"] = (rng.standard_normal(model.w[k].shape) * 0.3 for k in ("own", "nodes"))
    return ids, model


def test_gradients_and_causality():
    rng = np.random.default_rng(1)
    ids, model = small_model(rng)
    windows, goals = rng.integers(0, ids.end, (3, scoring.WINDOW)), rng.integers(0, ids.end, (3, scoring.SCORED))
    goals[0, -3:] = ids.end, ids.start, ids.start
    _, grads, rows = model.gradients(windows, goals)
    for name, (at, g) in rows.items():
        grads[name] = np.zeros_like(model.w[name])
        np.add.at(grads[name], at, g)
    assert set(grads) == set(model.w)
    for name, g in grads.items():
        at = tuple(rng.integers(0, s) for s in g.shape)
        if name in ("embed", "own", "nodes"):
            at = ({"embed": ids.classes[windows[0, -4]], "own": windows[0, -4], "nodes": rows["nodes"][0][0]}[name], at[1])
        old, sides = model.w[name][at], []
        for step in (1e-4, -1e-4):
            model.w[name][at] = old + step
            sides.append(model.gradients(windows, goals)[0])
        model.w[name][at] = old
        assert (sides[0] - sides[1]) / 2e-4 == pytest.approx(g[at], rel=2e-2, abs=1e-5), name
    later = windows.copy()
    later[:, -3:] = 0
    assert np.allclose(model.log10(windows, goals)[:, :-3], model.log10(later, goals)[:, :-3])
    real = goals != ids.start
    assert -model.log10(windows, goals)[real].mean() * np.log(10) == pytest.approx(model.gradients(windows, goals)[0], rel=1e-4)


def test_probabilities_of_all_ids_add_up_to_one():
    rng = np.random.default_rng(2)
    ids, model = small_model(rng)
    windows = np.repeat(rng.integers(0, ids.end, (1, scoring.WINDOW)), ids.end + 1, axis=0)
    goals = np.repeat(np.arange(ids.end + 1)[:, None], scoring.SCORED, axis=1)
    assert np.allclose((10.0 ** model.log10(windows, goals)).sum(axis=0), 1, atol=1e-4)


def gain_of_context(spark, texts, pairs):
    """Train on made-up texts in which every first word has its own second word, all equally frequent.

    Gives how much likelier (log10 a pair) texts of such pairs are than texts with the second words exchanged.
    """
    rng, encode = np.random.default_rng(3), Encoder(tokenizer_path())
    words = [w for i in range(2000, 9000) if (w := encode.fast.decode([i])[1:]).isascii() and w.isalpha() and w.islower() and encode(" " + w) == [i]]
    words = rng.permutation(words)[:800].tolist()
    text = lambda order, shift=0: " ".join(f"{words[i]} {words[400 + (i + shift) % 400]}" for i in order)
    order = np.concatenate([rng.permutation(400) for _ in range(texts * pairs // 400)])
    training = spark.createDataFrame([(i, text(own)) for i, own in enumerate(order.reshape(texts, pairs))], "doc_id long, text string").coalesce(1)
    docs = spark.createDataFrame([(i, text(rng.integers(0, 400, 20), 0 if i < 50 else 7)) for i in range(100)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, training, tokenizer_path()).collect()}
    real, exchanged = (np.mean([got[i] for i in own]) for own in (range(50), range(50, 100)))
    return (real - exchanged) / 20


def test_context_tells_words_of_like_frequency_apart(spark):
    assert gain_of_context(spark, 12_000, 12) > 2


def test_training_reads_all_of_a_long_text(spark):
    lines = [scoring.line_of(np.arange(n, dtype=np.uint16), 900) for n in (0, 15, 16, 200)]
    data, firsts = np.concatenate(lines), scoring.window_starts(np.array([len(x) for x in lines]))
    want = np.concatenate([scoring.windows_of(np.arange(n, dtype=np.uint16), 900)[0] for n in (0, 15, 16, 200)])
    assert np.array_equal(data[firsts[:, None] + np.arange(scoring.WINDOW)], want)
    assert gain_of_context(spark, 1, 144_000) > 2


def test_new_words_are_read_together():
    words = ["", "Plain", "isn't", "'s", "x\u00a0", "\u00a0", "\u00a0\u2003y", "naïve", "中文", "😀!", "a\x1cb", "12,5", *(f"w{i}" for i in range(500))]
    found = scoring.Subwords(tokenizer_path(), np.dtype(np.uint16))
    encode, calls = found.encode, []
    found.encode = lambda text: calls.append(text) or encode(text)
    coded = pa.array([w.encode() for w in words] * 2).dictionary_encode()
    ids = found.spread(coded, np.arange(2 * len(words)))
    assert [i.tolist() for i in ids] == [encode(" " + w) if w else [] for w in words] * 2
    assert len(calls) <= 5
