import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import simhash
from marquee.llm.components import connected_components, local_components


def plain_fingerprint(text, spark_hash):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(spark_hash[s] >> b & 1 for s in shingles) * 2 > len(shingles)), shingles


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_groups(rows):
    fps = np.array([r.fp for r in rows]).view("u8")
    near = np.bitwise_count(fps[:, None] ^ fps[None]) <= simhash.MAX_BITS
    groups = components(range(len(rows)), zip(*np.nonzero(np.triu(near, 1))))
    low = {}
    for i, g in groups.items():
        if rows[i].doc_id is not None:
            low[g] = min(low.get(g, rows[i].doc_id), rows[i].doc_id)
    return [low.get(groups[i]) for i in range(len(rows))]


def test_fingerprint_bits_follow_the_engine_hash(spark, odd_docs):
    texts = [r.text for r in odd_docs.collect() if r.text is None or len(r.text) < 5000]
    shingles = set()
    for t in texts:
        words = (t or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
        shingles |= {b" ".join(words[i : i + 3]).decode() for i in range(max(1, len(words) - 2))}
    hashed = spark.createDataFrame([(s,) for s in shingles], "s string").select("s", F.xxhash64("s")).collect()
    hashes = {s.encode(): h % 2**64 for s, h in hashed}
    for t in texts:
        want = plain_fingerprint(t, hashes)
        assert simhash.fingerprint(t) == (want[0] if want else 0), t


def test_groups_match_comparing_all_pairs(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = simhash.near_duplicates(docs).collect()
        assert len(rows) == docs.count()
        assert [r.component_id for r in rows] == brute_groups(rows)
        kept = simhash.one_of_each_group(docs)
        assert kept.schema == docs.schema
        groups = brute_groups(rows)
        assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({g for g in groups if g is not None})
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_index_finds_every_link_of_dense_fingerprints(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    fps = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres for _ in range(150)}
    signed = np.array(sorted(fps), "u8").view("i8").tolist()
    edges = simhash.near_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    u = np.array(signed).view("u8")
    pairs = np.argwhere(np.triu(np.bitwise_count(u[:, None] ^ u[None]) <= 3, 1))
    want = components(signed, [(signed[a], signed[b]) for a, b in pairs])
    assert {n: got.get(n, n) for n in signed} == want


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(700)]
    edges += [(5, 5), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if b is not None and a != b]
    assert got == components({n for e in real for n in e}, real)
    a, b = np.array([e[0] for e in real]), np.array([e[1] for e in real])
    assert {n: local_components(3000, a, b)[n] for n in got} == got
