"""Toxicity of texts by the votes of their nearest labelled examples.

Terms are whole words and their beginnings of 4 to 8 letters, so that inflected forms of a
word count as one. Only terms that go with the label are told apart: over all labelled texts
a term must be significantly more frequent in toxic ones (``MIN_G2``, ``MIN_LIFT``). All other
words are one more term, so one harsh word weighs less in a long text. Texts become TF-IDF vectors
over these terms. Labelled texts with equal vectors make one example with several votes.

Examples lie in an inverted index whose postings are cut into blocks with the largest weight
of each term. For a text, the blocks with the highest upper bounds of the cosine are read first, then
all others that could hold a nearer example, so the nearest examples are exact. The ``NEIGHBOURS`` nearest
labelled texts vote, nearer ones more; ``evidence`` lists the nearest. A text without words, also a
null one, gets the toxic share of all labelled texts. Without labelled texts every score is 0.5.

Terms and examples are a classifier's model and bounded: the ``MAX_TERMS`` most telling terms
and ``MAX_EXAMPLES`` vectors, taken by hash. Counts cover all labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6, 7, 8)
MIN_G2 = 30.0
MIN_LIFT = 2.0
MAX_TERMS = 20_000
MAX_EXAMPLES = 20_000
NEIGHBOURS = 25
OTHER_IDF = 0.7
BLOCK = 64
SURE_BLOCKS = 4  # read before the bounds decide on the rest
PRIOR_VOTES = 0.1
NEAR = 0.05  # added to distances, so that equal texts don't outvote all others
COUNTED_TERMS = 500_000
CACHED_WORDS = 400_000
EVIDENCE = "array<struct<doc_id: long, cosine: double, toxic_share: double>>"


def terms_of(word: str) -> list[str]:
    """A lower-cased word and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def term_counts(labelled: DataFrame) -> DataFrame:
    """In how many texts of ``labelled`` (``text``, ``toxic``) each ``term`` occurs: ``n``, and ``n_toxic`` of them toxic."""

    def table(every: Counter, toxic: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": list(every), "n": list(every.values()), "n_toxic": [toxic[t] for t in every]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}
                every.update(found)
                if label:
                    toxic.update(found)
                if len(every) > COUNTED_TERMS:
                    yield table(every, toxic)
                    every, toxic = Counter(), Counter()
        if every:
            yield table(every, toxic)

    parts = labelled.select("text", "toxic").mapInArrow(count, "term string, n long, n_toxic long")
    return parts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def telling_terms(counts: DataFrame, total: int, toxic: int) -> DataFrame:
    """The terms of ``counts`` that go with toxic texts, by a log-likelihood ratio test, with their ``idf``."""
    n, a = F.col("n"), F.col("n_toxic")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    p = toxic / total
    g2 = part(a, n * p) + part(n - a, n * (1 - p)) + part(toxic - a, (total - n) * p) + part(total - n - toxic + a, (total - n) * (1 - p))
    chosen = counts.where(a > n * min(1.0, MIN_LIFT * p) * 0.999).withColumn("g2", g2).where(F.col("g2") >= MIN_G2)
    return chosen.orderBy(F.desc("g2"), "term").limit(MAX_TERMS).select("term", (F.log((total + 1) / (n + 1)) + 1).alias("idf"))


class Vectors:
    """Term counts of texts over chosen terms; the last term stands for all other words."""

    def __init__(self, terms: list[str]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.seen: dict[str, tuple[int, ...]] = {}

    def _add(self, word: str) -> tuple[int, ...]:
        if len(self.seen) >= CACHED_WORDS:
            self.seen.clear()
        found = self.seen[word] = tuple(self.place[t] for t in terms_of(word) if t in self.place)
        return found

    def counts(self, text: str | None) -> tuple[tuple[int, int], ...]:
        """(term, count) of a text in ascending order of terms; other words count by powers of two."""
        get, found, others = self.seen.get, Counter(), 0
        for word in WORD.findall((text or "").lower()):
            places = get(word)
            if places is None:
                places = self._add(word)
            if places:
                found.update(places)
            else:
                others += 1
        if others:
            return (*sorted(found.items()), (len(self.place), 1 << others.bit_length() - 1 if found else 1))
        return tuple(sorted(found.items()))


def unit_vector(counts: tuple[tuple[int, int], ...], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and TF-IDF weights of length 1."""
    terms = np.array([t for t, _ in counts], np.int64)
    weights = (1 + np.log(np.array([c for _, c in counts], float))) * idf[terms]
    return terms, weights / math.sqrt(float(weights @ weights))


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Vectors that share their heaviest term lie together, which keeps the bounds of blocks tight.
        main = [int(t[np.argmax(w)]) for t, w in vectors]
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (main[i], i)), np.int64)
        self.blocks = -(-len(vectors) // BLOCK)
        row = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        term = np.concatenate([vectors[i][0] for i in self.order]) if vectors else np.zeros(0, np.int64)
        weight = np.concatenate([vectors[i][1] for i in self.order]) if vectors else np.zeros(0)
        by_term = np.lexsort((row, term))
        row, term, self.weight = row[by_term], term[by_term], weight[by_term]
        self.row = row
        # A run holds the postings of one term in one block; runs[t] to runs[t + 1] belong to term t.
        key = term * max(self.blocks, 1) + row // BLOCK
        self.first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        self.end = np.append(self.first[1:], len(key))
        self.block = row[self.first] // BLOCK
        self.most = np.maximum.reduceat(self.weight, self.first) if len(key) else np.zeros(0)
        self.runs = np.searchsorted(term[self.first], np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest vectors that share a term, nearest first, equal ones by place."""
        sizes = self.runs[terms + 1] - self.runs[terms]
        runs = _spans(self.runs[terms], sizes)
        by_weight = np.repeat(weights, sizes)
        bound = np.bincount(self.block[runs], by_weight * self.most[runs], self.blocks)
        first = np.argpartition(-bound, SURE_BLOCKS)[:SURE_BLOCKS] if self.blocks > SURE_BLOCKS else np.arange(self.blocks)
        chosen = np.zeros(self.blocks, bool)
        chosen[first] = True
        cosines = self._cosines(runs, by_weight, chosen)
        if len(cosines) > k:
            more = bound >= np.partition(cosines, -k)[-k] - 1e-9
        else:
            more = bound > 0
        if (more & ~chosen).any():
            chosen |= more
            cosines = self._cosines(runs, by_weight, chosen)
        hit = np.flatnonzero(cosines)
        if len(hit) > k:
            hit = hit[cosines[hit] >= np.partition(cosines[hit], -k)[-k] - 1e-9]
        best = hit[np.lexsort((self.order[hit], -cosines[hit].round(9)))[:k]]
        return self.order[best], np.minimum(cosines[best], 1.0)

    def _cosines(self, runs: np.ndarray, by_weight: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Cosine with every vector of the chosen blocks; zero for all others."""
        own = chosen[self.block[runs]]
        runs, by_weight = runs[own], by_weight[own]
        sizes = self.end[runs] - self.first[runs]
        at = _spans(self.first[runs], sizes)
        return np.bincount(self.row[at], np.repeat(by_weight, sizes) * self.weight[at], len(self.order))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and have these ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def examples(labelled: DataFrame, terms: list[str]) -> DataFrame:
    """Distinct ``vector`` values of ``labelled``, each with its texts ``n``, ``n_toxic`` and smallest ``doc_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors(terms)
        for batch in batches:
            found = [[x for pair in vectors.counts(t) for x in pair] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "vector"])

    rows = labelled.select("doc_id", "toxic", "text").mapInArrow(read, "doc_id long, toxic int, vector array<int>")
    return rows.groupBy("vector").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"), F.min("doc_id").alias("doc_id"))


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Replace ``text`` in ``docs`` by ``score`` (0 to 1) and ``evidence``, learned from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (1 or 0; rows with a null are left out). An empty ``docs`` gives an
    empty result; repeated rows are scored alike. Input columns named ``score`` or ``evidence`` are replaced.
    """
    toxic = F.col("toxic").cast("int")
    labelled = saved(labelled.where(toxic.isin(0, 1)).select(F.col("doc_id").cast("long"), "text", toxic.alias("toxic")), "labelled")
    total, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = telling_terms(term_counts(labelled), total, bad).collect() if 0 < bad < total else []
    terms, idf = [r.term for r in chosen], np.array([*(r.idf for r in chosen), OTHER_IDF])
    grouped = saved(examples(labelled, terms), "examples")
    usual = (bad + 0.5) / (total + 1)
    rows = grouped.where("size(vector) > 0").orderBy(F.xxhash64("vector"), "vector").limit(MAX_EXAMPLES).collect()
    shared = docs.sparkSession.sparkContext.broadcast((terms, idf, usual, [tuple(r) for r in rows]))
    others = [c for c in docs.columns if c not in ("text", "score", "evidence")]
    schema = docs.select(*others, F.lit(0.0).alias("score"), F.lit(None).cast(EVIDENCE).alias("evidence")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, usual, rows = shared.value
        read, known = Vectors(terms), {}
        n, n_toxic, ids = np.array([r[1:] for r in rows], dtype=float).reshape(-1, 3).T
        index = BlockMaxIndex([unit_vector(tuple(zip(r[0][::2], r[0][1::2])), idf) for r in rows], len(idf))

        def judge(counts: tuple) -> tuple[float, list]:
            at, cosine = index.nearest(*unit_vector(counts, idf), NEIGHBOURS) if counts else ((), ())
            if not len(at):
                return usual, []
            # The farthest texts vote only as far as places are left.
            votes = np.minimum(n[at], NEIGHBOURS - np.minimum(np.cumsum(n[at]) - n[at], NEIGHBOURS)) / (NEAR + 1 - cosine)
            score = (votes @ (n_toxic[at] / n[at]) + PRIOR_VOTES * usual) / (votes.sum() + PRIOR_VOTES)
            seen = [{"doc_id": rows[i][3], "cosine": float(c), "toxic_share": rows[i][2] / rows[i][1]} for i, c in zip(at[:3], cosine)]
            return float(score), seen

        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                counts = read.counts(text)
                if counts not in known:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[counts] = judge(counts)
                found.append(known[counts])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())]))
            cols = [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *cols], schema.names)

    return docs.select(*others, "text").mapInArrow(run, schema)
