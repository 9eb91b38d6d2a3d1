"""Language of a text by error-correcting output codes.

Every learned language has a codeword; for each of its bits a binary classifier over letter
n-grams tells the languages with a one from those with a zero. A text gets the language
whose codeword fits the classifiers' margins best, each bit weighted by how well it
separates that language. If a second codeword fits nearly as well, the text is ambiguous.

The classifiers are fitted on at most ``SAMPLE_PER_LANGUAGE`` labelled rows of each language,
chosen by hash; whole texts are read for both fitting and prediction. A text that is null
or has no letter is ``und`` with score zero, and so is every text if nothing was learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
AMBIGUOUS = 0.6
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")
# ASCII signs other than letters all read as a space.
SIGNS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def grams(text: str) -> np.ndarray:
    """Bucket of every n-gram of the UTF-8 bytes of ``text`` in lower case."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    codes = SIGNS[raw]
    out, mixed = [], codes
    for n in range(2, max(GRAMS) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        if n in GRAMS:
            out.append(((mixed * np.uint32(0x9E3779B1)) >> np.uint32(18)) + np.uint32(BUCKETS * GRAMS.index(n)))
    return np.concatenate(out)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 for each language: all splits for few languages, else the best of random codes."""
    if languages <= 6:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(columns or [(1,) * languages], np.float32).T.reshape(languages, max(1, len(columns)))
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    far = lambda code: (bits - (code @ code.T - 2 * bits * np.eye(languages)).max()) / 2
    return max((rng.choice((-1.0, 1.0), (languages, bits)).astype(np.float32) for _ in range(50)), key=far)


class Decoder:
    """Binary n-gram classifiers of all code bits, and the decoding of their margins."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        if not languages:
            return
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        side = lambda sign: np.array([share[bit == sign].mean(axis=0) if (bit == sign).any() else share.mean(axis=0) for bit in self.code.T])
        self.weights = (np.log(side(1)) - np.log(side(-1))).astype(np.float32)
        usual = np.maximum(self.code * (share @ self.weights.T), 1e-6)  # the margin to expect, by language and bit
        self.trust = usual / usual.sum(axis=1, keepdims=True)

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        found = grams(text)
        if len(found) < 4000:
            margins = self.weights[:, found].sum(axis=1)
        else:
            margins = self.weights @ np.bincount(found, minlength=self.weights.shape[1]).astype(np.float32)
        margins = 3 * margins / np.sqrt(len(found))
        fit = -(self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        chance = np.exp(fit - fit.max())
        chance /= chance.sum()
        best = int(chance.argmax())
        return self.languages[best], float(chance[best]), bool(chance[best] < AMBIGUOUS)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Decoder:
    """Learn from columns ``text`` and ``lang``; rows with a null in either are left out."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    sample = known.withColumn("_n", place).where(F.col("_n") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if LETTER.search(text):
                    one = np.bincount(grams(text), minlength=BUCKETS * len(GRAMS))
                    sums[lang] = sums.get(lang, 0) + one / one.sum()  # a long text counts as much as a short one
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "counts": [v.tolist() for v in sums.values()]})

    # A task's sums of a language are one row; the spread keeps their number small.
    parts = sample.select("lang", "text").repartition(8, F.xxhash64("text")).mapInArrow(count, "lang string, counts array<double>")
    sums: dict[str, np.ndarray] = {}
    for row in parts.toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.counts)
    languages = sorted(sums)
    size = BUCKETS * len(GRAMS)
    # Shares of single texts add up to one per text; scaled to counts, rare n-grams are smoothed.
    return Decoder(languages, np.array([1000 * sums[x] for x in languages]).reshape(len(languages), size))


def predict(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """Replace column ``text`` by ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""
    others = [c for c in docs.columns if c != "text"]
    added = [F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")]
    schema = docs.select(*others, *added).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decoder(t) for t in batch["text"].to_pylist()]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            cols = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *cols], schema.names)

    return docs.mapInArrow(run, schema)
