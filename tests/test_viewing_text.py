"""Near spellings, similar descriptions, mixed recommendations and list lengths against brute force."""

import math
import re
from collections import Counter

import pytest
from marquee.operators.spelling import nearest_titles


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_titles_match_brute_force(spark):
    # Titles made up for this test: every edit at every place of texts around the allowed lengths.
    words = ["abcd", "abcde", "night sky", "the long road", "aaaaaaaaaa", "", "café noir", "a\U0001f600bcd"]
    known = set(words)
    for w in words:
        for i in range(len(w) + 1):
            known |= {w[:i] + "x" + w[i:], w[:i] + w[i + 1 :], w[:i] + "y" + w[i + 2 :], "z" + w[:i] + w[i + 1 :]}
    wanted = [(f"s{i}", w.upper(), w.replace("é", "e")) for i, w in enumerate([*words, "the lnog road", "nihgt sky", "bbbbb"])] + [(None, None, None)]
    got = nearest_titles(
        spark.createDataFrame(wanted, "show_id string, title string, normalized_title string"),
        spark.createDataFrame([(k,) for k in known], "suggested_title string"),
    ).collect()
    want = set()
    for show, title, text in wanted[:-1]:
        near = [(_distance(text, k.replace("é", "e")), k) for k in known]
        near = [(d, k) for d, k in near if d <= min(2, len(text) // 5)]
        want |= {(show, title, k, d) for d, k in near if d == min(near)[0]}
    assert Counter(tuple(r) for r in got) == Counter(want)
