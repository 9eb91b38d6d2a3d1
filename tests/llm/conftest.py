import random

import pytest

from tests.conftest import data_dir, spark  # noqa: F401

# Invented rows: texts that test edges, not real data.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "a b", "a b c", "One TWO three", "é ß ñ " * 40, "\n\nx\n\n", "word " * 12,
    "the same line here\nthe same line here\nanother line", "tab\tand\x0bvertical\x0cform\rreturn", "\u00a0no\u2003break",
    "a b c d e a b c d e f g a b c d e", "# * $ % & | < > !!", "emoji 😀 café naïve 中文 文字",
]


@pytest.fixture(scope="session")
def odd_docs(spark):  # noqa: F811
    """Documents with nulls, repeated rows, a very long text and clashing extra columns."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(3000)}" for _ in range(60_000)]
    texts = [*ODD_TEXTS, " ".join(words), " ".join(words[:500]), " ".join(words[:499]), "x" * 50_000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 7, "kept", i) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "null key a b c", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, copy int")


@pytest.fixture(scope="session")
def documents(spark):  # noqa: F811
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
