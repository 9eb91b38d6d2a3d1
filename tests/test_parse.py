from pyspark.sql import functions as F

from marquee.functions.parse import missing, parse_float32, parse_int32, parse_long_date
from marquee.functions.scoring import valid_star_rating
from marquee.functions.text import normalize_title, split_list


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_int32(spark):
    values = ["1999", " 2001 ", "+7", "-3", "19 99", "1999.5", "abc", "２０１５", "", None, "2147483648", "0"]
    assert _one(spark, values, parse_int32) == [1999, 2001, 7, -3, None, None, None, None, None, None, None, 0]


def test_float32(spark):
    got = _one(spark, ["8.1", " 7 ", "1e3", "7,5", "n/a", "10.0.1", ".5", None], parse_float32)
    assert abs(got[0] - 8.1) < 1e-6
    assert got[1:] == [7.0, 1000.0, None, None, None, 0.5, None]


def test_long_date(spark):
    values = ["September 25, 2021", " August 4, 2017", "2021-09-25", "Sep 25, 2021", "February 30, 2020", "", None]
    got = [str(d) if d else None for d in _one(spark, values, parse_long_date)]
    assert got == ["2021-09-25", "2017-08-04", None, None, None, None, None]


def test_missing(spark):
    assert _one(spark, ["\\N", "", None, " ", "x"], missing) == [True, True, True, False, False]


def test_normalize_title_full_lower_case(spark):
    # Made-up titles: a word-final capital sigma lowers to the final form; no-break
    # spaces and tabs survive the trim, which removes U+0020 only.
    got = _one(spark, ["  ΟΔΟΣ Title ", "Café", "Café", " x ", "\tY"], normalize_title)
    assert got == ["οδος title", "café", "café", " x", "\ty"]


def test_split_list(spark):
    got = _one(spark, ["Dramas, Thrillers", "A,,A , B", None, ""], split_list)
    assert got == [["Dramas", "Thrillers"], ["A", "B"], [], []]


def test_valid_star_rating(spark):
    got = _one(spark, [0.5, 5.0, 4.25, 0.0, 6.0, float("nan"), None, -1.0, 3.5], valid_star_rating, "double")
    assert got == [True, True, False, False, False, False, False, False, True]


def _int32_rule(text):
    """The rule in plain Python: optional sign and ASCII digits, outer white space ignored."""
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\x0b\x0c")
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(stripped)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def test_int32_parser_matches_the_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789+-. \t,eE") + ["２", "a", "9999999999"])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.lists(alphabet, max_size=6).map("".join), min_size=1, max_size=300))
    def check(values):
        got = _one(spark, values, parse_int32)
        assert got == [_int32_rule(v) for v in values]

    check()


def _long_date_rule(text):
    """The rule in plain Python: full month name, day, comma, space, four-digit year."""
    import datetime as dt
    import re

    from marquee.functions.parse import LONG_DATE_PATTERN

    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not re.match(LONG_DATE_PATTERN, t):
        return None
    month, rest = t.split(" ", 1)
    day, year = rest.split(", ")
    try:
        return dt.date(int(year), dt.datetime.strptime(month, "%B").month, int(day))
    except ValueError:
        return None


def test_long_date_parser_matches_the_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from marquee.functions.parse import MONTH_NAMES

    month = st.sampled_from(list(MONTH_NAMES) + ["Sep", "september", "Febuary"])
    text = st.builds(
        lambda pre, m, d, sep, y, post: f"{pre}{m} {d}{sep}{y}{post}",
        st.sampled_from(["", " ", "\t"]), month, st.integers(0, 32).map(str),
        st.sampled_from([", ", ",", " , "]), st.integers(1999, 2025).map(str), st.sampled_from(["", " "]),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(text, min_size=1, max_size=300))
    def check(values):
        got = _one(spark, values, parse_long_date)
        assert got == [_long_date_rule(v) for v in values]

    check()


def test_float_parser_matches_the_rule_on_generated_text(spark):
    import re

    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from marquee.functions.parse import DECIMAL_PATTERN

    def rule(text):
        if not re.match(DECIMAL_PATTERN, text):
            return None
        return float(np.float32(float(text.strip(" \t\n\r\x0b\x0c"))))

    alphabet = st.sampled_from(list("0123456789+-.e ,") + ["n/a"])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.lists(alphabet, max_size=7).map("".join), min_size=1, max_size=300))
    def check(values):
        got = _one(spark, values, parse_float32)
        for v, g in zip(values, got):
            want = rule(v)
            assert (g is None) == (want is None), v
            if want is not None and np.isfinite(want):
                assert g == want or abs(g - want) <= 1e-6 * abs(want), v

    check()


def test_split_list_matches_the_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def rule(text):
        out = []
        for piece in (text or "").split(","):
            piece = piece.strip(" ")
            if piece and piece not in out:
                out.append(piece)
        return out

    alphabet = st.sampled_from(["Dramas", "TV Shows", "a", " ", ",", ", ", "\t"])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.lists(alphabet, max_size=6).map("".join)), min_size=1, max_size=200))
    def check(values):
        assert _one(spark, values, split_list) == [rule(v) for v in values]

    check()
