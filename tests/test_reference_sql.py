"""Each job with an exact result is compared with its reference SQL run by DuckDB."""

import pytest

from marquee.plans import events, sketches, streams, titles
from marquee.plans.sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

MODULES = (titles, events, sketches, streams)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    assert_same_rows(_job(name)(spark, folder), reference_sql(name), folder)


@pytest.mark.parametrize("name", ["rank_titles", "validate_view_events", "build_interactions"])
def test_matches_reference_sql_small_scale(spark, name):
    folder = data_dir("sf0.001")
    assert_same_rows(_job(name)(spark, folder), reference_sql(name), folder)


def test_rank_titles_is_sorted(spark):
    rows = titles.rank_titles(spark, data_dir("sf0.001")).collect()
    scores = [r["recommend_score"] for r in rows]
    assert scores == sorted(scores, key=lambda s: (s is None, -(s or 0)))


def test_validation_writes_accepted_events(spark):
    from marquee.plans.lake import table
    from marquee.sources.lake import read_table

    folder = data_dir("odd")
    events.validate_view_events(spark, folder)
    accepted = read_table(spark, table(spark, folder, "events"))
    assert_same_rows(accepted, events.ACCEPTED_EVENTS_SQL, folder)
