"""Reports give the same rows whatever the session's ANSI mode and time zone."""

import pytest

from geotally.operators.sketches import tracked_items
from geotally.plans import queries as q


@pytest.mark.parametrize("query", [q.country_summary, q.tag_trend_by_week])
def test_reports_do_not_depend_on_the_session(spark, sf0001, query):
    want = sorted(map(repr, query(spark, sf0001).collect()))
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(repr, query(spark, sf0001).collect())) == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_trend_weeks_start_on_mondays(spark, sf0001):
    assert {r.week.weekday() for r in q.tag_trend_by_week(spark, sf0001).select("week").collect()} == {0}


def test_an_error_too_small_for_the_sketch_is_refused():
    with pytest.raises(ValueError):
        tracked_items(1e-9)
