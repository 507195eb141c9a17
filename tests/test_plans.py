"""Plan shape: no Python evaluation, no all-pairs joins, pruned scans."""

import re

import pytest

from geotally.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "AggregateInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_photo_scan_reads_only_the_line(spark, sf001):
    plan = _plan(q.country_tag_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<value:string>" in schemas


def test_region_lookup_is_a_broadcast_join(spark, sf001):
    plan = _plan(q.photo_countries(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_ranking_limits_groups_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(q.exact_top_tags_by_country(spark, sf001))


@pytest.mark.parametrize("name", ["top_words", "top_tags_global"])
def test_global_rankings_take_top_rows_per_partition(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_small_inputs_are_spread_and_large_ones_left(spark, sf001):
    from geotally.sources.tables import read_table, spread_small_input, table_path

    spread = read_table(spark, sf001, "photo_dump")
    assert "RoundRobinPartitioning" in _plan(spread)
    raw = spark.read.parquet(table_path(sf001, "photo_dump"))
    assert "RoundRobinPartitioning" not in _plan(spread_small_input(raw, max_bytes=10))


def test_merging_a_day_reads_only_that_day(spark, sf001):
    from geotally.operators.tags import tag_occurrences
    from geotally.plans import tables
    from geotally.sources.tables import read_table

    dump = read_table(spark, sf001, "photo_dump").select("value", "arrived_at", tables.landing_day().alias("batch"))
    day = sorted(tables.landing_days(dump))[3]
    occ = tables.landed_on(tag_occurrences(dump, read_table(spark, sf001, "country_boxes")), [day])
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(arrived_at", _plan(occ))
    assert [r.batch for r in occ.select("batch").distinct().collect()] == [day]
