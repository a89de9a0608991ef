"""Tests for the physical plan properties that keep the jobs efficient at scale."""

import pytest

from stillwell.operators.cleaning import clean_named_points, clean_points
from stillwell.operators.rows import first_per_key
from stillwell.operators.stations import get_current_stations
from stillwell.plans import series
from stillwell.plans.parsing import publish_point_messages
from stillwell.sources import message_tables
from stillwell.sources.tables import (
    DELIMITED_TABLES,
    JSON_TABLES,
    read_feeds,
    read_table,
)
from tests.build import make_point, write_file


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    ("tables", "clean", "parse_step"),
    [
        (DELIMITED_TABLES, clean_named_points, "split("),
        (JSON_TABLES, clean_points, "regexp_replace("),
    ],
)
def test_cleaning_parses_and_shuffles_once_without_python_udfs(
    spark, medium_tables, plan_of, tables, clean, parse_step
):
    feeds = read_feeds(spark, medium_tables, tables)
    plan = plan_of(clean(feeds.readings, get_current_stations(feeds.versions)))
    assert plan.count(parse_step) == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_first_per_key_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(
        first_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert "1, Partial" in plan.split("Exchange")[1]


def test_series_scan_is_pruned_and_reused(spark, small_tables, plan_of):
    spikes = series.spike_readings(spark, small_tables)
    spikes.collect()
    plan = plan_of(spikes)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "IsNotNull(station_key)" in plan and "river" not in plan


def test_multi_file_table_is_read_without_shuffle(spark, tmp_path, plan_of):
    for part in range(8):
        write_file(
            tmp_path / "point_log.parquet" / f"{part}.parquet",
            "point_log",
            [make_point("A", part)],
        )
    assert "Exchange" not in plan_of(read_table(spark, str(tmp_path), "point_log"))


def test_points_are_shuffled_once_before_encoding(
    spark, medium_tables, plan_of, monkeypatch
):
    plans = []
    original_encode = message_tables.encode_points

    def encode_spy(points, *args):
        plans.append(plan_of(points))
        return original_encode(points, *args)

    monkeypatch.setattr(message_tables, "encode_points", encode_spy)
    publish_point_messages(spark, medium_tables)
    assert [plan.count("Exchange") for plan in plans] == [1]
