import random

import pytest
from pyspark.sql import functions as F

from stillwell.operators import joins
from stillwell.operators.joins import BROADCAST_BYTES_CONF, join_as_of, lookup_join
from tests.build import make_df, values_in_order, utc_timestamp, with_seq, values

FACT_SCHEMA = "seq BIGINT, key STRING, ingest_ts TIMESTAMP"


def get_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lookup_table_is_broadcast_only_within_size_limit(spark, settings, capsys):
    settings(
        {BROADCAST_BYTES_CONF: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    facts_df = spark.range(100).selectExpr("id AS seq", "id % 5 AS key")

    def build_join(text_length):
        lookup_df = spark.range(4).selectExpr(
            "id AS key", f"struct(array(repeat('x', {text_length})) AS texts) AS nested"
        )
        return lookup_join(facts_df, lookup_df, ["key"])

    assert "BroadcastHashJoin" in get_plan(build_join(10), capsys)
    assert "Broadcast" not in get_plan(build_join(5000), capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts_df = spark.range(500).selectExpr(
        "id AS number", "CASE WHEN id % 9 > 0 THEN greatest(id % 9, 4) END AS key"
    )
    lookup_df = spark.range(7).selectExpr("nullif(id, 0) AS key", "id * 10 AS tenfold")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert values(joined_df) == values(
        facts_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_hot_key_is_distributed_across_partitions(spark, no_broadcast, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    facts_df = spark.range(8000).selectExpr("id AS seq", "0L AS key")
    joined_df = lookup_join(
        facts_df, spark.range(3).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 8000 / 3
    )


def assert_as_of_join_matches_reference(spark, hot_versions):
    rng = random.Random(hot_versions)

    def make_log_rows(keys):
        return with_seq(
            [
                {"key": key, "ingest_ts": utc_timestamp(rng.randrange(400) / 8)}
                for key in keys
            ]
        )

    versions = [
        {**row, "version": row["seq"]}
        for row in make_log_rows(["hot"] * hot_versions + ["calm"] * 3 + [None])
    ]
    facts = make_log_rows(rng.choices(["hot", "hot", "calm", "unknown", None], k=600))

    def get_expected_version(fact):
        candidates = [
            v
            for v in versions
            if fact["key"]
            and v["key"] == fact["key"]
            and v["ingest_ts"] <= fact["ingest_ts"]
        ]
        return (
            max(candidates, key=lambda v: (v["ingest_ts"], v["seq"]))["version"]
            if candidates
            else None
        )

    joined_df = join_as_of(
        make_df(spark, FACT_SCHEMA, facts),
        make_df(spark, f"{FACT_SCHEMA}, version BIGINT", versions),
        ["key"],
    )
    assert joined_df.columns == ["seq", "key", "ingest_ts", "version"]
    assert values_in_order(joined_df, "version") == [
        get_expected_version(fact) for fact in facts
    ]


@pytest.mark.parametrize("hot_versions", [0, joins.FAN_OUT, joins.FAN_OUT + 1, 300])
def test_as_of_join_matches_brute_force(spark, hot_versions):
    assert_as_of_join_matches_reference(spark, hot_versions)


def test_as_of_join_with_deep_search_tree_without_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "FAN_OUT", 3)
    assert_as_of_join_matches_reference(spark, 60)


def test_only_hot_keys_are_selected_for_replication(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    facts_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    hot_keys = values(
        spark.range(9000)
        .selectExpr("int(id) AS key")
        .filter(joins._is_hot_key(facts_df, ["key"])),
        "key",
    )
    assert 7 in hot_keys and len(hot_keys) <= 10
