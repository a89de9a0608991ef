"""Batch cleaning jobs that produce the clean points and rejected records of each feed."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.functions.clock import PORTAL_ZONE
from stillwell.operators.batches import parse_elements, split_batches
from stillwell.operators.cleaning import (
    Freshness,
    clean_by_instant,
    clean_named_points,
    clean_points,
    filter_fresh,
    select_rejected_readings,
    valid_points,
    validate,
    with_current_station,
    with_station_as_of_ingest,
)
from stillwell.operators.feeds import RawFeeds
from stillwell.operators.stations import get_current_stations
from stillwell.schemas import DELIMITED_COLUMNS, JSON_COLUMNS
from stillwell.scratch import new_scratch_path
from stillwell.sources.sinks import write_table
from stillwell.sources.tables import (
    DELIMITED_TABLES,
    JSON_TABLES,
    READING_TABLES,
    read_feeds,
)


def clean_line_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean raw delimited lines into valid, fresh, deduplicated points with thresholds and WGS84 coordinates."""
    feeds = read_feeds(spark, data_dir, DELIMITED_TABLES)
    points = clean_named_points(feeds.readings, get_current_stations(feeds.versions))
    return write_table(
        points.select(*DELIMITED_COLUMNS),
        output or new_scratch_path(spark, "delimited-points"),
    )


def clean_json_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean raw JSON batches into valid, fresh, deduplicated points enriched with station metadata."""
    feeds = read_feeds(spark, data_dir, JSON_TABLES)
    points = clean_points(feeds.readings, get_current_stations(feeds.versions))
    return write_table(
        points.select(*JSON_COLUMNS), output or new_scratch_path(spark, "json-points")
    )


def enrich_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid, fresh delimited readings to their current station by name, keeping duplicates."""
    return _build_enriched_points(read_feeds(spark, data_dir, DELIMITED_TABLES)).select(
        *DELIMITED_COLUMNS
    )


def enrich_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid, fresh JSON elements to their current station by id and key them by name, keeping duplicates."""
    return _build_enriched_points(read_feeds(spark, data_dir, JSON_TABLES)).select(
        *JSON_COLUMNS
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point log from the raw logs by joining valid, fresh readings to their station as of ingest time."""
    feeds = read_feeds(spark, data_dir)
    return valid_points(
        with_station_as_of_ingest(filter_fresh(feeds.readings), feeds.versions)
    )


def json_points_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the JSON feed with its UTC offsets applied, which preserves the repeated hour at the end of DST."""
    feeds = read_feeds(spark, data_dir, JSON_TABLES)
    return clean_by_instant(
        parse_elements(split_batches(feeds.json_batches)),
        get_current_stations(feeds.versions),
    )


def fresh_in_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed readings of both feeds that are fresh in the portals' local time (`local_now`)."""
    freshness = Freshness(zone=PORTAL_ZONE)
    return filter_fresh(
        read_feeds(spark, data_dir, READING_TABLES).readings, freshness
    ).select(
        "feed",
        "seq",
        "pos",
        "station_ref",
        "record_time",
        "measurement",
        freshness.now().alias("local_now"),
    )


def line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rejected delimited line with its first reject reason and raw message."""
    rejects = _build_rejects(read_feeds(spark, data_dir, DELIMITED_TABLES)).drop("pos")
    rejects = rejects.withColumnsRenamed(
        {"station_ref": "station_key", "payload": "msg_value"}
    )
    return write_table(rejects, output or new_scratch_path(spark, "delimited-rejects"))


def json_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rejected JSON element or badly framed batch with its first reject reason and payload."""
    rejects = _build_rejects(
        read_feeds(spark, data_dir, JSON_TABLES)
    ).withColumnRenamed("station_ref", "station_id")
    return write_table(rejects, output or new_scratch_path(spark, "json-rejects"))


def _build_enriched_points(feeds: RawFeeds) -> DataFrame:
    return valid_points(
        with_current_station(
            filter_fresh(feeds.readings), get_current_stations(feeds.versions)
        )
    )


def _build_rejects(feeds: RawFeeds) -> DataFrame:
    rejects = select_rejected_readings(
        validate(feeds.readings, get_current_stations(feeds.versions))
    )
    return rejects.select(
        "seq", "pos", "station_ref", "reject_reason", "payload", "ingest_ts"
    )
