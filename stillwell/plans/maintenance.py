"""Jobs that build and incrementally update the stored point tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.functions.clock import to_utc_date
from stillwell.operators.cleaning import clean_points
from stillwell.operators.maintenance import (
    select_quarantined_readings,
    recompute_rejects,
)
from stillwell.operators.rows import first_per_key
from stillwell.operators.stations import get_current_stations
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DELIMITED,
    DELIMITED_COLUMNS,
    DEDUP_KEY,
    LOG_ORDER,
    SENDER_KEY,
    SERIES_KEY,
)
from stillwell.scratch import new_scratch_path, temporary_tables
from stillwell.sources import folders, point_tables
from stillwell.sources.point_tables import ARRIVAL_PARTITION_COLUMNS
from stillwell.sources.replay import compute_slice_boundaries, iter_slices
from stillwell.sources.sinks import rebalance_for_write, write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import RAW_TABLES, read_feeds, read_table

# The day DST ended. Its repeated hour makes it the most likely day to need reprocessing.
CLOCK_CHANGE_DAY = date(2024, 10, 27)


@with_input_sizing(*RAW_TABLES)
def backfill_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    redo_day: date = CLOCK_CHANGE_DAY,
) -> DataFrame:
    """Backfill the live application's output from the raw logs, then reprocess one arrival date in place."""
    output = output or new_scratch_path(spark, "backfill")
    feeds = read_feeds(spark, data_dir)
    point_tables.backfill(spark, feeds, output)
    return point_tables.backfill(
        spark, feeds, output, first_day=redo_day, last_day=redo_day
    )


@with_input_sizing("point_log", *RAW_TABLES)
def merge_new_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the point log's readings, then insert the newly cleaned ones that are not yet in the table.

    The `origin` column distinguishes the two sources. The job is idempotent for a given `output`.
    """
    output = output or new_scratch_path(spark, "merged-points")
    keyed_points = read_table(spark, data_dir, "point_log").dropna(subset=DEDUP_KEY)
    history = first_per_key(keyed_points, DEDUP_KEY, ARRIVAL_ORDER, together=SENDER_KEY)
    point_tables.merge_new_points(history.withColumn("origin", F.lit("stored")), output)
    feeds = read_feeds(spark, data_dir)
    with temporary_tables(spark) as materialize:
        cleaned = clean_points(
            feeds.readings, get_current_stations(feeds.versions), store=materialize
        )
        return point_tables.merge_new_points(
            cleaned.withColumn("origin", F.lit("inserted")), output
        )


@with_input_sizing("point_log")
def upsert_corrected_points(
    spark: SparkSession, data_dir: str, output: str | None = None, slices: int = 3
) -> DataFrame:
    """Incrementally upsert the point log into a table, so that later corrections overwrite earlier values."""
    output = output or new_scratch_path(spark, "corrected-points")
    boundaries = compute_slice_boundaries(
        spark, data_dir, "point_log", F.col("seq"), slices
    )
    for increment in iter_slices(
        read_table(spark, data_dir, "point_log"), F.col("seq"), boundaries
    ):
        point_tables.apply_corrections(increment, output)
    return point_tables.read_corrected(spark, output)


@with_input_sizing("point_log")
def refresh_point_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored delimited points with their station's current thresholds and coordinates.

    If no table exists at `output`, it is initialized with the delimited points of the point log.
    """
    output = output or new_scratch_path(spark, "refreshed-points")
    if not folders.exists(spark, output):
        points = read_table(spark, data_dir, "point_log").filter(
            F.col("feed") == DELIMITED
        )
        deduplicated = first_per_key(
            points, [*SERIES_KEY, *LOG_ORDER], ["ingest_ts"], together=SERIES_KEY
        )
        with_arrival_date = deduplicated.withColumn(
            "arrival_date", to_utc_date("ingest_ts")
        )
        write_table(
            rebalance_for_write(with_arrival_date, ARRIVAL_PARTITION_COLUMNS),
            output,
            ARRIVAL_PARTITION_COLUMNS,
        )
    stations = get_current_stations(
        read_feeds(spark, data_dir, ("line_stations",)).versions
    )
    refreshed = point_tables.refresh_stored_points(output, stations).filter(
        F.col("feed") == DELIMITED
    )
    return refreshed.select(
        *DELIMITED_COLUMNS, "pos", "refreshed", "thresholds_changed"
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the readings that were rejected only because their station was missing or malformed on arrival.

    The `quarantine` table, built from the raw logs on the first run, is revalidated against the current stations.
    Valid points are added to the `recovered` table, which is returned; the other rows stay quarantined.
    """
    output = output or new_scratch_path(spark, "replayed")
    feeds = read_feeds(spark, data_dir)
    quarantine_path = f"{output}/quarantine"
    if not folders.exists(spark, quarantine_path):
        write_table(
            select_quarantined_readings(recompute_rejects(feeds)),
            quarantine_path,
            ["feed"],
        )
    return point_tables.retry_quarantine(
        quarantine_path, f"{output}/recovered", get_current_stations(feeds.versions)
    )
