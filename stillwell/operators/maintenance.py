"""Backfill and repair operations for stored points."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.functions.clock import to_utc_date, utc_midnight
from stillwell.operators.cleaning import (
    flag_stale,
    filter_fresh,
    select_rejected_readings,
    valid_points,
    with_current_station,
    with_reject_reason,
    with_station_as_of_ingest,
)
from stillwell.operators.dedup import dedup_points
from stillwell.operators.feeds import RawFeeds
from stillwell.schemas import ARRIVAL_ORDER, THRESHOLDS
from stillwell.scratch import checkpoint


def recompute_published_points(
    feeds: RawFeeds,
    first_day: date | None = None,
    last_day: date | None = None,
    previous_day_points: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Recompute the points the live application publishes for an inclusive range of UTC `arrival_date` values.

    If `previous_day_points` (published the day before the range) is given, only messages in the range are read.
    Otherwise all earlier messages are read too, since an arbitrarily long chain of duplicates can determine
    which record is kept. `store` materializes the valid readings, which are read several times.
    """
    since_start = (
        F.col("ingest_ts") >= utc_midnight(first_day) if first_day else F.lit(True)
    )
    until_end = (
        F.col("ingest_ts") < utc_midnight(last_day + timedelta(days=1))
        if last_day
        else F.lit(True)
    )
    scan_filter = until_end if previous_day_points is None else since_start & until_end
    readings = filter_fresh(feeds.readings.filter(scan_filter))
    candidates = store(
        valid_points(with_station_as_of_ingest(readings, feeds.versions))
    )
    deduplicated = dedup_points(
        candidates, ARRIVAL_ORDER, published=previous_day_points
    ).filter(since_start)
    return deduplicated.withColumn("arrival_date", to_utc_date("ingest_ts"))


def recompute_rejects(feeds: RawFeeds) -> DataFrame:
    """Recompute the readings that the live application rejects."""
    readings = with_station_as_of_ingest(flag_stale(feeds.readings), feeds.versions)
    return select_rejected_readings(with_reject_reason(readings))


def select_quarantined_readings(rejects: DataFrame) -> DataFrame:
    """Select well-formed, fresh readings rejected only because of their station, with the cause in `first_reason`."""
    return rejects.filter("fault IS NULL").withColumnRenamed(
        "reject_reason", "first_reason"
    )


def retry_quarantined_readings(
    quarantined: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Revalidate readings against the current stations. Return the recovered points and the remaining quarantine."""
    retried = with_current_station(quarantined, stations)
    return valid_points(retried, "first_reason"), retried.filter(
        "station.station_ok IS NOT TRUE"
    ).drop("station")


def refresh_station_facts(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Update delimited-feed points with their station's current thresholds and position, if the station is valid.

    Adds `refreshed` and `thresholds_changed`. No rows are added or removed.
    """
    is_refreshed = F.expr("station.station_ok IS TRUE")
    updated_cols = {
        name: F.when(is_refreshed, F.col(f"station.{name}")).otherwise(F.col(name))
        for name in (*THRESHOLDS, "lon", "lat")
    }
    thresholds_changed = F.struct(*THRESHOLDS) != F.struct(
        *(updated_cols[name].alias(name) for name in THRESHOLDS)
    )
    return (
        with_current_station(
            points.withColumn("station_ref", F.col("station_key")), stations
        )
        .withColumns(
            {
                **updated_cols,
                "refreshed": is_refreshed,
                "thresholds_changed": thresholds_changed,
            }
        )
        .drop("station_ref", "station")
    )
