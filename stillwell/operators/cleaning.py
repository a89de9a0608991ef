"""Clean readings into points: freshness checks, station lookup and validation."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.clock import ntz_to_micros, to_micros, to_local_ntz
from stillwell.operators.joins import join_as_of, lookup_join
from stillwell.operators.rows import first_per_key
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DEDUP_KEY,
    JSON,
    POINT_COLUMNS,
    SENDER_KEY,
    STATION_ID_COLUMNS,
    STATION_ATTRIBUTES,
    VERSION_ORDER,
)

MAX_AGE = timedelta(hours=8)
# A record time more than this far ahead of the ingest time indicates clock skew on the logger.
MAX_LEAD = timedelta(hours=8)


@dataclass(frozen=True)
class Freshness:
    """Treat a reading as stale if its record time is more than `max_age` before the reference time in `zone`.

    The reference time is the reading's `ingest_ts`, so that a replay matches the live result, or the
    processing time if `wall_clock` is set. Future record times count as fresh.
    """

    max_age: timedelta = MAX_AGE
    zone: str = "UTC"
    wall_clock: bool = False

    def now(self) -> Column:
        return to_local_ntz(
            F.current_timestamp() if self.wall_clock else "ingest_ts", self.zone
        )

    def is_fresh(self) -> Column:
        return F.col("record_time") >= self.now() - F.lit(self.max_age)


DEFAULT_FRESHNESS = Freshness()


def flag_stale(
    readings: DataFrame, freshness: Freshness = DEFAULT_FRESHNESS
) -> DataFrame:
    """Set `fault` to 'stale' on old readings. This overrides 'bad_measurement' but no other fault."""
    is_stale = (
        F.expr("fault IS NULL OR fault = 'bad_measurement'") & ~freshness.is_fresh()
    )
    return readings.withColumn(
        "fault", F.when(is_stale, "stale").otherwise(F.col("fault"))
    )


def filter_fresh(
    readings: DataFrame, freshness: Freshness = DEFAULT_FRESHNESS
) -> DataFrame:
    """Return the readings that parsed successfully and are not stale."""
    return readings.filter(F.isnull("fault") & freshness.is_fresh())


def with_current_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a `station` struct from a table of current stations; null for unknown stations."""
    return lookup_join(
        readings,
        stations.select(*STATION_ID_COLUMNS, _station_struct().alias("station")),
        STATION_ID_COLUMNS,
    )


def with_station_as_of_ingest(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Add a `station` struct as of the reading's `ingest_ts`; null if the station was unknown or deleted then."""
    station = F.when(~F.col("deleted"), _station_struct())
    versions = versions.select(
        *STATION_ID_COLUMNS, *VERSION_ORDER, station.alias("station")
    )
    # Include the JSON serialization to distinguish 0 from -0, which otherwise compare as equal.
    return join_as_of(
        readings,
        versions,
        STATION_ID_COLUMNS,
        content=F.struct("station", F.to_json("station")),
    )


def with_reject_reason(readings: DataFrame) -> DataFrame:
    """Add the first failing check as `reject_reason`; null if all pass.

    The input must have a `station` column and have been passed through `flag_stale`.
    """
    reason = (
        F.when(F.col("fault") == "bad_frame", "bad_frame")
        .when(F.isnull("station"), "unknown_station")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(~F.col("station.station_ok"), "bad_station")
    )
    return readings.withColumn("reject_reason", reason)


def validate(
    readings: DataFrame, stations: DataFrame, freshness: Freshness = DEFAULT_FRESHNESS
) -> DataFrame:
    """Return every reading with its current `station` and its `reject_reason`."""
    return with_reject_reason(
        with_current_station(flag_stale(readings, freshness), stations)
    )


def valid_points(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert fault-free readings with a valid `station` to points, without deduplicating."""
    station_columns = {
        name: F.col(f"station.{name}") for name in ("station_key", *STATION_ATTRIBUTES)
    }
    return (
        readings.filter("fault IS NULL AND station.station_ok")
        .withColumns({"name": point_name(), **station_columns})
        .select(*POINT_COLUMNS, *extra_columns)
    )


def select_rejected_readings(validated: DataFrame) -> DataFrame:
    """Return the readings that `valid_points` excludes, with parsed fields, reject reason and raw payload."""
    return validated.filter("reject_reason IS NOT NULL").drop("station")


def point_name() -> Column:
    """Return the reading's name, falling back to its station's name."""
    return F.coalesce("name", "station.name")


def clean_points(
    readings: DataFrame,
    stations: DataFrame,
    freshness: Freshness = DEFAULT_FRESHNESS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Validate readings against the current stations and deduplicate them, keeping the first arrival.

    If `store` is given, it materializes the valid readings, and each station's rows are co-located to
    shrink later shuffles.
    """
    candidates = valid_points(
        with_current_station(filter_fresh(readings, freshness), stations)
    )
    if store:
        return first_per_key(
            store(candidates), DEDUP_KEY, ARRIVAL_ORDER, together=SENDER_KEY
        )
    return first_per_key(candidates, DEDUP_KEY, ARRIVAL_ORDER)


def clean_named_points(
    readings: DataFrame, stations: DataFrame, freshness: Freshness = DEFAULT_FRESHNESS
) -> DataFrame:
    """Variant of `clean_points` for readings whose name determines the station join key, as in the delimited feed.

    All duplicates of such a reading join to the same station, so deduplication runs before the join,
    which keeps the station columns out of the shuffle.
    """
    deduped = first_per_key(
        filter_fresh(readings, freshness).drop("payload"), DEDUP_KEY, ARRIVAL_ORDER
    )
    return valid_points(with_current_station(deduped, stations))


def clean_by_instant(
    elements: DataFrame, stations: DataFrame, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Filter and deduplicate parsed JSON elements by their UTC instant (`record_ts`) instead of local time.

    This keeps both occurrences of the repeated hour when daylight saving time ends.
    """
    utc_micros = (
        ntz_to_micros(F.col("record_time"))
        - F.col("offset_minutes").cast("long") * 60_000_000
    )
    fresh = (
        elements.filter("fault IS NULL")
        .withColumns({"feed": F.lit(JSON), "station_ref": F.col("station_id")})
        .withColumn("record_ts", F.timestamp_micros(utc_micros))
        .filter(
            F.unix_micros("record_ts")
            >= F.unix_micros("ingest_ts") - to_micros(max_age)
        )
    )
    valid = with_current_station(fresh, stations).filter("station.station_ok")
    points = valid.select(
        "station.name",
        "record_ts",
        "record_time",
        "offset_minutes",
        "measurement",
        *ARRIVAL_ORDER,
    )
    return first_per_key(points, ["name", "record_ts"], ARRIVAL_ORDER)


def _station_struct() -> Column:
    return F.struct("station_key", "name", *STATION_ATTRIBUTES, "station_ok")
