"""Tables derived from station changelogs: current snapshot, SCD Type 2 history, and data quality checks."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.geo import is_valid_coordinate
from stillwell.functions.levels import is_finite
from stillwell.operators.joins import lookup_join
from stillwell.operators.ordered import balanced_block, with_bounded_window
from stillwell.operators.rows import last_per_key
from stillwell.schemas import (
    DELIMITED,
    STATION_ID_COLUMNS,
    STATION_ATTRIBUTES,
    THRESHOLDS,
    VERSION_ORDER,
    WARNING_LEVELS,
)
from stillwell.scratch import checkpoint

TRACKED_COLUMNS = ("name", *STATION_ATTRIBUTES, "station_ok")


def get_current_stations(versions: DataFrame) -> DataFrame:
    """Return the latest version of each station, even if malformed, excluding deleted stations."""
    return (
        last_per_key(versions, STATION_ID_COLUMNS, VERSION_ORDER)
        .filter("NOT deleted")
        .drop("deleted")
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per station and unchanged period, from `valid_from` to `valid_to`.

    `valid_to` is exclusive, and null for the current period. A deletion closes a period without adding a row.
    """
    content = F.when(~F.col("deleted"), F.struct(*TRACKED_COLUMNS)).alias("content")
    deduplicated = last_per_key(
        versions.select(*STATION_ID_COLUMNS, *VERSION_ORDER, content),
        [*STATION_ID_COLUMNS, "ingest_ts"],
        ["seq"],
    )
    block = balanced_block(versions, STATION_ID_COLUMNS, F.unix_micros("ingest_ts"))

    def with_history_window(df: DataFrame, build_columns) -> DataFrame:
        return with_bounded_window(
            df, STATION_ID_COLUMNS, ["ingest_ts"], block, build_columns
        )

    with_previous = with_history_window(
        deduplicated, lambda w: {"before": F.lag("content").over(w)}
    )
    changes = checkpoint(
        with_previous.filter("content IS DISTINCT FROM before").drop("before", "seq")
    )
    periods = with_history_window(
        changes, lambda w: {"valid_to": F.lead("ingest_ts").over(w)}
    )
    return periods.filter("content IS NOT NULL").select(
        *STATION_ID_COLUMNS,
        F.col("ingest_ts").alias("valid_from"),
        "valid_to",
        "content.*"
    )


def find_implausible_records(stations: DataFrame) -> DataFrame:
    """Return one row per valid station and `issue` that passes validation and propagates to all its points."""

    def is_out_of_order(*threshold_cols: str) -> Column:
        return F.greatest(
            *(
                F.col(lower) > F.col(higher)
                for lower, higher in combinations(threshold_cols, 2)
            )
        )

    checks = {
        "no_position": F.isnull("lon") | F.isnull("lat"),
        "position_off_globe": ~is_valid_coordinate("lon", "lat"),
        # Both portals use zero as a placeholder, and a northing of zero also maps to latitude zero.
        "placeholder_position": F.col("lat") == 0,
        "water_marks_out_of_order": is_out_of_order("mnw", "average", "mhw"),
        "warning_levels_out_of_order": is_out_of_order("average", *WARNING_LEVELS),
        "threshold_not_finite": F.greatest(
            *(
                F.isnotnull(threshold) & ~is_finite(threshold)
                for threshold in THRESHOLDS
            )
        ),
        # A leading lowercase letter is stripped along with the message framing, so no reading matches the station.
        "initial_lost": (F.col("feed") == DELIMITED) & F.col("name").rlike(r"\A\p{Ll}"),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return stations.filter("station_ok").select(
        *STATION_ID_COLUMNS, "name", F.explode(issues).alias("issue")
    )


def find_name_collisions(stations: DataFrame) -> DataFrame:
    """Find current stations that share an upper-cased name with another station in the same feed.

    `n_same_key` counts the stations merged into one series, and `n_same_name` those whose readings are also
    deduplicated against each other. Both counts include the station itself.
    """
    named_stations = checkpoint(
        stations.filter("name IS NOT NULL").select(
            *STATION_ID_COLUMNS, "name", "station_key"
        )
    )
    name_counts = named_stations.groupBy("feed", "station_key", "name").agg(
        F.count("*").alias("n_same_name")
    )
    key_counts = name_counts.groupBy("feed", "station_key").agg(
        F.sum("n_same_name").alias("n_same_key")
    )
    collisions = lookup_join(
        name_counts,
        key_counts.filter("n_same_key > 1"),
        ["feed", "station_key"],
        "inner",
    )
    return lookup_join(
        named_stations, collisions.drop("station_key"), ["feed", "name"], "inner"
    )
