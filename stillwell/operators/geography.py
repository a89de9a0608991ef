"""Spatial matching and clustering of current stations. Only valid stations with valid coordinates are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.functions.geo import is_valid_coordinate
from stillwell.operators.joins import lookup_join
from stillwell.operators.spatial import nearest, with_site
from stillwell.schemas import DELIMITED, JSON, STATION_ID_COLUMNS
from stillwell.scratch import checkpoint

# Gauges within this distance are considered to measure the same location on a river.
COLOCATED_DISTANCE_M = 250


def match_across_feeds(
    stations: DataFrame, max_distance_m: float = COLOCATED_DISTANCE_M
) -> DataFrame:
    """Match each delimited station to the nearest JSON station within `max_distance_m`, regardless of name."""
    locations = _get_station_locations(stations, group=F.lit(0))
    targets = locations.filter(F.col("feed") == JSON).withColumn(
        "target", F.struct("station_ref", "station_key")
    )
    return nearest(
        locations.filter(F.col("feed") == DELIMITED), targets, 1, max_distance_m
    ).select(
        F.col("station_ref").alias("line_key"),
        F.col("target.station_ref").alias("json_id"),
        "distance_m",
        (F.col("station_key") == F.col("target.station_key")).alias("same_name"),
    )


def find_nearest_in_feed(stations: DataFrame, k: int = 3) -> DataFrame:
    """Return each station's `k` nearest neighbours in the same feed, with no distance limit."""
    locations = _get_station_locations(stations, group=F.col("feed"))
    neighbours_with_self = nearest(
        locations, locations.withColumn("target", F.col("station_ref")), k + 1
    )
    rank = F.row_number().over(Window.partitionBy(*STATION_ID_COLUMNS).orderBy("rank"))
    return (
        neighbours_with_self.filter("target != station_ref")
        .select(
            *STATION_ID_COLUMNS,
            rank.alias("neighbour_rank"),
            F.col("target").alias("neighbour_ref"),
            "distance_m"
        )
        .filter(F.col("neighbour_rank") <= k)
    )


def assign_sites(
    stations: DataFrame, link_distance_m: float = COLOCATED_DISTANCE_M
) -> DataFrame:
    """Assign each station to a site: a connected component of stations, from any feed, linked within `link_distance_m`.

    The `site_id` is the smallest `feed:station_ref` in the site.
    """
    members = checkpoint(
        with_site(_get_station_locations(stations, group=F.lit(0)), link_distance_m)
    )
    summary = members.groupBy("site").agg(
        F.min(F.concat_ws(":", *STATION_ID_COLUMNS)).alias("site_id"),
        F.count("*").alias("n_stations"),
        F.size(F.collect_set("feed")).alias("n_feeds"),
    )
    return lookup_join(members, summary, ["site"], "inner").select(
        *STATION_ID_COLUMNS, "site_id", "n_stations", "n_feeds"
    )


def _get_station_locations(stations: DataFrame, group: Column) -> DataFrame:
    valid_stations = stations.filter(
        F.col("station_ok") & is_valid_coordinate("lon", "lat")
    )
    return checkpoint(
        valid_stations.select(
            *STATION_ID_COLUMNS, "station_key", "lon", "lat", group.alias("group")
        )
    )
