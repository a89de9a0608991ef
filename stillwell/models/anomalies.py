"""Anomaly detection that distinguishes sensor faults from floods.

Each gauge's normal range, step size and repeat rate are estimated from its own history. Each
reading then gets three scores, scaled so that 1 is the anomaly threshold:

* `spike_score`: the deviation from the local median, relative to the gauge's normal step size. A
  real flood doesn't recede within two readings.
* `range_score`: the distance outside the gauge's normal range. The upper limit is relaxed when the
  nearest gauges also report high water.
* `frozen_score`: how unlikely the reading's run of identical values is, given the gauge's repeat rate.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stillwell.functions.clock import ntz_to_micros, to_epoch_hour, to_micros
from stillwell.functions.geo import is_valid_coordinate
from stillwell.operators.joins import join_as_of, lookup_join
from stillwell.operators.ordered import aggregate_runs
from stillwell.operators.series import with_series_window, local_median, time_block
from stillwell.operators.spatial import nearest
from stillwell.schemas import SERIES_KEY

NEIGHBOURS = 3
# Lower bounds for the per-gauge thresholds, in centimetres.
MIN_SPIKE = 15.0
MIN_RANGE = 50.0
SPIKE_STEPS = 4
# A run is flagged if it lasts at least this long and its probability is below 1 in 10**FROZEN_ODDS.
MIN_FROZEN_DURATION = timedelta(hours=3)
FROZEN_ODDS = 6
_FAULT_BY_SCORE_COLUMN = {
    "spike_score": "spike",
    "range_score": "out_of_range",
    "frozen_score": "frozen",
}


def with_context(series: DataFrame) -> DataFrame:
    """Add the scoring inputs: `step` (absolute change from the previous point), `is_repeated`, `local_median`, `hour`."""
    level = F.col("measurement")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        step = F.abs(level - F.lag(level).over(window))
        is_repeated = level == F.lead(level).over(window)
        return {"step": step, "is_repeated": is_repeated, **local_median(window)}

    return with_series_window(series, build_window_columns, reach=2).withColumn(
        "hour", to_epoch_hour(F.col("record_time"))
    )


def fit_profiles(points: DataFrame) -> DataFrame:
    """Compute each series' location and baseline statistics from `with_context` output with `lon` and `lat`."""
    percentiles = F.percentile_approx(
        F.coalesce("local_median", "measurement"), [0.05, 0.5, 0.95], 1000
    )
    position = F.max_by(
        F.struct("lon", "lat"),
        F.when(is_valid_coordinate("lon", "lat"), F.col("record_time")),
    )
    return points.groupBy(*SERIES_KEY).agg(
        position["lon"].alias("lon"),
        position["lat"].alias("lat"),
        percentiles[0].alias("low"),
        percentiles[1].alias("usual"),
        percentiles[2].alias("high"),
        F.greatest(percentiles[2] - percentiles[0], F.lit(MIN_RANGE)).alias("spread"),
        F.percentile_approx("step", 0.9, 1000).alias("brisk_step"),
        ((F.count_if(F.col("step") == 0) + 1) / (F.count("step") + 2)).alias(
            "repeat_rate"
        ),
    )


def score_points(points: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each point's three scores, their maximum as `anomaly_score`, and `suspected_fault` if that is >= 1."""
    level = F.col("measurement")
    profiled = lookup_join(
        points.drop("lon", "lat"), profiles.drop("lon", "lat"), SERIES_KEY, "inner"
    )
    enriched = lookup_join(
        _with_run_length(profiled, points),
        _neighbour_high_water(profiled, profiles),
        [*SERIES_KEY, "hour"],
    )

    spike_threshold = F.greatest(SPIKE_STEPS * F.col("brisk_step"), F.lit(MIN_SPIKE))
    flood_tolerance = 2 + 4 * F.greatest("swell", F.lit(0.0))
    low_score = (F.col("low") - level) / F.col("spread")
    high_score = (level - F.col("high")) / (F.col("spread") * flood_tolerance)
    scores = {
        "spike_score": F.coalesce(
            F.abs(level - F.col("local_median")) / spike_threshold, F.lit(0.0)
        ),
        "range_score": F.greatest(low_score, high_score, F.lit(0.0)),
        "frozen_score": F.coalesce(
            (1 - F.col("run_length")) * F.log10("repeat_rate") / FROZEN_ODDS, F.lit(0.0)
        ),
    }
    max_score = F.greatest(*scores)
    fault = F.coalesce(
        *(
            F.when(F.col(column) == max_score, label)
            for column, label in _FAULT_BY_SCORE_COLUMN.items()
        )
    )
    summary = {
        "anomaly_score": max_score,
        "suspected_fault": F.when(max_score >= 1, fault),
    }
    return (
        enriched.withColumns(scores)
        .withColumns(summary)
        .select(*SERIES_KEY, "record_time", level, *scores, *summary)
    )


def _neighbour_high_water(profiled: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute `swell` for each series and hour in which a neighbouring gauge reports high water.

    `swell` is the largest rise of such a neighbour above its median level, normalized by that neighbour's `spread`.
    """
    smoothed = F.coalesce("local_median", "measurement")
    high_water_hours = (
        profiled.filter(smoothed > F.col("high"))
        .groupBy("feed", F.col("station_key").alias("target"), "hour")
        .agg(F.max((smoothed - F.col("usual")) / F.col("spread")).alias("swell"))
    )
    gauges = profiles.filter("lon IS NOT NULL").select(
        *SERIES_KEY, "lon", "lat", F.col("feed").alias("group")
    )
    pairs = nearest(
        gauges, gauges.withColumnRenamed("station_key", "target"), NEIGHBOURS + 1
    )
    neighbours = pairs.filter("target != station_key").select(*SERIES_KEY, "target")
    neighbour_hours = lookup_join(
        high_water_hours, neighbours, ["feed", "target"], "inner"
    )
    return neighbour_hours.groupBy(*SERIES_KEY, "hour").agg(
        F.max("swell").alias("swell")
    )


def _with_run_length(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add `run_length` for rows in a run of identical values lasting at least `MIN_FROZEN_DURATION`."""
    timestamp = F.timestamp_micros(ntz_to_micros(F.col("record_time")))
    run_columns = {
        "_at": timestamp,
        "repeats": F.expr("step <=> 0"),
        "n_points": F.lit(1).cast("long"),
    }
    runs = aggregate_runs(
        points.filter("step = 0 OR is_repeated").withColumns(run_columns),
        SERIES_KEY,
        "_at",
        time_block(points),
        continues=lambda _: F.col("repeats"),
        totals={"repeats": F.bool_and("repeats"), "n_points": F.sum("n_points")},
        keep=F.unix_micros("run_end") - F.unix_micros("run_start")
        >= to_micros(MIN_FROZEN_DURATION),
    )
    run_starts = runs.withColumn("_at", F.col("run_start"))
    joined = join_as_of(
        df.withColumn("_at", timestamp),
        run_starts,
        SERIES_KEY,
        time="_at",
        tiebreak="run_start",
    )
    return joined.withColumn(
        "run_length", F.when(F.col("_at") <= F.col("run_end"), F.col("n_points"))
    )
