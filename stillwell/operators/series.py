"""Time series operators for per-station water levels.

A series has one point per record time. Window scans are partitioned by station and day (see `ordered`), or
by minute or less where a row count detects a skewed day. Setting `spark.stillwell.seriesBlockSeconds` fixes
the block length and skips that count; 86400 is safe for whole-second times. It does not affect results.

Operators that take `series` expect the output of `build_level_series`. Those that also need thresholds or
coordinates take `points` directly.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stillwell.functions.clock import (
    ntz_from_micros,
    ntz_to_micros,
    hour_start,
    to_micros,
)
from stillwell.functions.geo import is_valid_coordinate
from stillwell.functions.levels import is_finite, warning_stage
from stillwell.operators.joins import lookup_join
from stillwell.operators.ordered import (
    balanced_block,
    aggregate_runs,
    find_skewed_blocks,
    with_bounded_window,
    with_running_aggregate,
)
from stillwell.operators.rows import by_key, first_per_key
from stillwell.schemas import ARRIVAL_ORDER, SERIES_KEY
from stillwell.scratch import checkpoint

BLOCK_SECONDS_CONF = "spark.stillwell.seriesBlockSeconds"


def measured_points(points: DataFrame) -> DataFrame:
    """Keep the points that have a station key, a record time and a finite measurement."""
    return points.filter(
        F.isnotnull("station_key")
        & F.isnotnull("record_time")
        & is_finite("measurement")
    )


def build_level_series(points: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return the first measured point per feed, station and record time, including `extra_columns`.

    This deduplicates resent readings and spelling variants of the same station name.
    """
    projected = measured_points(points).select(
        *SERIES_KEY, "record_time", "measurement", *extra_columns, *ARRIVAL_ORDER
    )
    return first_per_key(
        projected,
        [*SERIES_KEY, "record_time"],
        ARRIVAL_ORDER,
        drop=ARRIVAL_ORDER,
        together=SERIES_KEY,
    )


def time_block(series: DataFrame) -> Column:
    """Return the time block expression used to partition a series across tasks."""
    record_micros = ntz_to_micros(F.col("record_time"))
    if block_seconds := series.sparkSession.conf.get(BLOCK_SECONDS_CONF, None):
        return F.floor(record_micros / (float(block_seconds) * 1e6))
    return balanced_block(series, SERIES_KEY, record_micros)


def with_series_window(
    series: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add window columns that read up to `reach` points before and after each point."""
    return with_bounded_window(
        series, SERIES_KEY, ["record_time"], time_block(series), build_columns, reach
    )


def aggregate_daily_levels(points: DataFrame) -> DataFrame:
    """Compute the min, max and mean level, peak time, and counts below MNW and above MHW per series and day."""
    level = F.col("measurement")
    is_below_mnw = ((level < F.col("mnw")) & ~F.isnan("mnw")).alias("below")
    is_above_mhw = (level > F.col("mhw")).alias("above")
    return (
        build_level_series(points, is_below_mnw, is_above_mhw)
        .groupBy(*SERIES_KEY, _record_date().alias("record_date"))
        .agg(
            F.count("*").alias("n_points"),
            F.min(level).alias("min_level"),
            F.max(level).alias("max_level"),
            F.avg(level).alias("mean_level"),
            _earliest_at_peak("record_time", "measurement").alias("peak_time"),
            F.count_if("below").alias("n_below_mnw"),
            F.count_if("above").alias("n_above_mhw"),
        )
    )


def find_gaps(
    series: DataFrame, min_gap: timedelta = timedelta(hours=1), interval_factor: int = 3
) -> DataFrame:
    """Find intervals longer than both `min_gap` and `interval_factor` times the series' most frequent interval."""
    intervals = checkpoint(
        with_series_window(
            series.drop("measurement"),
            lambda w: {"gap_start": F.lag("record_time").over(w)},
        )
        .filter("gap_start IS NOT NULL")
        .withColumn(
            "step",
            ntz_to_micros(F.col("record_time")) - ntz_to_micros(F.col("gap_start")),
        )
    )
    interval_counts = intervals.groupBy(
        *SERIES_KEY, F.col("step").alias("usual")
    ).count()
    modal_intervals = first_per_key(
        interval_counts, SERIES_KEY, [-F.col("count"), "usual"], drop=["count"]
    )
    long_intervals = lookup_join(
        intervals.filter(F.col("step") > to_micros(min_gap)),
        modal_intervals,
        SERIES_KEY,
        "inner",
    )
    return long_intervals.filter(
        F.col("step") > interval_factor * F.col("usual")
    ).select(
        *SERIES_KEY,
        "gap_start",
        F.col("record_time").alias("gap_end"),
        (F.col("step") / 1e6).alias("gap_seconds"),
        (F.col("usual") / 1e6).alias("usual_seconds"),
    )


def find_constant_runs(
    series: DataFrame, min_points: int = 4, min_duration: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find runs of consecutive identical measurements. Gaps in the series do not end a run."""
    meets_min_duration = F.col("run_end") - F.col("run_start") >= F.lit(min_duration)
    return aggregate_runs(
        series.withColumn("n_points", F.lit(1).cast("long")),
        SERIES_KEY,
        "record_time",
        time_block(series),
        continues=lambda w: F.col("measurement") == F.lag("measurement").over(w),
        totals={"n_points": F.sum("n_points"), "measurement": F.max("measurement")},
        keep=(F.col("n_points") >= min_points) & meets_min_duration,
    )


def local_median(window: WindowSpec) -> dict[str, Column]:
    """Build a centred five-point rolling median for `with_series_window`, null at the ends of the series."""
    lag2, lag1, current, lead1, lead2 = (
        F.lag("measurement", offset).over(window) for offset in range(2, -3, -1)
    )
    # The median of five is the current value clamped between the two middle values of its four neighbours.
    mid_a = F.greatest(F.least(lag2, lag1), F.least(lead1, lead2))
    mid_b = F.least(F.greatest(lag2, lag1), F.greatest(lead1, lead2))
    median = F.greatest(
        F.least(mid_a, mid_b), F.least(F.greatest(mid_a, mid_b), current)
    )
    return {"local_median": F.when(lag2.isNotNull() & lead2.isNotNull(), median)}


def find_spikes(series: DataFrame, tolerance: float = 30.0) -> DataFrame:
    """Find points that deviate from the centred five-point rolling median by more than `tolerance`."""
    return (
        with_series_window(series, local_median, reach=2)
        .withColumn("deviation", F.col("measurement") - F.col("local_median"))
        .filter(F.abs("deviation") > tolerance)
    )


def resample(
    series: DataFrame,
    step: timedelta = timedelta(minutes=15),
    max_gap: timedelta = timedelta(hours=8),
) -> DataFrame:
    """Resample each series to a clock-aligned grid of `step`, interpolating linearly across gaps up to `max_gap`."""
    step_micros = to_micros(step)
    start_micros = F.col("at")
    end_micros = F.col("next_at")
    grid_micros = F.col("grid")
    segments = with_series_window(
        series.withColumn("at", ntz_to_micros(F.col("record_time"))),
        lambda w: {
            "next_at": F.lead("at").over(w),
            "next_level": F.lead("measurement").over(w),
        },
    )
    # Each point generates the grid times from its own time (inclusive) to the next point's (exclusive).
    grid_start = start_micros + F.pmod(-start_micros, F.lit(step_micros))
    grid_end = F.when(
        end_micros - start_micros <= to_micros(max_gap), end_micros - 1
    ).otherwise(start_micros)
    grid_times = F.when(
        grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step_micros))
    )
    interpolated = F.col("measurement") + (
        F.col("next_level") - F.col("measurement")
    ) * ((grid_micros - start_micros) / (end_micros - start_micros))
    return segments.withColumn("grid", F.explode(grid_times)).select(
        *SERIES_KEY,
        ntz_from_micros(grid_micros).alias("grid_time"),
        F.when(grid_micros == start_micros, F.col("measurement"))
        .otherwise(interpolated)
        .alias("water_level"),
        (grid_micros != start_micros).alias("interpolated"),
    )


def find_flood_episodes(
    points: DataFrame, max_gap: timedelta = timedelta(hours=8)
) -> DataFrame:
    """Find periods when a series was at or above a warning level, split at gaps longer than `max_gap`."""
    in_flood = F.col("max_stage") > 0

    def continues_run(window: WindowSpec) -> Column:
        same_flood_state = in_flood == (F.lag("max_stage").over(window) > 0)
        return same_flood_state & (
            F.col("run_start") - F.lag("run_end").over(window) <= F.lit(max_gap)
        )

    single_point_runs = build_level_series(
        points, warning_stage().alias("max_stage")
    ).withColumns(
        {
            "n_points": F.lit(1).cast("long"),
            "peak_level": F.col("measurement"),
            "peak_time": F.col("record_time"),
        }
    )
    aggregations = {
        "n_points": F.sum("n_points"),
        "peak_level": F.max("peak_level"),
        "peak_time": _earliest_at_peak("peak_time", "peak_level"),
        "max_stage": F.max("max_stage"),
    }
    runs = aggregate_runs(
        single_point_runs,
        SERIES_KEY,
        "record_time",
        time_block(points),
        continues_run,
        aggregations,
        in_flood,
    )
    return runs.withColumnsRenamed({"run_start": "start_time", "run_end": "end_time"})


def with_rise(series: DataFrame, lookback: timedelta) -> DataFrame:
    """Add `rise`: each point's level minus the minimum over the trailing `lookback` window, bounds included.

    Spark recomputes a sliding frame for every row, which is quadratic for a station that reports every
    second. Instead, time is bucketed into blocks as long as the frame, and every point is copied into the
    next block (`_echo`). The frame minimum then combines a prefix minimum over the block's own points with
    a suffix minimum over the copies. If any block is skewed, both scans are partitioned further.
    """
    lookback_micros = to_micros(lookback)
    bucketed = (
        series.withColumn("_echo", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "_at",
            ntz_to_micros(F.col("record_time"))
            + F.col("_echo").cast("long") * lookback_micros,
        )
        .withColumn("_block", F.col("_at") - F.pmod("_at", F.lit(lookback_micros)))
    )
    level = F.col("measurement")
    block_key = ["_block", *SERIES_KEY]
    original_level = F.when(~F.col("_echo"), level)
    copied_level = F.when(F.col("_echo"), level)
    if find_skewed_blocks(bucketed, SERIES_KEY, F.col("_block")):
        sort_key = 2 * F.col("_at") + F.col("_echo").cast("long")
        for name, order, value in (
            ("_so_far", sort_key, original_level),
            ("_from_here_on", -sort_key, copied_level),
        ):
            scan_input = bucketed.withColumns({"_turn": order, "_value": value})
            bucketed = with_running_aggregate(
                scan_input,
                block_key,
                "_turn",
                [F.shiftright("_turn", 17)],
                F.min,
                "_value",
                name,
            )
        min_level = F.least(level, "_so_far", "_from_here_on")
    else:
        window = by_key(*block_key)
        min_level = F.least(
            F.min(original_level).over(window.orderBy("_at")),
            F.min(copied_level).over(window.orderBy(F.desc("_at"))),
        )
    return (
        bucketed.withColumn("rise", level - min_level)
        .filter("NOT _echo")
        .select(*series.columns, "rise")
    )


def find_fastest_rises(
    series: DataFrame, lookback: timedelta = timedelta(hours=3), top_n: int = 10
) -> DataFrame:
    """Return the `top_n` series per feed and day by steepest rise, each with the point where that rise ends."""
    rises = (
        with_rise(series, lookback)
        .filter("rise > 0")
        .withColumn("record_date", _record_date())
    )
    max_rises = first_per_key(
        rises, [*SERIES_KEY, "record_date"], [-F.col("rise"), "record_time"]
    )
    # Spark applies the row_number filter before the shuffle, so a day's task gets `top_n` rows per input partition.
    rank = F.row_number().over(
        Window.partitionBy("feed", "record_date").orderBy(F.desc("rise"), "station_key")
    )
    ranked = max_rises.withColumn("rise_rank", rank).filter(F.col("rise_rank") <= top_n)
    return ranked.select(
        "feed",
        "record_date",
        "rise_rank",
        "station_key",
        "record_time",
        "measurement",
        "rise",
    )


def build_flood_map(points: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count the reporting series and those at a warning level per grid cell and hour, with the highest stage."""
    geolocated = build_level_series(
        points, "lon", "lat", warning_stage().alias("stage")
    ).filter(is_valid_coordinate("lon", "lat"))
    group_columns = {
        "cell_x": F.floor(F.col("lon") * cells_per_degree).cast("int"),
        "cell_y": F.floor(F.col("lat") * cells_per_degree).cast("int"),
        "hour_start": hour_start(F.col("record_time")),
    }
    per_series = (
        geolocated.withColumns(group_columns)
        .groupBy(*group_columns, *SERIES_KEY)
        .agg(F.max("stage").alias("stage"))
    )
    return per_series.groupBy(*group_columns).agg(
        F.count("*").alias("n_series"),
        F.count_if(F.col("stage") > 0).alias("n_warning"),
        F.max("stage").alias("max_stage"),
    )


def _record_date() -> Column:
    return F.col("record_time").cast("date")


def _earliest_at_peak(time_col: str, level_col: str) -> Column:
    return F.min_by(time_col, F.struct(-F.col(level_col), time_col))
