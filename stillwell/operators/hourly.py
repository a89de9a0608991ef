"""Hourly level aggregation, lagged cross-correlation and autocorrelation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.clock import to_epoch_hour
from stillwell.functions.levels import is_finite
from stillwell.operators.joins import hint_shuffle_join, lookup_join
from stillwell.operators.ordered import balanced_block, with_bounded_window
from stillwell.operators.rows import first_per_key, last_per_key
from stillwell.schemas import SERIES_KEY
from stillwell.scratch import checkpoint

MIN_OVERLAP_HOURS = 48
MAX_TRAVEL_HOURS = 24
PAGE_HOURS = 96
RIVER_PAIR_KEY = (*SERIES_KEY, "river", "downstream_key")


def aggregate_hourly_levels(series: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the mean `level` and any extra `aggregates` per series and `hour` (hours since the Unix epoch)."""
    min_level = F.min("measurement")
    max_level = F.max("measurement")
    # Averaging identical values can introduce rounding error, and a stuck sensor must stay exactly constant.
    level = F.when(min_level == max_level, min_level).otherwise(F.avg("measurement"))
    hour = to_epoch_hour(F.col("record_time")).alias("hour")
    return series.groupBy(hour, *SERIES_KEY).agg(level.alias("level"), *aggregates)


@dataclass(frozen=True)
class HourlyPageLayout:
    """Array layout for reading an hourly series at offsets from `before` hours back to `after` hours ahead.

    A series is packed into pages of `PAGE_HOURS`, each overlapping its neighbours. All lags then share
    one shuffle instead of needing a join each, and page size is independent of series length.
    """

    before: int = 0
    after: int = 0

    def pack(self, hourly: DataFrame, *value_cols: str) -> DataFrame:
        """Return one row per series and `page`, with each of `value_cols` as an hourly array (null for gaps)."""
        hour = F.col("hour")
        page_ids = F.sequence(
            F.floor((hour - self.after) / PAGE_HOURS),
            F.floor((hour + self.before) / PAGE_HOURS),
        )
        index = (
            (hour - F.col("page") * PAGE_HOURS + self.before).cast("int").alias("index")
        )

        def pad_gap(entry: Column, position: Column) -> Column:
            """Return an array of one null per missing hour before the entry, followed by the entry."""
            prev_index = F.coalesce(F.get("_entries", position - 1)["index"], F.lit(-1))
            return F.array_append(
                F.array_repeat(
                    F.when(F.lit(False), entry), entry["index"] - prev_index - 1
                ),
                entry,
            )

        return (
            hourly.withColumn("page", F.explode(page_ids))
            .repartition("page", *SERIES_KEY)
            .groupBy(F.xxhash64("page", *SERIES_KEY), "page", *SERIES_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct(index, *value_cols))).alias(
                    "_entries"
                )
            )
            .withColumn("_hours", F.flatten(F.transform("_entries", pad_gap)))
            .select(*SERIES_KEY, "page", *(f"_hours.{name}" for name in value_cols))
        )

    def unpack(self, pages: DataFrame, value_col: str) -> DataFrame:
        """Explode pages to one row per `hour` with a non-null `value_col`, excluding overlap. Read values with `at`."""
        exploded = pages.withColumn(
            "_place", F.explode(F.sequence(F.lit(0), F.lit(PAGE_HOURS - 1)))
        )
        return exploded.filter(self.at(value_col).isNotNull()).withColumn(
            "hour", F.col("page") * PAGE_HOURS + F.col("_place")
        )

    def at(self, value_col: str, offset_hours: int | Column = 0) -> Column:
        return F.get(value_col, F.col("_place") + (self.before + offset_hours))


_TRAVEL_TIME_LAYOUT = HourlyPageLayout(after=MAX_TRAVEL_HOURS)


def latest_river_location() -> Column:
    """Return the `place` aggregate for `aggregate_hourly_levels`: river and kilometre of the hour's latest point."""
    return F.max_by(F.struct("river", "river_km"), "record_time").alias("place")


def build_river_pairs(hourly: DataFrame) -> DataFrame:
    """Join each series' `level` pages to those of the next gauge downstream, based on their latest `place`."""
    locations = last_per_key(
        hourly.select(*SERIES_KEY, "hour", "place.*"), SERIES_KEY, ["hour"]
    )
    locations = checkpoint(
        locations.filter(F.isnotnull("river") & is_finite("river_km"))
    )
    river_mm = F.floor(F.greatest(F.least("river_km", F.lit(1e9)), F.lit(-1e9)) * 1e6)
    station_pairs = with_bounded_window(
        locations,
        ["feed", "river"],
        ["river_km", "station_key"],
        balanced_block(
            locations, ["feed", "river"], river_mm, widths=(1_000_000, 1000, 1)
        ),
        lambda w: {"downstream_key": F.lead("station_key").over(w)},
    )
    pages = _TRAVEL_TIME_LAYOUT.pack(hourly, "level")
    upstream = lookup_join(
        pages, station_pairs.select(*RIVER_PAIR_KEY), SERIES_KEY, "inner"
    )
    downstream = pages.withColumnsRenamed(
        {"station_key": "downstream_key", "level": "downstream_level"}
    )
    return upstream.join(
        hint_shuffle_join(downstream), ["feed", "downstream_key", "page"]
    )


def estimate_travel_times(pairs: DataFrame) -> DataFrame:
    """Return the best-correlated `lag` for each pair from `build_river_pairs`. See `_correlate` for the columns."""
    by_lag = _correlate(
        pairs,
        _TRAVEL_TIME_LAYOUT,
        RIVER_PAIR_KEY,
        "downstream_level",
        range(MAX_TRAVEL_HOURS + 1),
    )
    return first_per_key(by_lag, SERIES_KEY, [-F.col("correlation"), "lag"])


def with_rmse(fits: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `rmse` to the output of `estimate_travel_times`.

    It is computed from the residuals, because using moments would cause catastrophic cancellation in a close fit.
    """
    hours = _TRAVEL_TIME_LAYOUT.unpack(
        lookup_join(pairs, fits, RIVER_PAIR_KEY, "inner"), "level"
    )
    residual = (
        _TRAVEL_TIME_LAYOUT.at("downstream_level", F.col("lag"))
        - F.col("intercept")
        - F.col("slope") * _TRAVEL_TIME_LAYOUT.at("level")
    )
    return hours.groupBy(*fits.columns).agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )


def compute_autocorrelations(hourly: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return one `r<lag>` column per lag, dropping series whose autocorrelation is undefined at any lag."""
    layout = HourlyPageLayout(after=max(lags))
    by_lag = _correlate(layout.pack(hourly, "level"), layout, SERIES_KEY, "level", lags)
    lag_cols = (
        F.max(F.when(F.col("lag") == lag, F.col("correlation"))).alias(f"r{lag}")
        for lag in lags
    )
    return by_lag.groupBy(*SERIES_KEY).agg(*lag_cols).dropna()


def _correlate(
    pages: DataFrame,
    layout: HourlyPageLayout,
    key: Sequence[str],
    target_col: str,
    lags: Sequence[int],
) -> DataFrame:
    """Compute `correlation`, `n_hours` and the least-squares fit of `target_col` on `level` per key and `lag`.

    `target_col` is read `lag` hours after `level`. Lags are dropped if they have fewer than
    `MIN_OVERLAP_HOURS` overlapping hours or either series is constant.
    """
    samples = (
        layout.unpack(pages.withColumn("lag", F.explode(F.lit(list(lags)))), "level")
        .select(
            *key,
            "lag",
            layout.at("level").alias("x"),
            layout.at(target_col, F.col("lag")).alias("y"),
        )
        .filter("y IS NOT NULL")
    )
    covariance = F.covar_pop("x", "y")
    slope = F.try_divide(covariance, F.var_pop("x"))
    moments = samples.groupBy(*key, "lag").agg(
        F.try_divide(covariance, F.sqrt(F.var_pop("x")) * F.sqrt(F.var_pop("y"))).alias(
            "correlation"
        ),
        F.count("*").alias("n_hours"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies"),
    )
    return moments.filter(
        F.col("_varies")
        & (F.col("n_hours") >= MIN_OVERLAP_HOURS)
        & is_finite("correlation")
    ).drop("_varies")
