"""Data quality audits for the cleaning rules: record outcomes, data loss, and sensitivity to thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.functions.clock import ntz_to_micros, to_micros, to_utc_date
from stillwell.operators.cleaning import MAX_LEAD, Freshness, point_name
from stillwell.operators.dedup import dedup_within_horizon, dedup_per_horizon
from stillwell.operators.joins import join_as_of, lookup_join
from stillwell.operators.ordered import offset_blocks, with_running_aggregate
from stillwell.operators.robust import compute_exact_medians
from stillwell.operators.rows import first_per_key, last_per_key, union_all
from stillwell.operators.series import measured_points
from stillwell.operators.spelling import find_closest_names
from stillwell.schemas import (
    ARRIVAL_ORDER,
    DELIMITED,
    DEDUP_KEY,
    JSON,
    LOG_ORDER,
    SERIES_KEY,
    STATION_ID_COLUMNS,
    THRESHOLDS,
    VERSION_ORDER,
)
from stillwell.scratch import checkpoint

_MICROS_PER_HOUR = to_micros(timedelta(hours=1))
_HAS_DEDUP_KEY = "name IS NOT NULL AND record_time IS NOT NULL"


def count_outcomes(validated: DataFrame, by: str) -> DataFrame:
    """Count validated readings per feed, column `by` and `outcome`: a reject reason, 'published' or 'duplicate'.

    Returns `n_records` and, for published readings, `last_published_ts`. To avoid ranking duplicates, all valid
    readings are counted as 'duplicate', and the first arrival per dedup key is then reclassified as 'published'.
    """
    records = checkpoint(
        validated.select(
            "feed",
            by,
            "reject_reason",
            point_name().alias("name"),
            "record_time",
            *ARRIVAL_ORDER,
        )
    )
    received = records.select(
        "feed", by, F.coalesce("reject_reason", F.lit("duplicate")).alias("outcome")
    )
    first_arrivals = first_per_key(
        records.filter("reject_reason IS NULL"), DEDUP_KEY, ARRIVAL_ORDER
    )
    adjustment = F.stack(
        F.lit(2),
        F.lit("published"),
        F.lit(1),
        "ingest_ts",
        F.lit("duplicate"),
        F.lit(-1),
        F.lit(None),
    )
    adjustments = first_arrivals.select(
        "feed", by, adjustment.alias("outcome", "n", "at")
    )
    return (
        union_all([received.withColumn("n", F.lit(1)), adjustments])
        .groupBy("feed", by, "outcome")
        .agg(F.sum("n").alias("n_records"), F.max("at").alias("last_published_ts"))
        .filter("n_records > 0")
    )


def daily_funnel(validated: DataFrame) -> DataFrame:
    """Return each outcome's record count and `share` of the total, per feed and UTC arrival date."""
    counts = count_outcomes(
        validated.withColumn("arrival_date", to_utc_date("ingest_ts")), "arrival_date"
    )
    daily_total = F.sum("n_records").over(Window.partitionBy("feed", "arrival_date"))
    return counts.drop("last_published_ts").withColumn(
        "share", F.col("n_records") / daily_total
    )


def station_scorecard(validated: DataFrame) -> DataFrame:
    """Return record counts by outcome and the most frequent reject reason per station, including unknown stations."""
    outcome = F.col("outcome")
    n_records = F.col("n_records")
    is_rejected = ~outcome.isin("published", "duplicate")

    def sum_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n_records).otherwise(0))

    counts = count_outcomes(validated.filter("station_ref IS NOT NULL"), "station_ref")
    return counts.groupBy(*STATION_ID_COLUMNS).agg(
        F.sum(n_records).alias("n_records"),
        sum_records_if(outcome == "published").alias("n_published"),
        sum_records_if(outcome == "duplicate").alias("n_duplicate"),
        sum_records_if(is_rejected).alias("n_rejected"),
        F.min_by(outcome, F.when(is_rejected, F.struct(-n_records, outcome))).alias(
            "top_reason"
        ),
        F.max("last_published_ts").alias("last_published_ts"),
    )


def find_unknown_stations(readings: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Return the non-empty `station_key`s of readings missing from `known_stations`, each with its closest match."""
    known_keys = checkpoint(
        known_stations.select(F.col("station_key").alias("name")).distinct()
    )
    reading_counts = (
        readings.filter("station_key != ''")
        .groupBy(F.col("station_key").alias("name"))
        .count()
    )
    unknown_keys = checkpoint(reading_counts.join(known_keys, "name", "left_anti"))
    suggestions = unknown_keys.join(
        find_closest_names(unknown_keys, known_keys), "name", "left"
    )
    return suggestions.toDF(
        "station_key", "n_readings", "suggested_key", "edit_distance"
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the stations that sent at least `min_share` of their feed's messages on a UTC day.

    Partial aggregation before the shuffle leaves one row per station and partition, so exact counts cost
    no more than a sketch would.
    """
    day_key = ["feed", "arrival_date"]
    dated = messages.filter("station_ref != ''").withColumn(
        "arrival_date", to_utc_date("ingest_ts")
    )
    counts = checkpoint(
        dated.groupBy(*day_key, "station_ref").agg(F.count("*").alias("est_messages"))
    )
    totals = counts.groupBy(*day_key).agg(
        F.sum("est_messages").alias("n_feed_messages")
    )
    return lookup_join(counts, totals, day_key, "inner").filter(
        F.col("est_messages") / F.col("n_feed_messages") >= min_share
    )


def find_clock_skew(readings: DataFrame, max_lead: timedelta = MAX_LEAD) -> DataFrame:
    """Return skew statistics for stations with fault-free readings dated more than `max_lead` after ingestion."""
    lead = ntz_to_micros(F.col("record_time")) - F.unix_micros("ingest_ts")
    with_lead = readings.filter("fault IS NULL").withColumn(
        "lead_hours", F.when(lead > to_micros(max_lead), lead / _MICROS_PER_HOUR)
    )
    per_station = with_lead.groupBy(*STATION_ID_COLUMNS).agg(
        F.count("*").alias("n_readings"),
        F.count("lead_hours").alias("n_ahead"),
        F.min("lead_hours").alias("min_lead_hours"),
        F.max("lead_hours").alias("max_lead_hours"),
        F.max(F.when(F.isnotnull("lead_hours"), F.col("ingest_ts"))).alias(
            "last_ahead_ts"
        ),
    )
    return per_station.filter("n_ahead > 0")


def find_dropped_corrections(points: DataFrame) -> DataFrame:
    """Return duplicates whose measurement differs from that of the first arrival, which deduplication keeps."""
    keyed_points = points.filter(_HAS_DEDUP_KEY).select(
        *DEDUP_KEY, "measurement", *ARRIVAL_ORDER
    )
    # Wrap the measurement in a struct so that min and max don't skip nulls.
    value = F.struct("measurement")
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER, "measurement")).alias("kept")
    has_conflict = (F.min(value) != F.max(value)).alias("varies")
    conflicts = (
        keyed_points.groupBy("record_time", "name", "feed")
        .agg(first_arrival, has_conflict)
        .filter("varies")
    )
    is_correction = F.isnotnull("measurement") & ~F.col("measurement").eqNullSafe(
        F.col("kept.measurement")
    )
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("kept.ingest_ts")) / 1e6
    return (
        lookup_join(keyed_points, conflicts, DEDUP_KEY, "inner", is_correction)
        .withColumns(
            {"kept_measurement": F.col("kept.measurement"), "delay_seconds": delay}
        )
        .select(
            "feed",
            *LOG_ORDER,
            "name",
            "record_time",
            "measurement",
            "kept_measurement",
            "delay_seconds",
        )
        .dropDuplicates(["feed", *LOG_ORDER])
    )


def find_published_duplicates(points: DataFrame) -> DataFrame:
    """Return readings published more than once, due to name variants or a resend outside the dedup horizon."""
    keyed_points = points.filter(_HAS_DEDUP_KEY).select(
        *DEDUP_KEY, "station_key", *ARRIVAL_ORDER
    )
    deduped = dedup_within_horizon(keyed_points).filter("station_key IS NOT NULL")
    n_points = F.count("*")
    n_spellings = F.count_distinct("name")
    per_reading = deduped.groupBy(*SERIES_KEY, "record_time").agg(
        n_points.alias("n_points"),
        n_spellings.alias("n_spellings"),
        (n_points - n_spellings).alias("n_beyond_horizon"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    return per_reading.filter("n_points > 1")


def sweep_freshness_limits(
    readings: DataFrame, limits_hours: Sequence[int] = (1, 2, 4, 8, 12, 24, 48)
) -> DataFrame:
    """Count fresh rows, stale rows and readings with no fresh row, per feed and freshness limit."""
    limits = sorted(limits_hours)
    n_exceeded = sum(
        (~Freshness(timedelta(hours=hours)).is_fresh()).cast("int") for hours in limits
    )
    rows = readings.filter("fault IS NULL").select(
        *STATION_ID_COLUMNS, "record_time", n_exceeded.alias("exceeded")
    )
    stale_counts = [
        F.count_if(F.col("exceeded") > index).alias(f"stale{index}")
        for index in range(len(limits))
    ]
    per_reading = rows.groupBy(*STATION_ID_COLUMNS, "record_time").agg(
        F.count("*").alias("copies"), *stale_counts
    )

    def summarize_limit(index: int, hours: int) -> Column:
        n_stale = F.col(f"stale{index}")
        return F.struct(
            F.lit(hours).alias("limit_hours"),
            F.sum(F.col("copies") - n_stale).alias("n_fresh"),
            F.sum(n_stale).alias("n_stale"),
            F.count_if(n_stale == F.col("copies")).alias("n_readings_lost"),
        )

    summaries = F.array(
        *(summarize_limit(index, hours) for index, hours in enumerate(limits))
    )
    return (
        per_reading.groupBy("feed")
        .agg(summaries.alias("effects"))
        .select("feed", F.inline("effects"))
    )


def sweep_dedup_horizons(
    points: DataFrame, spans_hours: Sequence[int] = (2, 12, 24, 48, 96, 192)
) -> DataFrame:
    """Count kept rows, dropped rows and remaining duplicates, per feed and deduplication span."""
    keyed_points = points.filter(_HAS_DEDUP_KEY).select(*DEDUP_KEY, *ARRIVAL_ORDER)
    # An effectively unbounded span keeps exactly one row per key, giving the distinct key count in the same pass.
    unbounded_span = timedelta(days=10_000_000)
    spans = [*(timedelta(hours=hours) for hours in spans_hours), unbounded_span]
    kept_counts = (
        dedup_per_horizon(keyed_points, DEDUP_KEY, "ingest_ts", LOG_ORDER, spans)
        .groupBy("feed", "span_micros")
        .count()
    )
    n_kept = F.col("count")
    with_key_counts = kept_counts.withColumn(
        "n_identities", F.min(n_kept).over(Window.partitionBy("feed"))
    )
    feed_totals = keyed_points.groupBy("feed").agg(F.count("*").alias("n_rows"))
    return (
        with_key_counts.filter(F.col("span_micros") < to_micros(unbounded_span))
        .join(feed_totals, "feed")
        .select(
            "feed",
            (F.col("span_micros") / _MICROS_PER_HOUR).cast("int").alias("span_hours"),
            n_kept.alias("n_kept"),
            (F.col("n_rows") - n_kept).alias("n_dropped"),
            (n_kept - F.col("n_identities")).alias("n_let_through"),
        )
    )


def measure_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count messages timestamped before a preceding one and measure their lateness, per `source` log and UTC day."""
    timestamps = messages.select(
        "source", "seq", F.unix_micros("ingest_ts").alias("at")
    )
    with_running_max = with_running_aggregate(
        timestamps,
        ["source"],
        "seq",
        offset_blocks("seq"),
        F.max,
        "at",
        "newest_before",
    )
    lateness = F.greatest(F.col("newest_before") - F.col("at"), F.lit(0))
    return with_running_max.groupBy(
        "source", to_utc_date(F.timestamp_micros("at")).alias("arrival_date")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(lateness > 0).alias("n_late"),
        F.count_if(lateness > _MICROS_PER_HOUR).alias("n_over_1h"),
        F.count_if(lateness > 24 * _MICROS_PER_HOUR).alias("n_over_24h"),
        (F.max(lateness) / 1e6).alias("max_late_seconds"),
    )


def measure_snapshot_drift(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Per delimited station, compare each reading's station version as of ingestion with the latest version.

    `versions` is the output of `parse_stations`. Stations with no differences are omitted.
    """
    attributes = F.when(
        F.col("station_ok"), F.struct(*THRESHOLDS, "easting", "northing")
    )
    history = checkpoint(
        versions.select("station_key", *VERSION_ORDER, attributes.alias("then"))
    )
    latest_versions = last_per_key(
        history, ["station_key"], VERSION_ORDER, VERSION_ORDER
    ).withColumnRenamed("then", "now")
    as_of_ingest = join_as_of(
        readings.select("station_key", *VERSION_ORDER), history, ["station_key"]
    )
    original, current = F.col("then"), F.col("now")
    counts = (
        lookup_join(as_of_ingest, latest_versions, ["station_key"], "inner")
        .groupBy("station_key")
        .agg(
            F.count_if(original == current).alias("n_same"),
            F.count_if(original != current).alias("n_changed"),
            F.count_if(original.isNull() & current.isNotNull()).alias("n_gained"),
            F.count_if(original.isNotNull() & current.isNull()).alias("n_lost"),
        )
    )
    return counts.filter("n_changed + n_gained + n_lost > 0")


def reconcile_feeds(points: DataFrame) -> DataFrame:
    """For each station in both feeds, count matched and unmatched record times and summarize level differences."""

    def first_level(feed: str) -> Column:
        return F.min_by(
            "measurement", F.when(F.col("feed") == feed, F.struct(*ARRIVAL_ORDER))
        ).alias(feed)

    delimited_level = F.col(DELIMITED)
    json_level = F.col(JSON)
    difference = F.col("difference")
    levels = (
        measured_points(points)
        .groupBy("record_time", "station_key")
        .agg(first_level(DELIMITED), first_level(JSON))
    )
    levels = checkpoint(levels.drop("record_time")).withColumn(
        "difference", json_level - delimited_level
    )
    summary = levels.groupBy("station_key").agg(
        F.count(difference).alias("n_pairs"),
        (F.count(delimited_level) - F.count(difference)).alias("n_only_delimited"),
        (F.count(json_level) - F.count(difference)).alias("n_only_json"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"),
        F.max(F.abs(difference)).alias("max_abs_difference"),
    )
    in_both_feeds = summary.filter(
        "n_pairs > 0 OR (n_only_delimited > 0 AND n_only_json > 0)"
    )
    medians = compute_exact_medians(
        levels, ["station_key"], "difference"
    ).withColumnRenamed("median", "median_difference")
    return in_both_feeds.join(medians, "station_key", "left").select(
        *summary.columns[:4], "median_difference", *summary.columns[4:]
    )
