"""Compare each job with its reference SQL on the sample and edge-case tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from stillwell.cli import discover_jobs
from stillwell.operators.ordered import BLOCK_ROWS_CONF
from stillwell.operators.series import BLOCK_SECONDS_CONF
from stillwell.plans import (
    audit,
    audit_sql,
    cleaning,
    cleaning_sql,
    dedup,
    dedup_sql,
    live,
    live_sql,
    maintenance,
    maintenance_sql,
    monitors,
    monitors_sql,
    parsing,
    parsing_sql,
    series,
    series_sql,
    stations,
    stations_sql,
)
from tests.build import write_tables
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables

REFERENCE_SQL = {
    parsing.parse_line_readings: parsing_sql.LINE_READINGS,
    parsing.parse_line_stations: parsing_sql.LINE_STATIONS,
    parsing.reproject_stations: parsing_sql.STATION_POSITIONS,
    parsing.split_json_batches: parsing_sql.BATCH_ELEMENTS,
    parsing.parse_json_readings: parsing_sql.JSON_READINGS,
    parsing.decode_point_messages: parsing_sql.DECODED_MESSAGES,
    cleaning.clean_line_feed: cleaning_sql.CLEAN_DELIMITED_POINTS,
    cleaning.clean_json_feed: cleaning_sql.CLEAN_JSON_POINTS,
    cleaning.enrich_by_name: cleaning_sql.VALID_DELIMITED_POINTS,
    cleaning.enrich_by_id: cleaning_sql.VALID_JSON_POINTS,
    cleaning.enrich_as_of: cleaning_sql.VALID_ON_ARRIVAL,
    cleaning.json_points_utc: cleaning_sql.JSON_POINTS_BY_INSTANT,
    cleaning.fresh_in_local_zone: cleaning_sql.FRESH_BY_LOCAL_CLOCK,
    cleaning.line_rejects: cleaning_sql.REJECTED_LINES,
    cleaning.json_rejects: cleaning_sql.REJECTED_ELEMENTS,
    dedup.dedup_first_arrival: dedup_sql.FIRST_ARRIVALS,
    dedup.dedup_within_horizon: dedup_sql.POINTS_WITHIN_HORIZON,
    dedup.dedup_custom_identity: dedup_sql.EVENTS_WITHIN_HORIZON,
    live.key_line_feeds: live_sql.KEYED_LINES,
    live.format_line_feed: live_sql.FORMATTED_DELIMITED_POINTS,
    live.format_json_feed: live_sql.FORMATTED_JSON_POINTS,
    live.run_all_feeds_live: live_sql.LIVE_POINTS,
    live.clean_feeds_stream: live_sql.SNAPSHOT_POINTS,
    live.hold_readings_for_stations: live_sql.POINTS_BY_RELEASE,
    live.start_live_from_history: live_sql.POINTS_AFTER_HISTORY,
    live.deduplicate_point_stream: dedup_sql.POINTS_WITH_EXPIRING_MEMORY,
    live.upsert_station_table: live_sql.STATION_TABLE,
    maintenance.backfill_feeds: maintenance_sql.BACKFILLED_POINTS,
    maintenance.merge_new_points: maintenance_sql.MERGED_POINTS,
    maintenance.upsert_corrected_points: maintenance_sql.CORRECTED_POINTS,
    maintenance.refresh_point_metadata: maintenance_sql.REFRESHED_POINTS,
    maintenance.replay_quarantine: maintenance_sql.RECOVERED_POINTS,
    audit.feed_funnel_daily: audit_sql.DAILY_FUNNEL,
    audit.station_quality_scorecard: audit_sql.STATION_SCORECARD,
    audit.future_dated_readings: audit_sql.FUTURE_DATED_READINGS,
    audit.lost_corrections: audit_sql.LOST_CORRECTIONS,
    audit.duplicates_let_through: audit_sql.REPUBLISHED_READINGS,
    audit.freshness_limit_sweep: audit_sql.FRESHNESS_SWEEP,
    audit.dedup_horizon_sweep: audit_sql.HORIZON_SWEEP,
    audit.log_disorder_profile: audit_sql.LOG_DISORDER,
    audit.snapshot_vs_history_diff: audit_sql.SNAPSHOT_DRIFT,
    audit.cross_feed_agreement: audit_sql.FEED_AGREEMENT,
    stations.current_stations: stations_sql.CURRENT_STATIONS,
    stations.station_version_history: stations_sql.VALIDITY_PERIODS,
    stations.station_name_collisions: stations_sql.NAME_COLLISIONS,
    stations.implausible_stations: stations_sql.IMPLAUSIBLE_STATIONS,
    stations.match_stations_across_feeds: stations_sql.CROSS_FEED_MATCHES,
    stations.nearest_stations: stations_sql.NEAREST_STATIONS,
    stations.gauge_site_clusters: stations_sql.SITES,
    series.daily_levels: series_sql.DAILY_LEVELS,
    series.reading_gaps: series_sql.GAPS,
    series.stuck_sensor_runs: series_sql.STUCK_RUNS,
    series.spike_readings: series_sql.SPIKES,
    series.resample_quarter_hours: series_sql.QUARTER_HOURS,
    series.flood_episodes: series_sql.FLOOD_EPISODES,
    series.fastest_rises: series_sql.FASTEST_RISES,
    series.flood_map_cells: series_sql.FLOOD_MAP,
    series.wave_travel_times: series_sql.TRAVEL_TIMES,
    series.fit_upstream_relation: series_sql.UPSTREAM_FITS,
    monitors.stream_latest_levels: monitors_sql.LATEST_LEVELS,
    monitors.stream_hourly_levels: monitors_sql.FRESH_HOURLY_LEVELS,
    monitors.stream_warning_changes: monitors_sql.WARNING_CHANGES,
    monitors.stream_silent_stations: monitors_sql.SILENCES,
    monitors.stream_cross_feed_pairs: monitors_sql.FEED_PAIRS,
    monitors.stream_reject_monitor: monitors_sql.REJECT_RATES,
}


def job_name(job):
    return job.__name__


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory):
    return {
        "sample": small_tables,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the job of each selected test and return the completed futures, keyed by job and dataset.

    Jobs spend most of their time waiting on tables this small, so they run concurrently.
    """

    def run_job(job, tables):
        override_slices = (
            tables == "odd" and "slices" in inspect.signature(job).parameters
        )
        return job(
            spark, folders[tables], **({"slices": 4} if override_slices else {})
        ).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["job"], case["tables"]): pool.submit(run_job, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_job_matches_reference_sql(runs, folders, job, tables):
    assert_same_rows(
        runs[job, tables].result(), run_sql(REFERENCE_SQL[job], folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", discover_jobs().values(), ids=job_name)
def test_empty_input_returns_no_rows(runs, job, tables):
    assert runs[job, tables].result().num_rows == 0


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_json_feed,
        maintenance.replay_quarantine,
        monitors.stream_reject_monitor,
        stations.nearest_stations,
    ],
    ids=job_name,
)
def test_job_matches_reference_sql_without_broadcast(spark, folders, no_broadcast, job):
    assert_same_rows(
        job(spark, folders["odd"]), run_sql(REFERENCE_SQL[job], folders["odd"])
    )


@pytest.mark.parametrize(
    "job",
    [series.spike_readings, series.flood_episodes, series.fastest_rises],
    ids=job_name,
)
@pytest.mark.parametrize(
    "setting",
    [{BLOCK_SECONDS_CONF: "10000"}, {BLOCK_ROWS_CONF: "5"}],
    ids=["fixed", "counted"],
)
def test_job_matches_reference_sql_with_small_series_blocks(
    spark, folders, settings, job, setting
):
    settings(setting)
    assert_same_rows(
        job(spark, folders["odd"]), run_sql(REFERENCE_SQL[job], folders["odd"])
    )


def test_resume_after_stop_matches_reference_sql(spark, small_tables):
    assert_same_rows(
        live.resume_after_stop(spark, small_tables),
        run_sql(live_sql.POINTS_BY_RUN, small_tables),
    )
