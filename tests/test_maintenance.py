import math
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from stillwell.plans.maintenance import (
    merge_new_points,
    refresh_point_metadata,
    replay_quarantine,
)
from stillwell.schemas import POINT_SCHEMA
from stillwell.sizing import TASK_BYTES_CONF
from stillwell.sources import claims, compaction, sinks
from stillwell.sources.compaction import compact_closed_days, get_partition_stats
from stillwell.sources.point_tables import apply_corrections, backfill, read_corrected
from stillwell.sources.tables import read_feeds
from stillwell.streaming.dedup import publish_points, read_published
from tests.build import (
    make_df,
    utc_timestamp,
    make_point,
    make_reading_line,
    make_station_line,
    values,
    write_tables,
)
from tests.compare import assert_same_rows

SECOND_DAY = date(2024, 3, 10)
THIRD_DAY = date(2024, 3, 11)


def list_parquet_files(directory):
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


@contextmanager
def crash_in_the_swap(partition):
    def delete_partition_and_fail(*_):
        shutil.rmtree(partition)
        raise OSError("the process died")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the process died"
    ):
        patch.setattr(sinks, "replace_partitions", delete_partition_and_fail)
        yield


def make_multi_day_duplicate_feeds(spark, directory, easting=500000):
    duplicates = [make_reading_line("Au", 80, at=hour) for hour in (20, 30, 45, 50, 70)]
    stations = [make_station_line("Au", easting=easting)]
    return read_feeds(
        spark, write_tables(directory, line_readings=duplicates, line_stations=stations)
    )


def test_backfill_overwrites_only_the_requested_day(spark, tmp_path):
    feeds = make_multi_day_duplicate_feeds(spark, tmp_path)
    table_path = tmp_path / "points"
    backfill(spark, feeds, str(table_path))
    files_before = list_parquet_files(table_path)
    backfilled_df = backfill(spark, feeds, str(table_path), SECOND_DAY, SECOND_DAY)
    assert values(backfilled_df, "ingest_ts") == [
        utc_timestamp(20),
        utc_timestamp(45),
        utc_timestamp(70),
    ]
    assert {
        path.split("/")[1] for path in files_before ^ list_parquet_files(table_path)
    } == {f"arrival_date={SECOND_DAY}"}


def test_single_day_backfill_deduplicates_against_earlier_raw_records(spark, tmp_path):
    table_path = f"{tmp_path}/points"
    backfilled_df = backfill(
        spark,
        make_multi_day_duplicate_feeds(spark, tmp_path),
        table_path,
        THIRD_DAY,
        THIRD_DAY,
    )
    assert values(backfilled_df, "ingest_ts") == [utc_timestamp(70)]


def test_backfill_clears_day_with_no_remaining_points(spark, tmp_path):
    table_path = f"{tmp_path}/points"
    backfill(spark, make_multi_day_duplicate_feeds(spark, tmp_path), table_path)
    backfilled_df = backfill(
        spark,
        make_multi_day_duplicate_feeds(spark, tmp_path / "unusable", easting=""),
        table_path,
        THIRD_DAY,
        THIRD_DAY,
    )
    assert values(backfilled_df, "ingest_ts") == [utc_timestamp(20), utc_timestamp(45)]


def test_backfill_refuses_to_overwrite_streaming_output(spark, tmp_path):
    publish_points(
        make_df(spark, POINT_SCHEMA, [make_point("Au", 30)]),
        f"{tmp_path}/points",
        batch_id=0,
    )
    with pytest.raises(ValueError, match="streaming job"):
        backfill(
            spark, make_multi_day_duplicate_feeds(spark, tmp_path), f"{tmp_path}/points"
        )


def test_merge_is_idempotent(spark, tmp_path):
    readings = [
        make_reading_line("Au", 0, level=2),
        make_reading_line("Au", 1, level=3),
    ]
    existing_points = [make_point("Au", 0, 1.0, at=-500)]
    tables = write_tables(
        tmp_path,
        point_log=existing_points,
        line_readings=readings,
        line_stations=[make_station_line("Au")],
    )
    expected = [(1, "stored"), (3, "inserted")]
    assert (
        values(
            merge_new_points(spark, tables, f"{tmp_path}/points"),
            "measurement",
            "origin",
        )
        == expected
    )
    files_before = list_parquet_files(tmp_path / "points")
    assert (
        values(
            merge_new_points(spark, tables, f"{tmp_path}/points"),
            "measurement",
            "origin",
        )
        == expected
    )
    assert list_parquet_files(tmp_path / "points") == files_before


def test_corrections_are_idempotent_order_independent_and_skip_other_days(
    spark, tmp_path
):
    table_path = tmp_path / "points"
    apply_corrections(
        make_df(spark, POINT_SCHEMA, [make_point("Au", 30, 7.0)]), str(table_path)
    )
    other_day_files = list_parquet_files(table_path)
    original = make_point("Au", 0, 1.0, seq=9)
    correction = make_point("Au", 0, 2.0, at=1, seq=5)
    for batch in (
        [correction],
        [original],
        [original, make_point("Au", 0, None, at=2)],
    ):
        apply_corrections(make_df(spark, POINT_SCHEMA, batch), str(table_path))
    assert values(read_corrected(spark, str(table_path)), "measurement") == [2, 7]
    assert other_day_files < list_parquet_files(table_path)


def test_crash_during_partition_swap_loses_no_data(spark, tmp_path):
    table_path = tmp_path / "points"
    apply_corrections(
        make_df(spark, POINT_SCHEMA, [make_point("Au", 0, 1.0)]), str(table_path)
    )
    with crash_in_the_swap(table_path / "record_date=2024-03-09"):
        apply_corrections(
            make_df(spark, POINT_SCHEMA, [make_point("Berg", 0, 2.0)]), str(table_path)
        )
    apply_corrections(
        make_df(spark, POINT_SCHEMA, [make_point("Tal", 30, 3.0)]), str(table_path)
    )
    assert values(read_corrected(spark, str(table_path)), "measurement") == [1, 2, 3]

    restored_files = list_parquet_files(table_path / "record_date=2024-03-09")
    apply_corrections(
        make_df(spark, POINT_SCHEMA, [make_point("Tal", 31, 4.0)]), str(table_path)
    )
    assert list_parquet_files(table_path / "record_date=2024-03-09") == restored_files


def test_only_unrecovered_readings_stay_in_quarantine(spark, tmp_path):
    stations = [make_station_line("Late", 5), make_station_line("Au")]
    stations += [make_station_line("Fixed", easting=""), make_station_line("Fixed", 5)]
    readings = [
        make_reading_line(name, 0) for name in ("Late", "Fixed", "Au", "Never")
    ] + [make_reading_line("Late", 0, "n/a")]
    tables = write_tables(tmp_path, line_readings=readings, line_stations=stations)
    recovered_df = replay_quarantine(spark, tables, f"{tmp_path}/out")
    assert values(recovered_df, "name", "first_reason") == [
        ("Fixed", "bad_station"),
        ("Late", "unknown_station"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/out/quarantine"), "name") == ["Never"]


def test_quarantine_replay_can_be_rerun_even_after_crash(spark, tmp_path):
    def replay(*known_stations):
        readings = [make_reading_line(name, 0) for name in "ABC"]
        stations = [make_station_line(name, 5) for name in known_stations]
        tables = write_tables(
            tmp_path / "".join(known_stations),
            line_readings=readings,
            line_stations=stations,
        )
        recovered_df = replay_quarantine(spark, tables, f"{tmp_path}/out")
        return values(recovered_df, "name"), values(
            spark.read.parquet(f"{tmp_path}/out/quarantine"), "name"
        )

    with crash_in_the_swap(tmp_path / "out/quarantine/feed=delimited"):
        replay("A")
    assert replay("A", "B") == (["A", "B"], ["C"])
    assert replay("A", "B", "C") == (["A", "B", "C"], [])


def test_metadata_refresh_can_be_rerun_even_after_crash(spark, tmp_path):
    def refresh(level1, points=()):
        stations = [make_station_line("Au", level1=level1)]
        tables = write_tables(
            tmp_path / str(level1), point_log=list(points), line_stations=stations
        )
        refreshed_df = refresh_point_metadata(spark, tables, f"{tmp_path}/out")
        return values(refreshed_df, "level1", "refreshed", "thresholds_changed")

    assert refresh(100, [make_point("Au", 0), make_point("Berg", 0, level1=5.0)]) == [
        (5, False, False),
        (100, True, True),
    ]
    assert refresh(100) == [(5, False, False), (100, True, False)]
    with crash_in_the_swap(tmp_path / "out/feed=delimited/arrival_date=2024-03-09"):
        refresh(200)
    assert refresh(300) == [(5, False, False), (300, True, True)]


def test_table_bucket_count_is_immutable(spark, tmp_path, settings):
    def count_buckets(requested_buckets=None):
        return (
            spark.range(500)
            .select(sinks.key_bucket(spark, str(tmp_path), "id", requested_buckets))
            .distinct()
            .count()
        )

    settings({sinks.KEY_BUCKETS_CONF: "7"})
    assert count_buckets() == 7
    settings({sinks.KEY_BUCKETS_CONF: "2"})
    assert count_buckets() == 7
    with pytest.raises(ValueError, match="7 buckets"):
        count_buckets(9)


def publish_small_files(spark, table_path, n_batches):
    for batch_id in range(n_batches):
        points = [
            make_point(f"S{batch_id}-{n}", 24 * day, n * math.pi)
            for day in range(5)
            for n in range(300)
        ]
        edge_case_points = [make_point(None, None, math.nan, at=0, seq=-1)] * 2
        publish_points(
            make_df(spark, POINT_SCHEMA, points + edge_case_points).coalesce(1),
            str(table_path),
            batch_id,
        )
    return read_published(spark, str(table_path)).toArrow()


def test_compaction_preserves_rows_and_skips_open_days(spark, tmp_path):
    expected_rows = publish_small_files(spark, tmp_path, 3)
    files_before = list_parquet_files(tmp_path)
    with crash_in_the_swap(tmp_path / "feed=delimited/arrival_date=2024-03-09"):
        compact_closed_days(spark, str(tmp_path))
    publish_points(
        make_df(spark, POINT_SCHEMA, [make_point("Late", 24)]),
        str(tmp_path),
        batch_id=3,
    )
    compact_closed_days(spark, str(tmp_path))
    assert_same_rows(
        read_published(spark, str(tmp_path)).filter("batch < 3"), expected_rows
    )
    assert (
        values(get_partition_stats(spark, str(tmp_path)), "n_files", "day_closed")
        == [(1, True)] * 2 + [(3, False)] * 3
    )

    files_after = list_parquet_files(tmp_path)
    compact_closed_days(spark, str(tmp_path))
    assert (
        list_parquet_files(tmp_path) == files_after
        and len(files_before & files_after) == 9
    )
    publish_points(
        make_df(spark, POINT_SCHEMA, [make_point("Later", 0)]),
        str(tmp_path),
        batch_id=4,
    )
    assert spark.read.parquet(str(tmp_path)).count() == expected_rows.num_rows + 2


def test_late_write_blocks_until_partition_swap_completes(spark, tmp_path, monkeypatch):
    expected_rows = publish_small_files(spark, tmp_path, 2)
    original_replace = sinks.replace_partitions
    late_writes = []

    def publish_and_replace(*args):
        if not late_writes:
            publish_points(
                make_df(spark, POINT_SCHEMA, [make_point("On time", 24 * 4)]),
                str(tmp_path),
                2,
            )
            late_writes.append(
                executor.submit(
                    publish_points,
                    make_df(spark, POINT_SCHEMA, [make_point("Late", 0)]),
                    str(tmp_path),
                    3,
                )
            )
            assert not wait(late_writes, timeout=3).done
        original_replace(*args)

    monkeypatch.setattr(sinks, "replace_partitions", publish_and_replace)
    with ThreadPoolExecutor(1) as executor:
        compact_closed_days(spark, str(tmp_path))
        late_writes[0].result()
    published_df = read_published(spark, str(tmp_path))
    assert_same_rows(published_df.filter("batch < 2"), expected_rows)
    assert values(published_df.filter("batch >= 2"), "name") == ["Late", "On time"]


def test_compaction_and_blocked_stream_recover_from_stale_lock(
    spark, tmp_path, settings
):
    settings({claims.LOCK_TIMEOUT_CONF: "0"})
    initial_rows = publish_small_files(spark, tmp_path, 2)
    late_df = make_df(spark, POINT_SCHEMA, [make_point("Late", 0)])
    (tmp_path / "_claims/left-behind/feed=delimited/arrival_date=2024-03-09").mkdir(
        parents=True
    )
    with pytest.raises(TimeoutError, match="run it again"):
        publish_points(late_df, str(tmp_path), 2)
    with pytest.raises(TimeoutError, match="restart its streaming job"):
        compact_closed_days(spark, str(tmp_path))
    publish_points(late_df, str(tmp_path), 2)
    compact_closed_days(spark, str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == initial_rows.num_rows + 1
    assert values(
        get_partition_stats(spark, str(tmp_path)).filter("day_closed"), "n_files"
    ) == [1, 1]


def test_compaction_approximates_target_file_size(spark, tmp_path):
    publish_small_files(spark, tmp_path, 8)
    target_bytes = get_partition_stats(spark, str(tmp_path)).first()["size"] * 3 // 10
    compact_closed_days(spark, str(tmp_path), target_bytes)
    sizes = [
        file.stat().st_size
        for file in tmp_path.glob("feed=*/arrival_date=2024-03-09/*.parquet")
    ]
    assert 1 < len(sizes) < 8 and all(
        target_bytes / 2 < size < 2 * target_bytes for size in sizes
    )


def test_compaction_sorts_small_chunks_and_merges_them_without_shuffle(
    spark, tmp_path, settings, monkeypatch
):
    settings({TASK_BYTES_CONF: "1600"})
    table_path = tmp_path / "river points"
    expected_rows = publish_small_files(spark, table_path, 3)
    original_replace = sinks.replace_partitions
    replace_calls = []

    def spy_replace_partitions(merged_df, *args):
        file_counts_df = (
            spark.read.parquet(*map(str, table_path.glob("_pending/*")))
            .groupBy("_metadata.file_name")
            .count()
        )
        plan = merged_df._jdf.queryExecution().executedPlan().toString()
        replace_calls.append(
            (
                file_counts_df.agg(F.max("count")).first()[0],
                plan,
                merged_df.rdd.getNumPartitions(),
            )
        )
        original_replace(merged_df, *args)

    monkeypatch.setattr(sinks, "replace_partitions", spy_replace_partitions)
    conf_before = spark.conf.getAll
    compact_closed_days(spark, str(table_path))
    [(max_rows_per_file, plan, n_tasks)] = replace_calls
    assert max_rows_per_file <= 100 and n_tasks == 2
    assert "Exchange" not in plan and "Sort" not in plan
    assert spark.conf.getAll == conf_before
    assert_same_rows(read_published(spark, str(table_path)), expected_rows)


def test_compaction_processes_entire_backlog_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "FILES_PER_TURN", 1)
    expected_rows = publish_small_files(spark, tmp_path, 2)
    compact_closed_days(spark, str(tmp_path))
    assert (
        values(get_partition_stats(spark, str(tmp_path)), "n_files", "day_closed")
        == [(1, True)] * 2 + [(2, False)] * 3
    )
    assert_same_rows(read_published(spark, str(tmp_path)), expected_rows)
