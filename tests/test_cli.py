import signal
from pathlib import Path

import pytest

from stillwell import cli
from tests.build import (
    make_json_batch,
    make_json_station,
    make_reading_line,
    make_station_line,
    values,
    write_tables,
)

FEEDS = {
    "line_stations": [make_station_line("Au")],
    "line_readings": [
        make_reading_line("Au", 0, level=1),
        make_reading_line("Au", 0, level=2),
        make_reading_line("Au", 1, 3, at=4),
    ],
    "json_stations": [make_json_station("a", "Berg")],
    "json_batches": [make_json_batch("a", (30, 4), at=30)],
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    monkeypatch.setattr(signal, "signal", lambda *_: None)


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.discover_jobs())


def test_run_writes_result(spark, tmp_path):
    cli.main(
        [
            "run",
            "clean_line_feed",
            "--data",
            write_tables(tmp_path, **FEEDS),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "measurement") == [1, 3]


def test_backfill_filters_by_date_range(spark, tmp_path):
    data_dir = write_tables(tmp_path, **FEEDS)
    cli.main(
        [
            "backfill",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/points",
            "--first-day",
            "2024-03-10",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/points"), "measurement") == [4]


def test_live_writes_output_per_feed_and_monitor_consumes_it(spark, inbox):
    inbox.deliver(**FEEDS)
    cli.main(
        [
            "live",
            "--inbox",
            inbox.path,
            "--output",
            inbox.output,
            "--progress",
            inbox.progress,
            "--max-age",
            "2",
        ]
    )
    assert values(
        spark.read.parquet(f"{inbox.output}/points/feed=delimited"), "measurement"
    ) == [1]
    assert values(
        spark.read.parquet(f"{inbox.output}/points/feed=json"), "measurement"
    ) == [4]

    path_args = [
        "--output",
        f"{inbox.folder}/latest",
        "--progress",
        f"{inbox.folder}/latest-progress",
    ]
    cli.main(
        ["monitor", "latest-levels", "--points", f"{inbox.output}/points", *path_args]
    )
    latest_df = spark.read.parquet(f"{inbox.folder}/latest")
    assert values(latest_df, "feed", "measurement") == [("delimited", 1), ("json", 4)]


def test_live_tolerates_malformed_json_files(spark, inbox):
    Path(inbox.path, "line_readings", "cut.json").write_text('{"seq": 1, "msg_val')
    Path(inbox.path, "json_stations", "undated.json").write_text('{"station_id": "a"}')
    cli.main(
        [
            "live",
            "--inbox",
            inbox.path,
            "--output",
            inbox.output,
            "--progress",
            inbox.progress,
            "--format=json",
        ]
    )
    assert values(spark.read.parquet(f"{inbox.output}/rejects"), "reject_reason") == [
        "bad_frame"
    ]
