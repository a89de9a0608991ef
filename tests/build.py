"""Builders for small test inputs. All stations and readings are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwell.schemas import TABLE_SCHEMAS

FRAME_PREFIX = "\x02\x01;\n\x15X"
START = datetime(2024, 3, 9)


def clock(hours: float = 0, **more: float) -> datetime:
    """Return a naive datetime offset from `START`. The test session's time zone has a DST gap at `clock(26)`."""
    return START + timedelta(hours=hours, **more)


def utc_timestamp(hours: float = 0, **more: float) -> datetime:
    return clock(hours, **more).replace(tzinfo=UTC)


def with_seq(rows: list[dict]) -> list[dict]:
    """Set each row's `seq` to its list index, unless it already has one."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


def make_message(value: str | None, at: float = 0, key: str | None = None) -> dict:
    return {"msg_key": key, "msg_value": value, "ingest_ts": utc_timestamp(at)}


def make_reading_line(
    name: str, time: float, level: object = 1, at: float | None = None
) -> dict:
    return make_message(
        f"{FRAME_PREFIX}{name};{clock(time):%Y-%m-%d %H:%M:%S};W;{level}",
        time if at is None else at,
    )


def make_station_line(
    name: str, at: float = -1, level1: object = 300, easting: object = 500000
) -> dict:
    return make_message(
        f"{FRAME_PREFIX}{name};x;20;250;95.5;{level1};400;;x;{easting};5700000", at
    )


def make_json_batch(
    station_id: str, *readings: tuple[float, float], at: float = 0
) -> dict:
    elements = (
        f'{{"timestamp":"{clock(time).isoformat()}+01:00","value":{level}}}'
        for time, level in readings
    )
    return make_message(
        f"{FRAME_PREFIX}[{','.join(elements)}]", at, FRAME_PREFIX + station_id
    )


def make_json_station(
    station_id: str | None, name: str | None, at: float = -1, **more: object
) -> dict:
    return {
        "station_id": station_id,
        "name": name,
        "deleted": False,
        "ingest_ts": utc_timestamp(at),
        **more,
    }


def make_point(
    name: str | None,
    time: float | None,
    level: float | None = 1.0,
    at: float | None = None,
    **more,
) -> dict:
    return {
        "feed": "delimited",
        "station_key": name and name.upper(),
        "name": name,
        "record_time": None if time is None else clock(time),
        "measurement": level,
        "ingest_ts": utc_timestamp(time if at is None else at),
        "pos": 0,
        **more,
    }


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a Parquet file atomically via a hidden temp file, so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(path)


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables and return their directory. Tables that aren't specified are written empty."""
    for name in TABLE_SCHEMAS:
        write_file(base_dir / "tables" / f"{name}.parquet", name, tables.get(name, []))
    return str(base_dir / "tables")


class StreamingDirs:
    """Input folders for a streaming job, with places for its output and progress."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.path, self.output, self.progress = (
            str(base_dir / name) for name in ("inbox", "output", "progress")
        )
        self._offsets = count()
        for name in TABLE_SCHEMAS:
            Path(self.path, name).mkdir(parents=True)

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            rows = [{"seq": next(self._offsets), **row} for row in rows]
            write_file(
                Path(self.path, name, f"{next(self._offsets)}.parquet"), name, rows
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Nulls sort last."""
    table = df.select(*columns or df.columns).toArrow()
    rows = [
        tuple(row.values())
        for row in table.sort_by(
            [(c, "ascending") for c in table.column_names]
        ).to_pylist()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def values_in_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns like `values`, but ordered by `seq` and `pos`."""
    ordered_df = df.orderBy(*(name for name in ("seq", "pos") if name in df.columns))
    rows = [
        tuple(row.values()) for row in ordered_df.select(*columns).toArrow().to_pylist()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        with_seq(rows), to_arrow_schema(StructType.fromDDL(schema))
    )
