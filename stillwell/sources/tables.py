"""Batch and file-stream readers for the input tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.operators.feeds import RawFeeds
from stillwell.schemas import TABLE_SCHEMAS

DELIMITED_TABLES = ("line_readings", "line_stations")
JSON_TABLES = ("json_batches", "json_stations")
READING_TABLES = ("line_readings", "json_batches")
STATION_TABLES = ("line_stations", "json_stations")
RAW_TABLES = (*DELIMITED_TABLES, *JSON_TABLES)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feeds(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> RawFeeds:
    return RawFeeds(**{name: read_table(spark, data_dir, name) for name in names})


def batch_limit_options(batch_bytes: int | None) -> dict[str, str]:
    """Return file-stream options that limit a micro-batch to `batch_bytes` and defer the rest to later ones."""
    return {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under `<input_dir>/<name>`, including its subdirectories."""
    reader = spark.readStream.format(file_format).schema(TABLE_SCHEMAS[name])
    return reader.options(
        recursiveFileLookup="true", **batch_limit_options(batch_bytes)
    ).load(f"{input_dir}/{name}")


def stream_feeds(
    spark: SparkSession,
    input_dir: str,
    names: tuple[str, ...] = RAW_TABLES,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> RawFeeds:
    """Stream the raw feeds. `batch_bytes` limits only readings, so they never overtake their stations in a backlog."""
    byte_limits = dict.fromkeys(READING_TABLES, batch_bytes)
    return RawFeeds(
        **{
            name: stream_table(
                spark, input_dir, name, file_format, byte_limits.get(name)
            )
            for name in names
        }
    )
