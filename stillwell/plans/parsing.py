"""Jobs that parse raw messages into typed tables and serialize points as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.functions.levels import is_finite
from stillwell.operators.batches import parse_elements, split_batches
from stillwell.operators.lines import parse_readings, parse_stations
from stillwell.operators.messages import decode_points
from stillwell.operators.projection import with_lon_lat
from stillwell.operators.rows import union_all
from stillwell.schemas import POINT_COLUMNS
from stillwell.scratch import checkpoint, new_scratch_path
from stillwell.sources.message_tables import write_messages
from stillwell.sources.sinks import write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import read_table


def parse_line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delimited messages into name, time and measurement, recording any parse error in `fault`."""
    return parse_readings(read_table(spark, data_dir, "line_readings")).drop(
        "msg_value"
    )


def parse_line_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delimited station messages into thresholds, UTM coordinates and a validity flag."""
    return parse_stations(read_table(spark, data_dir, "line_stations"))


def reproject_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert UTM coordinates to WGS84 for every station message with finite coordinates."""
    stations_df = parse_line_stations(spark, data_dir).filter(
        is_finite("easting") & is_finite("northing")
    )
    return with_lon_lat(stations_df.select("seq", "station_key", "easting", "northing"))


def split_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode correctly framed JSON batches into elements, recovering intact elements from malformed batches."""
    return split_batches(read_table(spark, data_dir, "json_batches")).filter(
        "station_id IS NOT NULL"
    )


def parse_json_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON elements into local time, UTC offset and measurement, recording any parse error in `fault`."""
    return parse_elements(split_json_batches(spark, data_dir)).select(
        "seq",
        "pos",
        "station_id",
        "record_time",
        "offset_minutes",
        "measurement",
        "ingest_ts",
        "fault",
    )


def decode_point_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode serialized points into `points`, and write failed messages with their raw value to `quarantine`."""
    output = output or new_scratch_path(spark, "decoded")
    columns = ["seq", *(name for name in POINT_COLUMNS if name not in ("seq", "pos"))]
    messages_df = read_table(spark, data_dir, "point_messages")
    raw_value_on_error = F.when(F.isnotnull("fault"), F.col("msg_value")).alias(
        "msg_value"
    )
    decoded_df = checkpoint(
        decode_points(messages_df).select(*columns, "fault", raw_value_on_error)
    )
    points_df = write_table(
        decoded_df.filter("fault IS NULL").select(*columns), f"{output}/points"
    )
    quarantine_df = write_table(
        decoded_df.filter("fault IS NOT NULL"), f"{output}/quarantine"
    )
    return union_all([points_df, quarantine_df.drop("msg_value")])


@with_input_sizing("point_log")
def publish_point_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated points as JSON messages, partitioned by feed and key bucket, in log order."""
    return write_messages(
        read_table(spark, data_dir, "point_log"),
        output or new_scratch_path(spark, "messages"),
    )
