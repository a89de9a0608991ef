"""Maintain a table of the JSON portal's current stations from its changelog."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillwell.schemas import JSON_STATION_SCHEMA
from stillwell.sources.sinks import key_bucket, read_or_empty, upsert
from stillwell.streaming.running import start_foreach_batch


def start_station_table(
    changelog: DataFrame,
    output: str,
    checkpoint_dir: str,
    num_buckets: int | None = None,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Apply inserts, updates and deletes in log order, ignoring timestamps.

    Deletes are kept as tombstones, so that replaying an older change can't restore the station.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert(batch_df, output, ["station_id"], ["seq"], ["key_bucket"])

    bucket = key_bucket(changelog.sparkSession, output, "station_id", num_buckets)
    changes_df = changelog.filter("station_id IS NOT NULL").withColumn(
        "key_bucket", bucket
    )
    return start_foreach_batch(
        changes_df, process_batch, checkpoint_dir, trigger_interval
    )


def read_station_table(spark: SparkSession, path: str) -> DataFrame:
    stations_df = read_or_empty(spark, path, JSON_STATION_SCHEMA).filter("NOT deleted")
    return stations_df.select(
        "station_id", "name", "river", "river_km", "lon", "lat", "ingest_ts", "seq"
    )
