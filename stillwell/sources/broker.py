"""Kafka sources and sinks. Connecting requires the `spark-sql-kafka-0-10` package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators.feeds import RawFeeds
from stillwell.operators.messages import decode_points, encode_points
from stillwell.schemas import ARRIVAL_ORDER, SERIES_KEY, STATION_ATTRIBUTES

# Offsets are per partition. Packing the partition ID into this many low bits makes `seq` unique within a topic.
PARTITION_BITS = 16


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    batch_records: int | None = None,
    **options: str
) -> DataFrame:
    """Read a topic as a stream, from the earliest offsets on the first run and from the checkpoint on restart.

    `batch_records` limits the records per micro-batch; the rest are deferred to later micro-batches.
    """
    if batch_records:
        options = {"maxOffsetsPerTrigger": str(batch_records), **options}
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return spark.readStream.format("kafka").options(**kafka_options).load()


def send_records(records: DataFrame, servers: str, **options: str) -> None:
    """Publish rows with `topic`, `key` and `value` columns to Kafka."""
    records.write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, **options}
    ).save()


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the raw message schema.

    Frame headers are binary. Each invalid UTF-8 sequence becomes one replacement character, which
    gives a header a fixed length in characters.
    """
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def records_to_station_changes(records: DataFrame) -> DataFrame:
    """Convert serialized points keyed by station ID to the JSON station changelog. A null value is a tombstone."""
    decoded_df = decode_points(records_to_messages(records), allow_non_finite=True)
    changes_df = decoded_df.withColumns(
        {"station_id": F.col("msg_key"), "deleted": F.isnull("msg_value")}
    )
    return changes_df.select(
        "seq", "station_id", "name", *STATION_ATTRIBUTES, "deleted", "ingest_ts"
    )


def records_to_feeds(records_by_table: Mapping[str, DataFrame]) -> RawFeeds:
    """Build `RawFeeds` from each feed's Kafka records, keyed by the feed's table name."""
    converters = {"json_stations": records_to_station_changes}
    return RawFeeds(
        **{
            name: converters.get(name, records_to_messages)(records)
            for name, records in records_by_table.items()
        }
    )


def points_to_records(
    points_df: DataFrame, topic_by_feed: Mapping[str, str]
) -> DataFrame:
    """Serialize points as Kafka records for their feed's topic: the station key and a JSON value, both in UTF-8.

    Kafka guarantees ordering only per producer, so each key's records are sent from one task, in arrival order.
    Keeping them contiguous also improves the producer's compression.
    """
    sorted_df = points_df.repartition(*SERIES_KEY).sortWithinPartitions(
        *SERIES_KEY, *ARRIVAL_ORDER
    )
    topic_map = F.create_map(
        *(F.lit(value) for pair in topic_by_feed.items() for value in pair)
    )
    return encode_points(sorted_df).select(
        topic_map[F.col("feed")].alias("topic"),
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )
