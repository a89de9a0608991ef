"""Tables that emulate topics: keyed JSON messages partitioned by `feed` and `key_bucket`.

A consumer that reads a partition's files sequentially in file name order receives the messages in order.
Writes are range-partitioned on that order, so a hot key is spread over many tasks and still stays sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwell.operators.lanes import SkewProfile
from stillwell.operators.messages import encode_points
from stillwell.operators.ordered import with_running_aggregate
from stillwell.schemas import ARRIVAL_ORDER, LOG_ORDER
from stillwell.sources import folders
from stillwell.sources.sinks import append_batch_idempotent, key_bucket, read_or_empty

KEY_PARTITION_COLUMNS = ("feed", "key_bucket")
_MESSAGE_TABLE_SCHEMA = "feed STRING, seq BIGINT, pos INT, msg_key STRING, msg_value STRING, ingest_ts TIMESTAMP"


def write_messages(
    points: DataFrame, path: str, buckets: int | None = None
) -> DataFrame:
    """Write a new table with one message per distinct point, in log order, and return it."""
    if folders.exists(points.sparkSession, path):
        raise FileExistsError(f"{path} is taken")
    distinct_points = (
        _repartition_by_key_range(points, path, buckets, LOG_ORDER)
        .distinct()
        .sortWithinPartitions(*KEY_PARTITION_COLUMNS, *LOG_ORDER)
    )
    encode_points(distinct_points, "key_bucket").write.mode("append").partitionBy(
        *KEY_PARTITION_COLUMNS
    ).parquet(path)
    return read_or_empty(points.sparkSession, path, _MESSAGE_TABLE_SCHEMA)


def append_messages(
    points: DataFrame, path: str, batch_id: int, buckets: int | None = None
) -> None:
    """Append a micro-batch's points in arrival order, after those of earlier micro-batches."""
    messages = encode_points(
        _repartition_by_key_range(points, path, buckets, ARRIVAL_ORDER), "key_bucket"
    )
    append_batch_idempotent(
        messages, path, batch_id, KEY_PARTITION_COLUMNS, sort_by=ARRIVAL_ORDER
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages and add `key_position`, each message's 1-based position within its key in file order.

    Per-file counts are used only for hot keys. Computing them for every key would scale as keys times files.
    """
    if not folders.exists(spark, path):
        return read_or_empty(
            spark, path, f"{_MESSAGE_TABLE_SCHEMA}, key_position BIGINT"
        )
    key_columns = ["feed", "msg_key"]
    order_columns = {
        "_file": F.col("_metadata.file_name"),
        "_row": F.col("_metadata.row_index"),
    }
    messages = (
        spark.read.schema(_MESSAGE_TABLE_SCHEMA)
        .parquet(path)
        .withColumns(order_columns)
        .drop("key_bucket")
    )
    skew = SkewProfile(messages, key_columns)
    position = (
        F.row_number()
        .over(Window.partitionBy("_lane", *key_columns).orderBy(*order_columns))
        .cast("long")
    )
    numbered_df = (
        skew.deal(messages.filter(~skew.is_crowded), key_columns)
        .withColumn("key_position", position)
        .drop("_lane")
    )
    if skew.any_crowded:
        numbered_df = numbered_df.unionByName(
            _with_key_position_by_file(messages.filter(skew.is_crowded))
        )
    return numbered_df.drop(*order_columns)


def _with_key_position_by_file(messages: DataFrame) -> DataFrame:
    keyed_df = messages.withColumns({"_key": F.array("msg_key"), "_one": F.lit(1)})
    counted_df = with_running_aggregate(
        keyed_df,
        ["feed", "_key"],
        "_row",
        [F.col("_file")],
        F.sum,
        "_one",
        "key_position",
    )
    return counted_df.withColumn("key_position", F.zeroifnull("key_position") + 1).drop(
        "_key", "_one"
    )


def _repartition_by_key_range(
    points: DataFrame, path: str, buckets: int | None, order: Sequence[str]
) -> DataFrame:
    bucket = key_bucket(points.sparkSession, path, "station_key", buckets)
    return points.withColumn("key_bucket", bucket).repartitionByRange(
        *KEY_PARTITION_COLUMNS, *order
    )
