"""Ingestion of raw messages from JSON Lines landing directories into a single table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwell.operators.rows import union_all
from stillwell.schemas import MESSAGE_SCHEMA
from stillwell.sources.sinks import read_or_empty
from stillwell.sources.tables import batch_limit_options
from stillwell.streaming.running import start_parquet_append

_LANDING_SCHEMA = f"{MESSAGE_SCHEMA}, unreadable_line STRING"


def start_landing_load(
    spark: SparkSession,
    landing_dir: str,
    sources: Sequence[str],
    output_path: str,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Load each file under `<landing_dir>/<source>` exactly once into a table partitioned by `source`.

    Each line has the fields `seq`, `msg_key`, `msg_value` and `ingest_ts` (ISO 8601). Payloads are stored
    unchanged. Malformed lines are preserved in full in the `unreadable_line` column.
    """
    reader = spark.readStream.schema(_LANDING_SCHEMA).options(
        columnNameOfCorruptRecord="unreadable_line",
        recursiveFileLookup="true",
        timeZone="UTC",
    )
    reader = reader.options(**batch_limit_options(batch_bytes))
    messages = union_all(
        reader.json(f"{landing_dir}/{source}").withColumn("source", F.lit(source))
        for source in sources
    )
    return start_parquet_append(
        messages, output_path, checkpoint_dir, ["source"], trigger_interval
    )


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, f"source STRING, {_LANDING_SCHEMA}")
