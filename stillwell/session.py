"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Points compress about 10x, so even a small shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Parsing costs far more than reading, so split even files of a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96, this type has statistics, so filters on ingest_ts skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs checkpoint in every micro-batch; let Spark delete those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local with `cores` threads if given, otherwise on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("stillwell").config(map=SPARK_CONF)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=extra_conf or {}).getOrCreate()
