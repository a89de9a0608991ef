"""Buffer readings while their feed's station stream lags behind."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators.feeds import RawFeeds
from stillwell.operators.rows import union_all
from stillwell.schemas import DELIMITED, FEEDS, JSON
from stillwell.sources import folders
from stillwell.streaming.state import TableState, ScalarState

_CAUGHT_UP_FOREVER = 2**63 - 1


class PendingReadingsBuffer:
    """Buffer each reading until its feed's station stream has delivered a row with a later `ingest_ts`.

    Station streams must be in arrival order, so that no change relevant to a reading can arrive after its release.
    Buffered readings survive restarts. Freshness is evaluated on arrival, so buffering never makes a reading
    stale. An idle station stream looks the same as a lagging one; use `declare_caught_up` to advance its watermark.
    """

    def __init__(self, progress: str) -> None:
        self._declarations = _declarations(progress)
        self._held = TableState(f"{progress}/held")
        self._reached = ScalarState(f"{progress}/stations_reached")

    def station_progress(self, feeds: RawFeeds) -> DataFrame:
        """Return a stream of `progress` structs: a `feed` and its station watermark, `reached`, in microseconds."""
        station_streams = {DELIMITED: feeds.line_stations, JSON: feeds.json_stations}
        watermark_dfs = [
            stream_df.select(
                F.lit(feed).alias("feed"), F.unix_micros("ingest_ts").alias("reached")
            )
            for feed, stream_df in station_streams.items()
            if stream_df is not None
        ]
        spark = watermark_dfs[0].sparkSession
        folders.create(spark, self._declarations)
        declared_df = spark.readStream.schema("feed STRING, reached BIGINT").parquet(
            self._declarations
        )
        return union_all([*watermark_dfs, declared_df]).select(
            F.struct("*").alias("progress")
        )

    def released(
        self, new_readings_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update the watermarks from `progress` rows, return the readings that are ready and buffer the rest."""
        spark = batch_df.sparkSession
        watermarks = self._reached.load(spark, batch_id)
        for feed, watermark in (
            batch_df.select("progress.*")
            .dropna()
            .groupBy("feed")
            .max("reached")
            .collect()
        ):
            watermarks[feed] = max(watermark, watermarks.get(feed, watermark))
        self._reached.save(spark, batch_id, watermarks)

        is_ready = F.isnull("ingest_ts")
        for feed, watermark in watermarks.items():
            is_ready |= (F.col("feed") == feed) & (
                F.unix_micros("ingest_ts") < watermark
            )
        readings_df = self._held.load(batch_id, new_readings_df).unionByName(
            new_readings_df
        )
        self._held.save(batch_id, readings_df.filter(~is_ready))
        return readings_df.filter(is_ready)


def declare_caught_up(
    spark: SparkSession,
    progress: str,
    feeds: Sequence[str] = FEEDS,
    until: datetime | None = None,
) -> None:
    """Tell the job checkpointed at `progress` that it has all station changes of `feeds` from before `until`.

    Without `until`, buffering is permanently disabled for these feeds. The declaration is an input of the job,
    so it triggers a micro-batch even if no other data arrives.
    """
    watermark = (
        F.lit(_CAUGHT_UP_FOREVER) if until is None else F.unix_micros(F.lit(until))
    )
    watermarks_df = spark.range(1).select(
        F.explode(F.lit(list(feeds))).alias("feed"), watermark.alias("reached")
    )
    watermarks_df.coalesce(1).write.mode("append").parquet(_declarations(progress))


def _declarations(progress: str) -> str:
    return f"{progress}/caught_up"
