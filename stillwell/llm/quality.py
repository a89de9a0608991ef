"""Score document quality with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.llm.arrays import to_contiguous_array
from stillwell.llm.byte_network import ByteNetwork, train
from stillwell.llm.cluster import Workspace, distribute_package


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train a quality classifier on the documents labeled 0 or 1 in `labels`. The text is the only feature.

    Training uses a seeded sample of whole documents, capped at `max_rows` rows and `max_bytes` bytes in total
    regardless of input size. Labels that are null, neither 0 nor 1, or have no matching document are ignored;
    conflicting labels resolve to the minimum. With no labels, the network scores every text 0.5.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    doc_labels = labels.select(
        F.col(id_column).alias("doc_id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    text_bytes = F.zeroifnull(F.octet_length("text"))
    labeled_texts = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        text_bytes <= max_bytes
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            labeled_texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        cumulative_sizes = sample.select(
            "doc_id", F.sum(text_bytes).over(Window.orderBy(sample_key)).alias("size")
        )
        capped_sample = sample.join(
            F.broadcast(cumulative_sizes.filter(F.col("size") <= max_bytes)),
            "doc_id",
            "left_semi",
        )
        examples = capped_sample.toArrow().sort_by("doc_id")
    return train(
        to_contiguous_array(examples["text"]),
        examples["label"].to_numpy(),
        steps,
        seed=seed,
    )


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text is high quality. Requires no shuffle.

    Texts are never truncated, and null text is scored as an empty string. Rows with a null or duplicate id are
    scored normally. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"),
        _quality_score_column(docs, network, text_column).alias("score"),
    )


def filter_by_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    return docs.filter(_quality_score_column(docs, network, text_column) >= threshold)


def _quality_score_column(
    docs: DataFrame, network: ByteNetwork, text_column: str
) -> Column:
    distribute_package(docs.sparkSession)

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(to_contiguous_array(texts)))

    return quality_score(F.col(text_column).cast("string"))
