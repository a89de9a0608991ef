"""Five-stage pipeline from raw documents to packed training sequences. Part of `stillwell.llm`.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last
preserve the input columns, including extra columns of any name. Every stage processes texts without truncation,
tolerates nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.llm.cluster import Workspace, store
from stillwell.llm.minhash import drop_near_duplicates
from stillwell.llm.mixing import mix_documents
from stillwell.llm.packing import pack_documents
from stillwell.llm.quality import filter_by_quality
from stillwell.llm.queries import (
    TRAINING_MIXTURE,
    SEQUENCE_LENGTH,
    build_quality_network,
    read_corpus_table,
    build_default_secret_forest,
)
from stillwell.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by the quality network, trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, build_quality_network(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact or near duplicates, and deduplicate identical rows.

    Documents with no words or a null id never match another document and are retained.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`.

    All rows are preserved, including duplicates. Null text stays null and gets a null `n_chars`.
    """
    return redact_secrets(docs, build_default_secret_forest(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share. Copies keep their `doc_id`.

    A null source is treated as a separate source, null text has zero words, and duplicate rows count individually.
    """
    return mix_documents(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of all documents, including duplicates, with their token ids and sequence positions.

    Null or empty text yields only the end-of-document token. Copies of a document differ in `doc_place`.
    """
    return pack_documents(docs, SEQUENCE_LENGTH).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("filter_quality", filter_quality),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
