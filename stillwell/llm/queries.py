"""Corpus jobs that run the operators on a table directory. Each job takes a SparkSession and that directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). Large outputs, such as texts and token ids, are reported as hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.llm.byte_network import ByteNetwork
from stillwell.llm.exact_search import top_inner_products
from stillwell.llm.forest import Forest
from stillwell.llm.minhash import cluster_near_duplicates
from stillwell.llm.mixing import Mixture, plan_mix
from stillwell.llm.packing import pack_documents
from stillwell.llm.pivot_index import cluster_near_duplicate_vectors
from stillwell.llm.quality import fit_quality_network, score_quality
from stillwell.llm.repeat_groups import remove_repeated_bytes
from stillwell.llm.secret_scan import find_candidates, fit_secret_forest
from stillwell.llm.starter_findings import generate_synthetic_findings
from stillwell.llm.substring_dedup import remove_repeated_words
from stillwell.llm.training_shards import read_training_shards, write_training_shards
from stillwell.scratch import new_scratch_path
from stillwell.sources.tables import table_path

TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SEQUENCE_LENGTH = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate that selects the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents outside the held-out set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_quality_network(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def build_default_secret_forest(spark: SparkSession) -> Forest:
    """Train a random forest on synthetic findings, for corpora that have no reviewed findings."""
    return fit_secret_forest(generate_synthetic_findings(spark))


def dedup_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and summarize the result per document."""
    deduped_df = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def dedup_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and summarize the result per document."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity of five-word shingles, and flag one to keep per cluster."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at 0.9 cosine similarity, count their neighbours, and flag one to keep per cluster."""
    clusters_df = cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return clusters_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for every fiftieth vector, excluding self-matches."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings_df.filter(F.col("vec_id") % 50 == 0), embeddings_df, k=5, scale=256
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training."""
    scores_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        build_quality_network(spark, data_dir),
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and score of each candidate secret. The candidate's value is never included."""
    candidates_df = find_candidates(
        read_corpus_table(spark, data_dir, "documents"),
        build_default_secret_forest(spark),
    )
    return candidates_df.select(
        "doc_id", "start", "length", "score", (F.col("score") >= 0.5).alias("is_secret")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mixture."""
    plan_df = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    sampled_words = F.col("size") * F.col("repeats")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "repeats",
        "source",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences that each match the corpus mixture; return each chunk's position."""
    chunks_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def materialize_training_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write shuffled 1,024-token sequences to binary shards, and return a checksum of each shard slot."""
    output = output or new_scratch_path(spark, "training-shards")
    write_training_shards(
        read_corpus_table(spark, data_dir, "documents"), output, window=SEQUENCE_LENGTH
    )
    return (
        read_training_shards(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
