"""Deduplicate repeated word sequences with an FM-index per shard."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.llm.fm_index import FMIndex
from stillwell.llm.passages import SearchSpec, ShardedCorpus, ShardingConfig
from stillwell.llm.units import TextUnits, WordUnits

WORD_SHARDING = ShardingConfig(block_bytes=4 << 20, stretch=512)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    sharding: ShardingConfig = WORD_SHARDING,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also starts earlier in the corpus.

    Occurrences are ordered by document id and then by position, and the first one is kept. Words are split on
    ASCII whitespace and compared exactly, and matches are always computed against the original input.
    Each shard builds an FM-index of its passages and queries it with those same passages. Intervals whose
    matching statistic against earlier text is at least `min_words` are removed.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the removed `spans` (start and length,
    in words) and `text`, the remaining words joined by single spaces.

    Null or empty text has no words, and long texts are never truncated. Rows with a null id are dropped.
    Rows with the same id are deduplicated, keeping the minimum text. Other columns are ignored, and empty
    input produces an empty result.
    """
    corpus = ShardedCorpus(
        docs,
        SearchSpec(WordUnits, min_words, _match_earlier_text, sharding),
        id_column,
        text_column,
    )
    return corpus.without_repeats().select(
        "doc_id",
        F.col("size").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def _match_earlier_text(
    pieces: TextUnits, _doc_ids: np.ndarray, min_words: int
) -> np.ndarray:
    text, text_offsets = pieces.terminated()
    return FMIndex(text, min_words).matching_statistics(
        text[text > 0], pieces.offsets, text_offsets
    )
