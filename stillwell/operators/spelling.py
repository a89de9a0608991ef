"""Fuzzy matching of misspelled names to known names, using blocking to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.operators.joins import (
    SizedTable,
    hint_shuffle_join,
    lookup_join,
    materialize_with_size,
)
from stillwell.operators.rows import (
    with_columns_evaluated_once,
    first_per_key,
    union_all,
)
from stillwell.scratch import write_out

MAX_EDIT_DISTANCE = 2
# Names up to this length are indexed by their deletion variants, whose count is quadratic in the length.
MAX_SHORT_NAME_LENGTH = 96
MAX_BUCKET_SIZE = 256


def find_closest_names(
    unknown: DataFrame,
    known: DataFrame,
    short: int = MAX_SHORT_NAME_LENGTH,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Match each distinct `name` in `unknown` to the closest in `known` within two edits, as `suggestion` and `distance`.

    Ties go to the name that sorts first. Names without a match are omitted.
    """
    pairs = generate_candidate_pairs(unknown, known, short, crowd)
    scored_pairs = with_columns_evaluated_once(
        pairs, distance=F.levenshtein("name", "suggestion", MAX_EDIT_DISTANCE)
    )
    return first_per_key(
        scored_pairs.filter("distance >= 0"), ["name"], ["distance", "suggestion"]
    )


def generate_candidate_pairs(
    unknown: DataFrame,
    known: DataFrame,
    short: int = MAX_SHORT_NAME_LENGTH,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the `name` and `suggestion` pairs that share a signature. Any two names within two edits do, since:

    * deleting up to two characters from each makes them equal, and
    * one of the known name's three segments appears unchanged in the other, shifted by at most two positions.

    Deletion signatures are more selective and are used for known names of up to `short` characters. If more than
    `crowd` known names share a segment, it is removed on both sides. The remainders are still within two edits,
    so signatures are generated again from them.
    """
    initial_columns = {"rest": F.col("name"), "signature": F.lit(0).cast("long")}
    unknown = unknown.withColumns(initial_columns)
    known = known.withColumns(initial_columns)
    length = F.length("rest")
    unknown_signatures, known_signatures = [], []
    while True:
        unknown_segments = _segment_signatures(
            unknown.filter(length > short - MAX_EDIT_DISTANCE), MAX_EDIT_DISTANCE
        )
        known_segments = _segment_signatures(known.filter(length > short), 0)
        hot_signatures = materialize_with_size(
            known_segments.groupBy("signature").count().filter(F.col("count") > crowd)
        )
        unknown_signatures += [
            _deletion_signatures(unknown.filter(length <= short + MAX_EDIT_DISTANCE)),
            unknown_segments,
        ]
        known_signatures += [
            _deletion_signatures(known.filter(length <= short)),
            _filter_by_signature(known_segments, hot_signatures, "left_anti"),
        ]
        if not hot_signatures.size:
            break
        unknown = write_out(
            _filter_by_signature(
                unknown_segments, hot_signatures, "left_semi"
            ).distinct()
        )
        known = write_out(
            _filter_by_signature(known_segments, hot_signatures, "left_semi")
        )
    suggestions = union_all(known_signatures).select(
        F.col("name").alias("suggestion"), "signature"
    )
    return (
        union_all(unknown_signatures)
        .join(hint_shuffle_join(suggestions), "signature")
        .select("name", "suggestion")
        .distinct()
    )


def _filter_by_signature(
    names: DataFrame, signatures: SizedTable, how: str
) -> DataFrame:
    return lookup_join(names, signatures, ["signature"], how)


def _deletion_signatures(names: DataFrame) -> DataFrame:
    remainder = F.col("rest")

    def delete_char(text: Column, position_col: str) -> Column:
        return F.overlay(text, F.lit(""), F.col(position_col), F.lit(1))

    # Deleting past the end of the string is a no-op, which yields the variants with fewer deletions.
    first_deletions = names.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.length(remainder) + 1))
    )
    second_positions = F.sequence(
        F.col("first"), F.greatest(F.length(remainder), F.col("first"))
    )
    second_deletions = first_deletions.withColumn(
        "shorter", delete_char(remainder, "first")
    ).withColumn("second", F.explode(second_positions))
    return second_deletions.select(
        "name",
        F.xxhash64("signature", delete_char(F.col("shorter"), "second")).alias(
            "signature"
        ),
    )


def _segment_signatures(names: DataFrame, max_edits: int) -> DataFrame:
    """Hash each substring of `rest` that could be one of the three segments of a string within `max_edits` of it."""
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    segments = (
        names.withColumn("longer", offsets)
        .withColumn("shift", offsets)
        .withColumn("part", F.explode(F.lit([0, 1, 2])))
        .withColumn("length", F.length("rest") + F.col("longer"))
    )
    start = F.expr("int(part * (length DIV 3) + 1 + shift)")
    width = F.expr("int(length DIV 3)")
    signature = F.xxhash64(
        "signature", "length", "part", F.substr("rest", start, width)
    )
    return segments.filter(start > 0).select(
        "name",
        F.overlay("rest", F.lit(""), start, width).alias("rest"),
        signature.alias("signature"),
    )
