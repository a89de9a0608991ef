"""Exact top-k search by inner product, with vector-approximation files (Weber, Schek and Blott, 1998)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stillwell.llm.arrays import to_matrix, lengths_to_offsets
from stillwell.llm.cluster import group_evenly, distribute_package, store
from stillwell.llm.vectors import clean_vectors
from stillwell.scratch import checkpoint_and_measure

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
# Below this squared norm, no inner product or bound overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_SCORE_LIMITS = np.iinfo(np.int64)
_NO_SCORE = -_SCORE_LIMITS.max
_OVERFLOW_MESSAGE = "the score of query %s and vector %s overflows 64 bits"
_BOUNDS_PER_BATCH = 1 << 21
_READS_PER_BATCH = 16
# Beyond this limit, block pairs share a task and are processed sequentially.
_MAX_RESULT_SLOTS = 1 << 22


class ApproximationFile:
    """A VA-file: integer vectors indexed by a grid of `2**bits` equal-frequency bins per dimension.

    `n_read` counts the exact vectors read across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int) -> None:
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self.n_read = 0
        self._cells = np.empty(vectors.shape, np.uint8)
        self._lows, self._highs = np.empty((2, 1 << bits, vectors.shape[1]))
        for dimension, values in enumerate(self._vectors.T):
            sorted_values = np.sort(values)
            bin_edges = sorted_values[np.arange(1 << bits) * len(values) >> bits]
            self._cells[:, dimension] = np.searchsorted(bin_edges, values, "right") - 1
            self._lows[:, dimension] = bin_edges
            self._highs[:, dimension] = sorted_values[
                np.append(np.searchsorted(sorted_values, bin_edges[1:]), len(values))
                - 1
            ]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> pa.Table:
        """Return the top `k` hits for each query, breaking ties by the smaller id."""
        lows, highs = (
            np.take_along_axis(edges, self._cells, axis=0)
            for edges in (self._lows, self._highs)
        )
        centres = (lows + highs).T / 2
        radii = (highs - lows).T / 2
        # Widen the cells by the worst-case summation rounding error so the bounds stay valid.
        radii += (np.abs(centres) + radii) * (len(radii) + 2) * np.finfo(np.float64).eps
        hits = []
        batch_size = max(
            _BOUNDS_PER_BATCH // max(len(self._ids), _READS_PER_BATCH * len(radii)), 1
        )
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            estimates = batch.astype(np.float64) @ centres
            margin = np.abs(batch).astype(np.float64) @ radii
            if skip_own:
                estimates[batch_ids[:, None] == self._ids] = -np.inf
            rows, scores = self._refine(
                batch, np.ceil(estimates - margin), np.floor(estimates + margin), k
            )
            query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
            hits.append(
                pa.table(
                    [
                        batch_ids[query_idx],
                        self._ids[rows[query_idx, rank_idx]],
                        scores[query_idx, rank_idx],
                    ],
                    schema=_HITS_SCHEMA,
                )
            )
        return pa.concat_tables(hits)

    def _refine(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Score candidates exactly, by descending upper bound, until no remaining one can enter the top k.

        Treating the negated score as a distance, this is ascending order of the distance lower bounds.
        """
        kth = max(len(self._ids) - k, 0)
        query_idx, candidates = np.nonzero(
            (upper_bounds >= np.partition(lower_bounds, kth, axis=1)[:, [kth]])
            & (upper_bounds > -np.inf)
        )
        bounds = upper_bounds[query_idx, candidates]
        order = np.lexsort((-bounds, query_idx))
        candidates = candidates[order]
        bounds = (
            bounds[order].clip(-_MAX_SQUARED_NORM, _MAX_SQUARED_NORM).astype(np.int64)
        )
        offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(queries)))
        cursors, ends = offsets[:-1].copy(), offsets[1:]

        top_rows = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.flatnonzero(cursors < ends)
        while len(active):
            positions = cursors[active, None] + np.arange(_READS_PER_BATCH)
            rows, in_range = (
                candidates.take(positions, mode="clip"),
                positions < ends[active, None],
            )
            scores = np.where(
                in_range,
                np.einsum("qrd,qd->qr", self._vectors[rows], queries[active]),
                _NO_SCORE,
            )
            rows, scores = np.hstack((top_rows[active], rows)), np.hstack(
                (top_scores[active], scores)
            )
            top_idx = np.lexsort((rows, -scores))[:, :k]
            top_rows[active], top_scores[active] = (
                np.take_along_axis(values, top_idx, 1) for values in (rows, scores)
            )
            self.n_read += int(in_range.sum())

            cursors[active] += _READS_PER_BATCH
            active = active[cursors[active] < ends[active]]
            wins_ties = candidates[cursors[active]] < top_rows[active, -1]
            active = active[
                bounds[cursors[active]] + wins_ties > top_scores[active, -1]
            ]
        return top_rows, top_scores


def top_inner_products(
    queries: DataFrame,
    table: DataFrame,
    k: int = 5,
    scale: float = 256,
    skip_own: bool = True,
    bits: int = 6,
    block_components: int = 1 << 21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `k` highest-scoring rows of `table` for each query, or all rows if there are fewer.

    Each component x is quantized to floor(scale * x), and the score is the inner product of the quantized
    vectors. Ties are broken by the smaller id. With `skip_own`, the row with the query's id is excluded. Both
    inputs are hash-partitioned into blocks of about `block_components` values. Each table block is indexed as an
    `ApproximationFile` and searched by every query block, and only the top k hits per block are shuffled.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`.

    Vectors that are null or have a null or non-finite component are skipped. All others are scored exactly,
    regardless of norm. The search fails if a score in the result overflows 64 bits, or if scale * x overflows
    a double. Only vectors of the same dimension are compared; zero and empty vectors score 0. Rows with a null
    id are dropped, and duplicate ids are deduplicated by keeping the smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8")
    distribute_package(table.sparkSession)
    (queries, query_size), (table, table_size) = (
        checkpoint_and_measure(
            _select_valid_vectors(df, id_column, vector_column),
            F.sum("dimension"),
            store=store,
        )
        for df in (queries, table)
    )
    n_blocks = {
        "query_block": math.ceil(query_size / block_components) or 1,
        "table_block": math.ceil(table_size / block_components) or 1,
    }

    def search_block_pair(query_block: pa.Table, table_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(table_block):
            return _HITS_SCHEMA.empty_table()
        (query_ids, query_vectors, is_large_query), (ids, vectors, is_large) = (
            _quantize_vectors(block, scale) for block in (query_block, table_block)
        )
        small_query_ids = query_ids[~is_large_query]
        small_queries = query_vectors[~is_large_query]
        hits = [
            _search_large_norm(
                query_ids[is_large_query],
                query_vectors[is_large_query],
                ids,
                vectors,
                k,
                skip_own,
            )
        ]
        if is_large.any():
            hits.append(
                _search_large_norm(
                    small_query_ids,
                    small_queries,
                    ids[is_large],
                    vectors[is_large],
                    k,
                    skip_own,
                )
            )
        if len(small_query_ids) and not is_large.all():
            va_file = ApproximationFile(
                ids[~is_large], vectors[~is_large].astype(np.int32), bits
            )
            hits.append(
                va_file.search(
                    small_query_ids, small_queries.astype(np.int64), k, skip_own
                )
            )
        return pa.concat_tables(hits)

    grouped_queries = _replicate_across_blocks(
        queries, "query_block", "table_block", n_blocks
    )
    hits = grouped_queries.cogroup(
        _replicate_across_blocks(table, "table_block", "query_block", n_blocks)
    ).applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    overflow_error = F.raise_error(
        F.format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id")
    )
    return top_hits.withColumn("score", F.coalesce("score", overflow_error))


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_df = clean_vectors(df, id_column, vector_column).filter(F.isnotnull("vector"))
    return valid_df.withColumn("dimension", F.size("vector"))


@np.errstate(over="ignore")
def _quantize_vectors(rows: pa.Table, scale: float) -> tuple[np.ndarray, ...]:
    """Return the ids, the quantized vectors as doubles, and a mask of norms too large for an `ApproximationFile`."""
    vectors = np.floor(to_matrix(rows["vector"]).astype(np.float64) * scale)
    return (
        rows["vec_id"].to_numpy(),
        vectors,
        np.square(vectors).sum(axis=1) >= _MAX_SQUARED_NORM,
    )


@np.errstate(over="ignore", invalid="ignore")
def _search_large_norm(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own: bool,
) -> pa.Table:
    """Return the top `k` hits for each query, pruning with doubles and then scoring with arbitrary-precision integers.

    A score below the 64-bit range becomes null and ranks last, since hits from other blocks may still displace it.
    """
    hits, to_bigint = [], np.frompyfunc(int, 1, 1)
    for query_id, query in zip(query_ids.tolist(), queries):
        rows = np.flatnonzero((ids != query_id) | (not skip_own))
        if len(rows) > k:
            estimates = (vectors @ query)[rows]
            margin = (
                (np.abs(vectors) @ np.abs(query))[rows]
                * (len(query) + 2)
                * np.finfo(np.float64).eps
            )
            lower_bounds = np.where(np.isfinite(margin), estimates - margin, -np.inf)
            rows = rows[
                ~np.isfinite(margin)
                | (estimates + margin >= np.partition(lower_bounds, -k)[-k])
            ]
        for distance, vec_id in sorted(
            zip(-to_bigint(vectors[rows]) @ to_bigint(query), ids[rows].tolist())
        )[:k]:
            if (score := -distance) > _SCORE_LIMITS.max:
                raise OverflowError(_OVERFLOW_MESSAGE % (query_id, vec_id))
            hits.append(
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": score if score >= _SCORE_LIMITS.min else None,
                }
            )
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def _replicate_across_blocks(
    rows: DataFrame,
    block_column: str,
    other_block_column: str,
    n_blocks: dict[str, int],
) -> GroupedData:
    """Hash each row to a block on its own side, and replicate it for every block on the other side."""
    rows = rows.withColumn(
        block_column, F.pmod(F.hash("vec_id"), F.lit(n_blocks[block_column]))
    )
    rows = rows.withColumn(
        other_block_column,
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_block_column] - 1))),
    )
    block_pair_id = F.col("query_block").cast("long") * n_blocks["table_block"] + F.col(
        "table_block"
    )
    n_slots = min(math.prod(n_blocks.values()), _MAX_RESULT_SLOTS)
    return group_evenly(
        rows.withColumn("place", block_pair_id % n_slots),
        "place",
        n_slots,
        *n_blocks,
        "dimension",
    )
