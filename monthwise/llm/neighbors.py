"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Each vector is assigned to the cell of its nearest pivot, and queries in neighbouring cells are grouped. Per-cell
statistics give each query a lower bound on its k-th best score. This yields, per group and cell, the minimum distance
from the pivot at which a candidate can reach the top k. Only those candidates are replicated to the group, which is
then searched in shards of bounded size. Unclustered data allows little pruning, so such groups are merged up to the
size a task can hold in order to share their replicas.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    ceil,
    col,
    desc,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from monthwise.functions.matrices import pairwise_squared_distances
from monthwise.llm.joins import skew_safe_join
from monthwise.operators.batches import extend_schema, map_batches, split_vector_batches
from monthwise.session import materialize

MAX_PIVOTS = 4_096
QUERIES_PER_GROUP = 2_048
# Approximate per-task limit on vector elements, applied separately to queries and candidates.
TASK_ELEMENTS = 2**22

# Element limits for the cell statistics sent to every task and for a single score matrix.
_SUMMARY_ELEMENTS = 2**22
_SCORE_ELEMENTS = 2**21
# Bounds are relaxed by this fraction of the largest vector norm, which exceeds any rounding error in them.
_MARGIN = 1e-6


@dataclass(frozen=True)
class _CellStats:
    """Per-cell pivot, candidate count, radius, maximum norm (``lengths``) and sample candidates (``witnesses``)."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    witnesses: np.ndarray

    def least_distances(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return, per cell, a lower bound on the pivot distance of any vector in any query's top ``k``."""
        if len(self.witnesses) <= k:
            return np.full(len(self.pivots), -np.inf)
        # One sample may be the query itself, so use the (k + 1)-th best score, which k other candidates must reach.
        min_scores = np.partition(queries @ self.witnesses.T, -k - 1, axis=1)[
            :, [-k - 1]
        ]
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        # Cauchy-Schwarz: q.x <= q.p + |q| |x - p|. A nonzero integer vector has a norm of at least 1.
        cauchy_schwarz_bound = (min_scores - queries @ self.pivots.T) / np.maximum(
            query_norms, 1
        )
        # q.x >= min_score puts x within this radius of q, and |x - p| >= |q - p| - |q - x|.
        search_radii = np.sqrt(
            np.maximum(query_norms**2 + self.lengths**2 - 2 * min_scores, 0)
        )
        triangle_bound = (
            np.sqrt(np.maximum(pairwise_squared_distances(queries, self.pivots), 0))
            - search_radii
        )
        max_norm = max(
            query_norms.max(),
            self.lengths.max(),
            np.linalg.norm(self.pivots, axis=1).max(),
        )
        return (
            np.maximum(cauchy_schwarz_bound, triangle_bound).min(axis=0)
            - _MARGIN * max_norm
        )


class VoronoiJoin:
    """A kNN join that finds each query's top ``k`` in ``vectors`` (``vec_id`` and an integer ``vector``).

    ``is_query`` and ``is_candidate`` (default: all rows) select the two sides, so separate tables can be unioned
    first. Vectors that are null or contain a null are ignored, and shorter ones are zero-padded. Rows are treated as
    distinct even if their ids are null or duplicated: a query excludes only its own row.

    Unless ``rows_per_shard`` is given, a shard holds ``TASK_ELEMENTS`` elements regardless of the vector dimension.
    """

    def __init__(
        self,
        vectors: DataFrame,
        is_query: Column,
        is_candidate: Column | None = None,
        *,
        k: int = 10,
        queries_per_group: int = QUERIES_PER_GROUP,
        rows_per_shard: int | None = None,
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive")
        self._k = k
        rows = vectors.select(
            "vec_id",
            col("vector").cast("array<bigint>").alias("vector"),
            is_query.eqNullSafe(True).alias("asks"),
            (
                lit(True) if is_candidate is None else is_candidate.eqNullSafe(True)
            ).alias("answers"),
        ).filter(forall("vector", isnotnull) & (col("asks") | col("answers")))
        pivots = _choose_pivots(rows, k)
        assigned = materialize(
            _assign_cells(rows, pivots).withColumn("row", monotonically_increasing_id())
        )
        self._candidates = _drop_excess_duplicates(assigned.filter("answers"), k + 1)
        cell_stats = _compute_cell_stats(self._candidates, pivots, k)
        query_counts = _aggregate_per_cell(
            assigned.filter("asks"), len(pivots), "count(*)"
        )[0].astype(np.int64)

        # Order queries by cell and bucket them into groups, which coalesces small cells and splits large ones.
        cell_index = col("cell").cast("int")
        position = lit(np.cumsum(query_counts) - query_counts)[cell_index] + pmod(
            xxhash64("row"), lit(query_counts)[cell_index]
        )
        group = floor(position / queries_per_group).alias("group")
        queries = assigned.filter("asks").select(
            group, "row", col("vec_id").alias("query_id"), "vector"
        )

        rows_per_shard = rows_per_shard or max(1, TASK_ELEMENTS // pivots.shape[1])
        bounds = materialize(
            _group_bounds(
                queries, cell_stats, k, max(1, rows_per_shard // queries_per_group)
            )
        )
        group_mapping = materialize(bounds.select("group", "merged").distinct())
        self._queries = skew_safe_join(queries, group_mapping, ["group"]).withColumn(
            "group", col("merged")
        )
        num_groups = max(1, group_mapping.select("merged").distinct().count())
        min_shards = math.ceil(
            vectors.sparkSession.sparkContext.defaultParallelism / num_groups
        )
        self._bounds = materialize(
            _merge_group_bounds(bounds, rows_per_shard, min_shards)
        )

    def replicas(self) -> DataFrame:
        """Replicate each candidate to every query ``group`` whose bounds do not prune it."""
        unpruned = skew_safe_join(self._candidates, self._bounds, ["cell"]).filter(
            "distance >= least_distance"
        )
        return unpruned.selectExpr(
            "group", "pmod(xxhash64(row), shards) AS shard", "row", "vec_id", "vector"
        )

    def top_k(self) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score`` of each query's top ``k``.

        Ties are broken by ascending id, nulls last. If there are fewer than ``k`` candidates, all are returned.
        A score that overflows 64 bits raises an error.
        """
        shard_counts = self._bounds.select("group", "shards").distinct()
        queries = skew_safe_join(self._queries, shard_counts, ["group"]).selectExpr(
            "group AS query_group",
            "explode(sequence(0, shards - 1)) AS query_shard",
            "row AS query_row",
            "query_id",
            "vector AS query",
        )
        replicas, k = self.replicas(), self._k
        id_type = replicas.schema["vec_id"].dataType.simpleString()
        schema = f"query_row bigint, query_id {id_type}, vec_id {id_type}, score bigint"
        cogrouped = queries.groupBy("query_group", "query_shard").cogroup(
            replicas.groupBy("group", "shard")
        )
        shard_top_k = cogrouped.applyInArrow(
            lambda left, right: _top_k_in_shard(left, right, k), schema
        )
        window = Window.partitionBy("query_row").orderBy(
            desc("score"), asc_nulls_last("vec_id")
        )
        ranked = shard_top_k.withColumn("rank", F.row_number().over(window)).filter(
            col("rank") <= k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


def _choose_pivots(rows: DataFrame, k: int) -> np.ndarray:
    """Sample about sqrt(row count) pivots by hash and order them along a greedy nearest-neighbour tour."""
    num_rows, dim = rows.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    num_pivots = max(
        1, min(math.isqrt(num_rows), MAX_PIVOTS, _SUMMARY_ELEMENTS // ((k + 1) * dim))
    )
    sample = (
        rows.orderBy(xxhash64("vec_id", "vector"))
        .limit(num_pivots)
        .select("vector")
        .toArrow()
    )
    pivots = (
        np.unique(_to_padded_matrix(sample["vector"], dim), axis=0).astype(np.float64)
        if num_rows
        else np.zeros((1, dim))
    )
    tour, unvisited = [0], np.arange(1, len(pivots))
    while len(unvisited):
        nearest = pairwise_squared_distances(
            pivots[[tour[-1]]], pivots[unvisited]
        ).argmin()
        tour.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return pivots[tour]


def _assign_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches, max(pivots.shape)):
            vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            cells = pairwise_squared_distances(vectors, pivots).argmin(axis=1)
            new_columns = [
                cells,
                np.linalg.norm(vectors - pivots[cells], axis=1),
                np.linalg.norm(vectors, axis=1),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                names=[*batch.schema.names, "cell", "distance", "length"],
            )

    return map_batches(
        rows,
        assign_batches,
        extend_schema(
            rows, rows.columns, "cell bigint, distance double, length double"
        ),
    )


def _drop_excess_duplicates(candidates: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` rows per distinct vector, preferring the smallest ids.

    Identical vectors tie for every query, so the other copies can never appear in a result. Hashes are counted
    first so that only vectors over the limit are shuffled.
    """
    hashed = candidates.withColumn("hash", xxhash64("vector"))
    frequent_hashes = hashed.groupBy("hash").count().filter(col("count") > max_copies)
    counted = skew_safe_join(hashed, frequent_hashes, ["hash"], "left").drop("hash")
    capped = _top_n_per_key(
        counted.filter("count IS NOT NULL"),
        "vector",
        asc_nulls_last("vec_id"),
        max_copies,
    )
    return (
        counted.filter("count IS NULL").unionByName(materialize(capped)).drop("count")
    )


def _top_n_per_key(
    rows: DataFrame, key: str, order_by: Column, count: int
) -> DataFrame:
    """Return the first ``count`` rows per ``key``.

    Spark also applies the window limit before the shuffle, so a hot key sends only ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (
        rows.withColumn("place", row_number).filter(col("place") <= count).drop("place")
    )


def _aggregate_per_cell(rows: DataFrame, num_cells: int, *agg_exprs: str) -> np.ndarray:
    """Return a matrix with one row per aggregate and one column per cell. Empty cells are 0."""
    aggregated = rows.groupBy("cell").agg(*map(expr, agg_exprs)).toArrow()
    matrix = np.zeros((len(agg_exprs), num_cells))
    matrix[:, aggregated["cell"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return matrix


def _compute_cell_stats(
    candidates: DataFrame, pivots: np.ndarray, k: int
) -> _CellStats:
    sizes, radii, max_norms = _aggregate_per_cell(
        candidates, len(pivots), "count(*)", "max(distance)", "max(length)"
    )
    samples = (
        _top_n_per_key(candidates, "cell", asc("distance"), k + 1)
        .select("vector")
        .toArrow()
    )
    return _CellStats(
        pivots,
        sizes,
        radii,
        max_norms,
        _to_padded_matrix(samples["vector"], pivots.shape[1]).astype(np.float64),
    )


def _group_bounds(
    queries: DataFrame, cell_stats: _CellStats, k: int, groups_per_merge: int
) -> DataFrame:
    """Return a distance bound for each group and unpruned cell, with the id of the group it is ``merged`` into.

    Only groups that need over half of all candidates are merged, which at most doubles their computation.
    """

    def compute_bounds(group: pa.Table) -> pa.Table:
        vectors = _to_padded_matrix(group["vector"], cell_stats.pivots.shape[1]).astype(
            np.float64
        )
        blocks = _row_slices(
            len(vectors), len(cell_stats.witnesses) + len(cell_stats.pivots)
        )
        min_distances = np.min(
            [cell_stats.least_distances(vectors[block], k) for block in blocks], axis=0
        )
        cell_ids = np.flatnonzero(
            (cell_stats.sizes > 0) & (min_distances <= cell_stats.radii)
        )
        group_id = group["group"][0].as_py()
        should_merge = 2 * cell_stats.sizes[cell_ids].sum() > cell_stats.sizes.sum()
        merged_id = -1 - group_id // groups_per_merge if should_merge else group_id
        group_columns = {
            "group": np.full(len(cell_ids), group_id),
            "merged": np.full(len(cell_ids), merged_id),
        }
        return pa.table(
            group_columns
            | {
                "cell": cell_ids,
                "size": cell_stats.sizes[cell_ids],
                "least_distance": min_distances[cell_ids],
            }
        )

    schema = (
        "group bigint, merged bigint, cell bigint, size double, least_distance double"
    )
    return (
        queries.select("group", "vector")
        .groupBy("group")
        .applyInArrow(compute_bounds, schema)
    )


def _merge_group_bounds(
    bounds: DataFrame, rows_per_shard: int, min_shards: int
) -> DataFrame:
    """Return the loosest bound per merged ``group`` and ``cell``, with the number of ``shards`` the group needs."""
    grouped = bounds.groupBy(col("merged").alias("group"), "cell", "size")
    num_shards = greatest(
        ceil(F.sum("size").over(Window.partitionBy("group")) / rows_per_shard),
        lit(min_shards),
    )
    return (
        grouped.agg(F.min("least_distance").alias("least_distance"))
        .withColumn("shards", num_shards)
        .drop("size")
    )


def _top_k_in_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_matrix = _to_padded_matrix(queries["query"])
    candidate_matrix = _to_padded_matrix(candidates["vector"])
    # Truncate to the shared dimensions, since the rest would be multiplied by zero padding.
    query_matrix, candidate_matrix = (
        query_matrix[:, : candidate_matrix.shape[1]],
        candidate_matrix[:, : query_matrix.shape[1]],
    )
    query_rows = queries["query_row"].to_numpy()
    candidate_rows = candidates["row"].to_numpy()
    # Keep k + 1 candidates, since one may be the query's own row.
    limit = min(k + 1, len(candidate_matrix))
    matches = [np.empty((0, 3), np.int64)]
    for block, scores in (
        _inner_products(query_matrix, candidate_matrix) if limit else ()
    ):
        threshold = np.partition(scores, -limit, axis=1)[:, [-limit]]
        above = scores > threshold
        tied = scores == threshold
        max_ties = limit - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        matches.append(
            np.column_stack(
                [rows + block.start, columns, scores[rows, columns].astype(np.int64)]
            )
        )
    matches = np.concatenate(matches)
    rows, columns, scores = matches[
        query_rows[matches[:, 0]] != candidate_rows[matches[:, 1]]
    ].T
    ids = {
        "query_id": queries["query_id"].take(rows),
        "vec_id": candidates["vec_id"].take(columns),
    }
    return pa.table({"query_row": query_rows[rows], **ids, "score": scores})


def _inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact scores for blocks of ``left`` rows. Prefers float64, which is much faster and exact below 2^53."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    score_bound = np.linalg.norm(left_float, axis=1).max(initial=0) * np.linalg.norm(
        right_float, axis=1
    ).max(initial=0)
    for block in _row_slices(len(left), len(right)):
        scores = left_float[block] @ right_float.T
        if score_bound >= 2**52 and np.abs(scores).max() >= 2**63:
            raise OverflowError("An inner product does not fit in 64 bits")
        yield block, scores if score_bound < 2**52 else left[block] @ right.T


def _row_slices(rows: int, columns: int) -> list[slice]:
    step = max(1, _SCORE_ELEMENTS // columns)
    return [slice(start, start + step) for start in range(0, rows, step)]


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = 0) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector and to at least ``dim`` columns."""
    sizes = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(sizes.max(initial=dim)) < sizes[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
