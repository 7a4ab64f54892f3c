"""Element-wise sums, means and dispersion of vectors, aggregated before and after a single shuffle.

A *partial* aggregate holds a group's count, its packed sum and, optionally, packed dispersion statistics
(``spread``). Each task reduces its rows to partials map-side, and reducers merge them as a stream, so no
group is ever held in memory in full. Dispersion is merged using deviations from the means (Chan, Golub and
LeVeque, 1983), which avoids the catastrophic cancellation of raw sums of squares.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from monthwise.functions.matrices import (
    not_null_mask,
    pack_vectors,
    scatter_rows,
    to_arrow_array,
    to_matrix,
)
from monthwise.operators.batches import (
    extend_schema,
    map_batches,
    find_run_starts,
    split_vector_batches,
)
from monthwise.session import collect_bounded, get_shuffle_partitions

# "ranges": sum of squared deviations, minimum and maximum per element. "scatter": the full scatter matrix.
SpreadKind = Literal["ranges", "scatter"] | None

_STATE_COLUMNS = ["members", "total", "spread"]
_STATE_FIELDS = "members bigint, total binary, spread binary"
# Number of largest groups that a task buffers between batches for further aggregation.
_MAX_BUFFERED_GROUPS = 256
# A "ranges" partial unpacks to this many vectors, even for a single-row group that stores only one.
_RANGE_VECTORS = 4
_MAX_ACCUMULATORS = 100


@dataclass(frozen=True)
class Moments:
    """A batch of partial aggregates as NumPy arrays, one row per group. Single-row groups have a null ``spread``."""

    members: np.ndarray
    total: np.ndarray
    spread: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch, dim: int) -> "Moments":
        return cls(
            batch["members"].to_numpy(), to_matrix(batch["total"], dim), batch["spread"]
        )

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.members[:, None]

    def ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the element-wise sum of squared deviations (exactly 0 if constant), minimum and maximum."""
        sum_sq_dev = np.zeros_like(self.total)
        mins = self.mean
        maxs = self.mean
        has_spread = not_null_mask(self.spread)
        unpacked = to_matrix(self.spread.drop_null(), 3 * self.total.shape[1])
        sum_sq_dev[has_spread], mins[has_spread], maxs[has_spread] = np.hsplit(
            unpacked, 3
        )
        sum_sq_dev[mins == maxs] = 0
        return sum_sq_dev, mins, maxs

    def scatter(self) -> np.ndarray:
        """Return each group's scatter matrix: the sum of outer products of the deviations from the mean."""
        num_groups, dim = self.total.shape
        matrices = np.zeros((num_groups, dim * dim))
        matrices[not_null_mask(self.spread)] = to_matrix(
            self.spread.drop_null(), dim * dim
        )
        return matrices.reshape(num_groups, dim, dim)

    def merged(self, starts: np.ndarray, spread: SpreadKind) -> "Moments":
        """Merge each contiguous run of rows into one partial; ``starts`` holds the start index of each run."""
        counts = np.add.reduceat(self.members, starts)
        total = _reduce_segments(np.add, self.total, starts)
        if spread is None:
            return Moments(counts, total, pa.nulls(len(starts), pa.binary()))
        offsets = np.append(starts, len(self.members))
        deltas = self.mean - np.repeat(
            total / counts[:, None], np.diff(offsets), axis=0
        )
        weighted_deltas = deltas * self.members[:, None]
        if spread == "ranges":
            sum_sq_dev, mins, maxs = self.ranges()
            reductions = [
                (np.add, sum_sq_dev + deltas * weighted_deltas),
                (np.minimum, mins),
                (np.maximum, maxs),
            ]
            merged_spread = np.hstack(
                [
                    _reduce_segments(ufunc, values, starts)
                    for ufunc, values in reductions
                ]
            )
        else:
            merged_spread = np.array(
                [
                    (deltas[start:stop].T @ weighted_deltas[start:stop]).ravel()
                    + to_matrix(
                        self.spread[start:stop].drop_null(), total.shape[1] ** 2
                    ).sum(axis=0)
                    for start, stop in pairwise(offsets)
                ]
            )
        return Moments(
            counts,
            total,
            scatter_rows(pack_vectors(merged_spread[counts > 1]), counts > 1),
        )

    def state(self) -> list[pa.Array]:
        return [pa.array(self.members), pack_vectors(self.total), self.spread]


def partial_moments(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    dim: int,
    spread: SpreadKind = None,
) -> DataFrame:
    """Reduce each partition's vectors to partial aggregates without a shuffle. A key may have several partials."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in split_vector_batches(batches, _get_state_width(dim, spread)):
            ones = np.ones(len(batch), np.int64)
            null_spread = pa.nulls(len(batch), pa.binary())
            row_partials = _build_keyed_batch(
                batch,
                keys,
                Moments(ones, to_matrix(batch[vector_col], dim), null_spread).state(),
            )
            sorted_batch = pa.concat_batches([*buffered, row_partials]).sort_by(
                [(key, "ascending") for key in keys]
            )
            partials = _merge_sorted_partials(sorted_batch, keys, dim, spread)
            largest_first = np.argsort(-partials["members"].to_numpy(), kind="stable")
            buffered = [partials.take(largest_first[:_MAX_BUFFERED_GROUPS])]
            yield partials.take(largest_first[_MAX_BUFFERED_GROUPS:])
        yield from buffered

    return map_batches(
        df.select(*keys, vector_col),
        aggregate_partition,
        extend_schema(df, keys, _STATE_FIELDS),
    )


def merge_moments(
    partials: DataFrame,
    keys: Sequence[str],
    dim: int,
    spread: SpreadKind,
    finalize: Callable[[Moments], Sequence[np.ndarray | pa.Array]],
    output_fields: str,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Merge the partial aggregates for each key and convert them to ``output_fields`` with ``finalize``.

    Set ``few_groups`` when every task has a partial for every key. Jobs configured with many shuffle
    partitions then use a two-level tree aggregation, so that no reducer has to read a partial from every task.
    """
    num_branches = math.isqrt(get_shuffle_partitions(partials.sparkSession))
    if few_groups and num_branches >= 4:
        salted_df = partials.withColumn("_branch", spark_partition_id() % num_branches)
        partials = merge_moments(
            salted_df, [*keys, "_branch"], dim, spread, Moments.state, _STATE_FIELDS
        )
    schema = extend_schema(partials, keys, output_fields)

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_vector_batches(batches, _get_state_width(dim, spread)):
            merged = _merge_sorted_partials(
                pa.concat_batches([*pending, batch]), keys, dim, spread
            )
            pending = [merged[-1:].cast(batch.schema)]
            yield merged[:-1]
        yield from pending

    def finalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, merge_batches(batches)):
            results = [
                to_arrow_array(result) for result in finalize(Moments.of(batch, dim))
            ]
            yield _build_keyed_batch(batch, keys, results, schema.names[len(keys) :])

    return map_batches(
        partials.select(*keys, *_STATE_COLUMNS)
        .repartition(*keys)
        .sortWithinPartitions(*keys),
        finalize_partition,
        schema,
    )


def sum_batch_stats(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
    dim: int,
    width: int,
) -> dict[str, np.ndarray]:
    """Run one model-fitting pass, summing the named arrays that ``compute_stats`` returns for each batch.

    There must be only a few names, and each array must have ``width`` values. ``dim`` is the length of the
    input vectors and is only used to limit the batch size.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in split_vector_batches(batches, dim):
            for name, values in compute_stats(batch):
                sums[name] = sums.get(name, 0) + values
        for name, total in sums.items():
            yield pa.record_batch(
                [[name], [1], pack_vectors(total[None]), pa.nulls(1, pa.binary())],
                names=["name", *_STATE_COLUMNS],
            )

    partials = map_batches(df, sum_partition, f"name string, {_STATE_FIELDS}")
    merged = merge_moments(
        partials, ["name"], width, None, Moments.state, _STATE_FIELDS, few_groups=True
    )
    table = collect_bounded(merged, _MAX_ACCUMULATORS, "tallies")
    return dict(zip(table["name"].to_pylist(), to_matrix(table["total"], width)))


def group_vector_mean(
    df: DataFrame, keys: Sequence[str], vector_col: str, dim: int, packed: bool = False
) -> DataFrame:
    """Compute the row count (``members``), element-wise ``mean_embedding`` and scalar ``sum_embedding`` per key."""

    def finalize(moments: Moments) -> list:
        return [
            moments.members,
            pack_vectors(moments.mean) if packed else moments.mean,
            moments.total.sum(axis=1),
        ]

    output_fields = f"members bigint, mean_embedding {'binary' if packed else 'array<double>'}, sum_embedding double"
    return merge_moments(
        partial_moments(df, keys, vector_col, dim),
        keys,
        dim,
        None,
        finalize,
        output_fields,
    )


def group_vector_variance(
    df: DataFrame, keys: Sequence[str], vector_col: str, dim: int
) -> DataFrame:
    """Compute ``members``, ``sum_embedding``, and the mean and entropy of the element-wise variances per key."""

    def finalize(moments: Moments) -> list:
        variances = moments.ranges()[0] / moments.members[:, None]
        return [
            moments.members,
            moments.total.sum(axis=1),
            variances.mean(axis=1),
            variance_entropy(variances),
        ]

    output_fields = "members bigint, sum_embedding double, embedding_variance double, embedding_entropy double"
    return merge_moments(
        partial_moments(df, keys, vector_col, dim, "ranges"),
        keys,
        dim,
        "ranges",
        finalize,
        output_fields,
    )


def variance_entropy(variances: np.ndarray) -> np.ndarray:
    """Return ``-sum(v ln v)`` over the last axis of unnormalized variances, or NaN if any of them is 0."""
    return -(variances * np.log(np.where(variances > 0, variances, np.nan))).sum(
        axis=-1
    )


def _get_state_width(dim: int, spread: SpreadKind) -> int:
    return dim * _RANGE_VECTORS if spread == "ranges" else dim


def _build_keyed_batch(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    values: list[pa.Array],
    names: Sequence[str] = _STATE_COLUMNS,
) -> pa.RecordBatch:
    return pa.record_batch(
        [*(batch[key] for key in keys), *values], names=[*keys, *names]
    )


def _merge_sorted_partials(
    partials: pa.RecordBatch, keys: Sequence[str], dim: int, spread: SpreadKind
) -> pa.RecordBatch:
    """Merge sorted partials into one per key, preserving order.

    Keys with a single partial, which are common at high cardinality, pass through without being unpacked.
    """
    starts = find_run_starts(partials, keys)
    if len(starts) == len(partials):
        return partials
    run_lengths = np.diff(starts, append=len(partials))
    needs_merge = run_lengths > 1
    to_merge = (
        partials
        if needs_merge.all()
        else partials.filter(np.repeat(needs_merge, run_lengths))
    )
    state = (
        Moments.of(to_merge, dim)
        .merged(np.cumsum(run_lengths[needs_merge]) - run_lengths[needs_merge], spread)
        .state()
    )
    merged = _build_keyed_batch(
        partials.select(list(keys)).take(starts[needs_merge]), keys, state
    ).cast(partials.schema)
    order = np.argsort(np.concatenate([starts[~needs_merge], starts[needs_merge]]))
    return pa.concat_batches([partials.take(starts[~needs_merge]), merged]).take(order)


def _reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute ``ufunc.reduceat`` over rows, avoiding NumPy's strided, column-at-a-time implementation."""
    reduced = values[starts]
    stops = np.append(starts[1:], len(values))
    for segment in np.flatnonzero(stops - starts > 1):
        ufunc.reduce(values[starts[segment] : stops[segment]], out=reduced[segment])
    return reduced
