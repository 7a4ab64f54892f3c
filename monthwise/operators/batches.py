"""Apply row-wise or grouped NumPy functions to Arrow batches. Spark handles partitioning, shuffling and sorting."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from monthwise.functions.matrices import (
    not_null_mask,
    scatter_rows,
    to_arrow_array,
    to_matrix,
)
from monthwise.operators.skew import repartition_by_keys
from monthwise.session import UNIX_SOCKET_SETTING

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 3 * 2**20
# Limits each matrix in a batch to a few megabytes, regardless of the session's Arrow batch size.
_BATCH_ELEMENTS = 2**19
# A ``map_groups`` output row can be megabytes in size, so only a few are converted to Arrow at a time.
_OUTPUT_ROWS = 128
_HELD_BYTES = 256 * 2**20
_HELD_IN_MEMORY = 2**20


def extend_schema(
    rows: DataFrame, columns: Sequence[str], fields_ddl: str
) -> StructType:
    """Build a schema from the given ``columns`` of ``rows``, followed by the fields in ``fields_ddl``."""
    existing_fields = [
        StructField(name, rows.schema[name].dataType) for name in columns
    ]
    return StructType([*existing_fields, *StructType.fromDDL(fields_ddl)])


def split_vector_batches(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of vectors into non-empty slices of bounded size."""
    max_rows = max(1, _BATCH_ELEMENTS // dim)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def find_run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys in a sorted batch. Nulls compare equal."""
    is_run_start = np.arange(len(batch)) == 0
    for key in keys:
        codes = pc.dictionary_encode(
            batch[key], null_encoding="encode"
        ).indices.to_numpy()
        is_run_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_run_start)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split sorted batches into runs of equal keys, yielding the key values and rows of each run."""
    for batch in batches:
        starts = find_run_starts(batch, keys)
        run_keys = batch.select(list(keys)).take(starts).to_pylist()
        for run_key, start, stop in zip(run_keys, starts, [*starts[1:], len(batch)]):
            yield run_key, batch.slice(start, stop - start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, buffering each task's output, usually until all its input is consumed.

    A worker that sends large results while its input is backed up can stall on a loopback TCP connection.
    Sessions that use Unix sockets, such as those from ``build_session``, skip the buffering.

    Spark's default Arrow batch size suits narrow rows. Vector and text columns reach the byte limit, and each worker
    then holds several off-heap copies of a batch, so the limit is lowered unless the session already sets it.
    """
    conf = rows.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    needs_buffering = conf.get(UNIX_SOCKET_SETTING, "false").lower() != "true"
    max_buffer_bytes = _HELD_BYTES

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = filter(len, func(batches))
        yield from (
            _spool_results(results, max_buffer_bytes) if needs_buffering else results
        )
        # Workers are reused across tasks, and an idle one would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def _spool_results(
    results: Iterator[pa.RecordBatch], max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer results in a temporary file, flushing when it exceeds ``max_buffer_bytes`` or the results end.

    If the batches were buffered as Arrow objects, one passthrough column would keep its whole input batch in memory.
    """
    for first in results:
        with tempfile.SpooledTemporaryFile(_HELD_IN_MEMORY) as file:
            batch_metadata = []
            for result in chain([first], results):
                batch_metadata.append((file.write(result.serialize()), result.schema))
                if file.tell() > max_buffer_bytes:
                    break
            file.seek(0)
            for size, schema in batch_metadata:
                yield pa.ipc.read_record_batch(pa.py_buffer(file.read(size)), schema)


def map_vectors(
    rows: DataFrame,
    vector: str,
    dim: int,
    func: Callable[..., Sequence[np.ndarray | pa.Array]],
    fields_ddl: str,
    *,
    using: Sequence[str] = (),
    keep_vector: bool = False,
) -> DataFrame:
    """Replace a vector column with the fields in ``fields_ddl``, computed from it without a shuffle.

    ``func`` receives a matrix of vectors, followed by the Arrow columns named in ``using``, and returns
    one array or matrix per field. Rows with a null vector are not passed to it and get null outputs.
    """
    passthrough_cols = [name for name in rows.columns if keep_vector or name != vector]
    schema = extend_schema(rows, passthrough_cols, fields_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches, dim):
            has_vector = not_null_mask(batch[vector])
            non_null_rows = (
                batch
                if has_vector.all()
                else batch.select([vector, *using]).filter(has_vector)
            )
            results = func(
                to_matrix(non_null_rows[vector], dim),
                *(non_null_rows[name] for name in using),
            )
            new_cols = [
                scatter_rows(to_arrow_array(result), has_vector) for result in results
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *new_cols],
                names=schema.names,
            )

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``order_by``, and return its output rows with the group keys.

    Each group is loaded into memory, so callers must bound its size. Fields missing from an output row are null.
    """
    schema = extend_schema(rows, keys, fields_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            group_key | row
            for group_key, runs in groupby(
                iter_key_runs(batches, keys), key=itemgetter(0)
            )
            for row in func(pa.concat_batches([run for _, run in runs]))
        )
        while chunk := _take_batch_rows(output_rows):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(
        repartition_by_keys(rows, *keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def _take_batch_rows(output_rows: Iterator[dict]) -> list[dict]:
    """Take the rows for one batch, limited by row count and by the total size of their binary values."""
    chunk = []
    num_bytes = 0
    for row in output_rows:
        chunk.append(row)
        num_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if len(chunk) == _OUTPUT_ROWS or num_bytes >= _TRANSFER_BYTES:
            break
    return chunk


def combine_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each batch without a shuffle, recording each row's count in ``copies``.

    Spark does this map-side combine automatically before an aggregation, but not before streaming deduplication.
    """
    columns = rows.columns

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns([*columns, "copies"]).to_batches()

    return map_batches(
        rows, process_partition, extend_schema(rows, columns, "copies bigint")
    )
