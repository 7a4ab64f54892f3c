"""Conversions between Arrow vector columns and NumPy matrices within a task.

A vector column is either a numeric array or *packed*: a binary value containing the raw floats. Spark
converts arrays to Arrow element by element but copies binary values in bulk, so vectors that are passed
to Python more than once are packed.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix with one row per vector. Each must have ``dim`` elements."""
    if len(column) == 0:
        return np.empty((0, dim))
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_nested(column.type):
        if pc.unique(pc.list_value_length(column)).to_pylist() != [dim]:
            raise ValueError(f"Every vector must have {dim} elements")
        values = column.flatten().to_numpy(zero_copy_only=False)
    else:
        byte_width = len(column[0].as_buffer())
        fixed_size_array = pa.concat_arrays([column]).cast(pa.binary(byte_width))
        values = np.frombuffer(
            fixed_size_array.buffers()[1], f"<f{byte_width // dim}", len(column) * dim
        )
    return values.astype(np.float64, copy=False).reshape(len(column), dim)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Pack each row into a binary value. Adding zero normalizes -0.0 to 0.0, so equal vectors give equal bytes."""
    data = pa.py_buffer(np.ascontiguousarray(matrix + 0.0))
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(binary_type, len(matrix), [None, data]).cast(
        pa.binary()
    )


def to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to an Arrow array with one scalar or one list per row. NaN scalars become null."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def not_null_mask(column: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-null rows."""
    return column.is_valid().to_numpy(zero_copy_only=False)


def scatter_rows(column: pa.Array, mask: np.ndarray) -> pa.Array:
    """Scatter the column's values to the rows where ``mask`` is true, filling the rest with null."""
    return (
        column if mask.all() else column.take(pa.array(np.cumsum(mask) - 1, mask=~mask))
    )


def iter_value_masks(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[Any, np.ndarray]]:
    """Yield each distinct value of a low-cardinality column with its row mask."""
    for value in pc.unique(column):
        yield value.as_py(), np.asarray(
            pc.is_in(column, pa.array([value.as_py()], column.type))
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    return matrix / _safe_norms(matrix)[:, None]


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between every left and right row; 0 where either is all zeros."""
    return (left @ right.T) / np.outer(_safe_norms(left), _safe_norms(right))


def paired_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between corresponding left and right rows.

    Unlike a matrix product, this gives bitwise-identical results for equal rows regardless of their position.
    """
    return (left * right).sum(axis=1) / (_safe_norms(left) * _safe_norms(right))


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance between every left and right row, subject to cancellation error."""
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * (left @ right.T)
    )


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Resolve each row's sign ambiguity by making its largest-magnitude element positive."""
    largest = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return np.where(largest < 0, -components, components)


def _safe_norms(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.square(matrix).sum(axis=1))
    return np.where(norms > 0, norms, 1.0)
