"""Column expressions over ``array<float>`` vectors, computed in double precision.

They stay in the JVM and suit a few operations per row. Dense work, such as dozens of cosines per row,
is much cheaper through ``operators.batches.map_vectors``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    expr,
    forall,
    lit,
    nullifzero,
    sqrt,
    when,
    zip_with,
)

from monthwise.functions.columns import ColumnOrName, as_column


def vector_validation_error(vector: ColumnOrName, dim: int) -> Column:
    """Return an error code, or null if the vector has exactly ``dim`` finite values. Zero vectors are valid."""
    vector = as_column(vector)
    # array_max treats NaN as the largest value; array_contains returns null if it finds a null element but no match.
    all_finite = (array_max(vector) < float("inf")) & ~array_contains(
        vector, expr("float('-inf')")
    )
    return (
        when(vector.isNull() | (F.size(vector) == 0), "no_vector")
        .when(F.size(vector) != dim, "wrong_length")
        .when(~coalesce(all_finite, lit(False)), "bad_element")
    )


def is_valid_vector(vector: ColumnOrName, dim: int) -> Column:
    """Return whether a vector has exactly ``dim`` finite values."""
    return vector_validation_error(vector, dim).isNull()


def is_zero(vector: ColumnOrName) -> Column:
    """Return whether every element is zero, short-circuiting on the first non-zero element."""
    return forall(vector, lambda element: element == 0)


def split_vector(vector: ColumnOrName, dim: int, size: int) -> list[Column]:
    """Split a vector into chunks of ``size`` elements. The last is shorter if ``size`` does not divide ``dim``."""
    return [F.slice(vector, start + 1, size) for start in range(0, dim, size)]


def _as_double_array(vector: ColumnOrName) -> Column:
    return as_column(vector).cast("array<double>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _array_sum(
        zip_with(_as_double_array(left), _as_double_array(right), lambda a, b: a * b)
    )


def cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute cosine similarity: 0 if either vector is all zeros, null if their dimensions differ."""
    norm_product = sqrt(_dot(left, left) * _dot(right, right))
    return _dot(left, right) / coalesce(nullifzero(norm_product), lit(1.0))


def euclidean_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute Euclidean distance; null if the vectors' dimensions differ."""
    return sqrt(
        _array_sum(
            zip_with(
                _as_double_array(left),
                _as_double_array(right),
                lambda a, b: (a - b) * (a - b),
            )
        )
    )
