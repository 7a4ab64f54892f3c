"""Per-group principal component analysis (PCA), fitted in a single distributed pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.matrices import normalize_signs, iter_value_masks
from monthwise.operators.batches import map_vectors
from monthwise.operators.moments import Moments, merge_moments, partial_moments
from monthwise.session import collect_bounded

MAX_GROUPS = 100
# Variances below this fraction of the total are floating-point error and are reported as 0.
_ZERO_TOLERANCE = 1e-9


def fit_pca(
    df: DataFrame, vector_col: str, group_col: str, dim: int, n_components: int
) -> DataFrame:
    """Fit PCA per group, skipping groups with zero variance.

    Each output row holds a group's mean, its top ``n_components`` principal axes (flattened) and their variances.
    """

    def finalize(moments: Moments) -> list[np.ndarray]:
        covariances = (
            moments.scatter() / np.maximum(moments.members - 1, 1)[:, None, None]
        )
        total_variances = np.trace(covariances, axis1=1, axis2=2)
        eigenvalues, eigenvectors = np.linalg.eigh(covariances)
        variances = eigenvalues[:, ::-1][:, :n_components]
        axes = np.array(
            [
                normalize_signs(matrix.T[::-1][:n_components]).ravel()
                for matrix in eigenvectors
            ]
        )
        variances = np.where(
            variances < _ZERO_TOLERANCE * total_variances[:, None], 0, variances
        )
        return [moments.members, moments.mean, axes, variances, total_variances]

    fields = "vector_count bigint, mean array<double>, axes array<double>, variances array<double>, total double"
    partials = partial_moments(df, [group_col], vector_col, dim, "scatter")
    return merge_moments(
        partials, [group_col], dim, "scatter", finalize, fields, few_groups=True
    ).filter("total > 0")


def explained_variance(components: DataFrame, group_col: str) -> DataFrame:
    """Return the explained variance, ratio and cumulative ratio for each group and component from ``fit_pca``."""
    exploded = components.selectExpr(
        group_col, "vector_count", "total", "posexplode(variances) AS (place, variance)"
    )
    ratios = exploded.selectExpr(
        group_col,
        "place + 1 AS component",
        "vector_count",
        "variance AS explained_variance",
        "variance / total AS explained_ratio",
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("component")
    return ratios.withColumn(
        "cumulative_ratio", F.sum("explained_ratio").over(cumulative_window)
    )


def apply_pca(
    df: DataFrame,
    components: DataFrame,
    vector_col: str,
    group_col: str,
    dim: int,
    n_components: int,
) -> DataFrame:
    """Replace each vector with its ``coordinates`` on its group's principal axes, or zeros if the group has none."""
    component_rows = collect_bounded(
        components, MAX_GROUPS, "groups of components"
    ).to_pylist()
    pca_by_group = {
        row[group_col]: (np.array(row["mean"]), np.reshape(row["axes"], (-1, dim)))
        for row in component_rows
    }

    def project(vectors: np.ndarray, groups: pa.Array) -> list[np.ndarray]:
        coordinates = np.zeros((len(vectors), min(n_components, dim)))
        for group, mask in iter_value_masks(groups):
            if group in pca_by_group:
                mean, axes = pca_by_group[group]
                coordinates[mask] = (vectors[mask] - mean) @ axes[:n_components].T
        return [coordinates]

    return map_vectors(
        df, vector_col, dim, project, "coordinates array<double>", using=[group_col]
    )
