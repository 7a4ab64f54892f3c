"""Brute-force NumPy reference implementations used to verify the distributed vector features."""

import numpy as np
import pytest


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance for every unordered pair of rows, excluding self-pairs."""
    return np.concatenate(
        [
            np.linalg.norm(vectors[:index] - vector, axis=1)
            for index, vector in enumerate(vectors)
        ]
    )


def expected_trajectory_features(vectors: np.ndarray) -> dict:
    """Compute the nine trajectory features of ordered vectors. PCA scores are absolute, as their sign is arbitrary."""
    distances = pairwise_distances(vectors)
    variances = vectors.var(axis=0)
    step_distances = np.linalg.norm(np.diff(vectors, axis=0), axis=1)
    left_singular_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return {
        "mean_embedding": vectors.mean(axis=0),
        "sum_embedding": vectors.sum(),
        "embedding_variance": variances.mean(),
        "min_embedding_distance": min(distances, default=None),
        "max_embedding_distance": max(distances, default=0),
        "mean_consecutive_distance": (
            step_distances.mean() if len(step_distances) else None
        ),
        "embedding_entropy": (
            -(variances * np.log(variances)).sum()
            if np.ptp(vectors, axis=0).all()
            else None
        ),
        "embedding_path_length": step_distances.sum(),
        "pca_embedding": np.abs(left_singular_vectors[0] * singular_values),
    }


def assert_trajectory_features(
    row: dict, vectors: list[list[float]] | None, prefix: str = ""
) -> None:
    """Assert that the trajectory features present in ``row`` match the reference values for ``vectors``."""
    expected_features = (
        expected_trajectory_features(np.array(vectors))
        if vectors
        else dict.fromkeys(expected_trajectory_features(np.ones((1, 1))))
    )
    for name, expected in expected_features.items():
        actual = row.get(prefix + name, expected)
        if isinstance(expected, np.ndarray):
            np.testing.assert_allclose(
                np.abs(actual) if name == "pca_embedding" else actual,
                expected,
                atol=1e-6,
                err_msg=name,
            )
        else:
            assert actual == pytest.approx(expected, abs=1e-8), name
