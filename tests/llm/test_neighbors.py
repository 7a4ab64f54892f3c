"""Tests for the Voronoi join, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from monthwise.llm import neighbors
from monthwise.llm.neighbors import VoronoiJoin, quantize
from tests.support import rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_neighbors(vectors, is_query, k):
    results = []
    for index, (query_id, query) in enumerate(vectors):
        if is_query(query_id):
            candidates = vectors[:index] + vectors[index + 1 :]
            scored = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            results += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scored[:k], 1)
            ]
    return sorted(results)


def clustered(draw):
    centroids = draw.normal(size=(12, 16))
    return 1000 * (centroids / np.linalg.norm(centroids, axis=1)[:, None])[
        draw.integers(12, size=900)
    ] + draw.normal(0, 8, (900, 16))


VECTOR_DISTRIBUTIONS = {
    "clustered": clustered,
    "shapeless": lambda draw: draw.normal(0, 300, (400, 24)),
    "uneven lengths": lambda draw: draw.normal(size=(400, 3))
    * draw.lognormal(4, 2, (400, 1)),
    "ties and zeros": lambda draw: draw.integers(-1, 2, (400, 3)),
    "a third are copies": lambda draw: np.where(
        draw.random((400, 1)) < 0.35, 50, draw.normal(0, 50, (400, 8))
    ),
    "beyond doubles": lambda draw: 2**30 + draw.integers(0, 3, (150, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_results_equal_brute_force(frame, shape):
    vectors = list(
        enumerate(
            VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(1))
            .astype(np.int64)
            .tolist()
        )
    )
    join = VoronoiJoin(
        frame(VECTORS_SCHEMA, *vectors),
        col("vec_id") % 5 == 0,
        k=4,
        queries_per_group=10,
        rows_per_shard=90,
    )
    assert rows(join.top_k()) == brute_force_neighbors(
        vectors, lambda vec_id: vec_id % 5 == 0, 4
    )


def test_clustered_vectors_are_replicated_to_few_groups(frame, either_join):
    vectors = frame(
        VECTORS_SCHEMA,
        *enumerate(clustered(np.random.default_rng(2)).astype(np.int64).tolist()),
    )
    replicas = VoronoiJoin(
        vectors, col("vec_id") % 3 == 0, queries_per_group=25
    ).replicas()
    assert replicas.select("group").distinct().count() == 12
    assert replicas.count() < 0.3 * 12 * vectors.count()


def test_groups_with_weak_pruning_share_replicas(frame):
    vectors = frame(
        VECTORS_SCHEMA,
        *enumerate(
            VECTOR_DISTRIBUTIONS["shapeless"](np.random.default_rng(3))
            .astype(np.int64)
            .tolist()
        ),
    )
    replicas = VoronoiJoin(
        vectors, col("vec_id") % 2 == 0, queries_per_group=10, rows_per_shard=100
    ).replicas()
    assert replicas.select("group").distinct().count() == 2
    assert replicas.count() <= 2 * vectors.count()


def test_replicates_only_duplicate_vectors_that_can_reach_top_k(frame, either_join):
    vectors = [
        (n, [9, 9] if n % 3 else [n % 7, n % 5 + n // 35]) for n in reversed(range(105))
    ]
    join = VoronoiJoin(
        frame(VECTORS_SCHEMA, *vectors, (None, [9, 9])), col("vec_id") % 2 == 0, k=3
    )
    assert rows(join.replicas().filter("vector = array(9L, 9L)"), "vec_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert rows(join.top_k()) == brute_force_neighbors(
        vectors, lambda vec_id: vec_id % 2 == 0, 3
    )


def test_higher_dimensions_reduce_rows_per_shard(frame, monkeypatch):
    monkeypatch.setattr(neighbors, "TASK_ELEMENTS", 1_000)
    vectors = frame(
        VECTORS_SCHEMA,
        *enumerate(np.random.default_rng(4).integers(-99, 99, (600, 100)).tolist()),
    )
    shard_sizes = (
        VoronoiJoin(vectors, col("vec_id") == 0)
        .replicas()
        .groupBy("group", "shard")
        .count()
    )
    assert shard_sizes.agg(F.max("count")).first()[0] * 100 <= 3 * 1_000


def test_edge_case_rows(frame):
    edge_cases = [
        (0, [2, 1]),
        (0, [2, 1]),
        (1, None),
        (2, [9, None]),
        (3, []),
        (4, [1, 0, 7]),
        (None, [1]),
    ]
    vectors = frame(
        f"{VECTORS_SCHEMA}, row int, cell int, score int",
        *((*row, 0, 0, 0) for row in edge_cases),
    )
    expected_neighbors = [(0, 1, 0, 5), (0, 2, 4, 2), (0, 3, None, 2), (0, 4, 3, 0)]
    assert rows(VoronoiJoin(vectors, col("vec_id") < 3).top_k()) == [
        neighbor for neighbor in expected_neighbors for _ in range(2)
    ]


def test_supports_disjoint_queries_and_candidates(frame):
    vectors = frame(
        "vec_id string, vector array<int>",
        ("q1", [1, 0]),
        ("q2", [9, 9]),
        ("a", [1, 5]),
        ("b", [2, 0]),
    )
    is_query = col("vec_id").startswith("q")
    assert rows(VoronoiJoin(vectors, is_query, ~is_query, k=1).top_k()) == [
        ("q1", 1, "b", 2),
        ("q2", 1, "a", 54),
    ]


@pytest.mark.parametrize(
    "vectors",
    [[], [(0, [1])], [(1, [1]), (2, [1])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(frame, vectors):
    assert (
        VoronoiJoin(frame(VECTORS_SCHEMA, *vectors), col("vec_id") == 0).top_k().count()
        == 0
    )


def test_raises_on_int64_score_overflow(frame):
    with pytest.raises(PythonException, match="64 bits"):
        VoronoiJoin(
            frame(VECTORS_SCHEMA, (0, [2**40]), (1, [2**40])), lit(True)
        ).top_k().collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(frame):
    df = frame("v array<float>", ([0.5, -0.0001, math.nan, -math.inf, None],))
    assert df.select(quantize(col("v"))).first()[0] == [512, -1, None, None, None]
