"""Connected components of a graph with 64-bit integer node ids, computed by iterative contraction.

In each round, every task computes the components of its own edges, and only edges *between* those local components
carry over. Edges are partitioned round-robin rather than by node, so hubs and giant components do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from monthwise.llm.joins import skew_safe_join
from monthwise.operators.batches import map_batches
from monthwise.session import materialize

EDGES_PER_TASK = 250_000


def local_components(edges: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return (node, root) rows for an edge array. The root is the component's first node in seeded hash order."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    order = np.argsort(_hash_priorities(nodes, seed))
    nodes = nodes[order]
    left, right = np.argsort(order)[endpoints.reshape(-1, 2)].T
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return np.column_stack([nodes, nodes[parents]])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with the ``root`` that identifies its connected component."""
    parents_by_round = []
    while num_edges := (edges := materialize(_deduplicate_edges(edges))).count():
        contract = partial(_contract_edges, seed=len(parents_by_round))
        repartitioned = edges.repartition(math.ceil(num_edges / edges_per_task))
        local_roots = materialize(
            map_batches(
                repartitioned, contract, "node bigint, root bigint, priority bigint"
            )
        )
        # A node has at most one local root per task, so neither this aggregation nor the join has a hot key.
        parents = local_roots.groupBy("node").agg(
            min_by("root", "priority").alias("parent")
        )
        parents_by_round.append(parents)
        edges = local_roots.join(parents, "node").selectExpr("root AS a", "parent AS b")

    if not parents_by_round:
        return edges.toDF("node", "root")
    roots = parents_by_round.pop().toDF("node", "root")
    for parents in reversed(parents_by_round):
        joined = skew_safe_join(
            parents, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, roots = local_components(np.concatenate(edges), seed).T
        yield pa.record_batch(
            {"node": nodes, "root": roots, "priority": _hash_priorities(roots, seed)}
        )


def _hash_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with the bijective SplitMix64 finalizer. Reseeding each round makes long chains shrink quickly."""
    hashes = nodes.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return (hashes ^ hashes >> 31).astype(np.int64)
