"""A two-level inverted file (IVF) index for cosine similarity search over dialogs.

Dialogs are clustered by direction and stored in one partition (``folder``) per cluster. Each partition is split into
small *inverted lists*, whose number grows with the table. A search first probes each query's nearest lists, then scans
every other list that the triangle inequality cannot rule out. The search is therefore exact: tight clusters let it
prune most lists, while weakly clustered data requires a nearly full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from monthwise.functions.matrices import (
    pairwise_cosine_similarity,
    pack_vectors,
    to_matrix,
    normalize_rows,
)
from monthwise.models.clusters import fit_clusters
from monthwise.operators.batches import map_groups, map_vectors
from monthwise.operators.relational import top_n_per_group
from monthwise.operators.similarity import MAX_SET_VECTORS, VectorSet, similarity_search
from monthwise.operators.skew import filter_by_keys
from monthwise.session import collect_bounded, materialize
from monthwise.sources.tables import Outputs

MAX_FOLDERS = 1024
LIST_ROWS = 64

# Approximate batch size used when splitting a partition's dialogs into lists.
_BATCH_ROWS = 8192
# Partitions only need to be roughly balanced, so clustering stops early.
_CLUSTER_TOLERANCE = 0.05
# A list whose upper bound exceeds the k-th best similarity by no more than this can only contain ties.
_ROUNDING_TOLERANCE = 1e-7
_LIST_KEY = ["batch", "folder", "list"]


@dataclass(frozen=True)
class DialogIndex:
    """The two stored index tables: ``entries``, and ``lists`` with each list's ``centre`` and angular radius (``extent``)."""

    entries: DataFrame
    lists: DataFrame

    @classmethod
    def open(cls, outputs: Outputs) -> "DialogIndex":
        return cls(
            outputs.table("dialog_index/entries").read(),
            outputs.table("dialog_index/lists").read(),
        )

    @classmethod
    def build(
        cls, dialogs: DataFrame, outputs: Outputs, dim: int, seed: int
    ) -> "DialogIndex":
        """Deduplicate the given usable dialogs, then build and write the index."""
        assigned = materialize(_assign_folders(dialogs, dim, seed))
        batch_counts = broadcast(
            assigned.groupBy("folder").agg(
                ceil(count("*") / _BATCH_ROWS).alias("batch")
            )
        )
        batch_id = pmod(xxhash64("client_id", "event_time", "vector"), col("batch"))
        fields = "list int, client_id string, event_time timestamp_ntz, vector binary, extent double"
        batched = assigned.join(batch_counts, "folder").withColumn("batch", batch_id)
        indexed = map_groups(
            batched,
            ["folder", "batch"],
            ["vector"],
            lambda group: _assign_lists(group, dim),
            fields,
        )
        entries = outputs.sink_parquet(
            "dialog_index/entries", indexed, partition_by="folder"
        )
        centres = entries.filter("extent IS NOT NULL").selectExpr(
            *_LIST_KEY, "vector AS centre", "extent"
        )
        return cls(entries, outputs.sink_parquet("dialog_index/lists", centres))

    def search(self, queries: VectorSet, k: int, probes: int = 4) -> DataFrame:
        """Return the ``k`` most similar dialogs for each query, with ``hit_rank`` and exact ``similarity``.

        ``probes`` is the number of lists scanned per query in the first pass. It affects speed, not results.
        """
        nearest_lists = similarity_search(
            self.lists, queries, probes, vector="centre", ties=_LIST_KEY
        )
        probed_lists = materialize(nearest_lists.select(*_LIST_KEY).distinct())
        initial_hits = materialize(self._scan(queries, k, probed_lists))
        kth_hits = initial_hits.filter(f"hit_rank = {k}").select(
            "query_id", "similarity"
        )
        threshold_by_query = dict(
            zip(
                *collect_bounded(kth_hits, MAX_SET_VECTORS, "questions")
                .to_pydict()
                .values()
            )
        )
        thresholds = np.array(
            [threshold_by_query.get(name, -np.inf) for name in queries.names]
        )

        def may_exceed_threshold(
            centres: np.ndarray, radii: pa.Array
        ) -> list[np.ndarray]:
            min_angles = np.maximum(
                _angular_distances(centres, queries.matrix) - radii.to_numpy()[:, None],
                0,
            )
            return [
                (
                    np.cos(min_angles) * queries.matrix.any(axis=1)
                    > thresholds + _ROUNDING_TOLERANCE
                ).any(axis=1)
            ]

        flagged_lists = map_vectors(
            self.lists,
            "centre",
            queries.dim,
            may_exceed_threshold,
            "promising boolean",
            using=["extent"],
        )
        remaining_lists = materialize(
            flagged_lists.filter("promising").join(probed_lists, _LIST_KEY, "left_anti")
        )
        candidates = initial_hits.unionByName(
            self._scan(queries, k, remaining_lists)
        ).drop("hit_rank")
        order_by = [desc("similarity"), "client_id", "event_time"]
        return top_n_per_group(candidates, ["query_id"], order_by, k, "hit_rank")

    def _scan(self, queries: VectorSet, k: int, lists: DataFrame) -> DataFrame:
        partition_ids = lists.agg(collect_set("folder")).first()[0]
        entries = filter_by_keys(
            self.entries.filter(col("folder").isin(partition_ids)), lists, _LIST_KEY
        )
        id_cols = ["client_id", "event_time"]
        hits = similarity_search(
            entries.select(*id_cols, "vector"),
            queries,
            k,
            vector="vector",
            ties=id_cols,
        )
        return hits.drop("side")


def _assign_folders(dialogs: DataFrame, dim: int, seed: int) -> DataFrame:
    """Pack each embedding into ``vector``, deduplicate the dialogs, and assign each to a ``folder`` partition.

    The number of partitions is roughly the cube root of the row count.
    """

    def pack_unit_vectors(vectors: np.ndarray) -> list[pa.Array]:
        return [pack_vectors(normalize_rows(vectors).astype(np.float32))]

    packed = map_vectors(
        dialogs,
        "embedding",
        dim,
        lambda v: [pack_vectors(v.astype(np.float32))],
        "vector binary",
    )
    deduplicated = packed.distinct().withColumn("space", lit("dialogs"))
    normalized = materialize(
        map_vectors(
            deduplicated,
            "vector",
            dim,
            pack_unit_vectors,
            "direction binary",
            keep_vector=True,
        )
    )
    num_clusters = min(MAX_FOLDERS, int(math.cbrt(normalized.count())) + 1)
    clusters = fit_clusters(
        normalized, "direction", "space", dim, num_clusters, seed, _CLUSTER_TOLERANCE
    )
    centres = clusters.centres.get("dialogs", np.zeros((1, dim)))
    return map_vectors(
        normalized,
        "direction",
        dim,
        lambda v: [pairwise_cosine_similarity(v, centres).argmax(axis=1)],
        "folder bigint",
    )


def _assign_lists(dialogs: pa.RecordBatch, dim: int) -> Iterator[dict]:
    """Assign dialogs to lists by farthest-first traversal (greedy k-center), which keeps the largest radius small.

    Each list's angular radius is stored in ``extent`` on its centre's row.
    """
    unit_vectors = normalize_rows(to_matrix(dialogs["vector"], dim))
    # Penalize zero vectors as centres: they are equidistant from every vector, including themselves.
    penalties = 2.0 * ~unit_vectors.any(axis=1)
    centre_indices = []
    assignments = np.zeros(len(dialogs), np.int64)
    best_similarity = np.full(len(dialogs), -2.0)
    for list_id in range(math.ceil(len(dialogs) / LIST_ROWS)):
        centre_indices.append((best_similarity + penalties).argmin())
        similarity = unit_vectors @ unit_vectors[centre_indices[-1]]
        is_closer = similarity > best_similarity
        is_closer[centre_indices] = np.arange(len(centre_indices)) == list_id
        (
            assignments[is_closer],
            best_similarity[is_closer],
            penalties[centre_indices[-1]],
        ) = (list_id, similarity[is_closer], np.inf)
    rows = dialogs.to_pylist()
    for list_id, centre_index in enumerate(centre_indices):
        member_indices = np.flatnonzero(assignments == list_id)
        rows[centre_index]["extent"] = math.acos(
            np.clip(best_similarity[member_indices].min(), -1, 1)
        )
        yield from (rows[i] | {"list": list_id} for i in member_indices)


def _angular_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(pairwise_cosine_similarity(vectors, centres), -1, 1))
