"""Near-duplicate detection: SimHash fingerprints, joined on Golay-code keys and verified by Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the join, skewed keys are split across
several tasks, and each task emits only enough edges to preserve the connected components it found.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod
from xxhash import xxh64_intdigest

from monthwise.llm.components import connected_components, local_components
from monthwise.llm.golay import GolayKeyGenerator
from monthwise.llm.joins import (
    skew_safe_join,
    drop_by_document_key,
    with_document_key,
    select_one_per_document_key,
)
from monthwise.llm.texts import map_texts
from monthwise.operators.batches import map_batches
from monthwise.session import materialize, get_shuffle_partitions

HASH_SEED = 42
TILE_ROWS = 65_536

_SHINGLE_BATCH_SIZE = 2**15
_MAX_BUFFERED_EDGES = 2**20
# Above this size, a bucket is large enough to justify the overhead of separate NumPy calls.
_LARGE_BUCKET_SIZE = 128
# Expected number of sampled rows per full tile. Sets the sampling rate used to estimate key frequencies.
_SIGHTINGS = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each ``text``.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(batch: pa.RecordBatch) -> list[list[int]]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text or b"", shingle_words) for text in texts]]

    return map_texts(
        docs.select("doc_id", "text"),
        "text",
        compute_fingerprints,
        "fingerprint bigint",
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Keys with more than about ``tile_rows`` fingerprints are split into tiles, and
    each pair of tiles is compared independently. Tiling only affects how work is distributed; no pair is skipped.
    """
    key_generator = GolayKeyGenerator(max_distance)

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, key_fingerprints in key_generator.keys(
                batch["fingerprint"].to_numpy()
            ):
                yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})

    def with_join_keys(df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("fingerprint"), generate_keys, "key bigint, fingerprint bigint"
        )

    stride = max(1, tile_rows // _SIGHTINGS)
    sample_by_key = with_join_keys(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(stride)) == 0)
    ).groupBy("key")
    skewed_keys = sample_by_key.agg(
        ceil(count("*") * stride / tile_rows).alias("tiles")
    ).filter("tiles > 1")
    # Each fingerprint expands to dozens of keys, a fan-out that Spark cannot account for when sizing partitions.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    candidates = (
        skew_safe_join(with_join_keys(repartitioned), skewed_keys, ["key"], "left")
        .fillna(1, ["tiles"])
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(key, least(own, other), greatest(own, other)) AS bucket",
            "fingerprint",
        )
    )
    buckets = candidates.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        buckets,
        partial(_verify_candidates, max_distance=max_distance),
        "a bigint, b bigint",
    )


def cluster_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints match at a Hamming distance of at most ``max_distance``, including those of texts without words.
    Duplicate rows are preserved. Rows with a null id are clustered too, and ``component_id`` is null only if every id
    in the component is null.
    """
    doc_hashes = materialize(fingerprint_texts(docs, shingle_words))
    distinct = materialize(
        doc_hashes.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots = connected_components(build_similarity_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    # Most documents have no duplicates, so filter them out to keep the joins below small.
    duplicates = skew_safe_join(distinct, roots, ["fingerprint"], "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = duplicates.withColumn("root", coalesce("root", "fingerprint"))
    labeled = skew_safe_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    clusters = skew_safe_join(
        doc_hashes,
        labeled.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return clusters.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls first) in each near-duplicate cluster, with all its columns."""
    clusters = cluster_near_duplicates(
        with_document_key(docs), shingle_words=shingle_words, max_distance=max_distance
    )
    keep_flags = clusters.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(keep_flags.filter("NOT stays OR count > 1"))
    retained = drop_by_document_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays")
    return (
        retained
        if repeated_keys.isEmpty()
        else retained.union(select_one_per_document_key(docs, repeated_keys))
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find matching pairs in each bucket, reducing them to a spanning forest whenever the edge buffer is flushed."""
    edge_buffer = [np.empty((0, 2), np.int64)]
    num_buffered = 0
    for buckets, fingerprints in _iter_complete_buckets(batches):
        for pairs in _find_close_pairs(buckets, fingerprints, max_distance):
            edge_buffer += [pairs] if len(pairs) else []
            num_buffered += len(pairs)
            if num_buffered > _MAX_BUFFERED_EDGES:
                yield _spanning_edges(edge_buffer)
                edge_buffer, num_buffered = edge_buffer[:1], 0
    yield _spanning_edges(edge_buffer)


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input on bucket boundaries. Each array has two rows: bucket ids and fingerprints."""
    pending_bucket = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                pending_bucket,
                [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()],
            ]
        )
        complete_buckets, pending_bucket = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_buckets
    yield pending_bucket


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield enough pairs within ``max_distance`` to preserve the connected components of each bucket."""
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    num_following = bucket_ends - np.arange(len(buckets)) - 1
    for bucket_end in np.unique(bucket_ends[num_following >= _LARGE_BUCKET_SIZE]):
        bucket_slice = slice(np.searchsorted(bucket_ends, bucket_end), bucket_end)
        num_following[bucket_slice] = 0
        yield from _expand_components(fingerprints[bucket_slice], max_distance)

    # Vectorized over all small buckets: compare each row with the row at offset 1, 2, ... in the same bucket.
    rows, offset = np.flatnonzero(num_following), 1
    while len(rows):
        matches = rows[
            _within_hamming_distance(
                fingerprints[rows], fingerprints[rows + offset], max_distance
            )
        ]
        yield np.column_stack([fingerprints[matches], fingerprints[matches + offset]])
        rows = rows[num_following[rows] > offset]
        offset = offset + 1


def _expand_components(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield spanning edges, comparing each node only with the unvisited set, which shrinks fast for near-duplicates."""
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        node = frontier.pop()
        if (
            is_neighbor := _within_hamming_distance(unvisited, node, max_distance)
        ).any():
            neighbors = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            frontier.extend(neighbors)
            yield np.column_stack([np.full(len(neighbors), node), neighbors])


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray | np.int64, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _spanning_edges(pairs: list[np.ndarray]) -> pa.RecordBatch:
    nodes, roots = local_components(np.concatenate(pairs)).T
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
