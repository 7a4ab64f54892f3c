"""Tests that Python worker memory usage stays bounded regardless of task size."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from monthwise.operators import batches, moments


def test_buffered_slices_do_not_retain_source_arrays(spark, monkeypatch):
    def emit_slices(input_batches):
        list(input_batches)
        source_refs = []
        for _ in range(30):
            source = np.full(1000, sum(ref() is not None for ref in source_refs))
            source_refs.append(weakref.ref(source))
            yield pa.record_batch({"alive": pa.array(source)[:1]})

    monkeypatch.setattr(batches, "UNIX_SOCKET_SETTING", "spark.monthwise.neverSet")
    live_counts = [
        row["alive"]
        for row in batches.map_batches(
            spark.range(1).coalesce(1), emit_slices, "alive bigint"
        ).collect()
    ]
    assert len(live_counts) == 30
    assert max(live_counts) <= 3


def test_buffered_results_do_not_accumulate_in_memory(spark, monkeypatch):
    def measure_allocations(input_batches):
        list(input_batches)
        baseline_bytes = pa.total_allocated_bytes()
        for _ in range(20):
            yield pa.record_batch(
                {"held": pa.repeat(pa.total_allocated_bytes() - baseline_bytes, 2**17)}
            )

    monkeypatch.setattr(batches, "UNIX_SOCKET_SETTING", "spark.monthwise.neverSet")
    result_df = batches.map_batches(
        spark.range(1).coalesce(1), measure_allocations, "held bigint"
    )
    row_count, peak_bytes = result_df.selectExpr("count(*)", "max(held)").first()
    assert row_count == 20 * 2**17
    assert peak_bytes < 4 * 2**20


def test_map_groups_converts_large_output_rows_in_small_batches(spark):
    def emit_large_rows(_):
        tracemalloc.start()
        for _ in range(40):
            yield {"shape": bytes(2**20), "held": tracemalloc.get_traced_memory()[0]}
        tracemalloc.stop()

    result_df = batches.map_groups(
        spark.range(1), ["id"], [], emit_large_rows, "shape binary, held bigint"
    )
    row_count, peak_bytes = result_df.selectExpr("count(*)", "max(held)").first()
    assert row_count == 40
    assert peak_bytes < 16 * 2**20


def test_split_vector_batches_limits_matrix_size():
    chunks = list(
        batches.split_vector_batches([pa.record_batch({"id": range(10_000)})], 768)
    )
    assert sum(map(len, chunks)) == 10_000
    assert max(map(len, chunks)) * 768 * 8 <= 4 * 2**20


def test_worker_receives_vectors_in_bounded_batches(spark):
    def measure_batch_sizes(input_batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in input_batches
        )

    vectors = (
        spark.newSession()
        .range(5000, numPartitions=1)
        .selectExpr("array_repeat(float(id), 768) AS v")
    )
    batch_sizes = batches.map_batches(
        vectors, measure_batch_sizes, "rows bigint, size bigint"
    )
    row_count, max_batch_bytes = batch_sizes.selectExpr(
        "sum(rows)", "max(size)"
    ).first()
    assert row_count == 5000
    assert max_batch_bytes < 4 * 2**20


def test_merge_skips_unpacking_for_keys_with_one_partial(spark):
    keys = [0, 1, 1, *range(2, 499)]
    vectors = np.arange(500.0).repeat(768).reshape(500, 768)
    state = moments.Moments(
        np.ones(500, np.int64), vectors, pa.nulls(500, pa.binary())
    ).state()
    partials = pa.record_batch(
        [keys, *state], names=["key", "members", "total", "spread"]
    )

    def profile_merge(input_batches):
        list(input_batches)
        moments._merge_sorted_partials(partials[:4], ["key"], 768, "ranges")
        tracemalloc.start()
        merged = moments._merge_sorted_partials(partials, ["key"], 768, "ranges")
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        means = moments.Moments.of(merged, 768).mean[:, 0]
        yield pa.record_batch(
            {"key": merged["key"], "mean": means, "peak": [peak_bytes] * len(merged)}
        )

    results = batches.map_batches(
        spark.range(1).coalesce(1),
        profile_merge,
        "key bigint, mean double, peak bigint",
    ).collect()
    assert [row[:2] for row in results] == list(enumerate([0, 1.5, *range(3, 500)]))
    assert results[0]["peak"] < 2**20


def test_ranges_are_finalized_in_bounded_batches(spark):
    def measure_state_bytes(groups):
        return [
            np.full(
                len(groups.members),
                groups.total.nbytes + sum(array.nbytes for array in groups.ranges()),
            )
        ]

    vectors = spark.range(1200).selectExpr("id", "array_repeat(float(id), 768) AS v")
    partials = moments.partial_moments(vectors, ["id"], "v", 768, "ranges")
    result_df = moments.merge_moments(
        partials, ["id"], 768, "ranges", measure_state_bytes, "held bigint"
    )
    row_count, peak_bytes = result_df.selectExpr("count(*)", "max(held)").first()
    assert row_count == 1200
    assert peak_bytes <= 4 * 2**20
