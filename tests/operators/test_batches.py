"""Tests for applying Python functions to Arrow batches and sorted groups."""

import pytest

from monthwise.operators import batches
from tests.support import rows


@pytest.mark.parametrize("held_bytes", [0, 1000, 10**9])
def test_buffered_results_are_complete_and_ordered(strained, monkeypatch, held_bytes):
    monkeypatch.setattr(batches, "UNIX_SOCKET_SETTING", "spark.monthwise.neverSet")
    monkeypatch.setattr(batches, "_HELD_BYTES", held_bytes)
    df = strained.range(500, numPartitions=1)
    assert batches.map_batches(df, iter, df.schema).collect() == df.collect()


def test_map_groups_handles_groups_spanning_batches(strained):
    def summarize_group(group):
        return [{"size": len(group), "first": group["id"][0].as_py()}]

    df = strained.range(299, -1, -1).selectExpr("nullif(id % 3, 0) AS key", "id")
    summary_df = batches.map_groups(
        df, ["key"], ["id"], summarize_group, "size int, first int"
    )
    assert rows(summary_df) == [(None, 100, 0), (1, 100, 1), (2, 100, 2)]


def test_combine_duplicates_preserves_row_counts(frame):
    df = frame(
        "k string, n int", *[("a", 1)] * 20, ("a", None), ("a", None), ("b", 1)
    ).coalesce(1)
    assert rows(batches.combine_duplicates(df)) == [
        ("a", None, 2),
        ("a", 1, 20),
        ("b", 1, 1),
    ]
