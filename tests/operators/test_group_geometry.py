"""Tests that vector group statistics are the same with and without tiling."""

from datetime import datetime, timedelta
from math import log

import numpy as np
import pytest
from monthwise.operators import moments
from monthwise.session import materialize
from tests.support import rows

EVENTS_SCHEMA = "client_id string, event_time timestamp_ntz, embedding array<float>"
CLIENT = ["client_id"]
START = datetime(2022, 1, 1)
DIM = 5


def random_events(seed: int, with_duplicates: bool) -> list[tuple]:
    """Generate three months of sorted events, with many tied timestamps, for one large and several small clients."""
    rng = np.random.default_rng(seed)
    events = [
        (
            client,
            START + timedelta(int(rng.integers(85))),
            np.float32(rng.standard_t(4, DIM)).tolist(),
        )
        for client, num_events in (
            ("large", 150),
            ("medium", 7),
            ("small", 3),
            ("single", 1),
        )
        for _ in range(num_events)
    ]
    return sorted(
        events
        + (
            events[:1] * 9 + [("copies", *events[0][1:])] * 11
            if with_duplicates
            else []
        )
    )


def test_variance_is_numerically_stable_with_large_mean(frame):
    vectors = 1e9 + np.random.default_rng(5).normal(size=(900, 3))
    keys = [0 if i % 3 == 0 else i for i in range(900)]
    df = frame("k int, v array<double>", *zip(keys, vectors.tolist())).coalesce(1)
    stats_by_key = {
        row["k"]: row
        for row in moments.group_vector_variance(df, ["k"], "v", 3).collect()
    }
    assert len(stats_by_key) == 601
    assert stats_by_key[0]["embedding_variance"] == pytest.approx(
        vectors[::3].var(axis=0).mean(), rel=1e-5
    )
    assert (
        stats_by_key[1]["embedding_variance"],
        stats_by_key[1]["embedding_entropy"],
    ) == (0, None)


def test_batch_stats_merge_in_two_levels_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")

    def compute_batch_stats(batch):
        return [("all", np.array([len(batch), batch["id"].to_numpy().sum()], float))]

    assert moments.sum_batch_stats(
        session.range(100, numPartitions=7), compute_batch_stats, 1, 2
    )["all"].tolist() == [100, 4950]
