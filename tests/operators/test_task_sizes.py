"""Tests that task count grows with event volume, keeping task size bounded even with few session partitions."""

import re
from datetime import date

import pytest

from monthwise.operators import geo, increments
from monthwise.operators.skew import apply_per_client
from monthwise.sources.schemas import TARGETS
from tests.support import get_physical_plan

EVENT_COUNT = 4_000_000


@pytest.fixture(scope="module")
def events(spark):
    """Return geo events where one client has a quarter of the rows, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(EVENT_COUNT).selectExpr(
        "if(id % 4 = 0, 'roamer', string(id % 1000)) AS client_id",
        "timestampadd(SECOND, int(id), TIMESTAMP_NTZ '2022-05-09') AS event_time",
        *(f"id + {level} AS geohash_{level}" for level in geo.GEOHASH_LEVELS),
    )


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the distinct partition counts explicitly set on the plan's shuffles, in ascending order."""
    return sorted(
        {
            int(count)
            for count in re.findall(
                r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
            )
        }
    )


def test_half_year_visits_are_repartitioned_for_regular_and_hot_clients(events):
    top_cells = apply_per_client(
        events,
        lambda df, hot_keys: geo.top_cells(
            geo.half_year_visits(df, hot=hot_keys), 5, hot_keys
        ),
    )
    assert get_shuffle_partition_counts(top_cells) == pytest.approx([5, 15], abs=1)


def test_hot_client_visits_join_totals_without_sort_merge_join(events):
    shares = apply_per_client(
        events,
        lambda df, hot_keys: geo.client_cell_share(geo.month_visits(df), hot_keys),
    )
    assert get_shuffle_partition_counts(shares) == pytest.approx([15], abs=1)
    assert "SortMergeJoin" not in get_physical_plan(shares)


def build_requested_profiles(events, bounds):
    requests = events.selectExpr("client_id", "last_day(event_time) AS report_next_end")

    def build_profiles(df, hot_keys):
        return geo.client_geo_profile(
            geo.half_year_visits(df, bounds=bounds, requests=requests, hot=hot_keys)
        )

    return apply_per_client(events, build_profiles)


def test_requested_profiles_are_repartitioned_with_legacy_bounds(events):
    assert get_shuffle_partition_counts(
        build_requested_profiles(events, "legacy")
    ) == pytest.approx([5, 15], abs=1)


def test_hot_client_visits_join_requests_without_salting(events):
    profiles = build_requested_profiles(events, "calendar")
    assert get_shuffle_partition_counts(profiles) == pytest.approx([5, 15], abs=1)
    assert "_salt" not in get_physical_plan(profiles)


def test_labelled_visitors_are_repartitioned(events):
    labels = events.selectExpr(
        "client_id", "last_day(event_time) AS mon", *(f"1 AS {t}" for t in TARGETS)
    ).distinct()
    visitors = apply_per_client(
        events,
        lambda df, hot_keys: geo.join_visitor_labels(
            geo.month_visits(df), labels, hot_keys
        ),
    )
    assert get_shuffle_partition_counts(
        geo.cell_label_stats(visitors)
    ) == pytest.approx([15], abs=1)


def test_incrementally_recomputed_profiles_are_repartitioned(events):
    counts = events.selectExpr(
        "client_id", "geohash_6", "last_day(event_time) AS month", "1 AS events"
    )
    profiles = increments.recompute_affected_profiles(
        counts, counts, date(2022, 5, 31), date(2022, 6, 30), 6
    )
    assert get_shuffle_partition_counts(profiles) == pytest.approx([5, 15], abs=1)
