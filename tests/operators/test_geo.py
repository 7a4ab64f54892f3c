"""Tests for location profiles and geohash cell statistics."""

from datetime import date, datetime

import pytest

from monthwise.months import Months
from monthwise.operators import geo
from tests.support import get_single_row, rows

APRIL = Months("2022-04", "2022-04")


@pytest.fixture
def march_events(frame):
    """Return a factory that builds March 2022 events from each client's list of coarse geohash cells."""
    schema = "client_id string, event_time timestamp_ntz, geohash_4 bigint"
    event_time = datetime(2022, 3, 9, 12)
    return lambda **cells: frame(
        schema,
        *((client, event_time, cell) for client in cells for cell in cells[client]),
    )


def test_visit_profile_with_tied_and_null_cells(march_events):
    row = get_single_row(
        geo.visit_profile(
            geo.half_year_visits(
                march_events(a=[9, 9, 4, 4, 7, None]), APRIL, geo.COARSE_LEVELS
            )
        )
    )
    metrics = [
        row[f"month_{name}"]
        for name in ("cnt", "sum", "mode", "nunique", "cnt_mode", "prc_visit")
    ]
    assert metrics == [6, 33, 4, 3, 2, 2 / 6]


def test_inactive_month_has_only_half_year_features(march_events):
    visits = geo.half_year_visits(
        march_events(a=[1]), Months("2022-05", "2022-05"), geo.COARSE_LEVELS
    )
    row = get_single_row(geo.client_geo_profile(visits, geo.COARSE_LEVELS))
    assert (
        row["ftime_geo_cnt_geohash_4"],
        row["cnt_geohash_4"],
        row["nunique_geohash_4"],
    ) == (1, None, None)


def test_top_cell_is_exact_across_full_int64_range(march_events):
    low, high = -(2**63), 2**63 - 1
    events = march_events(a=[low, high, high], b=[high, high - 1], c=[low + 1, low])
    top_cells = geo.top_cell(geo.month_visits(events, levels=geo.COARSE_LEVELS))
    assert rows(top_cells, "client_id", "cell") == [
        ("a", high),
        ("b", high - 1),
        ("c", low),
    ]


def test_cell_label_stats_count_each_visitor_once(frame, march_events):
    schema = "client_id string, mon date, target_1 int, target_2 int, target_3 int, target_4 int"
    labels = frame(
        schema,
        ("buyer", date(2022, 3, 31), 1, 0, 0, 0),
        ("other", date(2022, 4, 30), 1, 1, 1, 1),
    )
    visits = geo.month_visits(
        march_events(buyer=[1, 1, 1], other=[1]), APRIL, geo.COARSE_LEVELS
    )
    row = get_single_row(geo.cell_label_stats(geo.join_visitor_labels(visits, labels)))
    assert (
        row["count_trx"],
        row["uniq_clients"],
        row["cur_sum_target_1__by_clients"],
    ) == (4, 2, 0.5)
    assert [row[f"cur_{stat}_target_1"] for stat in ("sum", "median", "var")] == [
        1,
        0.5,
        0.5,
    ]
