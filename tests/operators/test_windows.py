"""Tests that assigning events to report months matches a brute-force check of each event against each window."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from monthwise.months import Months
from monthwise.operators import windows
from monthwise.operators.windows import EXPANDING_WINDOW, HALF_YEAR, MONTH
from tests.support import get_single_row, rows

MONTHS = Months("2023-09", "2024-10")
REPORT_DATES = pd.date_range("2023-09-30", "2024-10-31", freq="ME")
TIMESTAMPS = [datetime(2023, 1, 1) + timedelta(hours=12 * step) for step in range(1400)]


def holds(report_date: pd.Timestamp, length: int, bounds: str):
    window_end = report_date - pd.offsets.MonthEnd()
    if bounds == "calendar":
        return (
            lambda ts: 0
            <= (window_end.year - ts.year) * 12 + window_end.month - ts.month
            < length
        )
    window_starts = {
        MONTH: window_end.replace(day=1),
        HALF_YEAR: window_end - pd.DateOffset(months=6) - timedelta(days=1),
    }
    return lambda ts: window_starts.get(length, ts) <= ts <= window_end


@pytest.mark.parametrize("bounds", ["calendar", "legacy"])
@pytest.mark.parametrize("length", [MONTH, HALF_YEAR, EXPANDING_WINDOW])
@pytest.mark.parametrize("on_request", [False, True])
def test_events_are_assigned_to_all_containing_windows(
    frame, length, bounds, on_request
):
    events = frame(
        "client_id string, event_time timestamp_ntz",
        *(("a", ts) for ts in [None, *TIMESTAMPS])
    )
    report_dates = REPORT_DATES[::3] if on_request else REPORT_DATES
    requests = frame(
        "client_id string, report_next_end date",
        *[("a", report_date.date()) for report_date in report_dates] * 2
    )
    windowed_df = windows.assign_windows(
        events, length, MONTHS, bounds=bounds, requests=requests if on_request else None
    )
    expected = [
        (report_date.date(), ts)
        for report_date in report_dates
        for ts in filter(holds(report_date, length, bounds), TIMESTAMPS)
    ]
    assert rows(windowed_df, "report_next_end", "event_time") == expected


def test_report_calendar_for_july_window(spark):
    assert get_single_row(
        windows.build_report_calendar(spark, Months("2022-08", "2022-08"))
    ) == {
        "report_next_end": date(2022, 8, 31),
        "report_start": date(2022, 7, 1),
        "report_end": date(2022, 7, 31),
        "half_year_start": date(2022, 2, 1),
        "legacy_half_year_start": date(2022, 1, 30),
    }


def test_spine_contains_every_client_month_pair(frame):
    spine = windows.build_client_month_spine(
        frame("client_id string", ("a",), ("b",)), Months("2024-01", "2024-02")
    )
    assert rows(spine) == [
        (client, day)
        for client in "ab"
        for day in (date(2024, 1, 31), date(2024, 2, 29))
    ]


def test_assign_windows_rejects_unbounded_range_and_unknown_bounds(frame):
    events = frame("client_id string, event_time timestamp_ntz")
    with pytest.raises(ValueError, match="last report month"):
        windows.assign_windows(events, EXPANDING_WINDOW)
    with pytest.raises(ValueError, match="bounds"):
        windows.assign_windows(events, MONTH, bounds="fiscal")
