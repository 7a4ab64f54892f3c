"""Test that physical plans include the optimizations required for large inputs."""

import re

import pytest

from monthwise.months import Months
from monthwise.operators.skew import apply_per_client
from monthwise.plans import geo
from monthwise.sources.readers import load
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def source(spark, awkward_folder):
    """Return a session with auto-broadcast disabled to simulate large tables, and an input directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session, awkward_folder


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_scan_pushes_down_time_filters_and_prunes_columns(source):
    plan = get_physical_plan(
        geo.window_bounds_comparison(*source, months=Months("2022-05", "2022-06"))
    )
    assert "LessThanOrEqual(event_time,2022-05-31T23:59:59.999999)" in plan
    assert "ReadSchema: struct<client_id:string,event_time:timestamp_ntz>" in plan
