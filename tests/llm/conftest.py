"""Fixtures for the corpus operators."""

import pytest

from monthwise.operators import skew


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with the default broadcast row limit, and with a limit of zero to exercise shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
