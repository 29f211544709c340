"""Model fits that run at the same time."""

import threading

import pytest

from ebbtide.plans.models import side_by_side


def test_fits_run_at_the_same_time_and_keep_their_order():
    # Each fit waits for the other, so one after the other would never end well.
    both = threading.Barrier(2, timeout=20)
    assert side_by_side(lambda: (both.wait(), "churn")[1], lambda: (both.wait(), "value")[1]) == ["churn", "value"]


def test_a_failed_fit_is_reported():
    with pytest.raises(ZeroDivisionError):
        side_by_side(lambda: 1 / 0, lambda: 1)
