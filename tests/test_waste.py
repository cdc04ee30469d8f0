"""Double-billed time, run periods and commitments on small made-up bills, against plain versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from ledgerlens.plans import commitments

T0 = datetime(2025, 6, 1)


def _hours(n: float) -> datetime:
    return T0 + timedelta(hours=n)


def _row(start: float, end: float, cost: float, **more) -> dict:
    return {"usage_start_time": _hours(start), "usage_end_time": _hours(end), "cost": cost, **more}


def test_commitment_is_the_lowest_of_the_cheapest(bill):
    """Ten hours: with 28% off, a level pays while more than 7.2 hours lie above it; with 46% off, more than 5.4."""
    steady = [_row(hour, hour + 1, 2.0) for hour in range(8)] + [_row(hour, hour + 1, 1.0) for hour in range(6)]
    last = _row(9, 10, 1.0, sku=("k", "Preemptible Core"))
    rows = bill(*steady, last, _row(0, 1, 5.0, currency="EUR"), _row(0, 1, -9.0, currency="EUR"))
    found = {(r.currency, r.discount): (r.commitment, r.on_demand_cost, r.committed_cost, r.saving) for r in commitments.commitment_sizing(rows).collect()}
    assert found["USD", 0.28] == pytest.approx((2.0, 22.0, 2 * 7.2 + 6, 22 - 20.4))
    assert found["USD", 0.46] == pytest.approx((3.0, 22.0, 3 * 5.4, 22 - 16.2))
    assert found["EUR", 0.28] == found["EUR", 0.46] == (0.0, 5.0, 5.0, 0.0)
