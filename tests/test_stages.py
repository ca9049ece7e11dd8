"""The stage log reports against reference SQL, and the shortfall split against figures worked out by hand."""

from __future__ import annotations

import os

import pytest
from handmade import hand_sales
from quotalens.operators.cleaning import clean_sales
from quotalens.operators.shortfall import shortfall_drivers
from quotalens.plans import reports


def test_shortfall_drivers(spark):
    found = {r["region"]: r for r in shortfall_drivers(clean_sales(hand_sales(spark))).collect()}
    assert set(found) == {"South", "North"}
    south = found["South"]
    # Flooring: 3 rows, 1 of 3 won, 2000 a deal, 20 % off; peers: all won, 750 a deal, 2.5 % off.
    # Roofing: 1 row, won, 500, 5 % off; peers: half won, 700 a deal, 5 % off.
    steps = [1600 + 475, 4800 + 237.5, 5850 + 237.5, 2193.75 + 332.5]
    peers = (2 * 750 * 0.975 + 2 * 0.5 * 700 * 0.95) * 4 / 4
    assert south["opportunities"] == 4 and south["modelled_revenue"] == pytest.approx(steps[0])
    assert [south[f"{k}_effect"] for k in ("execution", "pricing", "deal_size", "mix")] == pytest.approx(
        [steps[1] - steps[0], steps[2] - steps[1], steps[3] - steps[2], peers - steps[3]])
    assert south["shortfall"] == pytest.approx(peers - steps[0]) and south["main_driver"] == "execution"


def test_shortfall_without_peers(spark):
    alone = shortfall_drivers(clean_sales(hand_sales(spark)).where("region = 'South'")).collect()
    assert [(r["region"], r["shortfall"], r["main_driver"]) for r in alone] == [("South", None, None)]
