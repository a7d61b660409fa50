"""Overlaps, demand levels and night moves against plain searches on small made-up cases."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations, permutations

import numpy as np
import pytest

from dockflow.operators.transport import cheapest_moves
from dockflow.plans import demand
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlaps_match_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(demand.overlapping_bike_trips(spark, tables), duck(tables), demand.OVERLAPPING_BIKE_TRIPS_SQL)


def test_versions_of_a_trip_and_touching_trips_do_not_overlap(spark):
    rows = [
        (1, 9, "9/1/2014 8:00", "9/1/2014 9:00"), (1, 9, "9/1/2014 8:30", "9/1/2014 9:30"), (1, 9, "9/1/2014 8:00", "9/1/2014 9:00"),
        (2, 9, "9/1/2014 9:30", "9/3/2014 1:00"), (3, 9, "9/2/2014 5:00", "9/2/2014 6:00"), (4, 9, "9/1/2014 8:59", "9/1/2014 9:00"),
        (5, None, "9/1/2014 8:00", "9/4/2014 9:00"), (6, 9, "9/2/2014 5:00", "9/2/2014 5:00"),
    ]
    found = demand.overlapping_trips(spark.createDataFrame(rows, "trip_id long, bike_number long, start_date string, end_date string"))
    assert sorted((r.trip_id, r.start_time.minute, r.overlaps) for r in found.collect()) == [(1, 0, 1), (1, 30, 1), (2, 30, 1), (3, 0, 1), (4, 59, 2)]


def plain_periods(counts: list[int]) -> list[tuple[int, int]]:
    n = len(counts)
    v = sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / max(1, n - 1) / 2
    best = None
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(bounds, bounds[1:])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * v * math.log(n) * len(parts)
            if best is None or cost < best[0] - 1e-6:
                best = cost, [(a, b - 1) for a, b in zip(bounds, bounds[1:])]
    return best[1]


def test_periods_match_trying_all_cuts():
    draw = np.random.default_rng(1)
    series = [[5] * 6, [3], [1, 9], [0, 0, 0, 50, 50, 50], [10, 0, 10, 0, 10, 0]]
    series += [[int(draw.poisson(5 + 60 * (i > cut))) for i in range(11)] for cut in range(9)]
    for counts in series:
        assert demand.demand_periods(np.array(counts)) == plain_periods(counts)


def test_only_whole_weeks_count(spark):
    """Twelve weeks from a Monday; station 2 starts in the seventh, and the last week lacks a day."""
    first = dt.date(2014, 9, 1)
    days = [first + dt.timedelta(i) for i in range(83)]
    rows = [(s, f"{d.month}/{d.day}/{d.year} 8:00") for d in days for s, n in ((1, 2), (2, 30 * (d >= first + dt.timedelta(42)))) for _ in range(n)]
    found = demand.demand_shifts(spark.createDataFrame([*rows, (3, None), (4, f"{days[-1]:%-m/%-d/%Y} 9:00")], "start_terminal long, start_date string")).collect()
    sixth, last = first + dt.timedelta(35), first + dt.timedelta(70)
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (1, first, last, 14.0, None), (2, first, sixth, 0.0, None), (2, first + dt.timedelta(42), last, 210.0, 210.0)
    ]


def test_moves_match_trying_all_pairings():
    draw = np.random.default_rng(2)
    for _ in range(40):
        surplus, shortage = draw.integers(1, 3, int(draw.integers(1, 4))), draw.integers(1, 3, int(draw.integers(1, 4)))
        cost = draw.random((len(surplus), len(shortage))) * 10
        moves = cheapest_moves(surplus, shortage, cost)
        assert (moves.sum(axis=1) <= surplus).all() and (moves.sum(axis=0) <= shortage).all()
        assert moves.sum() == min(surplus.sum(), shortage.sum())
        units = [np.repeat(np.arange(len(x)), x).tolist() for x in (surplus, shortage)]
        few, many = sorted(units, key=len)
        price = cost if few is units[0] else cost.T
        assert (moves * cost).sum() == pytest.approx(min(sum(price[a, b] for a, b in zip(few, p)) for p in permutations(many, len(few))))


def test_night_moves_use_known_stations(spark, sf001):
    moves = demand.rebalancing_moves(spark, sf001)
    assert moves.columns == ["day", "from_station", "to_station", "bikes", "distance_km"]
    rows = moves.collect()
    assert rows and len({r[:3] for r in rows}) == len(rows) and min(r.bikes for r in rows) > 0
    givers, takers = {(r.day, r.from_station) for r in rows}, {(r.day, r.to_station) for r in rows}
    assert not givers & takers
