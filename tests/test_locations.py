"""Demand levels, districts, tariffs, cabs needed and stored route summaries against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from fareway.operators.cleaning import clean_trips
from fareway.operators.fleet import cabs_needed_by_location, days_like_this
from fareway.operators.locations import demand_change_points, location_districts, merge_districts, split_levels
from fareway.operators.tariffs import tariff_fit
from fareway.plans.route_counts import routes_over_any_period, store_route_summaries
from fareway.sources.trips import read_trip_tables
from fareway.tasks import common
from tests.rows import frame, trip


def _cost(x: np.ndarray, starts: list[int], level_cost: float) -> float:
    misfit = lambda part: ((part - part.mean()) ** 2).sum()
    return sum(misfit(x[a:b]) for a, b in zip(starts, [*starts[1:], len(x)])) + level_cost * len(starts) * misfit(x)


def test_levels_cost_no_more_than_any_other_division():
    r = random.Random(1)
    for _ in range(60):
        x = np.array([r.randrange(4) + 6 * (i > r.randrange(20)) for i in range(14)], float)
        found = split_levels(x, min_days=3, level_cost=0.05)
        possible = [[0, *c] for k in range(4) for c in combinations(range(3, 12), k) if all(b - a >= 3 for a, b in zip((0, *c), c))]
        assert found in possible
        assert _cost(x, found, 0.05) <= min(_cost(x, p, 0.05) for p in possible) * (1 + 1e-9)


def test_levels_of_a_location_cover_the_year(spark):
    day = lambda i: dt.datetime(2023, 1, 1, 10) + dt.timedelta(i)
    on = lambda i, place: trip(tpep_pickup_datetime=day(i), tpep_dropoff_datetime=day(i) + dt.timedelta(minutes=9), PULocationID=place)
    rows = [on(i, 1) for i in range(365) for _ in range(1 if i < 200 else 4)] + [on(i, 2) for i in range(365)] + [on(3, 3)]
    found = demand_change_points(clean_trips(frame(spark, rows)), dt.date(2023, 1, 1), dt.date(2023, 12, 31)).collect()
    first, last, change = dt.date(2023, 1, 1), dt.date(2023, 12, 31), day(200).date()
    levels = {r.PULocationID: [] for r in found}
    for r in sorted(found):
        levels[r.PULocationID].append((r.level_start, r.level_end, round(r.daily_trips, 9)))
    assert levels[1] == [(first, change - dt.timedelta(1), 1), (change, last, 4)] and levels[2] == [(first, last, 1)]
    assert levels[3][0][0] == first and levels[3][-1][1] == last
    with pytest.raises(ValueError, match="28"):
        demand_change_points(clean_trips(frame(spark, rows)), first, first)


def _plain_districts(names: list[int], trips: np.ndarray) -> list[int]:
    groups, total = [{i} for i in range(len(names))], int(trips.sum()) // 2
    ends = lambda g: sum(int(trips[i].sum()) for i in g)
    while True:
        gains = []
        for a, b in combinations(sorted(groups, key=min), 2):
            gain = 2 * total * sum(int(trips[i, j]) for i in a for j in b) - ends(a) * ends(b)
            gains.append((-gain, min(a), min(b), a, b))
        if not gains or min(gains, key=lambda g: g[:3])[0] >= 0:
            return [names[min(next(g for g in groups if i in g))] for i in range(len(names))]
        *_, a, b = min(gains, key=lambda g: g[:3])
        groups = [g for g in groups if g not in (a, b)] + [a | b]


@pytest.mark.parametrize("scale", [1, 10**10])
def test_districts_match_a_plain_search(scale):
    r = np.random.default_rng(3)
    for n in (1, 2, 5, 9, 12):
        for _ in range(10):
            upper = np.triu(r.integers(0, 4, (n, n)), 1) * scale
            trips = upper + upper.T
            assert merge_districts(list(range(10, 10 + n)), trips) == _plain_districts(list(range(10, 10 + n)), trips)


def test_districts_count_trips_between_locations_only(spark):
    rides = [(1, 2), (2, 1), (1, 2), (3, 4), (4, 3), (2, 3), (5, 5), (1, 1)]
    found = location_districts(clean_trips(frame(spark, [trip(PULocationID=a, DOLocationID=b) for a, b in rides]))).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 3), (2, 1, 4, 3), (3, 3, 3, 2), (4, 3, 2, 2), (5, 5, 0, 0)]


def test_prices_stand_against_odd_fares(spark):
    r = random.Random(4)
    rows = []
    for i in range(400):
        miles, minutes = r.randrange(1, 200) / 10, r.randrange(2, 60)
        fare = 500.0 if i % 9 == 0 else 3 + 2.5 * miles + 0.5 * minutes
        end = trip()["tpep_pickup_datetime"] + dt.timedelta(minutes=minutes)
        rows.append(trip(trip_distance=miles, fare_amount=fare, tpep_dropoff_datetime=end, RatecodeID=None if i % 2 else 1.0))
    rows += [trip(RatecodeID=2.0, fare_amount=70.0), trip(RatecodeID=2.0, fare_amount=1001.0), trip(RatecodeID=3.0, trip_distance=201.0)]
    found = {x.RatecodeID: x for x in tariff_fit(clean_trips(frame(spark, rows))).collect()}
    assert set(found) == {None, 1.0, 2.0} and (found[None].trips, found[1.0].trips, found[2.0].trips) == (200, 200, 1)
    for code in (None, 1.0):
        assert (found[code].base_fare, found[code].per_mile, found[code].per_minute) == pytest.approx((3, 2.5, 0.5), abs=0.05)
    assert found[2.0].mean_error < 0.001
    assert tariff_fit(clean_trips(frame(spark, []))).collect() == []


def test_no_other_prices_have_a_clearly_smaller_error(spark, data_root):
    clean = common.clean(spark, f"{data_root}/sf0.001").where("fare_amount <= 1000 and trip_distance <= 200")
    rows = clean.selectExpr("RatecodeID", "fare_amount f", "trip_distance d", "trip_duration_minutes m").toPandas()
    for r in tariff_fit(clean).collect():
        own = rows[rows.RatecodeID == r.RatecodeID]
        x, fare = np.c_[np.ones(len(own)), own.d, own.m], own.f.to_numpy()
        error = lambda p: np.abs(fare - x @ p).mean()
        assert r.trips == len(own) and r.mean_error == pytest.approx(error([r.base_fare, r.per_mile, r.per_minute]), abs=1e-9)
        # The best prices pass through three trips; many such planes are tried.
        pick, least = np.random.default_rng(5), np.inf
        for _ in range(3000):
            i = pick.choice(len(own), 3)
            if abs(np.linalg.det(x[i])) > 1e-6:
                least = min(least, error(np.linalg.solve(x[i], fare[i])))
        assert r.mean_error <= max(1.01 * least, least + 0.001)


def test_cabs_needed_when_dropoffs_come_in_time(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2023-02-06 {text}")
    ride = lambda a, b, place, to: trip(tpep_pickup_datetime=at(a), tpep_dropoff_datetime=at(b), PULocationID=place, DOLocationID=to)
    rows = [ride("08:00", "08:20", 1, 1), ride("08:10", "09:00", 1, 2), ride("08:30", "08:40", 1, 3), ride("08:40", "08:50", 3, 4)]
    found = {r.location_id: tuple(r)[2:] for r in cabs_needed_by_location(clean_trips(frame(spark, rows))).collect()}
    assert found == {1: (3, 1, 2, 0), 2: (0, 1, 0, 1), 3: (1, 1, 0, 0), 4: (0, 1, 0, 1)}


def test_similar_dates_are_earlier_and_the_latest_of_equal_ones(spark):
    rows = []
    for day, trips in ((1, 2), (2, 2), (3, 1), (4, 2), (6, 2)):
        start = dt.datetime(2023, 2, day, 8)
        rows += [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9))] * trips
    found = sorted((r.pickup_date.day, r.similarity_rank, r.similar_date.day, r.difference) for r in days_like_this(clean_trips(frame(spark, rows))).collect())
    assert found == [(2, 1, 1, 0), (3, 1, 2, 1), (3, 2, 1, 1), (4, 1, 2, 0), (4, 2, 1, 0), (4, 3, 3, 1), (6, 1, 4, 0), (6, 2, 2, 0), (6, 3, 1, 0)]


def _files(path: str) -> list[Path]:
    return sorted(Path(path).rglob("part-*.parquet"))


def test_spans_come_from_stored_summaries(spark, data_root, scratch):
    clean = clean_trips(read_trip_tables(spark, f"{data_root}/sf0.001")).cache()
    path = f"{scratch}/summaries"
    store_route_summaries(clean.where("pickup_month <= 3"), path)
    before = {f: f.stat().st_mtime_ns for f in _files(path)}
    store_route_summaries(clean.where("pickup_month = 4"), path)
    after = {f: f.stat().st_mtime_ns for f in _files(path)}
    assert before.items() <= after.items() and len(after) == len(before) + 1

    rows = clean.where("pickup_month <= 4").select("pickup_month", "PULocationID", "DOLocationID").collect()
    found = routes_over_any_period(spark, path).collect()
    assert len(found) == 10
    for r in found:
        inside = [x for x in rows if int(r.first_month[-2:]) <= x.pickup_month <= int(r.last_month[-2:])]
        exact = len({(x.PULocationID, x.DOLocationID) for x in inside})
        assert r.trips == len(inside) and abs(r.routes - exact) <= 0.05 * exact
