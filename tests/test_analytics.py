"""Analytics checked against brute force on the sample tables, and the
duration model against its own baseline on held-out trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from fareway.operators import analytics, cleaning, duration_model
from fareway.operators.profiling import layout_differences
from fareway.schema import LAYOUT_2023, LAYOUT_2023_10
from fareway.sources.trips import read_trip_tables
from tests.rows import frame, trip


def _clean(spark, data_root):
    return cleaning.clean_trips(read_trip_tables(spark, f"{data_root}/sf0.001"))


def test_fare_quantiles_are_exact_ranks_at_small_sizes(spark, data_root):
    clean = _clean(spark, data_root)
    fares = defaultdict(list)
    for r in clean.select("pickup_year", "pickup_month", "fare_amount").collect():
        fares[(r.pickup_year, r.pickup_month)].append(r.fare_amount)
    out = analytics.fare_quantiles_by_month(clean).collect()
    assert {(r.pickup_year, r.pickup_month) for r in out} == set(fares)
    for r in out:
        xs = sorted(fares[(r.pickup_year, r.pickup_month)])
        assert r.trips == len(xs)
        for p, got in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            # Fewer values than the sketch's accuracy: the answer is the
            # smallest value with at least p of all values at or below it.
            assert got == xs[math.ceil(p * len(xs)) - 1]


def test_distinct_routes_match_exact_counts(spark, data_root):
    clean = _clean(spark, data_root)
    routes, pickups = defaultdict(set), defaultdict(set)
    for r in clean.select("pickup_year", "pickup_month", "PULocationID", "DOLocationID").collect():
        routes[(r.pickup_year, r.pickup_month)].add((r.PULocationID, r.DOLocationID))
        pickups[(r.pickup_year, r.pickup_month)].add(r.PULocationID)
    for r in analytics.distinct_routes_by_month(clean).collect():
        key = (r.pickup_year, r.pickup_month)
        assert abs(r.routes - len(routes[key])) <= 0.03 * len(routes[key])
        assert abs(r.pickup_locations - len(pickups[key])) <= 0.03 * len(pickups[key])


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_duration_model_beats_the_mean_on_held_out_trips(spark, data_root, size):
    clean = cleaning.clean_trips(read_trip_tables(spark, f"{data_root}/{size}"))
    out = {r.split: r for r in duration_model.train_and_score(clean).collect()}
    held = out["held_out"]
    assert held.rows > 0 and out["train"].rows > held.rows
    assert held.rmse < held.baseline_rmse
    assert held.r2 > 0.3


def test_forecast_follows_the_trend_of_a_weekday(spark):
    # One, two and three trips at eight on every Monday of January, February and March.
    mondays = [dt.datetime(2023, 1, 2, 8) + dt.timedelta(7 * i) for i in range(13)]
    rows = [trip(tpep_pickup_datetime=d, tpep_dropoff_datetime=d + dt.timedelta(minutes=9)) for d in mondays for _ in range(d.month)]
    (r,) = analytics.demand_forecast(cleaning.clean_trips(frame(spark, rows))).where("last_per_day > 0").collect()
    assert (r.pickup_day_of_week, r.pickup_hour, r.forecast_year, r.forecast_month, r.history_months, r.days_in_month) == (2, 8, 2023, 4, 3, 4)
    assert (r.last_per_day, r.trend_per_month, r.forecast_trips) == pytest.approx((3, 1, 16))


def test_layouts_are_compared_by_lower_case_name(spark):
    found = {r.column_name: tuple(r)[1:] for r in layout_differences(spark, LAYOUT_2023, LAYOUT_2023_10).collect()}
    place = lambda layout, name: [f.name.lower() for f in layout.fields].index(name) + 1
    assert set(found) == {f.name.lower() for f in [*LAYOUT_2023.fields, *LAYOUT_2023_10.fields]}
    assert found["vendorid"][:2] == ("bigint", "int") and not found["vendorid"][-1]
    assert found["airport_fee"] == ("double", "double", place(LAYOUT_2023, "airport_fee"), place(LAYOUT_2023_10, "airport_fee"), True)
    assert found["cbd_congestion_fee"] == (None, "double", None, place(LAYOUT_2023_10, "cbd_congestion_fee"), False)
