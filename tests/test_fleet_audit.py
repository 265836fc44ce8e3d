"""Fleet and charge reports on small made-up trips with known answers."""

from __future__ import annotations

import datetime as dt
import random

from fareway.operators.audit import fare_audit, refund_settlement
from fareway.operators.cleaning import DEFAULT_RANGE, clean_predicate, clean_trips
from fareway.operators.feeds import revenue_restatements
from fareway.operators.fleet import cab_balance_by_location, cabs_needed_by_location, daily_demand_watch, days_like_this, shareable_trips, trips_in_progress
from fareway.operators.release import public_trip_release
from tests.rows import frame, trip


def _ride(start: str, end: str, **changes) -> dict:
    at = lambda s: dt.datetime.fromisoformat(f"2023-02-{s}")
    return trip(tpep_pickup_datetime=at(start), tpep_dropoff_datetime=at(end), **changes)


def _clean(spark, rows):
    return clean_trips(frame(spark, rows))


def test_trips_in_progress_counts_the_hour_itself_and_the_instant_between(spark):
    rides = [
        _ride("06 08:00:00", "06 08:30:00"),  # under way at eight, gone when the next one starts
        _ride("06 08:30:00", "06 09:00:00"),  # ends exactly at nine
        _ride("06 08:59:59.500", "06 11:10:00"),
    ]
    rows = sorted(tuple(r) for r in trips_in_progress(_clean(spark, rides)).collect())
    hour = lambda h: dt.datetime(2023, 2, 6, h)
    assert rows == [(hour(8), 1, 3, 2), (hour(9), 1, 0, 1), (hour(10), 1, 0, 1), (hour(11), 1, 0, 1)]


def test_daily_demand_watch_expects_the_mean_of_four_weeks(spark):
    rides = [_ride(f"{day} 10:00:00", f"{day} 10:20:00") for day, n in (("01", 2), ("08", 4), ("15", 0), ("22", 2)) for _ in range(n)]
    rides += [trip(tpep_pickup_datetime=dt.datetime(2023, 3, 1, 10), tpep_dropoff_datetime=dt.datetime(2023, 3, 1, 10, 20), total_amount=None)]
    rows = {r.pickup_date.isoformat(): r for r in daily_demand_watch(_clean(spark, rides)).collect()}
    assert len(rows) == 29 and rows["2023-02-15"].trips == 0
    last = rows["2023-03-01"]
    assert (last.trips, last.revenue, last.expected_trips, last.deviation_pct) == (1, None, 2.0, -50.0)
    assert rows["2023-02-22"].expected_trips is None


def test_cab_balance_counts_each_end_in_its_own_hour(spark):
    rides = [_ride("06 08:50:00", "06 09:10:00", PULocationID=1, DOLocationID=2), _ride("06 09:05:00", "06 09:30:00", PULocationID=2, DOLocationID=2)]
    rows = sorted(tuple(r) for r in cab_balance_by_location(_clean(spark, rides)).collect())
    assert rows == [(1, 8, 1, 0, -1), (2, 9, 1, 2, 1)]


def test_fare_audit_lists_outliers_of_a_route_only(spark):
    usual = [trip(fare_amount=10.0 + i % 3) for i in range(20)]
    other = [trip(PULocationID=99, fare_amount=500.0) for _ in range(3)]
    rows = fare_audit(_clean(spark, [*usual, trip(fare_amount=90.0), *other])).collect()
    assert [(r.fare_amount, r.route_trips) for r in rows] == [(90.0, 21)]


def test_a_refund_reverses_one_trip_at_most(spark):
    back = {"fare_amount": -20.0, "total_amount": -27.0, "payment_type": 4}
    rows = [trip(), trip(), trip(total_amount=30.0), trip(total_amount=None), trip(**back), trip(**back), trip(**back), trip(**back, VendorID=2)]
    (r,) = refund_settlement(frame(spark, rows), clean_predicate(DEFAULT_RANGE)).collect()
    assert tuple(r) == (2023, 2, 4, 84.0, 2, 54.0, 30.0, 2)


def _most_pairs(times: list[float], wait: float = 5) -> int:
    """The most pairs by trying, for each first pickup, every partner and none."""
    if len(times) < 2:
        return 0
    first, *rest = times
    partners = [i for i, t in enumerate(rest) if t - first <= wait]
    return max([_most_pairs(rest, wait), *(1 + _most_pairs(rest[:i] + rest[i + 1 :], wait) for i in partners)])


def test_shared_rides_are_as_many_as_possible(spark):
    r, rides, expected = random.Random(1), [], {}
    cases = [[0, 4, 8, 12], [0, 4, 8], [0, 5], [0, 5.01], [58, 62, 66], [0, 0], [3], *(sorted(r.sample(range(50, 80), 7)) for _ in range(20))]
    for place, minutes in enumerate(cases):
        for i, m in enumerate(minutes):
            start = dt.datetime(2023, 2, 28, 23) + dt.timedelta(minutes=m)
            rides.append(trip(PULocationID=place, tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), tip_amount=float(i)))
        expected[place] = (len(minutes), _most_pairs(minutes))
    rides += [rides[0], trip(PULocationID=0, passenger_count=3.0)]
    found = {x.PULocationID: (x.trips, x.shared_pairs) for x in shareable_trips(_clean(spark, rides)).collect()}
    assert found == expected


def test_rare_trips_are_released_in_coarser_groups(spark):
    many = lambda n, hour, **where: [_ride(f"06 {hour}:00:00", f"06 {hour}:{10 + i}:00", **where) for i in range(n)]
    rides = [
        *many(10, "08", DOLocationID=1), *many(6, "08", DOLocationID=2), *many(4, "08", DOLocationID=3), *many(9, "09"), *many(1, "10"),
        *many(9, "11", PULocationID=77), *many(1, "12", PULocationID=78),
    ]
    found = {tuple(x)[1:5] for x in public_trip_release(_clean(spark, [*rides, rides[0]])).collect()}
    assert found == {(8, 10, 1, 10), (8, 10, None, 10), (None, 10, None, 10), (None, None, None, 10)}
    assert public_trip_release(_clean(spark, rides[:9])).collect() == []


def test_restated_revenue_counts_what_had_landed(spark):
    name = lambda month: f"yellow_tripdata_2023-{month}.parquet"
    rides = [trip(file_name=name("02")), trip(file_name=name("03")), trip(file_name=name("03"), total_amount=None), trip(file_name=name("04")), trip(file_name="other")]
    landed = [(name("02"), dt.datetime(2023, 5, 1)), (name("03"), dt.datetime(2023, 4, 1)), (name("04"), dt.datetime(2023, 5, 1))]
    files = spark.createDataFrame(landed, "file_name string, landed_at timestamp_ntz")
    found = {x.file_name: tuple(x)[4:] for x in revenue_restatements(_clean(spark, rides), files).collect()}
    assert found == {name("02"): (1, 27.0, 4, 81.0), name("03"): (2, 27.0, 2, 27.0), name("04"): (1, 27.0, 4, 81.0)}


def test_reports_on_no_trips_are_empty(spark):
    none = _clean(spark, [])
    reports = (trips_in_progress, daily_demand_watch, cab_balance_by_location, fare_audit, cabs_needed_by_location, days_like_this, shareable_trips, public_trip_release)
    for report in reports:
        assert report(none).collect() == []
