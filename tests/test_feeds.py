"""Feed checks against plain versions, on small made-up rows and on the sample tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fareway.operators.audit import double_reported_trips, fare_audit
from fareway.operators.cleaning import clean_trips
from fareway.operators.feeds import feed_drift_by_file, file_wait_times, vendor_feed_gaps
from fareway.sources.trips import read_trip_tables
from tests.rows import frame, trip


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _file(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def _drift(own: np.ndarray, past: np.ndarray, x: np.ndarray) -> np.ndarray:
    share = lambda values: np.searchsorted(np.sort(values), x, "right") / len(values)
    return np.abs(share(own) - share(past))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_is_the_largest_difference_of_shares(spark, data_root, folder):
    source = read_trip_tables(spark, f"{data_root}/{folder}")
    rows = source.select("file_name", "fare_amount", "trip_distance").toPandas()
    found = feed_drift_by_file(source).collect()
    assert len(found) == 2 * rows.file_name.nunique()
    for r in found:
        values = rows[[r.measure, "file_name"]].dropna()
        own = values[values.file_name == r.file_name][r.measure].to_numpy()
        past = values[values.file_name < r.file_name][r.measure].to_numpy()
        assert (r.file_values, r.earlier_values) == (len(own), len(past))
        if not len(own) or not len(past):
            assert r.drift is None and r.drift_at is None
            continue
        assert r.drift == pytest.approx(_drift(own, past, np.concatenate([own, past])).max(), abs=1e-12)
        assert r.drift == pytest.approx(_drift(own, past, np.array([r.drift_at]))[0], abs=1e-12)


def test_drift_of_equal_apart_and_missing_values(spark):
    rows = [trip(file_name=_file("2023-01"), fare_amount=f, trip_distance=None) for f in (1.0, 2.0, 2.0, None)]
    rows += [trip(file_name=_file("2023-02"), fare_amount=f) for f in (1.0, 2.0, 2.0)]
    rows += [trip(file_name=_file("2023-03"), fare_amount=-5.0), trip(file_name="unnamed.parquet", fare_amount=1.0)]
    found = {(r.file_name[-15:-8], r.measure): r for r in feed_drift_by_file(frame(spark, rows)).collect()}
    fares = {m: found[m, "fare_amount"] for m in ("2023-01", "2023-02", "2023-03", "unnamed")}
    assert [(f.file_values, f.earlier_values, f.drift) for f in fares.values()] == [(3, 0, None), (3, 3, 0.0), (1, 6, 1.0), (1, 0, None)]
    assert found["2023-02", "trip_distance"].drift is None and found["2023-03", "trip_distance"].drift == 0


def test_files_wait_for_the_first_load_that_covers_them(spark):
    files = [("a", 2023, 1, "2023-02-01 00:00:00"), ("b", 2023, 2, "2023-03-01 12:00:00"), ("c", 2023, 2, "2023-04-09 00:00:00")]
    landed = spark.createDataFrame([(n, y, m, _at(t)) for n, y, m, t in files], "file_name string, period_year int, period_month int, landed_at timestamp_ntz")
    loads = [(2023, 1, "2023-01-31T23:59:59"), (2023, 2, "2023-03-02T12:30:00.500000"), (2023, 1, "2023-03-01T13:00:00"), (2023, 2, "soon")]
    marks = spark.createDataFrame(loads, "year int, month int, updated_at string")
    found = {r.file_name: (r.loaded_at, r.wait_hours) for r in file_wait_times(landed, marks).collect()}
    assert found == {"a": (_at("2023-03-01 13:00:00"), 28 * 24 + 13), "b": (_at("2023-03-02 12:30:00.500000"), 24.5 + 0.5 / 3600), "c": (None, None)}
    assert {r.wait_hours for r in file_wait_times(landed, marks.limit(0)).collect()} == {None}


def test_a_gap_expects_its_share_of_the_usual_hours(spark):
    start = _at("2023-02-06 00:00:00")
    # Thirty trips in every hour of two days, but for a silence from 09:50 to 10:20 of the first.
    times = [start + dt.timedelta(minutes=2 * i) for i in range(48 * 30)]
    quiet = [t for t in times if not _at("2023-02-06 09:50:00") < t < _at("2023-02-06 10:20:00")]
    rows = [trip(tpep_pickup_datetime=t) for t in [*quiet, *quiet[:1]]]
    (r,) = vendor_feed_gaps(frame(spark, rows), min_expected=9).collect()
    usual = {9: 26, 10: 20}
    assert (r.silent_from, r.silent_until, r.silent_minutes) == (_at("2023-02-06 09:50:00"), _at("2023-02-06 10:20:00"), 30)
    assert r.expected_trips == pytest.approx(usual[9] / 6 + usual[10] / 3)
    assert vendor_feed_gaps(frame(spark, rows[:1])).collect() == []


def test_trips_of_two_vendors_at_the_edge_of_the_gap(spark):
    start, end = _at("2023-02-28 23:59:30"), _at("2023-03-01 00:20:00")
    second = dt.timedelta(seconds=1)
    shifted = lambda vendor, a, b, **other: trip(VendorID=vendor, tpep_pickup_datetime=start + a * second, tpep_dropoff_datetime=end + b * second, **other)
    rows = [
        shifted(2, 0, 0), shifted(2, 0, 0), shifted(1, 120, -120, total_amount=None), shifted(1, 120.5, 0), shifted(1, 0, 121),
        shifted(6, 0, 0, PULocationID=99), shifted(2, 1, 1), shifted(6, -119.5, 0),
    ]
    found = double_reported_trips(clean_trips(frame(spark, rows)))
    pairs = sorted((r.vendor_a, r.vendor_b, (r.pickup_a - start) / second, (r.pickup_b - start) / second) for r in found.collect())
    assert pairs == [(1, 2, 0, 1), (1, 2, 120, 0), (1, 2, 120.5, 1), (2, 6, 0, -119.5)]


def test_two_vendors_trips_are_read_once_and_paired_once(spark, scratch):
    start, second = _at("2023-02-06 08:00:00"), dt.timedelta(seconds=1)
    # Two vendors' trips all through twenty minutes, some of them landed twice, and some without a route.
    at = lambda s, vendor, **other: trip(
        VendorID=vendor, tpep_pickup_datetime=start + s * second, tpep_dropoff_datetime=start + (1200 + s) * second, **other
    )
    times = [(37 * i, 1 + i % 2) for i in range(32)]
    frame(spark, [*(at(*t) for t in times + times[:5]), *(at(s, v, PULocationID=None) for s, v in times[:4])]).write.parquet(f"{scratch}/trips")
    found = double_reported_trips(clean_trips(spark.read.parquet(f"{scratch}/trips")))
    pairs = sorted(((r.pickup_a - start) / second, (r.pickup_b - start) / second) for r in found.collect())
    assert pairs == sorted((a, b) for a, v in times for b, w in times if v < w and abs(a - b) <= 120)
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_fares_without_a_location_are_judged_too(spark):
    rows = [trip(PULocationID=None, fare_amount=10.0 + i % 3) for i in range(20)] + [trip(PULocationID=None, fare_amount=90.0)]
    assert [(r.PULocationID, r.fare_amount, r.route_trips) for r in fare_audit(clean_trips(frame(spark, rows))).collect()] == [(None, 90.0, 21)]
