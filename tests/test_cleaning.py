"""Cleaning rules at their boundaries, on made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest

from fareway.operators.cleaning import clean_trips, quarantine_rows
from tests.rows import frame, trip

T = dt.datetime


def _clean(spark, **changes):
    return clean_trips(frame(spark, [trip(**changes)])).collect()


def test_base_trip_is_kept_with_its_features(spark):
    (r,) = _clean(spark)
    assert r.trip_duration_minutes == 30.0
    assert r.speed_mph == 12.0
    assert r.total_amount_per_mile == 4.5
    assert (r.pickup_hour, r.pickup_day_of_week, r.is_weekend) == (8, 2, False)
    assert (r.pickup_year, r.pickup_month) == (2023, 2)


@pytest.mark.parametrize(
    "changes",
    [
        {"fare_amount": 0.0},
        {"fare_amount": -5.0},
        {"fare_amount": None},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0},
        {"trip_distance": None},
        {"passenger_count": 0.0},
        {"passenger_count": 10.0},
        {"passenger_count": None},
        {"tpep_pickup_datetime": None},
        {"tpep_dropoff_datetime": None},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 8, 0, 0)},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 7, 0, 0)},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 8, 1, 0)},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 13, 0, 0)},
        {"tpep_pickup_datetime": T(2022, 12, 31, 23, 0), "tpep_dropoff_datetime": T(2022, 12, 31, 23, 30)},
        {"tpep_pickup_datetime": T(2024, 1, 1, 0, 0), "tpep_dropoff_datetime": T(2024, 1, 1, 0, 30)},
    ],
)
def test_dropped(spark, changes):
    assert _clean(spark, **changes) == []


@pytest.mark.parametrize(
    "changes",
    [
        {"fare_amount": 1001.0},
        {"trip_distance": 201.0},
        {"payment_type": 6},
        {"payment_type": None},
        {"passenger_count": 9.0},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 8, 1, 1)},
        {"tpep_dropoff_datetime": T(2023, 2, 6, 12, 59, 59)},
        {"total_amount": None},
    ],
)
def test_kept(spark, changes):
    assert len(_clean(spark, **changes)) == 1


def test_sub_second_parts_are_dropped_before_subtracting(spark):
    (r,) = _clean(
        spark,
        tpep_pickup_datetime=T(2023, 2, 6, 8, 0, 0, 900000),
        tpep_dropoff_datetime=T(2023, 2, 6, 8, 1, 1, 100000),
    )
    assert r.trip_duration_minutes == pytest.approx(61 / 60)


def test_weekend_days(spark):
    (sat,) = _clean(spark, tpep_pickup_datetime=T(2023, 2, 4, 8), tpep_dropoff_datetime=T(2023, 2, 4, 8, 30))
    (sun,) = _clean(spark, tpep_pickup_datetime=T(2023, 2, 5, 8), tpep_dropoff_datetime=T(2023, 2, 5, 8, 30))
    assert (sat.pickup_day_of_week, sat.is_weekend) == (7, True)
    assert (sun.pickup_day_of_week, sun.is_weekend) == (1, True)


def test_month_end_trip_belongs_to_pickup_month(spark):
    (r,) = _clean(
        spark, tpep_pickup_datetime=T(2023, 2, 28, 23, 50), tpep_dropoff_datetime=T(2023, 3, 1, 0, 20)
    )
    assert (r.pickup_month, r.pickup_hour) == (2, 23)


def test_null_total_gives_null_amount_per_mile(spark):
    (r,) = _clean(spark, total_amount=None)
    assert r.total_amount_per_mile is None


def test_repeated_rows_stay(spark):
    assert clean_trips(frame(spark, [trip(), trip()])).count() == 2


def test_quarantine_labels_the_first_failing_rule(spark):
    rows = [
        trip(fare_amount=None, trip_distance=0.0),
        trip(trip_distance=0.0, passenger_count=0.0),
        trip(passenger_count=None),
        trip(tpep_pickup_datetime=None),
        trip(tpep_dropoff_datetime=None),
        trip(tpep_pickup_datetime=T(2021, 5, 1), tpep_dropoff_datetime=T(2021, 5, 1, 0, 30)),
        trip(tpep_dropoff_datetime=T(2023, 2, 6, 8, 0, 30)),
        trip(),
    ]
    got = [r.reject_reason for r in quarantine_rows(frame(spark, rows)).collect()]
    assert sorted(got) == sorted(
        [
            "fare_not_positive",
            "distance_not_positive",
            "passengers_out_of_range",
            "pickup_missing",
            "dropoff_missing",
            "outside_load_range",
            "duration_out_of_range",
        ]
    )


def test_quarantine_and_clean_partition_the_source(spark, data_root):
    from fareway.tasks import common

    source = common.source_rows(spark, f"{data_root}/odd")
    assert clean_trips(source).count() + quarantine_rows(source).count() == source.count()
