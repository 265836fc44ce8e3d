"""Feed make-up reports over small made-up trips, odd rows included."""

from __future__ import annotations

import datetime as dt

from fareway.operators import cleaning, feed_reports
from tests.rows import frame, trip

T = dt.datetime


def test_surcharge_breakdown_sums_each_charge_and_zeroes_absent_ones(spark):
    rows = [
        trip(),
        trip(extra=1.0, tolls_amount=6.55, total_amount=34.55),
        # Dropped by cleaning: its charges must not count.
        trip(fare_amount=-5.0, extra=100.0, total_amount=95.0),
        trip(
            tpep_pickup_datetime=T(2023, 3, 1, 9),
            tpep_dropoff_datetime=T(2023, 3, 1, 9, 20),
            fare_amount=10.0,
            tip_amount=0.0,
            total_amount=10.0,
        ),
    ]
    clean = cleaning.clean_trips(frame(spark, rows))
    out = feed_reports.surcharge_breakdown_by_month(clean).collect()
    assert [r.month for r in out] == ["2023-02", "2023-03"]
    feb, mar = out
    assert (feb.trips, feb.fare_amount, feb.extra, feb.tolls_amount) == (2, 40.0, 1.0, 6.55)
    assert feb.total_amount == 61.55
    # No row carries the congestion-zone fee: the total is 0, not NULL.
    assert feb.cbd_congestion_fee == 0.0
    assert feb.non_fare_pct == round(100 * 21.55 / 61.55, 2)
    assert mar.non_fare_pct == 0.0


def test_surcharge_share_is_null_when_a_month_totals_zero(spark):
    rows = [trip(total_amount=0.0), trip(total_amount=None)]
    clean = cleaning.clean_trips(frame(spark, rows))
    (r,) = feed_reports.surcharge_breakdown_by_month(clean).collect()
    assert r.trips == 2
    assert r.total_amount == 0.0
    assert r.non_fare_pct is None


def test_rate_codes_label_missing_and_unlisted_codes(spark):
    rows = [
        trip(RatecodeID=1.0, fare_amount=10.0),
        trip(RatecodeID=1.0, fare_amount=20.0),
        trip(RatecodeID=2.0, fare_amount=70.0),
        trip(RatecodeID=None),
        trip(RatecodeID=7.0),
    ]
    clean = cleaning.clean_trips(frame(spark, rows))
    out = [tuple(r) for r in feed_reports.rate_code_summary(clean).collect()]
    assert [(r[0], r[1], r[2]) for r in out] == [
        (1, "Standard rate", 2),
        (2, "JFK", 1),
        (7, "Other", 1),
        (None, "Missing", 1),
    ]
    assert out[0][3] == 15.0
    assert [r[5] for r in out] == [40.0, 20.0, 20.0, 20.0]


def test_vendor_month_counts_every_source_row_once(spark):
    rows = [
        trip(VendorID=1),
        trip(VendorID=1, passenger_count=0.0),  # dropped: no passengers
        trip(VendorID=2, total_amount=10.0),
        trip(VendorID=2),
        # Pickup outside the load range: its own month, all dropped.
        trip(VendorID=2, tpep_pickup_datetime=T(2008, 12, 31, 23), tpep_dropoff_datetime=T(2008, 12, 31, 23, 30)),
        # No pickup time: a month of its own with NULL keys, dropped.
        trip(VendorID=2, tpep_pickup_datetime=None),
    ]
    source = frame(spark, rows)
    out = feed_reports.vendor_month_summary(source, cleaning.clean_predicate(cleaning.DEFAULT_RANGE))
    got = [tuple(r) for r in out.collect()]
    assert got == [
        (1, 2023, 2, 2, 1, 1, 50.0, 27.0),
        (2, 2008, 12, 1, 0, 1, 100.0, 0.0),
        (2, 2023, 2, 2, 2, 0, 0.0, 37.0),
        (2, None, None, 1, 0, 1, 100.0, 0.0),
    ]
    assert sum(r[3] for r in got) == len(rows)


def test_store_and_forward_share_counts_flags_and_missing_ones(spark):
    rows = [
        trip(store_and_fwd_flag="Y"),
        trip(store_and_fwd_flag="N"),
        trip(store_and_fwd_flag=None),
        trip(store_and_fwd_flag="y "),
        # Repeated row: both copies count, as both landed.
        trip(store_and_fwd_flag="Y"),
        trip(VendorID=2, store_and_fwd_flag="N"),
    ]
    out = [tuple(r) for r in feed_reports.store_and_forward_share(frame(spark, rows)).collect()]
    assert out == [(2023, 2, 1, 5, 3, 1, 60.0), (2023, 2, 2, 1, 0, 0, 0.0)]


def test_charge_mismatch_flags_totals_that_are_not_the_sum_of_charges(spark):
    # The base trip's charges sum to 28.0.
    rows = [
        trip(total_amount=28.0),
        trip(total_amount=28.004),  # within half a cent: equal
        trip(total_amount=27.0),  # one charge short by 1.0
        trip(total_amount=None),  # not judged
        # Missing optional block: absent charges count as 0.
        trip(congestion_surcharge=None, airport_fee=None, total_amount=25.5),
        # Refund of the congestion-zone fee included in the total.
        trip(cbd_congestion_fee=-0.75, total_amount=27.25),
        trip(file_name="yellow_tripdata_2023-03.parquet", fare_amount=None, total_amount=8.0),
    ]
    out = [tuple(r) for r in feed_reports.charge_mismatch_by_file(frame(spark, rows)).collect()]
    assert out == [
        ("yellow_tripdata_2023-02.parquet", 6, 1, 1, 20.0, -1.0),
        ("yellow_tripdata_2023-03.parquet", 1, 0, 0, 0.0, 0.0),
    ]


def test_airport_trips_count_fee_payers_and_rate_codes(spark):
    rows = [
        trip(airport_fee=1.75, fare_amount=70.0, trip_distance=17.0, RatecodeID=2.0),
        trip(airport_fee=1.75, fare_amount=40.0, trip_distance=9.0),
        trip(airport_fee=-1.75),  # refunded fee: not an airport pickup
        trip(airport_fee=None, RatecodeID=None),  # optional block missing
        trip(RatecodeID=3.0, fare_amount=30.0),
        # Dropped by cleaning: must not count.
        trip(airport_fee=1.75, passenger_count=0.0),
        trip(
            tpep_pickup_datetime=T(2023, 3, 1, 9),
            tpep_dropoff_datetime=T(2023, 3, 1, 9, 20),
        ),
    ]
    clean = cleaning.clean_trips(frame(spark, rows))
    out = [tuple(r) for r in feed_reports.airport_trips_by_month(clean).collect()]
    assert out == [
        ("2023-02", 5, 2, 40.0, 1, 1, 55.0, 13.0, round(70.0 / 3, 2)),
        ("2023-03", 1, 0, 0.0, 0, 0, None, None, 20.0),
    ]
