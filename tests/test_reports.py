"""Report semantics that a per-trip reading would get wrong."""

from __future__ import annotations

import datetime as dt

from fareway.operators import cleaning, reports, summaries
from tests.rows import frame, trip

T = dt.datetime


def _marts(spark, rows):
    facts = cleaning.trip_facts(cleaning.clean_trips(frame(spark, rows)))
    hourly = summaries.hourly_stats(cleaning.staged_trips(facts))
    return facts, hourly, summaries.daily_summary(hourly)


def test_daily_mean_is_a_mean_of_hourly_means(spark):
    rows = [trip(fare_amount=10.0) for _ in range(3)] + [
        trip(fare_amount=50.0, tpep_pickup_datetime=T(2023, 2, 6, 9), tpep_dropoff_datetime=T(2023, 2, 6, 9, 30))
    ]
    _, _, daily = _marts(spark, rows)
    (d,) = daily.collect()
    assert (d.total_trips, d.avg_fare) == (4, 30.0)
    clean = cleaning.clean_trips(frame(spark, rows))
    (w,) = summaries.trip_weighted_daily_summary(clean).collect()
    assert w.avg_fare == 20.0


def test_tip_percent_is_a_mean_of_ratios(spark):
    rows = [trip(tip_amount=5.0, fare_amount=10.0), trip(tip_amount=0.0, fare_amount=90.0)]
    facts, _, _ = _marts(spark, rows)
    (r,) = reports.payment_summary(facts).collect()
    assert r.tip_pct == 25.0


def test_every_unlisted_payment_code_is_its_own_other_row(spark):
    rows = [trip(payment_type=0), trip(payment_type=6), trip(payment_type=None)]
    facts, _, _ = _marts(spark, rows)
    labels = sorted(r.payment_label for r in reports.payment_summary(facts).collect())
    assert labels == ["Other", "Other", "Other"]


def test_revenue_per_trip_uses_rounded_revenue_and_even_halves(spark):
    rows = [trip(total_amount=10.2), trip(total_amount=10.2)]
    _, _, daily = _marts(spark, rows)
    (r,) = reports.revenue_per_trip(reports.monthly_revenue(daily)).collect()
    assert (r.month, r.total_revenue, r.revenue_per_trip) == ("2023-02", 20.0, 10.0)
    df = spark.createDataFrame([("2023-01", 21.0, 1.0, 8)], "month string, total_revenue double, avg_fare double, total_trips long")
    assert reports.revenue_per_trip(df).first().revenue_per_trip == 2.62


def test_peak_ties_go_to_the_lower_hour(spark):
    rows = [
        trip(tpep_pickup_datetime=T(2023, 2, 6, h), tpep_dropoff_datetime=T(2023, 2, 6, h, 30))
        for h in range(6)
    ]
    _, hourly, _ = _marts(spark, rows)
    peaks = summaries.peak_hours(summaries.hourly_demand(hourly))
    assert [r.pickup_hour for r in peaks.orderBy("demand_rank").collect()] == [0, 1, 2, 3, 4]
    cmp = reports.peak_fare_comparison(peaks).collect()
    assert all(r.weekend_fare is None for r in cmp)


def test_report_order_and_labels(spark):
    rows = [
        trip(tpep_pickup_datetime=T(2023, m, 6, 8), tpep_dropoff_datetime=T(2023, m, 6, 8, 30))
        for m in (11, 3, 1)
    ]
    _, _, daily = _marts(spark, rows)
    assert [r.month for r in reports.monthly_overview(daily).collect()] == ["2023-01", "2023-03", "2023-11"]
    names = {r.pickup_day_of_week: r.day_name for r in reports.revenue_by_weekday(daily).collect()}
    assert all(names[d] == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"][d - 1] for d in names)


def test_slowest_and_fastest_break_ties_by_hour(spark):
    df = spark.createDataFrame(
        [(h, 10.0 if h % 2 else 20.0, 1.0, 5.0) for h in range(8)],
        "pickup_hour int, avg_speed_mph double, avg_distance_mi double, avg_duration_min double",
    )
    assert [r.pickup_hour for r in reports.slowest_hours(df).collect()] == [1, 3, 5, 7, 0]
    assert [r.pickup_hour for r in reports.fastest_hours(df).collect()] == [0, 2, 4, 6, 1]


def test_tips_by_pickup_location_keeps_card_trips_only(spark):
    rows = [
        trip(PULocationID=132, tip_amount=10.0, fare_amount=50.0),
        trip(PULocationID=132, tip_amount=0.0, fare_amount=50.0),
        trip(PULocationID=132, payment_type=2, tip_amount=0.0),  # cash: tip not recorded
        trip(PULocationID=7, tip_amount=4.0),
        trip(PULocationID=7, tip_amount=4.0),  # repeated row: both count
        trip(PULocationID=99, payment_type=2),  # no card trips: no row
        trip(PULocationID=7, fare_amount=0.0, tip_amount=5.0),  # dropped by cleaning
    ]
    facts, _, _ = _marts(spark, rows)
    out = [tuple(r) for r in reports.tips_by_pickup_location(facts).collect()]
    assert out == [(7, 2, 20.0, 4.0, 20.0), (132, 2, 50.0, 5.0, 10.0)]


def test_trip_length_bands_split_at_band_edges(spark):
    rows = [
        trip(trip_distance=0.5, fare_amount=5.0),
        trip(trip_distance=1.0, fare_amount=8.0),  # an edge opens the next band
        trip(trip_distance=2.99, fare_amount=12.0),
        trip(trip_distance=10.0, fare_amount=40.0),
        trip(trip_distance=25.0, fare_amount=70.0),
        trip(trip_distance=0.0),  # dropped by cleaning
        trip(
            tpep_pickup_datetime=T(2023, 3, 1, 9),
            tpep_dropoff_datetime=T(2023, 3, 1, 9, 20),
            trip_distance=4.0,
            fare_amount=20.0,
        ),
    ]
    facts, _, _ = _marts(spark, rows)
    out = [tuple(r)[:6] for r in reports.trip_length_bands(facts).collect()]
    assert out == [
        ("2023-02", "under 1 mi", 1, 20.0, 5.0, 10.0),
        ("2023-02", "1-3 mi", 2, 40.0, 10.0, round(20.0 / 3.99, 2)),
        ("2023-02", "10 mi and over", 2, 40.0, 55.0, round(110.0 / 35.0, 2)),
        ("2023-03", "3-10 mi", 1, 100.0, 20.0, 5.0),
    ]


def test_reports_read_sums_of_trips_as_they_read_the_trips(spark):
    rows = [
        trip(payment_type=code, passenger_count=party, tip_amount=tip, fare_amount=fare, tpep_pickup_datetime=T(2023, 2, 6, hour), tpep_dropoff_datetime=T(2023, 2, 6, hour, 20))
        for code, party, tip, fare, hour in [(1, 1.0, 2.0, 10.0, 8), (1, 2.0, None, 20.0, 8), (1, 1.0, 5.0, 40.0, 9), (2, 3.0, 0.0, 8.0, 9), (None, 1.0, 1.0, 16.0, 9), (6, 6.0, float("nan"), 4.0, 10)]
    ]
    facts, _, _ = _marts(spark, rows)
    sums = reports.trip_sums(facts)
    assert sums.agg(cleaning.F.sum("trips")).first()[0] == facts.count() == len(rows)
    for report in (reports.speed_by_hour, reports.payment_summary, reports.card_tips_by_hour, reports.passenger_summary, reports.solo_vs_group):
        # Compared as text, since NaN differs from itself.
        assert list(map(str, report(sums).collect())) == list(map(str, report(facts).collect()))
        assert report(sums).columns == report(facts).columns
