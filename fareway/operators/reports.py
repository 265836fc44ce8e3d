"""Report queries over the marts and the trip facts.

Each takes the model it reads (daily summary, peak hours or trip facts) and
returns a small, rounded, ordered DataFrame. Rounding is half away from zero
unless stated; figures over the daily summary average its rows without
weights, as the published dashboard does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import (
    day_name,
    month_label,
    payment_label,
    round_half_away,
    round_half_even,
)


def overview_totals(daily: DataFrame) -> DataFrame:
    """Headline totals over all months."""
    return daily.agg(
        F.sum("total_trips").alias("total_trips"),
        round_half_away(F.sum("daily_revenue"), 0).alias("total_revenue"),
        round_half_away(F.avg("avg_distance"), 2).alias("avg_distance"),
        round_half_away(F.avg("avg_duration"), 1).alias("avg_duration"),
        round_half_away(F.avg("avg_fare"), 2).alias("avg_fare"),
        round_half_away(F.avg("avg_speed"), 1).alias("avg_speed"),
    )


def _by_month(daily: DataFrame) -> DataFrame:
    return daily.groupBy("pickup_year", "pickup_month").agg(
        F.sum("total_trips").alias("total_trips"),
        round_half_away(F.sum("daily_revenue"), 0).alias("revenue"),
        round_half_away(F.avg("avg_fare"), 2).alias("avg_fare"),
    )


def monthly_overview(daily: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per month, labeled YYYY-MM, in order."""
    return (
        _by_month(daily)
        .orderBy("pickup_year", "pickup_month")
        .select(
            month_label("pickup_year", "pickup_month").alias("month"),
            "total_trips",
            "revenue",
            "avg_fare",
        )
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Revenue, mean fare and trips per month, in order."""
    return (
        _by_month(daily)
        .orderBy("pickup_year", "pickup_month")
        .select(
            month_label("pickup_year", "pickup_month").alias("month"),
            F.col("revenue").alias("total_revenue"),
            "avg_fare",
            "total_trips",
        )
    )


def revenue_per_trip(monthly: DataFrame) -> DataFrame:
    """Monthly revenue per trip from the already rounded revenue.

    Halves round to even here, as the dashboard's frame rounding does.
    """
    return monthly.withColumn(
        "revenue_per_trip",
        round_half_even(F.try_divide(F.col("total_revenue"), F.col("total_trips")), 2),
    )


def day_type_summary(daily: DataFrame) -> DataFrame:
    """Weekdays against weekends: trips and unweighted means."""
    return daily.groupBy("is_weekend").agg(
        F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type"),
        F.sum("total_trips").alias("total_trips"),
        round_half_away(F.avg("avg_fare"), 2).alias("avg_fare"),
        round_half_away(F.avg("avg_distance"), 2).alias("avg_distance"),
        round_half_away(F.avg("avg_duration"), 1).alias("avg_duration"),
        round_half_away(F.avg("avg_speed"), 1).alias("avg_speed"),
    ).drop("is_weekend")


def _peaks(peak: DataFrame, weekend: bool) -> DataFrame:
    return (
        peak.where(F.col("is_weekend") == F.lit(weekend))
        .orderBy("demand_rank")
        .select(
            "pickup_hour",
            "total_trips",
            round_half_away("avg_fare", 2).alias("avg_fare"),
            "demand_rank",
        )
    )


def weekday_peaks(peak: DataFrame) -> DataFrame:
    """The busiest weekday hours, by rank."""
    return _peaks(peak, False)


def weekend_peaks(peak: DataFrame) -> DataFrame:
    """The busiest weekend hours, by rank."""
    return _peaks(peak, True)


def peak_fare_comparison(peak: DataFrame) -> DataFrame:
    """Mean fare per peak hour, weekdays against weekends, by hour."""
    weekend = F.col("is_weekend")
    return (
        peak.groupBy("pickup_hour")
        .agg(
            round_half_away(F.avg(F.when(~weekend, F.col("avg_fare"))), 2).alias("weekday_fare"),
            round_half_away(F.avg(F.when(weekend, F.col("avg_fare"))), 2).alias("weekend_fare"),
        )
        .orderBy("pickup_hour")
    )


def revenue_by_weekday(daily: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per day of week, with its short name."""
    return (
        daily.groupBy("pickup_day_of_week")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            round_half_away(F.sum("daily_revenue"), 0).alias("total_revenue"),
            round_half_away(F.avg("avg_fare"), 2).alias("avg_fare"),
        )
        .withColumn("day_name", day_name("pickup_day_of_week"))
        .orderBy("pickup_day_of_week")
    )


def speed_by_weekday(daily: DataFrame) -> DataFrame:
    """Unweighted mean speed, distance and duration per day of week."""
    return (
        daily.groupBy("pickup_day_of_week")
        .agg(
            round_half_away(F.avg("avg_speed"), 1).alias("avg_speed_mph"),
            round_half_away(F.avg("avg_distance"), 2).alias("avg_distance_mi"),
            round_half_away(F.avg("avg_duration"), 1).alias("avg_duration_min"),
        )
        .withColumn("day_name", day_name("pickup_day_of_week"))
        .orderBy("pickup_day_of_week")
    )


_TRIP_MEASURES = ["speed_mph", "trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount", "total_amount"]


def _tip_share() -> Column:
    return F.try_divide(F.col("tip_amount"), F.col("fare_amount"))


def trip_sums(facts: DataFrame) -> DataFrame:
    """The trip facts added up per pickup hour, payment code and party size.

    ``trips`` counts them. Each measure has its sum under its own name and the
    number of trips that have it under ``<name>_n``. The reports on speed by
    hour, payment, card tips and party size read these rows as well as the facts.
    """
    measures = {name: F.col(name) for name in _TRIP_MEASURES} | {"tip_share": _tip_share()}
    sums = [part for name, c in measures.items() for part in (F.sum(c).alias(name), F.count(c).alias(f"{name}_n"))]
    return facts.groupBy("pickup_hour", "payment_type", "passenger_count").agg(F.count(F.lit(1)).alias("trips"), *sums)


def _mean(trips: DataFrame, name: str) -> Column:
    """A measure's mean per trip, over trip facts or their sums."""
    if "trips" in trips.columns:
        return F.try_divide(F.sum(name), F.sum(f"{name}_n"))
    return F.avg(_tip_share() if name == "tip_share" else name)


def _count(trips: DataFrame, which: Column | None = None) -> Column:
    """How many trips there are, or how many of one kind, over trip facts or their sums."""
    which = F.lit(True) if which is None else which
    if "trips" in trips.columns:
        return F.sum(F.when(which, F.col("trips")).otherwise(0))
    return F.count_if(which)


def speed_by_hour(facts: DataFrame) -> DataFrame:
    """Per-trip mean speed, distance and duration per pickup hour."""
    return (
        facts.groupBy("pickup_hour")
        .agg(
            round_half_away(_mean(facts, "speed_mph"), 1).alias("avg_speed_mph"),
            round_half_away(_mean(facts, "trip_distance"), 2).alias("avg_distance_mi"),
            round_half_away(_mean(facts, "trip_duration_minutes"), 1).alias("avg_duration_min"),
        )
        .orderBy("pickup_hour")
    )


def slowest_hours(by_hour: DataFrame, top: int = 5) -> DataFrame:
    """The hours with the lowest rounded mean speed; ties to the lower hour."""
    return (
        by_hour.orderBy(F.col("avg_speed_mph").asc_nulls_last(), F.col("pickup_hour").asc())
        .limit(top)
        .select("pickup_hour", "avg_speed_mph", "avg_duration_min")
    )


def fastest_hours(by_hour: DataFrame, top: int = 5) -> DataFrame:
    """The hours with the highest rounded mean speed; ties to the lower hour."""
    return (
        by_hour.orderBy(F.col("avg_speed_mph").desc_nulls_last(), F.col("pickup_hour").asc())
        .limit(top)
        .select("pickup_hour", "avg_speed_mph", "avg_distance_mi")
    )


def payment_summary(facts: DataFrame) -> DataFrame:
    """Per payment code: trips, mean tip, fare and total, and tip percent.

    Rows are per code, so codes outside 1-5 each give an "Other" row.
    """
    return (
        facts.groupBy("payment_type")
        .agg(
            _count(facts).alias("trip_count"),
            round_half_away(_mean(facts, "tip_amount"), 2).alias("avg_tip"),
            round_half_away(_mean(facts, "fare_amount"), 2).alias("avg_fare"),
            round_half_away(_mean(facts, "total_amount"), 2).alias("avg_total"),
            round_half_away(_mean(facts, "tip_share") * 100, 1).alias("tip_pct"),
        )
        .orderBy(F.col("trip_count").desc(), F.col("payment_type").asc_nulls_last())
        .select(
            "payment_type",
            payment_label("payment_type").alias("payment_label"),
            "trip_count",
            "avg_tip",
            "avg_fare",
            "avg_total",
            "tip_pct",
        )
    )


def card_tips_by_hour(facts: DataFrame, card_code: int = 1) -> DataFrame:
    """Mean tip and tip percent per pickup hour for card-paid trips."""
    return (
        facts.where(F.col("payment_type") == card_code)
        .groupBy("pickup_hour")
        .agg(
            round_half_away(_mean(facts, "tip_amount"), 2).alias("avg_tip"),
            round_half_away(_mean(facts, "tip_share") * 100, 1).alias("tip_pct"),
            _count(facts).alias("trip_count"),
        )
        .orderBy("pickup_hour")
    )


def passenger_summary(facts: DataFrame) -> DataFrame:
    """Trips and per-trip means for each party size."""
    return (
        facts.groupBy("passenger_count")
        .agg(
            _count(facts).alias("trip_count"),
            round_half_away(_mean(facts, "fare_amount"), 2).alias("avg_fare"),
            round_half_away(_mean(facts, "trip_distance"), 2).alias("avg_distance"),
            round_half_away(_mean(facts, "trip_duration_minutes"), 1).alias("avg_duration"),
            round_half_away(_mean(facts, "tip_amount"), 2).alias("avg_tip"),
        )
        .orderBy("passenger_count")
    )


def solo_vs_group(facts: DataFrame) -> DataFrame:
    """Per pickup hour, trips with one passenger and with two or more."""
    pc = F.col("passenger_count")
    return (
        facts.groupBy("pickup_hour")
        .agg(_count(facts, pc == 1).alias("solo_trips"), _count(facts, pc >= 2).alias("group_trips"))
        .orderBy("pickup_hour")
    )


def tips_by_pickup_location(facts: DataFrame, card_code: int = 1) -> DataFrame:
    """Per pickup location, card-paid trips with their mean tip and tip percent.

    Only card payments record tips, so other trips are left out; a location
    with no card trips has no row.
    """
    return (
        facts.where(F.col("payment_type") == card_code)
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_away(F.avg("fare_amount"), 2).alias("avg_fare"),
            round_half_away(F.avg("tip_amount"), 2).alias("avg_tip"),
            round_half_away(F.avg(_tip_share()) * 100, 1).alias("tip_pct"),
        )
        .orderBy("PULocationID")
    )


# Trip-length bands in miles: (lowest distance, label); each band runs up to
# the next one's lowest distance, and the last is open.
DISTANCE_BANDS = [
    (0.0, "under 1 mi"),
    (1.0, "1-3 mi"),
    (3.0, "3-10 mi"),
    (10.0, "10 mi and over"),
]


def trip_length_bands(facts: DataFrame) -> DataFrame:
    """Per pickup month and trip-length band: trips, share and fares.

    ``trip_pct`` is the band's share of the month's trips and
    ``fare_per_mile`` the band's total fare over its total distance.
    """
    d = F.col("trip_distance")
    order = F.lit(0)
    for i, (low, _) in enumerate(DISTANCE_BANDS[1:], start=1):
        order = F.when(d >= low, F.lit(i)).otherwise(order)
    labels = F.array(*[F.lit(name) for _, name in DISTANCE_BANDS])
    per_band = (
        facts.groupBy("pickup_year", "pickup_month", order.alias("_band"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("_fare"),
            F.try_divide(F.sum("fare_amount"), F.sum("trip_distance")).alias("_per_mile"),
            F.avg("trip_duration_minutes").alias("_duration"),
        )
    )
    # At most one row per band reaches this window, never a trip.
    month = Window.partitionBy("pickup_year", "pickup_month")
    share = F.lit(100.0) * F.col("trips") / F.sum("trips").over(month)
    return (
        per_band.withColumn("trip_pct", round_half_away(share, 2))
        .orderBy("pickup_year", "pickup_month", "_band")
        .select(
            month_label("pickup_year", "pickup_month").alias("month"),
            F.element_at(labels, F.col("_band") + 1).alias("distance_band"),
            "trips",
            "trip_pct",
            round_half_away("_fare", 2).alias("avg_fare"),
            round_half_away("_per_mile", 2).alias("fare_per_mile"),
            round_half_away("_duration", 1).alias("avg_duration"),
        )
    )
