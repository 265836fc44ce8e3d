"""Report tasks: the dashboard's questions, answered from the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import audit, cleaning, feed_reports, feeds, fleet, release, reports, summaries
from fareway.operators.cleaning import DEFAULT_RANGE
from fareway.plans.dashboard import dashboard_figures, store_marts
from fareway.plans.lake import Lake
from fareway.sources import landing
from fareway.tasks import common


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline trips, revenue and mean distance, duration, fare and speed."""
    return reports.overview_totals(common.daily(spark, data_dir))


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per month, in time order."""
    return reports.monthly_overview(common.daily(spark, data_dir))


def day_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays against weekends."""
    return reports.day_type_summary(common.daily(spark, data_dir))


def weekday_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest weekday hours."""
    return reports.weekday_peaks(common.peaks(spark, data_dir))


def weekend_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest weekend hours."""
    return reports.weekend_peaks(common.peaks(spark, data_dir))


def peak_fare_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per peak hour on weekdays against weekends."""
    return reports.peak_fare_comparison(common.peaks(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, mean fare and trips per month."""
    return reports.monthly_revenue(common.daily(spark, data_dir))


def revenue_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per trip from the rounded monthly revenue."""
    return reports.revenue_per_trip(reports.monthly_revenue(common.daily(spark, data_dir)))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per day of week."""
    return reports.revenue_by_weekday(common.daily(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip mean speed, distance and duration per pickup hour."""
    return reports.speed_by_hour(common.facts(spark, data_dir))


def speed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed, distance and duration per day of week."""
    return reports.speed_by_weekday(common.daily(spark, data_dir))


def slowest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours with the lowest mean speed."""
    return reports.slowest_hours(reports.speed_by_hour(common.facts(spark, data_dir)))


def fastest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours with the highest mean speed."""
    return reports.fastest_hours(reports.speed_by_hour(common.facts(spark, data_dir)))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment code: trips, tips, fares, totals and tip percent."""
    return reports.payment_summary(common.facts(spark, data_dir))


def card_tips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips of card-paid trips per pickup hour."""
    return reports.card_tips_by_hour(common.facts(spark, data_dir))


def passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and means per party size."""
    return reports.passenger_summary(common.facts(spark, data_dir))


def solo_vs_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solo against group trips per pickup hour."""
    return reports.solo_vs_group(common.facts(spark, data_dir))


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and share per weekday and hour."""
    return summaries.demand_by_weekday_hour(common.clean(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, means and revenue per pickup and dropoff location pair."""
    return summaries.route_summary(common.clean(spark, data_dir))


def busiest_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten busiest pickup locations."""
    return summaries.busiest_pickup_locations(common.clean(spark, data_dir))


def trip_weighted_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, month and weekday: per-trip means next to trips and revenue."""
    return summaries.trip_weighted_daily_summary(common.clean(spark, data_dir))


def surcharge_breakdown_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the total of every charge next to the fare."""
    return feed_reports.surcharge_breakdown_by_month(common.clean(spark, data_dir))


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per rate code."""
    return feed_reports.rate_code_summary(common.clean(spark, data_dir))


def vendor_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clean rows, dropped rows and revenue per vendor and month."""
    return feed_reports.vendor_month_summary(
        common.source_rows(spark, data_dir), cleaning.clean_predicate(DEFAULT_RANGE)
    )


def store_and_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips held in the vehicle before sending, per month and vendor."""
    return feed_reports.store_and_forward_share(common.source_rows(spark, data_dir))


def charge_mismatch_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, rows whose total differs from the sum of their charges."""
    return feed_reports.charge_mismatch_by_file(common.source_rows(spark, data_dir))


def airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, airport pickups and airport rate-code trips with their fares."""
    return feed_reports.airport_trips_by_month(common.clean(spark, data_dir))


def tips_by_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card trips, mean tip and tip percent per pickup location."""
    return reports.tips_by_pickup_location(common.facts(spark, data_dir))


def trip_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share, mean fare and fare per mile per month and distance band."""
    return reports.trip_length_bands(common.facts(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, trips under way at its start and at its peak."""
    return fleet.trips_in_progress(common.clean(spark, data_dir))


def daily_demand_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's trips against the same weekday of the last four weeks."""
    return fleet.daily_demand_watch(common.clean(spark, data_dir))


def cab_balance_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving against departing trips per location and hour of day."""
    return fleet.cab_balance_by_location(common.clean(spark, data_dir))


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare lies far outside what their route usually costs."""
    return audit.fare_audit(common.clean(spark, data_dir))


def double_reported_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips that two vendors both seem to have reported."""
    return audit.double_reported_trips(common.clean(spark, data_dir))


def file_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each landed file waited until a load covered its month."""
    return feeds.file_wait_times(landing.landed_trip_files(common.landed_log(spark, data_dir)), common.load_marks(spark, data_dir))


def cabs_needed_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and location, how many cabs must stand there when the day starts."""
    return fleet.cabs_needed_by_location(common.clean(spark, data_dir))


def feed_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how differently fares and distances are spread than in earlier months."""
    return feeds.feed_drift_by_file(common.source_rows(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a vendor's feed fell silent for longer than its usual traffic explains."""
    return feeds.vendor_feed_gaps(common.source_rows(spark, data_dir).where(cleaning.picked_up_in(DEFAULT_RANGE)))


def days_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, the three earlier dates with the most similar hourly demand."""
    return fleet.days_like_this(common.clean(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how many pairs of trips could have shared a cab."""
    return fleet.shareable_trips(common.clean(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's trips and revenue changed as later files landed."""
    return feeds.revenue_restatements(common.clean(spark, data_dir), landing.landed_trip_files(common.landed_log(spark, data_dir)))


def public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in groups of ten or more, each described as finely as its size allows."""
    return release.public_trip_release(common.clean(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Store the marts, then give every number of every report from them."""
    return dashboard_figures(store_marts(common.clean(spark, data_dir), lake or Lake.fresh(spark, "dashboard")))
