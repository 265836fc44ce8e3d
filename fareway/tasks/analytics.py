"""Analytics tasks: distributions, distinct counts, fits, a duration model,
demand levels and forecasts, and districts, all over the clean trips of the full load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import analytics, duration_model, locations, tariffs
from fareway.operators.cleaning import DEFAULT_RANGE
from fareway.plans import route_counts
from fareway.plans.lake import Lake
from fareway.tasks import common


def fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare and distance percentiles per month."""
    return analytics.fare_quantiles_by_month(common.clean(spark, data_dir))


def distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes and pickup locations per month."""
    return analytics.distinct_routes_by_month(common.clean(spark, data_dir))


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare against distance per pickup hour, by least squares."""
    return analytics.fare_distance_fit(common.clean(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip-duration model and score it on held-out trips."""
    return duration_model.train_and_score(common.clean(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's trips per weekday and hour from the monthly history."""
    return analytics.demand_forecast(common.clean(spark, data_dir))


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base fare, price per mile and price per minute of each rate code."""
    return tariffs.tariff_fit(common.clean(spark, data_dir))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting levels of each pickup location's daily trips."""
    last = DEFAULT_RANGE.upper.date() - dt.timedelta(1)
    return locations.demand_change_points(common.clean(spark, data_dir), DEFAULT_RANGE.lower.date(), last)


def location_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped into districts that mostly exchange trips among themselves."""
    return locations.location_districts(common.clean(spark, data_dir))


def routes_over_any_period(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Trips and distinct routes of every span of months, from stored monthly summaries."""
    path = (lake or Lake.fresh(spark, "routes")).path("route_summaries")
    route_counts.store_route_summaries(common.clean(spark, data_dir), path)
    return route_counts.routes_over_any_period(spark, path)
