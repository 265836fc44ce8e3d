"""Model tasks: the trip facts, the staging view and the marts, as plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import summaries
from fareway.plans.lake import Lake
from fareway.tasks import common
from fareway.sources.trips import read_trip_tables


def _stored(df: DataFrame, table: str, *partitions: str, lake: Lake | None = None) -> DataFrame:
    """Write ``df`` as ``table`` of a lake and return it as read back."""
    lake = lake or Lake.fresh(df.sparkSession, table)
    df.write.mode("overwrite").partitionBy(*partitions).parquet(lake.path("marts", table))
    return df.sparkSession.read.parquet(lake.path("marts", table)).select(*df.columns)


def trips_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip layouts as one table of source rows in the declared schema."""
    return read_trip_tables(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows passing the full load's cleaning rules, with derived columns."""
    return common.clean(spark, data_dir)


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trip facts with a surrogate key."""
    return common.facts(spark, data_dir)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip facts under staging names."""
    return common.staged(spark, data_dir)


def hourly_summary(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Trips, per-trip means and revenue per year, month, weekday and hour, stored by month."""
    summary = summaries.hourly_summary(common.clean(spark, data_dir))
    return _stored(summary, "fct_hourly_summary", "pickup_year", "pickup_month", lake=lake)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics of staged trips, keyed also by the weekend flag."""
    return common.hourly(spark, data_dir)


def daily_summary(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Hourly statistics rolled up to year, month and weekday, unweighted, stored as a table."""
    return _stored(common.daily(spark, data_dir), "fct_daily_summary", lake=lake)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour for weekdays and weekends, ranked."""
    return common.demand(spark, data_dir)


def peak_hours(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The five busiest hours for weekdays and for weekends, stored as a table."""
    return _stored(common.peaks(spark, data_dir), "fct_peak_hours", lake=lake)
