"""Aggregates over clean trips and over the models built from them.

All of these are grouped aggregations, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so a key holding a
large share of the trips (one pickup location holds a tenth) is combined on
the map side and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import file_period

HOUR_KEYS = ["pickup_year", "pickup_month", "pickup_day_of_week", "pickup_hour"]
DAY_KEYS = ["pickup_year", "pickup_month", "pickup_day_of_week", "is_weekend"]
MONTH_KEYS = ["pickup_year", "pickup_month"]


#: What is measured over a group of trips, as SQL, so that stored views measure the same.
TRIP_MEASURES = {
    "trip_count": "count(*)",
    "avg_fare": "avg(fare_amount)",
    "avg_distance": "avg(trip_distance)",
    "avg_duration": "avg(trip_duration_minutes)",
    "total_revenue": "sum(total_amount)",
    "avg_tip": "avg(tip_amount)",
}
STATS_KEYS = [*HOUR_KEYS, "is_weekend"]
STATS_MEASURES = TRIP_MEASURES | {"avg_speed": "avg(speed_mph)"}


def _columns(measures: dict[str, str]) -> list:
    return [F.expr(sql).alias(name) for name, sql in measures.items()]


def hourly_summary(clean: DataFrame) -> DataFrame:
    """Per year, month, weekday and hour: trips, per-trip means and revenue."""
    return clean.groupBy(*HOUR_KEYS).agg(*_columns(TRIP_MEASURES))


def hourly_stats(staged: DataFrame) -> DataFrame:
    """The hourly summary keyed also by the weekend flag, plus mean speed."""
    return staged.groupBy(*STATS_KEYS).agg(*_columns(STATS_MEASURES))


def hourly_stats_sql(table: str) -> str:
    """``hourly_stats`` of a catalog table, for a stored view."""
    keys = ", ".join(STATS_KEYS)
    measures = ", ".join(f"{sql} AS {name}" for name, sql in STATS_MEASURES.items())
    return f"SELECT {keys}, {measures} FROM {table} GROUP BY {keys}"


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Hourly statistics rolled up to year, month and weekday.

    Trips and revenue are summed; the means are plain means of the hourly
    means, each hour weighing the same whatever its trips.
    """
    return hourly.groupBy(*DAY_KEYS).agg(
        F.sum("trip_count").alias("total_trips"),
        F.sum("total_revenue").alias("daily_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
        F.avg("avg_distance").alias("avg_distance"),
        F.avg("avg_duration").alias("avg_duration"),
        F.avg("avg_speed").alias("avg_speed"),
    )


def trip_weighted_daily_summary(clean: DataFrame) -> DataFrame:
    """Per year, month and weekday: per-trip means, trips and revenue."""
    return clean.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("daily_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.avg("speed_mph").alias("avg_speed"),
    )


def hourly_demand(hourly: DataFrame) -> DataFrame:
    """Trips per hour of day for weekdays and weekends, ranked by demand.

    The rank numbers rows within each weekend flag by trips descending; ties
    go to the lower hour. The ranked input has at most 48 rows.
    """
    rank = Window.partitionBy("is_weekend").orderBy(
        F.col("total_trips").desc(), F.col("pickup_hour").asc()
    )
    return (
        hourly.groupBy("pickup_hour", "is_weekend")
        .agg(F.sum("trip_count").alias("total_trips"), F.avg("avg_fare").alias("avg_fare"))
        .withColumn("demand_rank", F.row_number().over(rank))
    )


def peak_hours(demand: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` busiest hours for weekdays and for weekends."""
    return demand.where(F.col("demand_rank") <= top).select(
        "pickup_hour", "is_weekend", "total_trips", "avg_fare", "demand_rank"
    )


def demand_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Trips, mean fare and share of all trips per weekday and hour.

    The share divides by the grand total, taken from the 168-row result
    itself with an unpartitioned window over that tiny result.
    """
    cells = clean.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return cells.withColumn("share_pct", F.lit(100.0) * F.col("trips") / total)


def route_summary(clean: DataFrame) -> DataFrame:
    """Per pickup and dropoff location pair: trips, means and revenue."""
    return clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.sum("total_amount").alias("revenue"),
    )


def busiest_pickup_locations(clean: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` pickup locations by clean trips.

    Aggregating first leaves one row per month and location (at most a few
    hundred per month) before the per-month ranking window.
    """
    rank = Window.partitionBy(*MONTH_KEYS).orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc()
    )
    return (
        clean.groupBy(*MONTH_KEYS, "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= top)
    )


def late_arrivals(source: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month.

    One row per file and pickup month, with the row count and how many
    months late the file is (negative for pickups after the file month).
    """
    file_year, file_month = file_period("file_name")
    pickup = F.col("tpep_pickup_datetime")
    return (
        source.where(pickup.isNotNull())
        .select(
            "file_name",
            F.year(pickup).alias("pickup_year"),
            F.month(pickup).alias("pickup_month"),
            (file_year * 12 + file_month).alias("_file_index"),
        )
        .where(F.col("_file_index") != F.col("pickup_year") * 12 + F.col("pickup_month"))
        .groupBy("file_name", "pickup_year", "pickup_month", "_file_index")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "file_name",
            "pickup_year",
            "pickup_month",
            "rows",
            (F.col("_file_index") - (F.col("pickup_year") * 12 + F.col("pickup_month")))
            .cast("int")
            .alias("months_late"),
        )
    )
