"""Distribution, regression and forecasting analytics over clean trips.

All of these are grouped aggregates (sketches, moments) or small tables
derived from them, so they run in one or two passes whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.functions.columns import month_index

MONTH_KEYS = ["pickup_year", "pickup_month"]
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: the rank error is at most trips / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def fare_quantiles_by_month(clean: DataFrame) -> DataFrame:
    """Per month: trips and approximate 50th, 90th and 99th percentiles of
    fare and distance, from mergeable quantile sketches."""
    q = list(QUANTILES)
    out = clean.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", q, QUANTILE_ACCURACY).alias("_fare"),
        F.percentile_approx("trip_distance", q, QUANTILE_ACCURACY).alias("_distance"),
    )
    cols = []
    for name in ("fare", "distance"):
        for i, p in enumerate(("p50", "p90", "p99")):
            cols.append(F.col(f"_{name}")[i].alias(f"{name}_{p}"))
    return out.select(*MONTH_KEYS, "trips", *cols)


def distinct_routes_by_month(clean: DataFrame) -> DataFrame:
    """Per month: approximate distinct location pairs and pickup locations."""
    return clean.groupBy(*MONTH_KEYS).agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), DISTINCT_RSD).alias(
            "routes"
        ),
        F.approx_count_distinct("PULocationID", DISTINCT_RSD).alias("pickup_locations"),
    )


def fare_distance_fit(clean: DataFrame) -> DataFrame:
    """Least-squares fare = intercept + slope * distance per pickup hour.

    Computed from per-hour moments (count, means, population variances and
    covariance), which Spark aggregates stably and map-side. r2 is the
    squared correlation; NULL when fares do not vary. Slope and intercept
    are NULL with fewer than two trips or no spread in distance.
    """
    x, y = F.col("trip_distance"), F.col("fare_amount")
    m = clean.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
        # Merged variances of equal values can come out slightly above zero; their range can't.
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    fit = F.col("_x_varies") & (F.col("_vx") > 0)
    slope = F.when(fit, F.col("_cxy") / F.col("_vx"))
    return m.select(
        "pickup_hour",
        "n",
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(
            fit & F.col("_y_varies") & (F.col("_vy") > 0),
            F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")),
        ).alias("r2"),
    )


def weekday_calendar(months: DataFrame) -> DataFrame:
    """How many of each weekday (1 = Sunday) every month has.

    ``months`` holds (pickup_year, pickup_month) rows; the result has at
    most seven rows per month.
    """
    first = F.make_date("pickup_year", "pickup_month", F.lit(1))
    return (
        months.select(*MONTH_KEYS, F.explode(F.sequence(first, F.last_day(first))).alias("_d"))
        .groupBy(*MONTH_KEYS, F.dayofweek("_d").alias("pickup_day_of_week"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def demand_forecast(clean: DataFrame) -> DataFrame:
    """Forecast next month's trips per weekday and hour.

    Each month's trips in a (weekday, hour) cell are turned into trips per
    day of that weekday, a least-squares trend over the month index is fitted
    per cell, and the trend's value for the month after the latest one,
    floored at zero, is scaled by how many of that weekday it has. Cells
    with no trips in a month count as zero that month.
    """
    # At most 168 rows per month, kept so that the trips are read once.
    counts = (
        clean.groupBy(*MONTH_KEYS, "pickup_day_of_week", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
        .checkpoint(eager=True)
    )
    months = counts.select(*MONTH_KEYS).distinct()
    calendar = weekday_calendar(months)
    # Every (month, weekday, hour) of the history: at most 168 per month.
    grid = calendar.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
    keys = [*MONTH_KEYS, "pickup_day_of_week", "pickup_hour"]
    history = grid.join(counts, keys, "left").select(
        *keys,
        "days",
        month_index("pickup_year", "pickup_month").alias("t"),
        (F.coalesce(F.col("trips"), F.lit(0)) / F.col("days")).alias("per_day"),
    )
    latest = months.agg(F.max(month_index("pickup_year", "pickup_month")).alias("t_last"))
    next_month = latest.select(
        ((F.col("t_last") + 1) / 12).cast("int").alias("pickup_year"),
        ((F.col("t_last") + 1) % 12 + 1).cast("int").alias("pickup_month"),
        (F.col("t_last") + 1).alias("t_next"),
    )
    next_days = weekday_calendar(next_month.select(*MONTH_KEYS)).join(next_month, MONTH_KEYS)
    trend = history.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.regr_slope("per_day", "t").alias("trend_per_month"),
        F.regr_intercept("per_day", "t").alias("_a"),
        F.max_by("per_day", "t").alias("last_per_day"),
    )
    per_day = F.coalesce(
        F.col("_a") + F.col("trend_per_month") * F.col("t_next"), F.col("last_per_day")
    )
    return (
        trend.join(F.broadcast(next_days), "pickup_day_of_week")
        .select(
            "pickup_day_of_week",
            "pickup_hour",
            F.col("pickup_year").alias("forecast_year"),
            F.col("pickup_month").alias("forecast_month"),
            "history_months",
            "last_per_day",
            "trend_per_month",
            F.col("days").alias("days_in_month"),
            (F.greatest(per_day, F.lit(0.0)) * F.col("days")).alias("forecast_trips"),
        )
        .orderBy("pickup_day_of_week", "pickup_hour")
    )
