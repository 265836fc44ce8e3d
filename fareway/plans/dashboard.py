"""The dashboard: the figures of all reports, refreshed from stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators import reports
from fareway.operators.cleaning import staged_trips, trip_facts
from fareway.operators.summaries import daily_summary, hourly_demand, hourly_stats, peak_hours
from fareway.plans.lake import Lake
from fareway.plans.refresh import REPORTS

# Reports that go on from another report's rows.
FOLLOW_UPS = {
    "revenue_per_trip": (lambda daily: reports.revenue_per_trip(reports.monthly_revenue(daily)), "daily"),
    "slowest_hours": (lambda facts: reports.slowest_hours(reports.speed_by_hour(facts)), "facts"),
    "fastest_hours": (lambda facts: reports.fastest_hours(reports.speed_by_hour(facts)), "facts"),
}

# The column that tells a report's rows apart; the overview has a single row.
ROW_KEYS = {
    "overview_totals": None,
    "monthly_overview": "month",
    "day_type_summary": "day_type",
    "weekday_peaks": "demand_rank",
    "weekend_peaks": "demand_rank",
    "peak_fare_comparison": "pickup_hour",
    "monthly_revenue": "month",
    "revenue_per_trip": "month",
    "revenue_by_weekday": "pickup_day_of_week",
    "speed_by_hour": "pickup_hour",
    "slowest_hours": "pickup_hour",
    "fastest_hours": "pickup_hour",
    "speed_by_weekday": "pickup_day_of_week",
    "payment_summary": "payment_type",
    "card_tips_by_hour": "pickup_hour",
    "passenger_summary": "passenger_count",
    "solo_vs_group": "pickup_hour",
}


def store_marts(clean: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Write the trip facts and the marts that reports read; return these marts as read back.

    The clean trips are read once. The stored facts are read twice, for the
    hourly statistics and for the sums that stand in for them in the reports per trip.
    """

    def stored(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(lake.path("marts", table))
        return df.sparkSession.read.parquet(lake.path("marts", table))

    facts = stored(trip_facts(clean), "fct_trips")
    hourly = hourly_stats(staged_trips(facts)).checkpoint(eager=True)
    return {
        "facts": stored(reports.trip_sums(facts), "trip_sums"),
        "daily": stored(daily_summary(hourly), "fct_daily_summary"),
        "peaks": stored(peak_hours(hourly_demand(hourly)), "fct_peak_hours"),
    }


def _figures(name: str, report: DataFrame, key: str | None) -> DataFrame:
    """One row per number of a report: ``(report, item, measure, value)``."""
    kinds = dict(report.dtypes)
    if key is None:
        item = F.lit("all")
    else:
        item = F.col(key) if kinds[key] == "string" else F.col(key).cast("long").cast("string")
    numbers = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in kinds if c != key and kinds[c] != "string"]
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*numbers)))


def dashboard_figures(marts: dict[str, DataFrame]) -> DataFrame:
    """Every number of every report, from the tables that ``store_marts`` returned."""
    found = REPORTS | FOLLOW_UPS
    return reduce(DataFrame.unionAll, [_figures(name, found[name][0](marts[found[name][1]]), key) for name, key in ROW_KEYS.items()])
