"""Distinct routes of any span of months, from one small stored summary per month.

A summary holds the month's trips and a sketch of its routes. Sketches of several
months merge into that of the whole span, in which a route driven in many months
counts once, so no span reads trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import month_label

MONTH = ["pickup_year", "pickup_month"]
#: Sketches of 2 ** 14 registers are off by 0.8 % of the routes, one standard deviation.
SKETCH_BITS = 14


def store_route_summaries(clean: DataFrame, path: str) -> None:
    """Write one summary for each month that ``clean`` has trips of, and leave all other months as they are.

    ``clean`` must hold all trips of its months.
    """
    place = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    route = F.concat_ws(">", place("PULocationID"), place("DOLocationID"))
    months = clean.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"))
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path)


def routes_over_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Trips and distinct routes of every span of months, from the summaries at ``path``.

    Spans begin and end in a month with trips. Routes are an estimate, trips are exact.
    """
    months = spark.read.schema("trips long, routes binary, pickup_year int, pickup_month int").parquet(path).withColumn("month", month_label(*MONTH))
    # One label per month; every summary goes to each span that it is part of.
    bounds = F.broadcast(months.select(F.col("month").alias("bound")))
    opened = months.join(bounds.withColumnRenamed("bound", "first_month"), F.col("first_month") <= F.col("month"))
    spans = opened.join(bounds.withColumnRenamed("bound", "last_month"), F.col("last_month") >= F.col("month"))
    return spans.groupBy("first_month", "last_month").agg(F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"))
