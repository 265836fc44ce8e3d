"""Row-count reconciliation across the layers of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.cleaning import LoadRange, clean_predicate

KEYS = ["pickup_year", "pickup_month"]


def month_spine(spark: SparkSession, load_range: LoadRange) -> DataFrame:
    """One row per month of the range."""
    first = load_range.start[0] * 12 + load_range.start[1] - 1
    last = load_range.target[0] * 12 + load_range.target[1] - 1
    idx = F.col("id")
    return spark.range(first, last + 1, numPartitions=1).select(
        F.floor(idx / 12).cast("int").alias("pickup_year"),
        (idx % 12 + 1).cast("int").alias("pickup_month"),
    )


def layer_reconciliation(
    spine: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    facts: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Per month: rows in each layer, and whether they agree.

    Each layer is reduced to one count per month before the joins, so the
    joins are between tables of a few rows per month.
    """
    def per_month(df: DataFrame, name: str, measure=None) -> DataFrame:
        m = F.count(F.lit(1)) if measure is None else F.sum(measure)
        return df.groupBy(*KEYS).agg(m.alias(name))

    parts = [
        per_month(bronze, "bronze_rows"),
        per_month(silver, "silver_rows"),
        per_month(facts, "fact_rows"),
        per_month(hourly, "hourly_trips", F.col("trip_count")),
        per_month(daily, "daily_trips", F.col("total_trips")),
    ]
    out = spine
    for p in parts:
        out = out.join(F.broadcast(p), KEYS, "left")
    names = ["bronze_rows", "silver_rows", "fact_rows", "hourly_trips", "daily_trips"]
    out = out.select(*KEYS, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    law = (
        (F.col("silver_rows") == F.col("fact_rows"))
        & (F.col("fact_rows") == F.col("hourly_trips"))
        & (F.col("hourly_trips") == F.col("daily_trips"))
        & (F.col("daily_trips") <= F.col("bronze_rows"))
    )
    return out.withColumn("consistent", law).orderBy(*KEYS)


def retention(bronze: DataFrame) -> DataFrame:
    """Per bronze pickup month: raw rows, clean rows and percent retained.

    Clean here means silver's single-month rules (no load range).
    """
    return (
        bronze.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(clean_predicate(None)).alias("clean_rows"),
        )
        .withColumn(
            "retained_pct", F.round(F.lit(100.0) * F.col("clean_rows") / F.col("raw_rows"), 1)
        )
    )


def latest_month(bronze: DataFrame) -> DataFrame:
    """The greatest (pickup_year, pickup_month) with a non-NULL pickup."""
    latest = F.max(F.struct("pickup_year", "pickup_month"))
    return (
        bronze.where(F.col("tpep_pickup_datetime").isNotNull())
        .agg(latest.alias("m"))
        .select(F.col("m.pickup_year").alias("pickup_year"), F.col("m.pickup_month").alias("pickup_month"))
    )
