"""Profiles of the landed files: sizes, spans, missing values, repeats and
payment codes, and a comparison of the two landed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schema import SOURCE_COLUMNS


def repeated_raw_rows(source: DataFrame) -> DataFrame:
    """Distinct source rows that occur more than once, with their copies.

    Rows are equal when every column is, NULL matching NULL. The grouping is
    combined map-side, so a row repeated many times moves as one count.
    """
    return (
        source.groupBy(*SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def file_profile(source: DataFrame) -> DataFrame:
    """Per landed file: rows, pickup span, NULL counts and repeated rows.

    Distinct rows are counted exactly by grouping on the whole row first; the
    per-file figures are then sums over those groups, so the data is
    shuffled once by row and once, pre-aggregated, by file.
    """
    per_row = source.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))

    def nulls(col: str):
        return F.sum(F.when(F.col(col).isNull(), F.col("_copies")).otherwise(0))

    return per_row.groupBy("file_name").agg(
        F.sum("_copies").alias("rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
        nulls("tpep_pickup_datetime").alias("null_pickup"),
        nulls("tpep_dropoff_datetime").alias("null_dropoff"),
        nulls("passenger_count").alias("null_passengers"),
        nulls("fare_amount").alias("null_fare"),
        nulls("trip_distance").alias("null_distance"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def payment_codes_by_file(source: DataFrame) -> DataFrame:
    """Distinct payment codes per file, a missing code included."""
    return source.select("file_name", "payment_type").distinct()


def payment_counts_by_file(source: DataFrame) -> DataFrame:
    """Rows per non-missing payment code per file, in file and code order."""
    return (
        source.where(F.col("payment_type").isNotNull())
        .groupBy("file_name", "payment_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("file_name", "payment_type")
    )


_LAYOUT_ROW = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def _schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    rows = [(f.name.lower(), f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, _LAYOUT_ROW)


def layout_differences(spark: SparkSession, first: T.StructType, second: T.StructType) -> DataFrame:
    """Column-by-column comparison of two stored layouts.

    Names are compared in lower case; types are Spark type names and
    positions 1-based, NULL where a layout lacks the column. The inputs are
    schemas (tens of fields), not data.
    """
    a = _schema_rows(spark, first).withColumnsRenamed({"type": "v1_type", "position": "v1_position"})
    b = _schema_rows(spark, second).withColumnsRenamed({"type": "v2_type", "position": "v2_position"})
    return (
        a.join(b, "column_name", "full_outer")
        .select(
            "column_name",
            "v1_type",
            "v2_type",
            "v1_position",
            "v2_position",
            F.coalesce(F.col("v1_type") == F.col("v2_type"), F.lit(False)).alias("same_type"),
        )
        .orderBy(F.coalesce("v1_position", F.lit(1000)), "v2_position")
    )
