"""The landing log and the silver load bookmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.columns import file_period, glob_to_regex
from fareway.schema import LANDED_FILES_SCHEMA, LOAD_MARKS_SCHEMA, TRIP_FILE_GLOB


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing log: one row per download attempt."""
    return spark.read.schema(LANDED_FILES_SCHEMA).parquet(path)


def read_load_marks(spark: SparkSession, path: str) -> DataFrame:
    """The silver bookmark history: one row per commit."""
    return spark.read.schema(LOAD_MARKS_SCHEMA).parquet(path)


def landed_trip_files(landed: DataFrame, pattern: str = TRIP_FILE_GLOB) -> DataFrame:
    """Trip files ready to load.

    Among log rows whose name matches ``pattern``, the latest attempt of each
    file name decides; the file is kept only when that attempt completed. The
    period comes from the ``YYYY-MM`` in the name, not from the log's period.
    The log is small (one row per download attempt), but the ranking is a
    grouped window, so it stays distributed however long the log grows.
    """
    latest = Window.partitionBy("file_name").orderBy(
        F.col("landed_at").desc(), F.col("attempt").desc_nulls_last()
    )
    year, month = file_period("file_name")
    return (
        landed.where(F.col("file_name").rlike(glob_to_regex(pattern)))
        .withColumn("_pick", F.row_number().over(latest))
        .where((F.col("_pick") == 1) & (F.col("status") == "complete"))
        .select(
            "file_name",
            year.alias("period_year"),
            month.alias("period_month"),
            "landed_at",
        )
    )


def reissued_files(landed: DataFrame, pattern: str = TRIP_FILE_GLOB) -> DataFrame:
    """Names of the trip files that were delivered in full more than once."""
    complete = landed.where(F.col("file_name").rlike(glob_to_regex(pattern)) & (F.col("status") == "complete"))
    return complete.groupBy("file_name").count().where("count > 1").select("file_name")
