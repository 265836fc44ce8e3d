"""Bronze: every landed trip row, with lineage and pickup-month keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.columns import file_period
from fareway.plans.lake import open_partitions
from fareway.schema import TRIP_FILE_GLOB
from fareway.sources.trips import landed_rows, read_trips

PARTITION_KEYS = ["pickup_year", "pickup_month"]
#: Marks the folders of rows that weren't picked up in their file's month.
STRAY = "stray"
LAYOUT = [STRAY, *PARTITION_KEYS]


def add_lineage(rows: DataFrame, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Add the load time, and the year and month of pickup (NULL if none).

    ``rows`` must carry ``source_file``. The load time is one value for the
    whole run; by default the query's current time.
    """
    if ingested_at is None:
        when = F.current_timestamp()
    elif isinstance(ingested_at, dt.datetime):
        when = F.lit(ingested_at).cast("timestamp")
    else:
        when = ingested_at
    pickup = F.col("tpep_pickup_datetime")
    cols = [c for c in rows.columns if c != "source_file"]
    return rows.select(
        *cols,
        when.alias("ingested_at"),
        "source_file",
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
    )


def bronze_rows(
    spark: SparkSession,
    sources: Sequence[tuple[str, T.StructType]],
    pattern: str = TRIP_FILE_GLOB,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Landed rows of files matching ``pattern``, ready for bronze."""
    return add_lineage(landed_rows(read_trips(spark, sources, with_source_file=True), pattern), ingested_at)


def placed(rows: DataFrame) -> DataFrame:
    """Bronze rows with the mark of those that weren't picked up in their file's month."""
    year, month = file_period("file_name")
    at_home = F.coalesce((F.col("pickup_year") == year) & (F.col("pickup_month") == month), F.lit(False))
    return rows.withColumn(STRAY, ~at_home)


def write_bronze(rows: DataFrame, bronze_path: str) -> int:
    """Replace the whole bronze table with ``rows``; return rows written.

    Rows are written where they are read, strays apart from those picked up in
    their file's month. The few strays leave a tiny file per task and month, so
    they are then read back and brought together by month; Spark splits a month
    that is large.
    """
    seen = Observation("bronze")
    marked = placed(rows)
    with open_partitions(rows.sparkSession):
        marked.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(*LAYOUT).parquet(bronze_path)
        strays = rows.sparkSession.read.schema(marked.schema).parquet(bronze_path).where(STRAY).checkpoint(eager=True)
        (
            strays.hint("rebalance", *PARTITION_KEYS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT).parquet(bronze_path)
        )
    return int(seen.get["rows"])


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows as they were written."""
    return spark.read.parquet(bronze_path).drop(STRAY)


def ingest_bronze(
    spark: SparkSession,
    sources: Sequence[tuple[str, T.StructType]],
    bronze_path: str,
    pattern: str = TRIP_FILE_GLOB,
    ingested_at: dt.datetime | None = None,
) -> int:
    """Rebuild bronze from every landed row; nothing is dropped."""
    rows = write_bronze(bronze_rows(spark, sources, pattern, ingested_at), bronze_path)
    print(f"bronze: {rows:,} rows written to {bronze_path}")
    return rows
