"""Streaming jobs: bronze append, per-file validation, hourly summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.cleaning import DEFAULT_RANGE, LoadRange, clean_trips
from fareway.operators.quality import RAW_RULES, Rule, raw_file_validation
from fareway.operators.summaries import HOUR_KEYS, hourly_summary
from fareway.plans.bronze import PARTITION_KEYS, add_lineage
from fareway.plans.lake import open_partitions, read_if_exists, session_setting
from fareway.schema import TRIP_FILE_GLOB
from fareway.streaming.sources import landed_stream

Layouts = Sequence[tuple[str, T.StructType]]


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bronze(
    spark: SparkSession,
    layouts: Layouts,
    bronze_path: str,
    checkpoint: str,
    pattern: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every newly landed file's rows to bronze, partitioned by
    pickup year and month; each file is taken exactly once.

    The file sink commits each micro-batch in its own log together with the
    source offsets, so a stop at any point neither loses nor repeats a file.
    """
    rows = add_lineage(landed_stream(spark, layouts, pattern, max_files_per_trigger))
    with open_partitions(spark):
        _run(
            rows.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", bronze_path)
            .partitionBy(*PARTITION_KEYS)
            .outputMode("append")
        )


def stream_validation(
    spark: SparkSession,
    layouts: Layouts,
    results_path: str,
    checkpoint: str,
    rules: Sequence[Rule] = RAW_RULES,
    pattern: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> None:
    """Judge each landed file against the raw rules as it arrives.

    A micro-batch holds whole files only, so a file is judged on all its
    rows. Don't set ``max_files_per_trigger`` where files land in parts. Results replace that file's partition of the results table, which
    makes a replayed batch harmless.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        (
            raw_file_validation(batch, rules)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(results_path)
        )

    rows = landed_stream(spark, layouts, pattern, max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint))


def read_validation(spark: SparkSession, results_path: str) -> DataFrame:
    cols = ["file_name", "rule", "column_name", "checked_rows", "passing_rows", "share", "mostly", "success"]
    return spark.read.parquet(results_path).select(*cols)


SUMMARY_COLUMNS = HOUR_KEYS + [
    "trip_count",
    "avg_fare",
    "avg_distance",
    "avg_duration",
    "total_revenue",
    "avg_tip",
]


# The summary stays small however many trips there are, and every batch runs a
# task for each of its partitions, so their number must not follow the input's.
SUMMARY_PARTITIONS = 8


def _upsert_months(spark: SparkSession, summary_path: str, updated: DataFrame) -> None:
    """Replace the rows of ``updated``'s keys in the stored summary.

    Only the months touched are rewritten; the merged rows are checkpointed
    first so the write does not read the partitions it replaces.
    """
    keys = HOUR_KEYS
    stored = read_if_exists(spark, summary_path)
    merged = updated.select(*SUMMARY_COLUMNS)
    if stored is not None:
        months = updated.select("pickup_year", "pickup_month").distinct()
        kept = (
            stored.join(F.broadcast(months), ["pickup_year", "pickup_month"], "left_semi")
            .join(updated.select(*keys), keys, "left_anti")
            .select(*SUMMARY_COLUMNS)
        )
        merged = kept.unionByName(merged)
    (
        merged.checkpoint(eager=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_year", "pickup_month")
        .parquet(summary_path)
    )


def stream_hourly_summary(
    spark: SparkSession,
    layouts: Layouts,
    summary_path: str,
    checkpoint: str,
    load_range: LoadRange = DEFAULT_RANGE,
    pattern: str = TRIP_FILE_GLOB,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the hourly summary of clean trips current as files land.

    A stateful aggregation holds each hour's running counts and sums (one
    entry per year, month, weekday and hour, at most 168 per month) and, in
    update mode, emits the groups a batch changed with their new totals.
    Those rows replace the stored ones, so late trips in later files update
    their own month, and a replayed batch writes the same values again.
    """
    clean = clean_trips(landed_stream(spark, layouts, pattern, max_files_per_trigger), load_range)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updated = batch.persist()
        try:
            if not updated.isEmpty():
                _upsert_months(spark, summary_path, updated)
        finally:
            updated.unpersist()

    with session_setting(spark, "spark.sql.shuffle.partitions", SUMMARY_PARTITIONS):
        _run(
            hourly_summary(clean)
            .writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
        )


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)
