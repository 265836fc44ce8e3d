"""Quality and profiling tasks over the landed trip files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import profiling, quality, summaries
from fareway.operators.quality import Rule
from fareway.schema import TRIP_TABLES
from fareway.sources import landing
from fareway.sources.trips import landed_rows, read_layout
from fareway.tasks import common

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_rows(common.source_rows(spark, data_dir))


def report_failed_rules(validation: DataFrame) -> DataFrame:
    """Materialize a validation result and print each failed rule.

    The result has eight rows per file, so it is checkpointed (to the
    session's reliable checkpoint folder) and the failures printed from it
    without evaluating the suite twice.
    """
    done = validation.checkpoint(eager=True)
    for row in (
        done.where(~F.col("success"))
        .select("file_name", "rule", "column_name", "share", "mostly")
        .orderBy("file_name", "rule")
        .toLocalIterator()
    ):
        msg = (
            f"FAILED {row.file_name}: {row.rule} on {row.column_name} "
            f"(share {row.share}, needs {row.mostly})"
        )
        log.warning(msg)
        print(msg)
    return done


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight raw rules for every landed file; failures are printed."""
    return report_failed_rules(quality.raw_file_validation(_landed(spark, data_dir)))


def file_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules run and passed, percent and verdict per landed file."""
    return quality.file_suite_summary(quality.raw_file_validation(_landed(spark, data_dir)))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the landed files may be loaded; the gated load stops on a gate that fails."""
    summary = quality.file_suite_summary(quality.raw_file_validation(_landed(spark, data_dir)))
    return quality.quality_gate(summary)


DEFAULT_COLUMN_RULE = Rule("passengers_1_to_9", "passenger_count", "between", 1, 9, mostly=0.95)


def column_rule_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "trip_records",
    rule: Rule = DEFAULT_COLUMN_RULE,
) -> DataFrame:
    """One rule over one trip table, with its tolerance."""
    layouts = dict(TRIP_TABLES)
    rows = read_layout(spark, common.table_path(data_dir, table), layouts[table])
    return quality.column_rule_check(rows, rule)


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine data tests of the staged trips."""
    return quality.model_tests(common.staged(spark, data_dir))


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips failing a model test that cleaning does not enforce."""
    return quality.model_test_failures(common.staged(spark, data_dir))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows landed more than once, with their copies."""
    return profiling.repeated_raw_rows(common.source_rows(spark, data_dir))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, pickup span, NULLs and repeats per landed file."""
    return profiling.file_profile(common.source_rows(spark, data_dir))


def payment_codes_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment codes per landed file."""
    return profiling.payment_codes_by_file(common.source_rows(spark, data_dir))


def payment_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payment code per landed file."""
    return profiling.payment_counts_by_file(common.source_rows(spark, data_dir))


def layout_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two stored trip layouts compared column by column."""
    first, second = (
        spark.read.parquet(common.table_path(data_dir, name)).schema for name, _ in TRIP_TABLES
    )
    return profiling.layout_differences(spark, first, second)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed in a file of another month than their pickup."""
    return summaries.late_arrivals(common.source_rows(spark, data_dir))


def landed_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip files ready to load, from the landing log."""
    return landing.landed_trip_files(common.landed_log(spark, data_dir))
