"""Shared building blocks of the tasks: the chain from source rows to marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import cleaning, summaries
from fareway.operators.cleaning import DEFAULT_RANGE, LoadRange
from fareway.sources.landing import read_landed_files, read_load_marks
from fareway.sources.trips import read_trip_tables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_tables(spark, data_dir)


def landed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_files(spark, table_path(data_dir, "landed_files"))


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_load_marks(spark, table_path(data_dir, "load_marks"))


def clean(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return cleaning.clean_trips(source_rows(spark, data_dir), load_range)


def facts(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return cleaning.trip_facts(clean(spark, data_dir, load_range))


def staged(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return cleaning.staged_trips(facts(spark, data_dir, load_range))


def hourly(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return summaries.hourly_stats(staged(spark, data_dir, load_range))


def daily(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return summaries.daily_summary(hourly(spark, data_dir, load_range))


def demand(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return summaries.hourly_demand(hourly(spark, data_dir, load_range))


def peaks(spark: SparkSession, data_dir: str, load_range: LoadRange = DEFAULT_RANGE) -> DataFrame:
    return summaries.peak_hours(demand(spark, data_dir, load_range))
