"""The whole chain in one run: validate, bronze, incremental silver, gold,
publish, models, model tests and reports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators import quality, reports
from fareway.operators.cleaning import DEFAULT_RANGE, LoadRange
from fareway.plans import silver, watermark
from fareway.plans.bronze import bronze_rows, write_bronze
from fareway.plans.corrections import months_changed, swap_months
from fareway.plans.gold import build_gold
from fareway.plans.lake import Lake, read_if_exists
from fareway.plans.warehouse import ANALYTICS_DB, GOLD_DB, build_models, publish_gold
from fareway.schema import TRIP_FILE_GLOB
from fareway.sources.trips import file_versions, landed_rows, read_trips

RUN_LOG = "step string, status string, rows bigint, detail string"

# Report name -> (report, the model it reads).
REPORTS = {
    "overview_totals": (reports.overview_totals, "daily"),
    "monthly_overview": (reports.monthly_overview, "daily"),
    "day_type_summary": (reports.day_type_summary, "daily"),
    "weekday_peaks": (reports.weekday_peaks, "peaks"),
    "weekend_peaks": (reports.weekend_peaks, "peaks"),
    "peak_fare_comparison": (reports.peak_fare_comparison, "peaks"),
    "monthly_revenue": (reports.monthly_revenue, "daily"),
    "revenue_by_weekday": (reports.revenue_by_weekday, "daily"),
    "speed_by_hour": (reports.speed_by_hour, "facts"),
    "speed_by_weekday": (reports.speed_by_weekday, "daily"),
    "payment_summary": (reports.payment_summary, "facts"),
    "card_tips_by_hour": (reports.card_tips_by_hour, "facts"),
    "passenger_summary": (reports.passenger_summary, "facts"),
    "solo_vs_group": (reports.solo_vs_group, "facts"),
}

# Model -> the published table that holds it.
REPORT_TABLES = {
    "daily": f"{ANALYTICS_DB}.fct_daily_summary",
    "peaks": f"{ANALYTICS_DB}.fct_peak_hours",
    "facts": f"{GOLD_DB}.fct_trips",
}


def published_report(spark: SparkSession, name: str) -> DataFrame:
    """The report ``name`` from the tables that the last refresh published.

    Reports on days, months and peak hours read a mart of a few rows per
    month; only those that need single trips scan the trip facts.
    """
    report, model = REPORTS[name]
    return report(spark.table(REPORT_TABLES[model]))


class QualityGateError(RuntimeError):
    """The landed files failed validation and the run was told to stop."""


@dataclass(frozen=True)
class Load:
    """What a gated load did: each file's verdict, the rows of the files it loaded and the months it wrote."""

    files: DataFrame
    failed: list[str]
    files_checked: int
    bronze_rows: int
    months: list[silver.MonthLoad]


def gated_load(
    spark: SparkSession,
    sources: Sequence[tuple[str, T.StructType]],
    lake: Lake,
    marks: DataFrame | None = None,
    load_range: LoadRange = DEFAULT_RANGE,
    on_failure: str = "stop",
    pattern: str = TRIP_FILE_GLOB,
) -> Load:
    """Validate every landed file, then load bronze and silver.

    With ``on_failure="stop"``, any failing file raises ``QualityGateError``
    before anything is written. With "hold", failing files are held back, with
    their failed rules in the lake's ``held_files`` table, and the others are
    loaded. Without any file the run fails either way. ``marks`` starts the
    bookmark history of a lake that has none.

    Silver ends up with every clean trip of the accepted files. A held file's
    trips arrive with the first run that accepts it, whatever was loaded since:
    months at or before the bookmark are loaded again if the file changes them,
    and the bookmark doesn't move past a held file's month.

    The lake's ``loaded_files`` table keeps the verdict of each loaded file and
    when that file was written. Later runs read only files that are new, were
    written again or are held, and only the months these touch. Files that have
    left the landing folder stay loaded.
    """
    if on_failure not in ("stop", "hold"):
        raise ValueError("on_failure must be 'stop' or 'hold'")
    versions = file_versions(spark, sources, pattern).checkpoint(eager=True)
    loaded = read_if_exists(spark, lake.path("loaded_files"))
    landed = landed_rows(read_trips(spark, sources), pattern)
    if loaded is not None:
        loaded = loaded.join(versions, ["file_name", "written_at"], "left_semi").checkpoint(eager=True)
        due = [r.file_name for r in versions.join(loaded, "file_name", "left_anti").collect()]
        landed = landed.where(F.col("file_name").isin(*due))
    validation = quality.raw_file_validation(landed).checkpoint(eager=True)
    for r in validation.where(~F.col("success")).orderBy("file_name", "rule").collect():
        print(f"FAILED {r.file_name}: {r.rule} on {r.column_name} (share {r.share}, needs {r.mostly})")
    files = quality.file_suite_summary(validation).join(versions, "file_name")
    if loaded is not None:
        files = files.unionByName(loaded)
    files = files.checkpoint(eager=True)
    gate = quality.quality_gate(files).first()
    failed = list(gate.failed_files)
    if not gate.files_checked or (failed and on_failure == "stop"):
        raise QualityGateError(f"quality gate failed; files checked: {gate.files_checked}, failing: {failed}")

    files.where(~F.col("passed")).select("file_name", "failed_rules").write.mode("overwrite").parquet(lake.path("held_files"))
    rows = bronze_rows(spark, sources, pattern).where(~F.col("file_name").isin(*failed))
    if marks is not None and read_if_exists(spark, lake.load_marks) is None:
        watermark.copy_marks(marks, lake.load_marks)
    if loaded is None:
        written = write_bronze(rows, lake.bronze)
        stored = read_if_exists(spark, lake.load_marks)
        mark = None if stored is None else watermark.watermark_of(stored)
        behind = [m for m in silver.months_behind(spark, lake.bronze, lake.silver, load_range) if mark and m <= mark]
        loads = silver.load_months(spark, lake.bronze, lake.silver, behind)
    else:
        rows = rows.where(F.col("file_name").isin(*due))
        written = rows.count()
        changed = [m for m, differs in months_changed(spark, lake, rows, due).items() if differs] if due else []
        loads = swap_months(spark, lake, rows, due, changed, load_range)
    missing = [(int(m[1]), int(m[2])) for m in (re.search(r"(\d{4})-(\d{2})", name) for name in failed) if m]
    loads += silver.load_incremental(spark, lake.bronze, lake.silver, lake.load_marks, load_range, missing)
    files.where("passed").write.mode("overwrite").parquet(lake.path("loaded_files"))
    return Load(files, failed, int(gate.files_checked), written, loads)


def full_refresh(
    spark: SparkSession,
    sources: Sequence[tuple[str, T.StructType]],
    lake: Lake,
    marks: DataFrame | None = None,
    load_range: LoadRange = DEFAULT_RANGE,
    on_failure: str = "hold",
    pattern: str = TRIP_FILE_GLOB,
) -> DataFrame:
    """Run every step and return a log with one row per step; see ``gated_load`` for the first three."""
    load = gated_load(spark, sources, lake, marks, load_range, on_failure, pattern)
    held = "failed files: " + ", ".join(load.failed) if load.failed else "all files passed"
    months = ", ".join(f"{x.year}-{x.month:02d}" for x in load.months)
    log: list[tuple[str, str, int | None, str]] = [
        ("validate", "failed" if load.failed else "passed", load.files_checked, held),
        ("bronze", "done", load.bronze_rows, f"held back: {len(load.failed)} files"),
        ("silver", "done" if months else "up to date", sum(x.clean_rows for x in load.months), months or "no pending months"),
    ]

    counts = build_gold(spark, silver.read_silver(spark, lake.silver), lake)
    log.append(("gold", "done", counts["fct_trips"], f"hourly summary rows: {counts['fct_hourly_summary']}"))

    for r in publish_gold(spark, lake).collect():
        log.append((f"publish {GOLD_DB}.{r.table_name}", "done", int(r.row_count), ""))
    for r in build_models(spark, lake).collect():
        log.append((f"model {ANALYTICS_DB}.{r.model_name}", "done", int(r.row_count), r.materialization))

    tests = quality.model_tests(spark.table(f"{ANALYTICS_DB}.stg_trips")).collect()
    for t in tests:
        if not t.passed:
            print(f"MODEL TEST FAILED {t.test_name} on {t.column_name}: {t.failing_rows} rows")
    bad = [t.test_name for t in tests if not t.passed]
    log.append(("model tests", "failed" if bad else "passed", sum(int(t.failing_rows) for t in tests), ", ".join(bad)))

    for name in REPORTS:
        path = lake.path("reports", name)
        published_report(spark, name).coalesce(1).write.mode("overwrite").parquet(path)
        log.append((f"report {name}", "done", spark.read.parquet(path).count(), path))

    return spark.createDataFrame(log, RUN_LOG)
