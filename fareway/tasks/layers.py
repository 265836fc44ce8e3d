"""Layer tasks: build bronze, silver and gold in a fresh lake and report.

Each task ingests the landed trip tables of ``data_dir`` into a new lake
under the session's checkpoint folder (or the ``lake`` given), runs its job
and returns what the job wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.columns import file_period, month_index
from fareway.operators import cleaning, reconcile, summaries
from fareway.operators.cleaning import DEFAULT_RANGE, LoadRange
from fareway.plans import refresh, silver, watermark
from fareway.plans.bronze import add_lineage, ingest_bronze, read_bronze
from fareway.plans.gold import build_gold
from fareway.plans.lake import Lake
from fareway.plans.warehouse import build_models, publish_gold
from fareway.schema import DERIVED_COLUMNS, FACT_RAW_COLUMNS
from fareway.sources.trips import read_trip_tables, trip_table_sources
from fareway.tasks import common

Month = tuple[int, int]


def _bronze_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows as a plan, without writing them."""
    return add_lineage(read_trip_tables(spark, data_dir, with_source_file=True))


def _ingest(spark: SparkSession, data_dir: str, lake: Lake | None, label: str) -> Lake:
    lake = lake or Lake.fresh(spark, label)
    ingest_bronze(spark, trip_table_sources(data_dir), lake.bronze)
    return lake


def bronze_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild bronze from every landed row and return it."""
    lake = _ingest(spark, data_dir, lake, "bronze")
    return read_bronze(spark, lake.bronze)


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest pickup month in bronze, stray future months included."""
    return reconcile.latest_month(_bronze_plan(spark, data_dir))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, clean rows and percent kept per bronze pickup month."""
    return reconcile.retention(_bronze_plan(spark, data_dir))


def current_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver watermark, when it was last committed and how often."""
    return watermark.current_watermark(common.load_marks(spark, data_dir))


def pending_months(
    spark: SparkSession,
    data_dir: str,
    target: Month = DEFAULT_RANGE.target,
    start: Month = DEFAULT_RANGE.start,
) -> DataFrame:
    """Months after the watermark up to the target that have bronze rows."""
    mark = watermark.watermark_of(common.load_marks(spark, data_dir))
    months = _bronze_plan(spark, data_dir).select("pickup_year", "pickup_month")
    return watermark.pending_months(months, mark, LoadRange(start, target))


def silver_month(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 3, lake: Lake | None = None
) -> DataFrame:
    """Clean and enrich one pickup month and replace it in silver."""
    lake = _ingest(spark, data_dir, lake, "silver-month")
    silver.load_months(spark, lake.bronze, lake.silver, [(year, month)])
    return silver.read_silver(spark, lake.silver, [(year, month)])


def silver_incremental(
    spark: SparkSession,
    data_dir: str,
    target: Month = DEFAULT_RANGE.target,
    start: Month = DEFAULT_RANGE.start,
    lake: Lake | None = None,
) -> DataFrame:
    """Load the months after the stored watermark, then advance it.

    The lake's bookmark starts from the folder's load_marks history.
    """
    lake = _ingest(spark, data_dir, lake, "silver-incremental")
    watermark.copy_marks(common.load_marks(spark, data_dir), lake.load_marks)
    loads = silver.load_incremental(
        spark, lake.bronze, lake.silver, lake.load_marks, LoadRange(start, target)
    )
    return silver.read_silver(spark, lake.silver, [(x.year, x.month) for x in loads])


def silver_full_load(
    spark: SparkSession,
    data_dir: str,
    start: Month = DEFAULT_RANGE.start,
    target: Month = DEFAULT_RANGE.target,
    lake: Lake | None = None,
) -> DataFrame:
    """Rebuild silver for every month of the range, ignoring the watermark."""
    lake = _ingest(spark, data_dir, lake, "silver-full")
    loads = silver.load_full(spark, lake.bronze, lake.silver, lake.load_marks, LoadRange(start, target))
    return silver.read_silver(spark, lake.silver, [(x.year, x.month) for x in loads])


def late_clean_trips(clean: DataFrame) -> DataFrame:
    """Clean trips that landed in a file of a later month than their pickup."""
    file_year, file_month = file_period("file_name")
    return clean.where(
        month_index(file_year, file_month) > month_index("pickup_year", "pickup_month")
    )


def late_month_reload(
    spark: SparkSession, data_dir: str, start: Month = DEFAULT_RANGE.start, lake: Lake | None = None
) -> DataFrame:
    """Reload months at or before the watermark that got clean trips in
    later files; the watermark does not move."""
    lake = _ingest(spark, data_dir, lake, "late-reload")
    mark = watermark.watermark_of(common.load_marks(spark, data_dir))
    if mark is None:
        return spark.createDataFrame(
            [], "year int, month int, late_clean_rows bigint, clean_rows bigint"
        )
    window = LoadRange(start, mark)
    late = (
        late_clean_trips(cleaning.clean_trips(read_bronze(spark, lake.bronze), window))
        .groupBy("pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("late_clean_rows"))
        .checkpoint(eager=True)
    )
    months = [(r.pickup_year, r.pickup_month) for r in late.collect()]
    loads = silver.load_months(spark, lake.bronze, lake.silver, months)
    reloaded = spark.createDataFrame(
        [(x.year, x.month, x.clean_rows) for x in loads],
        "pickup_year int, pickup_month int, clean_rows bigint",
    )
    return (
        late.join(reloaded, ["pickup_year", "pickup_month"])
        .select(
            F.col("pickup_year").alias("year"),
            F.col("pickup_month").alias("month"),
            "late_clean_rows",
            "clean_rows",
        )
        .orderBy("year", "month")
    )


def _full_load(spark: SparkSession, data_dir: str, label: str, lake: Lake | None = None) -> Lake:
    lake = _ingest(spark, data_dir, lake, label)
    silver.load_full(spark, lake.bronze, lake.silver, lake.load_marks, DEFAULT_RANGE)
    build_gold(spark, silver.read_silver(spark, lake.silver), lake)
    return lake


def gold_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Full load, then rebuild the four gold tables; returns the trip facts."""
    lake = _full_load(spark, data_dir, "gold", lake)
    return spark.read.parquet(lake.gold("fct_trips")).select("trip_id", *FACT_RAW_COLUMNS, *DERIVED_COLUMNS)


def warehouse_publish(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build gold and publish it into the catalog namespace ``gold``."""
    lake = _full_load(spark, data_dir, "publish", lake)
    return publish_gold(spark, lake)


def model_build(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build gold, publish it and build the analytics models over it."""
    lake = _full_load(spark, data_dir, "models", lake)
    publish_gold(spark, lake)
    return build_models(spark, lake)


def layer_reconciliation(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Row counts per month of 2023 across the stored layers of a full load."""
    lake = _full_load(spark, data_dir, "reconcile", lake)
    facts = spark.read.parquet(lake.gold("fct_trips"))
    daily = summaries.daily_summary(summaries.hourly_stats(cleaning.staged_trips(facts)))
    return reconcile.layer_reconciliation(
        reconcile.month_spine(spark, DEFAULT_RANGE),
        read_bronze(spark, lake.bronze),
        spark.read.parquet(lake.silver),
        facts,
        spark.read.parquet(lake.gold("fct_hourly_summary")),
        daily,
    )


def quarantine_rows(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write every dropped source row with its reason to the quarantine table."""
    lake = lake or Lake.fresh(spark, "quarantine")
    rejected = cleaning.quarantine_rows(common.source_rows(spark, data_dir))
    # Brought together by reason first: a few files each, not one per task.
    rejected.hint("rebalance", "reject_reason").write.mode("overwrite").partitionBy("reject_reason").parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped rows per landed file and reason, against the file's rows.

    One pass: rows are counted per file and reason (clean rows under a NULL
    reason), and each file's total comes from a window over that small
    result.
    """
    reason = cleaning.reject_reason(DEFAULT_RANGE)
    per_reason = (
        common.source_rows(spark, data_dir)
        .groupBy("file_name", reason.alias("reject_reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    file_rows = F.sum("rows").over(Window.partitionBy("file_name"))
    return (
        per_reason.withColumn("file_rows", file_rows)
        .where(F.col("reject_reason").isNotNull())
        .select(
            "file_name",
            "reject_reason",
            F.col("rows").alias("rejected_rows"),
            "file_rows",
            (F.lit(100.0) * F.col("rows") / F.col("file_rows")).alias("reject_pct"),
        )
    )


def full_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, on_failure: str = "hold"
) -> DataFrame:
    """Run the whole chain on a fresh lake seeded with the folder's bookmark
    history; returns the run log. See ``fareway.plans.refresh``."""
    lake = lake or Lake.fresh(spark, "refresh")
    return refresh.full_refresh(
        spark,
        trip_table_sources(data_dir),
        lake,
        marks=common.load_marks(spark, data_dir),
        on_failure=on_failure,
    )


def gated_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, on_failure: str = "hold"
) -> DataFrame:
    """Validate all landed files, load those that pass and hold the others.

    One row per file: its verdict and failed rules, its source rows, and its
    rows in bronze and silver afterwards.
    """
    lake = lake or Lake.fresh(spark, "gated-load")
    load = refresh.gated_load(spark, trip_table_sources(data_dir), lake, on_failure=on_failure)

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))

    return (
        load.files.select("file_name", "passed", "failed_rules")
        .join(rows(common.source_rows(spark, data_dir), "source_rows"), "file_name")
        .join(rows(read_bronze(spark, lake.bronze), "bronze_rows"), "file_name", "left")
        .join(rows(silver.read_silver(spark, lake.silver), "silver_rows"), "file_name", "left")
        .fillna(0, ["bronze_rows", "silver_rows"])
    )
