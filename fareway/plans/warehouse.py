"""Catalog publishing and the analytics models.

Gold and mart tables are registered in the session catalog as external
tables over the folders written by this run: publishing copies no data, and
replacing a published table only swaps the catalog entry. Staging and the
hourly statistics are views; the two marts are stored tables rebuilt in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.summaries import daily_summary, hourly_demand, hourly_stats_sql, peak_hours
from fareway.plans.gold import GOLD_TABLES
from fareway.plans.lake import Lake, read_if_exists
from fareway.schema import DERIVED_COLUMNS, FACT_RAW_COLUMNS, STAGING_RENAMES

GOLD_DB = "gold"
ANALYTICS_DB = "analytics"


def ensure_namespaces(spark: SparkSession, lake: Lake) -> None:
    for db in (GOLD_DB, ANALYTICS_DB):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.path('catalog', db + '.db')}'")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path``.

    An existing table or view of that name is replaced. An external table's
    files are left alone; a managed table's rows go with its entry.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        # The catalog tracks partitions of file tables; register the ones on disk.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _counts(spark: SparkSession, entries: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    frames = []
    for name, df, kind in entries:
        cols = [F.lit(name).alias("name")]
        if kind is not None:
            cols.append(F.lit(kind).alias("materialization"))
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(*cols, "row_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register the gold tables as ``gold.<table>``; one row per published
    table with its row count. Tables whose folder is absent are skipped."""
    ensure_namespaces(spark, lake)
    published = []
    for table in GOLD_TABLES:
        if read_if_exists(spark, lake.gold(table)) is None:
            continue
        name = f"{GOLD_DB}.{table}"
        register_table(spark, name, lake.gold(table))
        published.append((table, spark.table(name), None))
    if not published:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return _counts(spark, published).withColumnRenamed("name", "table_name")


def _staging_sql(fact_table: str) -> str:
    renamed = [f"{c} AS {STAGING_RENAMES[c]}" if c in STAGING_RENAMES else c for c in (*FACT_RAW_COLUMNS, *DERIVED_COLUMNS)]
    cols = ["trip_id", *renamed]
    return f"SELECT {', '.join(cols)} FROM {fact_table}"


def build_models(spark: SparkSession, lake: Lake, fact_table: str = f"{GOLD_DB}.fct_trips") -> DataFrame:
    """Build staging and hourly statistics as views and the daily summary
    and peak hours as tables, in dependency order; one row per model."""
    ensure_namespaces(spark, lake)
    stg, hourly = f"{ANALYTICS_DB}.stg_trips", f"{ANALYTICS_DB}.int_hourly_stats"
    spark.sql(f"CREATE OR REPLACE VIEW {stg} AS {_staging_sql(fact_table)}")
    spark.sql(f"CREATE OR REPLACE VIEW {hourly} AS {hourly_stats_sql(stg)}")
    # The trips are aggregated once, for both marts and the view's row count.
    stats = spark.table(hourly).checkpoint(eager=True)
    marts = {
        "fct_daily_summary": daily_summary(stats),
        "fct_peak_hours": peak_hours(hourly_demand(stats)),
    }
    for table, df in marts.items():
        df.write.mode("overwrite").parquet(lake.analytics(table))
        register_table(spark, f"{ANALYTICS_DB}.{table}", lake.analytics(table))
    entries = [
        ("stg_trips", spark.table(stg), "view"),
        ("int_hourly_stats", stats, "view"),
        *[(t, spark.table(f"{ANALYTICS_DB}.{t}"), "table") for t in marts],
    ]
    return _counts(spark, entries).withColumnRenamed("name", "model_name")
