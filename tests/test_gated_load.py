"""The gated load: held files, later arrivals, and what is stored of each month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareway.operators import analytics, summaries
from fareway.operators.cleaning import DEFAULT_RANGE, clean_trips, staged_trips
from fareway.plans import refresh
from fareway.plans.lake import Lake
from fareway.plans.warehouse import register_table
from fareway.sources.trips import read_trip_tables, trip_table_sources
from fareway.tasks import common, layers


def _clean_by_file(spark, folder: str) -> dict[str, int]:
    rows = clean_trips(read_trip_tables(spark, folder), DEFAULT_RANGE).groupBy("file_name").count().collect()
    return {r.file_name: r["count"] for r in rows}


def test_held_files_arrive_in_full_once_they_pass(spark, data_root, scratch, monkeypatch):
    folder, lake = f"{data_root}/sf0.001", Lake(f"{scratch}/lake")
    expected = _clean_by_file(spark, folder)
    judge = refresh.quality.raw_file_validation
    held = "yellow_tripdata_2023-04.parquet"
    # Made up for the test: only this file fails, whatever the sample's own faults are.
    monkeypatch.setattr(refresh.quality, "raw_file_validation", lambda rows: judge(rows).withColumn("success", F.col("file_name") != held))
    run = lambda on_failure="hold": refresh.gated_load(spark, trip_table_sources(folder), lake, common.load_marks(spark, folder), on_failure=on_failure)
    stored = lambda: {r.file_name: r["count"] for r in spark.read.parquet(lake.silver).groupBy("file_name").count().collect()}
    with pytest.raises(refresh.QualityGateError):
        run("stop")
    for _ in range(2):
        run()
        assert stored() == {f: n for f, n in expected.items() if f != held}
    assert [r.file_name for r in spark.read.parquet(lake.path("held_files")).collect()] == [held]
    monkeypatch.setattr(refresh.quality, "raw_file_validation", lambda rows: judge(rows).withColumn("success", F.lit(True)))
    assert run().months
    assert stored() == expected
    assert run("stop").months == []


def test_full_refresh_puts_every_accepted_trip_into_gold(spark, data_root, scratch):
    folder, lake = f"{data_root}/sf0.001", Lake(f"{scratch}/lake")
    layers.full_refresh(spark, folder, lake)
    held = {r.file_name for r in spark.read.parquet(lake.path("held_files")).collect()}
    expected = sum(n for f, n in _clean_by_file(spark, folder).items() if f not in held)
    facts = spark.read.parquet(lake.gold("fct_trips"))
    assert facts.count() == expected

    # Reports read the published tables, and say what the trips behind them say.
    hourly = summaries.hourly_stats(staged_trips(facts))
    models = {"facts": facts, "daily": summaries.daily_summary(hourly), "peaks": summaries.peak_hours(summaries.hourly_demand(hourly))}
    tables = {"facts": "fct_trips", "daily": "fct_daily_summary", "peaks": "fct_peak_hours"}
    for name, (report, model) in refresh.REPORTS.items():
        published = refresh.published_report(spark, name)
        assert all(f"/{tables[model]}/" in f for f in published.inputFiles())
        for a, b in zip(published.collect(), report(models[model]).collect(), strict=True):
            assert [x if isinstance(x, (str, bool)) else pytest.approx(x, abs=0.011) for x in a] == list(b)


def test_gated_load_reports_each_file(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = _clean_by_file(spark, folder)
    for r in layers.gated_load(spark, folder).collect():
        assert (r.bronze_rows, r.silver_rows) == ((r.source_rows, expected[r.file_name]) if r.passed else (0, 0))
        assert r.passed == (not r.failed_rules)


def test_no_fit_where_distances_or_fares_are_equal(spark):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("id % 400 pickup_hour", "0.1 * (id % 400) x", "id / 7 y")
    flat = analytics.fare_distance_fit(rows.selectExpr("pickup_hour", "x trip_distance", "y fare_amount"))
    assert flat.where("slope is not null or intercept is not null or r2 is not null").count() == 0
    same_fare = analytics.fare_distance_fit(rows.selectExpr("pickup_hour", "y trip_distance", "x fare_amount"))
    assert same_fare.where("slope is null or r2 is not null").count() == 0


def test_bronze_has_few_files_per_month(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake")
    layers.bronze_ingest(spark, f"{data_root}/sf0.01", lake)
    files = spark.read.parquet(lake.bronze).select("pickup_year", "pickup_month", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("pickup_year", "pickup_month").count().agg(F.max("count")).first()[0] <= 3


def test_publishing_replaces_a_managed_table(spark, scratch):
    spark.range(3).write.mode("overwrite").saveAsTable("published_twice")
    spark.range(5).write.parquet(f"{scratch}/new")
    register_table(spark, "published_twice", f"{scratch}/new")
    assert spark.table("published_twice").count() == 5
    spark.sql("DROP TABLE published_twice")
