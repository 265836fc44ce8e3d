"""Files that are new or sent again: what changes in the layers, and what must not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from fareway.operators.cleaning import DEFAULT_RANGE
from fareway.plans.lake import greatest_value
from tests.rows import trip


def _trip(file_month: int, month: int | None, fare: float = 20.0) -> dict:
    # A made-up trip of half an hour in ``month``, landed in the file of ``file_month``.
    start = None if month is None else dt.datetime(2023, month, 6, 8)
    end = dt.datetime(2023, month or 1, 6, 8, 30)
    name = f"yellow_tripdata_2023-{file_month:02d}.parquet"
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end, fare_amount=fare, total_amount=fare, file_name=name)


def _files(table) -> dict[int, set[str]]:
    found: dict[int, set[str]] = {}
    for month, file in table.select("pickup_month", F.input_file_name()).distinct().collect():
        found.setdefault(month, set()).add(file)
    return found


def test_the_greatest_key_comes_from_the_footers(spark, scratch, monkeypatch):
    path, plans, first = f"{scratch}/facts", [], DataFrame.first
    monkeypatch.setattr(DataFrame, "first", lambda df: plans.append(df._jdf.queryExecution().toString()) or first(df))
    keys = spark.range(7, 30).withColumn("pickup_month", F.when(F.col("id") % 3 > 0, F.col("id") % 3))
    keys.write.partitionBy("pickup_month").parquet(path)
    keys.where("id < 0").drop("pickup_month").write.parquet(f"{path}/pickup_month=5")
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    assert greatest_value(spark, path, "id") == 29
    assert "PushedAggregation: [MAX(id)]" in plans[0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before
    assert greatest_value(spark, f"{path}/pickup_month=5", "id") is None
