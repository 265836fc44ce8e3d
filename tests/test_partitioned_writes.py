"""Writes by month take a task's rows as they come, however many there are."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fareway.operators.cleaning import DEFAULT_RANGE
from fareway.plans.bronze import add_lineage, write_bronze
from fareway.plans.lake import OPEN_PARTITIONS, Lake, open_partitions
from fareway.schema import LAYOUT_2023
from fareway.streaming import jobs
from tests.rows import frame, trip

FILE = "yellow_tripdata_2023-02.parquet"


@pytest.fixture()
def kept_open(monkeypatch) -> dict[str, int]:
    """How many partitions a task could keep open in the last write to each folder."""
    seen: dict[str, int] = {}

    def noting(plain):
        def write(self, path=None, *args, **options):
            seen[Path(path or "").name] = int(self._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            return plain(self, path, *args, **options) if path else plain(self, *args, **options)

        return write

    monkeypatch.setattr(DataFrameWriter, "parquet", noting(DataFrameWriter.parquet))
    monkeypatch.setattr(DataStreamWriter, "start", noting(DataStreamWriter.start))
    return seen


def _bronze(spark, lake: Lake, copies: int = 2) -> None:
    write_bronze(add_lineage(frame(spark, [trip()] * copies).withColumn("source_file", F.lit(FILE))), lake.bronze)


def test_open_partitions_needs_no_sort(spark, scratch):
    spark.sql(f"CREATE TABLE by_month (n LONG, month INT) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/by_month'")
    try:
        plan = lambda: spark.sql("EXPLAIN INSERT INTO by_month SELECT id, CAST(id % 12 AS INT) FROM range(99)").first()[0]
        assert "Sort [" in plan()
        with open_partitions(spark):
            assert "Sort [" not in plan()
        assert "Sort [" in plan()
    finally:
        spark.sql("DROP TABLE by_month")


def test_rows_of_more_partitions_than_can_stay_open_are_all_written(spark, scratch):
    rows = spark.range(0, 3 * OPEN_PARTITIONS, 1, 1).withColumn("part", F.col("id") % (OPEN_PARTITIONS + 20))
    with open_partitions(spark):
        rows.write.partitionBy("part").parquet(f"{scratch}/many")
    stored = spark.read.parquet(f"{scratch}/many").select("id", F.col("part").cast("long"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_bronze_is_written_unsorted(spark, scratch, kept_open):
    _bronze(spark, Lake(scratch))
    assert kept_open["bronze"] == OPEN_PARTITIONS


def test_streamed_bronze_is_written_unsorted(spark, scratch, kept_open):
    landing = f"{scratch}/landing"
    frame(spark, [trip()]).select(*[c for c in LAYOUT_2023.names if c != "file_name"]).coalesce(1).write.parquet(landing)
    jobs.stream_bronze(spark, [(landing, LAYOUT_2023)], f"{scratch}/bronze", f"{scratch}/ckpt", pattern="*.parquet")
    assert kept_open[""] == OPEN_PARTITIONS
    assert spark.read.parquet(f"{scratch}/bronze").count() == 1
