"""Streaming jobs over a landing folder of made-up monthly files."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareway.operators.cleaning import clean_trips
from fareway.operators.summaries import hourly_summary
from fareway.schema import LAYOUT_2023, LAYOUT_2023_10
from fareway.sources.trips import conform
from fareway.streaming import jobs
from fareway.streaming.sources import file_layout, landed_stream
from tests.compare import assert_same_rows

T = dt.datetime
_PA = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def _land(folder, month: int, n: int, layout, late: int = 0):
    # Made-up trips of one monthly file; ``late`` of them picked up a month earlier.
    layout = file_layout(layout)
    rows = []
    for i in range(n):
        m = month - 1 if i < late else month
        rows.append({
            "VendorID": 1 + i % 2, "tpep_pickup_datetime": T(2023, m, 1 + i % 27, i % 24, 5),
            "tpep_dropoff_datetime": T(2023, m, 1 + i % 27, i % 24, 25), "passenger_count": 1 + i % 3,
            "trip_distance": 1.0 + i % 7, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 1 + i % 5,
            "DOLocationID": 2, "payment_type": 1 + i % 4, "fare_amount": 5.0 + i, "extra": 0.0, "mta_tax": 0.5,
            "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 8.0 + i,
            "congestion_surcharge": 0.0, "airport_fee": 0.0, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75,
        })
    table = pa.table({f.name: [r[f.name] for r in rows] for f in layout.fields},
                     schema=pa.schema([(f.name, _PA[f.dataType.simpleString()]) for f in layout.fields]))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"yellow_tripdata_2023-{month:02d}.parquet")


def _landing(tmp_path):
    v1, v2 = tmp_path / "landing" / "v1", tmp_path / "landing" / "v2"
    for m in (2, 3, 4):
        _land(v1, m, 30, LAYOUT_2023, late=3)
    _land(v2, 10, 25, LAYOUT_2023_10, late=4)
    (v1 / "yellow_tripdata_2023-05.parquet.download").write_bytes(b"partial")
    return [(str(v1), LAYOUT_2023), (str(v2), LAYOUT_2023_10)]


def _batch_rows(spark, layouts):
    frames = []
    for path, layout in layouts:
        raw = spark.read.schema(file_layout(layout)).option("pathGlobFilter", "yellow_tripdata_*.parquet").parquet(path)
        frames.append(conform(raw.withColumn("file_name", F.col("_metadata.file_name"))))
    return frames[0].unionByName(frames[1])


def test_bronze_stream_takes_each_file_once_across_restarts(spark, tmp_path):
    layouts = _landing(tmp_path)
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    jobs.stream_bronze(spark, layouts, bronze, ckpt, max_files_per_trigger=1)
    first = spark.read.parquet(bronze).count()
    assert first == 3 * 30 + 25
    # A file lands later; the restarted stream takes only it.
    _land(tmp_path / "landing" / "v1", 6, 11, LAYOUT_2023)
    jobs.stream_bronze(spark, layouts, bronze, ckpt)
    jobs.stream_bronze(spark, layouts, bronze, ckpt)
    out = spark.read.parquet(bronze)
    assert out.count() == first + 11
    assert out.where(~F.col("source_file").endswith(F.col("file_name"))).count() == 0


def test_streamed_summary_updates_late_months_without_double_counting(spark, tmp_path):
    layouts = _landing(tmp_path)
    out, ckpt = str(tmp_path / "summary"), str(tmp_path / "ckpt")
    jobs.stream_hourly_summary(spark, layouts, out, ckpt, max_files_per_trigger=1)
    jobs.stream_hourly_summary(spark, layouts, out, ckpt)
    expected = hourly_summary(clean_trips(_batch_rows(spark, layouts)))
    assert_same_rows(jobs.read_summary(spark, out), expected.columns, [tuple(r) for r in expected.collect()])


def test_stream_reads_both_layouts(spark, tmp_path):
    layouts = _landing(tmp_path)
    assert landed_stream(spark, layouts).isStreaming


def test_a_file_in_parts_is_one_file(spark, tmp_path):
    layouts = _landing(tmp_path)
    folder = tmp_path / "landing" / "v1"
    name = "yellow_tripdata_2023-03"
    whole = pq.read_table(folder / f"{name}.parquet")
    (folder / f"{name}.parquet").unlink()
    for i in range(3):
        pq.write_table(whole.slice(10 * i, 10), folder / f"{name}.part-{i}.parquet")
    results, bronze = str(tmp_path / "validation"), str(tmp_path / "bronze")
    jobs.stream_validation(spark, layouts, results, str(tmp_path / "ckpt"))
    found = jobs.read_validation(spark, results).where(F.col("file_name") == f"{name}.parquet").collect()
    assert found and {r.checked_rows for r in found} == {30}
    jobs.stream_bronze(spark, layouts, bronze, str(tmp_path / "ckpt2"), max_files_per_trigger=1)
    rows = spark.read.parquet(bronze).where(F.col("file_name") == f"{name}.parquet")
    assert rows.count() == 30 and rows.where(~F.col("source_file").endswith(f"/{name}.parquet")).isEmpty()


def test_summary_state_has_as_many_partitions_however_large_the_shuffles(spark, tmp_path):
    layouts = _landing(tmp_path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        jobs.stream_hourly_summary(spark, layouts, str(tmp_path / "summary"), str(tmp_path / "ckpt"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == jobs.SUMMARY_PARTITIONS
