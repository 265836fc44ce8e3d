"""Bronze, silver and gold jobs: laws of incremental loading and storage."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fareway.plans.bronze import bronze_rows, ingest_bronze, read_bronze
from fareway.schema import LAYOUT_2023, LAYOUT_2023_10, TRIP_TABLES
from fareway.sources.trips import read_trips, trip_table_sources
from fareway.tasks import layers

T = dt.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.drop("avg_fare_this_hour").collect())


def _write_layout(path, rows, layout):
    names = [f.name for f in layout.fields]
    cols = {n: [r.get(n) for r in rows] for n in names}
    types = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
    }
    schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in layout.fields])
    pq.write_table(pa.table(cols, schema=schema), path)


def _made_up_trip(**kw):
    # A made-up trip for the storage tests.
    base = {
        "VendorID": 1, "tpep_pickup_datetime": T(2023, 3, 6, 8), "tpep_dropoff_datetime": T(2023, 3, 6, 8, 30),
        "passenger_count": 1, "trip_distance": 3.0, "RatecodeID": 1, "store_and_fwd_flag": "N",
        "PULocationID": 1, "DOLocationID": 2, "payment_type": 1, "fare_amount": 15.0, "extra": 0.0,
        "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0,
        "total_amount": 19.0, "congestion_surcharge": 0.0, "airport_fee": 0.0, "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.75, "file_name": "yellow_tripdata_2023-03.parquet",
    }
    base.update(kw)
    return base


def test_both_layouts_read_as_one_schema(spark, scratch):
    a, b = f"{scratch}/a.parquet", f"{scratch}/b.parquet"
    _write_layout(a, [_made_up_trip(passenger_count=2.0, trip_distance=float("nan"))], LAYOUT_2023)
    _write_layout(b, [_made_up_trip(VendorID=7, passenger_count=3, Airport_fee=1.75)], LAYOUT_2023_10)
    rows = read_trips(spark, [(a, LAYOUT_2023), (b, LAYOUT_2023_10)]).orderBy("VendorID").collect()
    assert [r.VendorID for r in rows] == [1, 7]
    assert [r.passenger_count for r in rows] == [2.0, 3.0]
    assert rows[0].trip_distance is None
    assert rows[0].cbd_congestion_fee is None and rows[1].cbd_congestion_fee == 0.75
    assert rows[1].airport_fee == 1.75


def test_layer_counts_reconcile(spark, data_root):
    rows = layers.layer_reconciliation(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 12 and all(r.consistent for r in rows)


def test_gold_tables_publish_and_models_build(spark, data_root):
    out = {r.model_name: r.row_count for r in layers.model_build(spark, f"{data_root}/sf0.001").collect()}
    assert out["fct_peak_hours"] == 10
    assert spark.table("gold.dim_time").count() == 24
    assert spark.table("analytics.stg_trips").count() == out["stg_trips"]
    ids = spark.table("gold.fct_trips").select("trip_id")
    assert ids.distinct().count() == ids.count() and ids.where("trip_id IS NULL").count() == 0


def test_trip_tables_are_declared(spark):
    assert [n for n, _ in TRIP_TABLES] == ["trip_records", "trip_records_v2"]


def test_bronze_holds_every_row_with_strays_of_a_month_together(spark, data_root, scratch):
    sources = trip_table_sources(f"{data_root}/odd")
    expected = bronze_rows(spark, sources).drop("ingested_at")
    assert ingest_bronze(spark, sources, f"{scratch}/bronze") == expected.count()
    stored = read_bronze(spark, f"{scratch}/bronze")
    assert stored.columns == bronze_rows(spark, sources).columns
    assert stored.drop("ingested_at").exceptAll(expected).isEmpty()
    assert stored.select("ingested_at").distinct().count() == 1


def test_results_are_the_same_in_another_time_zone(spark, data_root):
    from fareway.tasks import reports

    queries = (reports.cabs_needed_by_location, reports.double_reported_trips, reports.monthly_overview, reports.vendor_feed_gaps, reports.file_wait_times)
    read = lambda: [sorted(map(str, q(spark, f"{data_root}/odd").collect())) for q in queries]
    zone, here = spark.conf.get("spark.sql.session.timeZone"), read()
    try:
        # A zone whose clocks change in March and November.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert read() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
