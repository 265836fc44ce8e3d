"""Small hand-built trip rows for boundary tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareway.schema import SOURCE_SCHEMA

# A made-up base trip: Monday 2023-02-06 08:00-08:30, 6 miles, fare 20, tip 4.
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2023, 2, 6, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2023, 2, 6, 8, 30, 0),
    "passenger_count": 1.0,
    "trip_distance": 6.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 27.0,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "file_name": "yellow_tripdata_2023-02.parquet",
    "cbd_congestion_fee": None,
}


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in SOURCE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SOURCE_SCHEMA)
