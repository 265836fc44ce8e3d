"""Declared schemas of the trip feed and of the tables built from it.

Nothing here is inferred from files: the landed layouts and the unified
source-row schema are written out, and every reader casts to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The unified source row: the January-2023 layout's 20 columns in their order,
# then the surcharge the feed added in October 2023.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# Physical layout of the monthly files up to September 2023.
LAYOUT_2023 = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Physical layout from October 2023: narrower vendor, integral counts,
# reordered columns, a renamed airport fee and one more surcharge.
LAYOUT_2023_10 = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Names under which the two layouts are stored in a folder of tables.
TRIP_TABLES = (("trip_records", LAYOUT_2023), ("trip_records_v2", LAYOUT_2023_10))

# Landed monthly trip files are named like this; others (partial downloads,
# other services) are ignored.
TRIP_FILE_GLOB = "yellow_tripdata_*.parquet"

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

LOAD_MARKS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

# Columns derived by cleaning, in output order.
DERIVED_COLUMNS = [
    "trip_duration_minutes",
    "speed_mph",
    "total_amount_per_mile",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "pickup_year",
    "pickup_month",
]

# Silver's per-hour context columns.
HOUR_WINDOW_COLUMNS = ["avg_fare_this_hour", "trip_count_this_hour"]

# The eleven raw columns the trip facts keep.
FACT_RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

# Staging names for the analytics models.
STAGING_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_at",
    "tpep_dropoff_datetime": "dropoff_at",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}


def _field(name: str) -> T.StructField:
    return T.StructField(name, _DERIVED_TYPES[name])


_DERIVED_TYPES = {
    "trip_duration_minutes": T.DoubleType(),
    "speed_mph": T.DoubleType(),
    "total_amount_per_mile": T.DoubleType(),
    "pickup_hour": T.IntegerType(),
    "pickup_day_of_week": T.IntegerType(),
    "is_weekend": T.BooleanType(),
    "pickup_year": T.IntegerType(),
    "pickup_month": T.IntegerType(),
    "avg_fare_this_hour": T.DoubleType(),
    "trip_count_this_hour": T.LongType(),
}

# A silver row: the source row, the derived columns and the hour context.
SILVER_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields) + [_field(n) for n in DERIVED_COLUMNS + HOUR_WINDOW_COLUMNS]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
