"""Trips prepared for the public: no row tells of a single ride."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.schema import SOURCE_COLUMNS

MIN_TRIPS = 10
PLACES = ["pickup_date", "pickup_hour", "PULocationID", "DOLocationID"]
#: What is told of a group of trips, from the finest level to the coarsest.
LEVELS = [PLACES, PLACES[:3], ["pickup_date", "PULocationID"], ["pickup_date"]]


def public_trip_release(clean: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Groups of at least ``min_trips`` trips, each as finely described as its size allows.

    Groups too small for one level are put together at the next, which knows
    less of them: first without the dropoff location, then without the hour,
    then without any location. What is too small even per date is withheld.
    Columns that a level doesn't tell are NULL. Exact repeats count as one trip.
    Trips are read once; every level works on the sums of the one before.
    """
    trips = clean.select(*SOURCE_COLUMNS).distinct()
    pickup = F.col("tpep_pickup_datetime")
    left = trips.select(
        F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour"), *PLACES[2:],
        F.lit(1).cast("long").alias("trips"), F.col("fare_amount").alias("fare"), F.col("trip_distance").alias("distance"),
    )
    types, released = {f.name: f.dataType for f in left.schema}, []
    for level in LEVELS:
        groups = left.groupBy(*level).agg(*(F.sum(c).alias(c) for c in ("trips", "fare", "distance"))).checkpoint(eager=True)
        told = [(F.col(c) if c in level else F.lit(None).cast(types[c])).alias(c) for c in PLACES]
        released.append(groups.where(F.col("trips") >= min_trips).select(*told, "trips", (F.col("fare") / F.col("trips")).alias("avg_fare"), (F.col("distance") / F.col("trips")).alias("avg_distance")))
        left = groups.where(F.col("trips") < min_trips)
    return reduce(DataFrame.unionByName, released)
