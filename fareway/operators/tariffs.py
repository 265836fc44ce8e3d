"""What the meters charge: base fare, price per mile and price per minute, recovered from the trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_FARE, MAX_MILES = 1000, 200
PRICES = ["base_fare", "per_mile", "per_minute"]
#: Errors below this share of the mean error, or below the least error, count as squares.
NEAR, LEAST_ERROR = 0.002, 0.001
#: Each step goes this much further than to the best prices for the present weights, which takes half as many steps.
STRIDE = 1.8
#: A rate code is settled when a step lowers what is minimised by less than this share.
SETTLED = 1e-4


def tariff_fit(clean: DataFrame) -> DataFrame:
    """Per rate code, the three prices with the least mean absolute error over all its trips.

    Absolute errors keep a few odd fares from moving the prices. The least is
    found by weighted least squares, where a trip weighs less the further off
    it is; every step is one aggregate of sums over the trips, which are first
    counted per distinct fare, distance and duration. Trips of more than 1000
    dollars or 200 miles are left out, and trips without a code are a group of
    their own. Where trips don't tell the prices apart, as with a flat fare, the
    smallest ones that fit are given.
    """
    miles, minutes, fare = "trip_distance", "trip_duration_minutes", "fare_amount"
    trips = (
        clean.where((F.col(fare) <= MAX_FARE) & (F.col(miles) <= MAX_MILES)).groupBy("RatecodeID", miles, minutes, fare)
        .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    )
    spark = clean.sparkSession
    terms = [F.lit(1.0), F.col(miles), F.col(minutes)]
    products = {f"p{i}{j}": terms[i] * terms[j] for i in range(3) for j in range(i, 3)} | {f"q{i}": terms[i] * F.col(fare) for i in range(3)}

    def sums(rows: DataFrame, weight: Column, **means: Column) -> list[Row]:
        """One row per rate code."""
        weighed = [F.sum(F.col("n") * weight * p).alias(name) for name, p in products.items()]
        averaged = [(F.sum(F.col("n") * m) / F.sum("n")).alias(name) for name, m in means.items()]
        return rows.groupBy("RatecodeID").agg(F.sum("n").alias("trips"), *weighed, *averaged).collect()

    def solved(r: Row) -> np.ndarray:
        square = np.array([[r[f"p{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
        return np.linalg.lstsq(square, np.array([r[f"q{i}"] for i in range(3)]), rcond=1e-12)[0]

    codes = sums(trips, F.lit(1.0))
    prices, near = {r.RatecodeID: solved(r) for r in codes}, {r.RatecodeID: 1.0 for r in codes}
    # An error counts in full, or as its square where it is near 0, which never makes the sum rise from step to step.
    error, close = F.col("error"), F.col("near")
    cost = F.when(error < close, error * error / (2 * close) + close / 2).otherwise(error)
    reached, best = dict.fromkeys(prices, float("inf")), {}
    while prices:
        # One row per rate code that isn't settled.
        known = spark.createDataFrame([(c, *map(float, p), near[c]) for c, p in prices.items()], "code double, a double, b double, c double, near double")
        off = F.abs(F.col(fare) - (F.col("a") + F.col("b") * F.col(miles) + F.col("c") * F.col(minutes)))
        tried = trips.join(F.broadcast(known), F.col("RatecodeID").eqNullSafe(F.col("code"))).withColumn("error", off)
        for r in sums(tried, 1 / F.greatest(error, close), error=error, cost=cost):
            code, now = r.RatecodeID, prices[r.RatecodeID]
            if code not in best or r.error < best[code][-1]:
                best[code] = (code, r.trips, *map(float, now), r.error)
            wanted = max(NEAR * r.error, LEAST_ERROR)
            if near[code] <= 2 * wanted and r.cost >= reached[code] * (1 - SETTLED):
                del prices[code]
                continue
            prices[code] = now + STRIDE * (solved(r) - now)
            reached[code], near[code] = r.cost, min(near[code], wanted)
    return spark.createDataFrame(list(best.values()), f"RatecodeID double, trips long, {', '.join(f'{p} double' for p in PRICES)}, mean_error double")
