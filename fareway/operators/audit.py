"""Checks on what was charged: unusual fares, trips reported twice, and refunds against the trips they reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.columns import epoch_seconds
from fareway.schema import SOURCE_COLUMNS

ROUTE = ["PULocationID", "DOLocationID"]
#: How many quartile ranges beyond the quartiles a fare may lie.
FENCE = 3
#: Most routes whose limits are sent to every task; beyond it, trips and limits are joined by a shuffle.
BROADCAST_MAX_ROUTES = 500_000
#: Most seconds between two vendors' times for the same trip.
MAX_GAP_SECONDS = 120


def fare_audit(clean: DataFrame) -> DataFrame:
    """Trips whose fare lies far outside what their route usually costs, with the route's limits.

    The quartiles are exact: Spark counts each distinct fare of a route on the
    map side, so a route with very many trips is still a few thousand values.
    A missing location counts as a place of its own, so such trips are judged
    against each other.
    """
    quartiles = F.percentile("fare_amount", F.array(F.lit(0.25), F.lit(0.75)))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    limits = (
        clean.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("route_trips"), quartiles.alias("q"))
        .select(
            *(F.col(c).alias(f"{c}_of") for c in ROUTE), "route_trips",
            (q1 - FENCE * (q3 - q1)).alias("low_limit"), (q3 + FENCE * (q3 - q1)).alias("high_limit"),
        )
        .checkpoint(eager=True)
    )
    if limits.count() <= BROADCAST_MAX_ROUTES:
        limits = F.broadcast(limits)
    same_route = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in ROUTE]
    return clean.join(limits, same_route).where("fare_amount < low_limit or fare_amount > high_limit").select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", *ROUTE, "trip_distance", "fare_amount", "route_trips", "low_limit", "high_limit"
    )


def refund_settlement(source: DataFrame, is_trip: Column) -> DataFrame:
    """Monthly revenue net of the trips that refunds reverse, and refunds that reverse none.

    ``is_trip`` tells clean trips among the source rows; a refund is a row with
    a negative total. Both match if vendor, times and locations are the same
    and the totals cancel to the cent. Equal rows are interchangeable, so the
    most pairs are the smaller of both counts, and no row needs a partner by name.
    """
    total, trip = F.col("total_amount"), F.coalesce(is_trip, F.lit(False))
    reversible = trip & (total >= 0)
    same = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", *ROUTE]
    matched = source.groupBy(*same, F.round(F.abs(total) * 100).alias("cents")).agg(
        F.count_if(trip).alias("trips"),
        F.sum(F.when(trip, total)).alias("revenue"),
        F.avg(F.when(reversible, total)).alias("each"),
        F.count_if(total < 0).alias("refunds"),
        F.least(F.count_if(total < 0), F.count_if(reversible)).alias("pairs"),
    )
    months = matched.groupBy(F.year("tpep_pickup_datetime").alias("pickup_year"), F.month("tpep_pickup_datetime").alias("pickup_month")).agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("pairs").alias("reversed_trips"),
        F.coalesce(F.sum(F.when(F.col("pairs") > 0, F.col("pairs") * F.col("each"))), F.lit(0.0)).alias("reversed_revenue"),
        F.sum(F.col("refunds") - F.col("pairs")).alias("open_refunds"),
    )
    return months.where("trips > 0").select(
        "pickup_year", "pickup_month", "trips", "revenue", "reversed_trips", "reversed_revenue",
        (F.col("revenue") - F.col("reversed_revenue")).alias("net_revenue"), "open_refunds",
    )


def double_reported_trips(clean: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Pairs of trips that two vendors both seem to have reported.

    Route and vendors aside, both pickups and both dropoffs lie at most
    ``max_gap_seconds`` apart. Exact repeats count as one trip, and a trip that
    matches several others is in a pair with each. Trips meet by route and
    stretch of time: each stands in the stretch of its pickup, and in the one
    before if that is within reach. A pair counts in the stretch of its earlier
    pickup, so none is found twice, and a busy route is many small groups. Both
    sides of the join are the same rows, which Spark then deals out only once.
    """
    stretch = max(1, 4 * max_gap_seconds)
    place = lambda second: F.floor(second / stretch)
    second = epoch_seconds("tpep_pickup_datetime")
    kept = {
        "VendorID": "vendor", "tpep_pickup_datetime": "pickup", "tpep_dropoff_datetime": "dropoff",
        "trip_distance": "distance", "total_amount": "total",
    }
    reach = F.sequence(place(second - max_gap_seconds), place(second))
    trips = clean.select(*SOURCE_COLUMNS).distinct().select(*ROUTE, *kept, F.explode(reach).alias("stretch"))
    a, b = (trips.withColumnsRenamed({c: f"{name}_{side}" for c, name in kept.items()}) for side in "ab")
    gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    near = [F.col(f"{end}_b").between(F.col(f"{end}_a") - gap, F.col(f"{end}_a") + gap) for end in ("pickup", "dropoff")]
    counts_here = place(epoch_seconds(F.least("pickup_a", "pickup_b"))) == F.col("stretch")
    return a.join(b, [*ROUTE, "stretch"]).where(F.col("vendor_a") < F.col("vendor_b")).where(near[0] & near[1] & counts_here).select(
        *ROUTE, *(f"{name}_{s}" for name in ("vendor", "pickup", "dropoff", "distance", "total") for s in "ab")
    )
