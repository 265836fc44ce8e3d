"""Reports on the make-up of the feed: charges, rate codes and providers.

They answer what the trip-level reports leave open: which charges besides
the fare make up revenue each month, how trips split by rate code, how the
data providers' feeds compare in volume and in rows lost to cleaning, and
how often trips were held in the vehicle before being sent.

Each report is one grouped aggregate on low-cardinality keys (month,
vendor, rate code). Spark combines each task's rows into partial
aggregates before the shuffle, so the shuffle carries a few rows per key and
task whatever the input size, and a vendor or month holding a third of all
rows only makes its partial aggregate count larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import month_label, round_half_away

# Charge columns of a trip, in the order of the trip record layout, ending
# with the total the passenger paid.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
]

# Rate codes of the published trip record data dictionary and their names.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Unknown",
}
RATE_CODE_JFK = 2
RATE_CODE_NEWARK = 3


def _pct(part: Column, whole: Column) -> Column:
    """Percent of ``whole``, two decimals; NULL when ``whole`` is 0 or NULL."""
    return round_half_away(F.lit(100.0) * F.try_divide(part.cast("double"), whole), 2)


def _flag_count(cond: Column) -> Column:
    # A NULL condition counts as false.
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def surcharge_breakdown_by_month(clean: DataFrame) -> DataFrame:
    """Per pickup month of clean trips, the total of every charge column.

    A charge the feed did not carry yet in a month (the congestion-zone fee
    before it existed, say) totals 0. ``non_fare_pct`` is the part of the
    month's total that is not fare, in percent, over trips that have a total.
    """
    sums = [
        round_half_away(F.coalesce(F.sum(c), F.lit(0.0)), 2).alias(c) for c in CHARGE_COLUMNS
    ]
    return (
        clean.groupBy("pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            *sums,
            _pct(
                F.coalesce(F.sum("total_amount"), F.lit(0.0))
                - F.coalesce(
                    F.sum(F.when(F.col("total_amount").isNotNull(), F.col("fare_amount"))), F.lit(0.0)
                ),
                F.sum("total_amount"),
            ).alias("non_fare_pct"),
        )
        .orderBy("pickup_year", "pickup_month")
        .select(
            month_label("pickup_year", "pickup_month").alias("month"),
            "trips",
            *CHARGE_COLUMNS,
            "non_fare_pct",
        )
    )


def rate_code_label(code: Column | str) -> Column:
    """Name of a rate code; "Missing" for NULL, "Other" for unlisted codes."""
    c = F.col(code) if isinstance(code, str) else code
    expr = F.when(c.isNull(), F.lit("Missing"))
    for k, name in RATE_CODE_LABELS.items():
        expr = expr.when(c == k, F.lit(name))
    return expr.otherwise(F.lit("Other"))


def rate_code_summary(clean: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per rate code of clean trips.

    Trips without a rate code form their own row (code NULL, "Missing"),
    listed last. ``trip_pct`` is the code's share of all clean trips.
    """
    per_code = clean.groupBy(F.col("RatecodeID").cast("long").alias("rate_code")).agg(
        F.count(F.lit(1)).alias("trips"),
        round_half_away(F.avg("fare_amount"), 2).alias("avg_fare"),
        round_half_away(F.avg("trip_distance"), 2).alias("avg_distance"),
    )
    # One row per distinct rate code reaches this window, never a trip.
    everything = Window.partitionBy()
    return (
        per_code.withColumn("trip_pct", _pct(F.col("trips"), F.sum("trips").over(everything)))
        .orderBy(F.col("rate_code").asc_nulls_last())
        .select(
            "rate_code",
            rate_code_label("rate_code").alias("rate_label"),
            "trips",
            "avg_fare",
            "avg_distance",
            "trip_pct",
        )
    )


def vendor_month_summary(source: DataFrame, is_clean: Column) -> DataFrame:
    """Per vendor and pickup month of source rows: rows, clean rows, losses.

    ``is_clean`` tells a clean row; NULL counts as dropped. Rows without a
    pickup time form a month of their own (year and month NULL). Revenue is
    that of the clean rows.
    """
    # Judged once per row in a projection, then read by both aggregates.
    clean_flag = F.col("_clean")
    pickup = F.col("tpep_pickup_datetime")
    return (
        source.withColumn("_clean", F.coalesce(is_clean, F.lit(False)))
        .groupBy(
            "VendorID",
            F.year(pickup).alias("pickup_year"),
            F.month(pickup).alias("pickup_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            _flag_count(clean_flag).alias("clean_rows"),
            F.sum(F.when(clean_flag, F.col("total_amount"))).alias("_revenue"),
        )
        .select(
            "VendorID",
            "pickup_year",
            "pickup_month",
            "raw_rows",
            "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
            _pct(F.col("raw_rows") - F.col("clean_rows"), F.col("raw_rows")).alias("dropped_pct"),
            round_half_away(F.coalesce(F.col("_revenue"), F.lit(0.0)), 2).alias("clean_revenue"),
        )
        .orderBy("VendorID", F.col("pickup_year").asc_nulls_last(), F.col("pickup_month").asc_nulls_last())
    )


def store_and_forward_share(source: DataFrame) -> DataFrame:
    """Per pickup month and vendor, how many trips were stored before sending.

    Counts every source row: ``stored_trips`` have flag "Y", ``flag_missing``
    have no flag, and ``stored_pct`` is the stored share of all rows.
    """
    flag = F.upper(F.trim(F.col("store_and_fwd_flag")))
    pickup = F.col("tpep_pickup_datetime")
    return (
        source.groupBy(
            F.year(pickup).alias("pickup_year"),
            F.month(pickup).alias("pickup_month"),
            "VendorID",
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _flag_count(flag == "Y").alias("stored_trips"),
            _flag_count(flag.isNull()).alias("flag_missing"),
        )
        .withColumn("stored_pct", _pct(F.col("stored_trips"), F.col("trips")))
        .orderBy(
            F.col("pickup_year").asc_nulls_last(), F.col("pickup_month").asc_nulls_last(), "VendorID"
        )
    )


# Largest gap, in currency units, between a total and the sum of its charges
# that still counts as equal: half a cent, well above rounding noise of
# double arithmetic and below the smallest real difference of one cent.
CENT_TOLERANCE = 0.005


def charge_mismatch_by_file(source: DataFrame) -> DataFrame:
    """Per landed file, rows whose total is not the sum of their charges.

    The charges are every column of ``CHARGE_COLUMNS`` but the total; one a
    row does not carry counts as 0. Rows without a total form
    ``total_missing`` and are not judged. ``mismatch_pct`` is the share of
    judged rows that disagree, and ``net_gap`` the sum of total minus
    charges over those rows, so a feed that leaves out a charge shows a
    negative gap and one that adds an unlisted charge a positive one.
    """
    charges = F.lit(0.0)
    for c in CHARGE_COLUMNS[:-1]:
        charges = charges + F.coalesce(F.col(c), F.lit(0.0))
    gap = F.col("total_amount") - charges
    return (
        source.withColumn("_gap", gap)
        .withColumn("_mismatch", F.abs(F.col("_gap")) > F.lit(CENT_TOLERANCE))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _flag_count(F.col("total_amount").isNull()).alias("total_missing"),
            _flag_count(F.col("_mismatch")).alias("mismatched_rows"),
            F.count("total_amount").alias("_judged"),
            F.sum(F.when(F.col("_mismatch"), F.col("_gap"))).alias("_net_gap"),
        )
        .select(
            "file_name",
            "rows",
            "total_missing",
            "mismatched_rows",
            _pct(F.col("mismatched_rows"), F.col("_judged")).alias("mismatch_pct"),
            round_half_away(F.coalesce(F.col("_net_gap"), F.lit(0.0)), 2).alias("net_gap"),
        )
        .orderBy("file_name")
    )


def airport_trips_by_month(clean: DataFrame) -> DataFrame:
    """Per pickup month of clean trips, how many involve an airport.

    ``airport_pickups`` paid the airport pickup fee (a positive
    ``airport_fee``); ``jfk_flat_rate_trips`` and ``newark_trips`` carry
    those rate codes. Mean fare and distance are given for the airport
    pickups and, for comparison, the mean fare of every other trip; a mean
    with no trips to average is NULL.
    """
    at_airport = F.col("_airport")
    rate = F.col("RatecodeID")
    return (
        clean.withColumn("_airport", F.coalesce(F.col("airport_fee") > 0, F.lit(False)))
        .groupBy("pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _flag_count(at_airport).alias("airport_pickups"),
            _flag_count(rate == RATE_CODE_JFK).alias("jfk_flat_rate_trips"),
            _flag_count(rate == RATE_CODE_NEWARK).alias("newark_trips"),
            F.avg(F.when(at_airport, F.col("fare_amount"))).alias("_airport_fare"),
            F.avg(F.when(at_airport, F.col("trip_distance"))).alias("_airport_distance"),
            F.avg(F.when(~at_airport, F.col("fare_amount"))).alias("_other_fare"),
        )
        .orderBy("pickup_year", "pickup_month")
        .select(
            month_label("pickup_year", "pickup_month").alias("month"),
            "trips",
            "airport_pickups",
            _pct(F.col("airport_pickups"), F.col("trips")).alias("airport_pickup_pct"),
            "jfk_flat_rate_trips",
            "newark_trips",
            round_half_away("_airport_fare", 2).alias("airport_avg_fare"),
            round_half_away("_airport_distance", 2).alias("airport_avg_distance"),
            round_half_away("_other_fare", 2).alias("other_avg_fare"),
        )
    )
