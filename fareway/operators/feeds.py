"""How the feed itself behaves: how long files wait, what they change, how their values drift, and when a vendor falls silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import epoch_micros, file_period, hour_index, month_index

MEASURES = ("fare_amount", "trip_distance")
#: Parts that the values of a measure are dealt into, in order, for running sums.
VALUE_PARTS = 128
#: Fewest trips that a vendor would usually have sent during a gap worth asking about.
MIN_EXPECTED = 10.0
HOURS_A_WEEK = 168


def file_wait_times(files: DataFrame, marks: DataFrame) -> DataFrame:
    """Per file of ``files``, the first load after it landed that covered its month, and the hours until then.

    A load of ``marks`` covers its own month and all earlier ones. Both columns
    are NULL while no load covers the file. A load time that can't be read
    covers nothing.
    """
    month = month_index("period_year", "period_month")
    # One row per month that has files: the only ones that a load needs to be counted for.
    months = F.broadcast(files.select(month.alias("month")).distinct())
    loads = marks.select(month_index("year", "month").alias("up_to"), F.col("updated_at").try_cast("timestamp_ntz").alias("at"))
    covered = loads.join(months, F.col("month") <= F.col("up_to")).select("month", "at").distinct()
    waits = (
        files.withColumn("month", month).join(covered.withColumnRenamed("month", "covered"), (F.col("month") == F.col("covered")) & (F.col("at") >= F.col("landed_at")), "left")
        .groupBy("file_name", "landed_at").agg(F.min("at").alias("loaded_at"))
    )
    return waits.withColumn("wait_hours", (epoch_micros("loaded_at") - epoch_micros("landed_at")) / 3.6e9)


def revenue_restatements(clean: DataFrame, files: DataFrame) -> DataFrame:
    """Per pickup month and file of ``files``, the trips and revenue it brought and the month's totals once it had landed.

    Trips of other files don't count, and a missing amount counts as 0. Files
    that landed at the same moment count together.
    """
    brought = clean.groupBy("pickup_year", "pickup_month", "file_name").agg(
        F.count(F.lit(1)).alias("new_trips"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("new_revenue")
    )
    so_far = Window.partitionBy("pickup_year", "pickup_month").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return brought.join(files.select("file_name", "landed_at"), "file_name").select(
        "pickup_year", "pickup_month", "file_name", "landed_at", "new_trips", "new_revenue",
        F.sum("new_trips").over(so_far).alias("trips_to_date"), F.sum("new_revenue").over(so_far).alias("revenue_to_date"),
    )


def feed_drift_by_file(source: DataFrame) -> DataFrame:
    """Per file and measure, how differently its values are spread than those of all earlier months.

    ``drift`` is the largest difference, over all values x, between the share
    of the file's values up to x and the same share of the earlier ones: 0 for
    the same spread, 1 for no overlap. ``drift_at`` is a value that reaches it.
    Both are NULL where either side has no values. A file without a month in
    its name is neither earlier than others nor held against any.

    Rows are counted per distinct value first. Running sums over the values are
    taken in two levels, inside parts of neighbouring values and over the parts.
    """
    measured = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))
    counts = source.select("file_name", F.inline(measured)).groupBy("file_name", "measure", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)

    earlier = Window.orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
    before = lambda n, *keys: F.coalesce(F.sum(F.when(F.col("period").isNotNull(), n)).over(earlier.partitionBy(*keys)), F.lit(0))
    held = lambda n, *keys: F.when(F.col("period").isNotNull(), before(n, *keys)).otherwise(0)
    files = (
        counts.groupBy("file_name", "measure").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("file_values"))
        .withColumn("period", month_index(*file_period("file_name")))
        .withColumn("earlier_values", held(F.col("file_values"), "measure"))
    )
    values = counts.where("value is not null").groupBy("measure", "value").agg(F.map_from_entries(F.collect_list(F.struct("file_name", "n"))).alias("found"))
    steps = [i / VALUE_PARTS for i in range(1, VALUE_PARTS)]
    cuts = values.groupBy("measure").agg(F.percentile_approx("value", steps, 10 * VALUE_PARTS).alias("cuts"))
    # Two rows, and one row per file and measure.
    points = (
        values.join(F.broadcast(cuts), "measure").withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
        .join(F.broadcast(files), "measure")
        .withColumn("own", F.coalesce(F.col("found")[F.col("file_name")], F.lit(0)))
        .withColumn("past", held(F.col("own"), "measure", "value"))
        .where("file_values > 0 and earlier_values > 0")
    )
    ahead = F.col("own") / F.col("file_values") - F.col("past") / F.col("earlier_values")
    part = ["measure", "file_name", "part"]
    inside = F.sum("own").over(Window.partitionBy(*part).orderBy("value")), F.sum("past").over(Window.partitionBy(*part).orderBy("value"))
    running = inside[0] / F.col("file_values") - inside[1] / F.col("earlier_values")
    parts = (
        points.select(*part, "value", ahead.alias("ahead"), running.alias("running")).groupBy(*part)
        .agg(F.sum("ahead").alias("ahead"), F.max(F.struct("running", "value")).alias("high"), F.min(F.struct("running", "value")).alias("low"))
    )
    start = F.sum("ahead").over(Window.partitionBy("measure", "file_name").orderBy("part")) - F.col("ahead")
    ends = [F.struct(F.abs(F.col("start") + F.col(f"{end}.running")).alias("drift"), F.col(f"{end}.value").alias("at")) for end in ("high", "low")]
    drifts = parts.withColumn("start", start).groupBy("measure", "file_name").agg(F.max(F.greatest(*ends)).alias("top"))
    return files.join(drifts, ["file_name", "measure"], "left").select(
        "file_name", "measure", "file_values", "earlier_values", F.col("top.drift").alias("drift"), F.col("top.at").alias("drift_at")
    )


def vendor_feed_gaps(rows: DataFrame, min_expected: float = MIN_EXPECTED) -> DataFrame:
    """Stretches between a vendor's successive pickup times in which it would usually have sent ``min_expected`` trips or more.

    What is usual for an hour of the week is the vendor's mean over all such
    hours from its first to its last; a gap that takes part of an hour expects
    that part. Successive times are found inside each clock hour and then from
    one hour with trips to the next, so a vendor with a third of all rows isn't
    one task. Rows without vendor or pickup are ignored.
    """
    at = F.col("tpep_pickup_datetime")
    times = (
        rows.where(at.isNotNull() & F.col("VendorID").isNotNull()).groupBy("VendorID", hour_index(at).alias("hour"), at.alias("at"))
        .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    )
    hours = times.groupBy("VendorID", "hour").agg(F.sum("n").alias("n"), F.max("at").alias("last")).checkpoint(eager=True)

    slots = F.sequence(F.lit(0), F.lit(HOURS_A_WEEK - 1))
    up_to = lambda hour, slot: F.floor((hour - slot) / HOURS_A_WEEK)
    sent = hours.groupBy("VendorID", (F.col("hour") % HOURS_A_WEEK).alias("slot")).agg(F.sum("n").alias("n"), F.min("hour").alias("a"), F.max("hour").alias("b"))
    weeks = (
        sent.groupBy("VendorID").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("sent"), F.min("a").alias("a"), F.max("b").alias("b"))
        .select("VendorID", F.transform(slots, lambda s: F.coalesce(F.col("sent")[s] / (up_to(F.col("b"), s) - up_to(F.col("a") - 1, s)), F.lit(0.0))).alias("usual"))
        .withColumn("start", F.transform(slots, lambda s: F.aggregate(F.slice("usual", 1, s), F.lit(0.0), lambda total, x: total + x)))
        .withColumn("week", F.element_at("usual", -1) + F.element_at("start", -1))
    )

    def since_week_start(ts: Column, hour: Column) -> Column:
        """Trips usually sent from the start of the week until ``ts``."""
        slot = (hour % HOURS_A_WEEK).cast("int")
        return F.get("start", slot) + F.get("usual", slot) * (epoch_micros(ts) / 3.6e9 - hour)

    before = F.lag("last").over(Window.partitionBy("VendorID").orderBy("hour"))
    inside = F.lag("at").over(Window.partitionBy("VendorID", "hour").orderBy("at"))
    since, until = F.col("silent_from"), F.col("silent_until")
    gaps = (
        times.join(hours.select("VendorID", "hour", before.alias("before")), ["VendorID", "hour"])
        .select("VendorID", F.coalesce(inside, "before").alias("silent_from"), F.col("at").alias("silent_until"))
        .where(since.isNotNull()).join(F.broadcast(weeks), "VendorID")
    )
    whole_weeks = F.floor(hour_index(until) / HOURS_A_WEEK) - F.floor(hour_index(since) / HOURS_A_WEEK)
    expected = whole_weeks * F.col("week") + since_week_start(until, hour_index(until)) - since_week_start(since, hour_index(since))
    minutes = (epoch_micros(until) - epoch_micros(since)) / 6e7
    return gaps.select("VendorID", since, until, minutes.alias("silent_minutes"), expected.alias("expected_trips")).where(F.col("expected_trips") >= min_expected)
