"""Where and when cabs are busy: trips under way, daily demand, the balance between locations and the cabs they need.

Every report aggregates the trips first, to at most one row per second,
date or location and hour, and works on that small result from there on.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import hour_index
from fareway.schema import SOURCE_COLUMNS

#: How many earlier weeks a date is held against.
WEEKS = 4
#: How many similar earlier dates are given for a date.
SIMILAR_DATES = 3
#: Largest party that leaves room for another one, and how long one would wait for the other.
MAX_PARTY, MAX_WAIT_MINUTES = 2, 5


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """Per clock hour: trips under way at its start, pickups, and the most trips under way at once.

    A trip is under way from its pickup until just before its dropoff. Hours
    run from the earliest pickup to the latest dropoff, quiet ones included.
    Trips are first added up per instant, so a busy hour is sorted as a few
    thousand rows, however many trips it has.
    """
    pickup, dropoff = (
        F.struct(F.col(ts).alias("at"), hour_index(ts).alias("hour"), F.lit(step).alias("step"))
        for ts, step in (("tpep_pickup_datetime", 1), ("tpep_dropoff_datetime", -1))
    )
    moments = (
        clean.select(F.inline(F.array(pickup, dropoff))).groupBy("hour", "at")
        .agg(F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("pickups"))
    )
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hour_start = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, hour)")
    # One row per hour with trips, kept so that the trips are read once.
    hours = (
        moments.withColumn("so_far", so_far).groupBy("hour")
        .agg(
            F.sum("change").alias("change"), F.sum("pickups").alias("pickups"), F.max("so_far").alias("highest"),
            F.sum(F.when(F.col("at") == hour_start, F.col("change")).otherwise(0)).alias("first"),
        )
        .checkpoint(eager=True)
    )
    spine = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("hour"))
    filled = spine.join(hours, "hour", "left").fillna(0)
    before = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return filled.withColumn("before", before).select(
        hour_start.alias("hour_start"),
        (F.col("before") + F.col("first")).alias("trips_at_start"),
        "pickups",
        (F.col("before") + F.greatest("first", "highest")).alias("peak_trips"),
    )


def daily_demand_watch(clean: DataFrame) -> DataFrame:
    """Each date's trips and revenue against the mean of the same weekday in the last four weeks.

    Dates without trips count as zero. The expectation is NULL for the first
    four weeks, and the deviation also where no trips are expected.
    """
    days = (
        clean.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .checkpoint(eager=True)
    )
    span = days.agg(F.min("pickup_date").alias("a"), F.max("pickup_date").alias("b")).where("a is not null")
    spine = span.select(F.explode(F.sequence("a", "b")).alias("pickup_date"))
    same_weekday = Window.partitionBy(F.dayofweek("pickup_date")).orderBy("pickup_date")
    earlier = reduce(add, [F.lag("trips", week).over(same_weekday) for week in range(1, WEEKS + 1)])
    return (
        spine.join(days, "pickup_date", "left").fillna(0, ["trips"])
        .withColumn("expected_trips", earlier / WEEKS)
        .withColumn(
            "deviation_pct",
            F.when(F.col("expected_trips") > 0, 100 * (F.col("trips") - F.col("expected_trips")) / F.col("expected_trips")),
        )
        .select("pickup_date", "trips", "revenue", "expected_trips", "deviation_pct")
    )


def cab_balance_by_location(clean: DataFrame) -> DataFrame:
    """Per location and hour of day: departing trips, arriving trips, and how many more arrive than depart."""
    ends = F.array(*(
        F.struct(
            F.col(place).alias("location_id"), F.hour(ts).alias("hour_of_day"),
            F.lit(departs).alias("departs"), F.lit(1 - departs).alias("arrives"),
        )
        for place, ts, departs in (("PULocationID", "tpep_pickup_datetime", 1), ("DOLocationID", "tpep_dropoff_datetime", 0))
    ))
    sums = clean.select(F.inline(ends)).groupBy("location_id", "hour_of_day").agg(F.sum("departs").alias("pickups"), F.sum("arrives").alias("dropoffs"))
    return sums.withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


def cabs_needed_by_location(clean: DataFrame) -> DataFrame:
    """Per date and location, how many cabs must stand there when the day starts.

    A pickup takes a cab away and a dropoff brings one, free for a pickup at
    that instant. Every date stands alone, with the pickups and dropoffs that
    happen on it. The need is the most by which pickups are ever ahead of
    dropoffs. Running sums are taken inside each hour first and then over the
    hours of the date, so a busy location is spread over many tasks.
    """
    ends = F.array(*(
        F.struct(F.col(place).alias("location_id"), F.col(ts).alias("at"), F.lit(leaves).alias("leaves"), F.lit(1 - leaves).alias("comes"))
        for place, ts, leaves in (("PULocationID", "tpep_pickup_datetime", 1), ("DOLocationID", "tpep_dropoff_datetime", 0))
    ))
    hour = ["location_id", "date", "hour"]
    moments = (
        clean.select(F.inline(ends)).groupBy("location_id", F.to_date("at").alias("date"), F.hour("at").alias("hour"), "at")
        .agg(F.sum("leaves").alias("pickups"), F.sum("comes").alias("dropoffs"))
    )
    ahead = F.sum(F.col("pickups") - F.col("dropoffs"))
    hours = (
        moments.withColumn("ahead", ahead.over(Window.partitionBy(*hour).orderBy("at"))).groupBy(*hour)
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.max("ahead").alias("most"))
    )
    before = ahead.over(Window.partitionBy("location_id", "date").orderBy("hour")) - (F.col("pickups") - F.col("dropoffs"))
    days = (
        hours.withColumn("most", before + F.col("most")).groupBy("date", "location_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("most"), F.lit(0)).alias("cabs_needed"))
    )
    return days.withColumn("cabs_at_end", F.col("cabs_needed") - F.col("pickups") + F.col("dropoffs"))


def days_like_this(clean: DataFrame) -> DataFrame:
    """For each date, the three earlier dates whose trips per hour of day were most alike.

    The difference is the sum of squares over the 24 hours; of equally similar
    dates, the later ones come first. Trips are reduced to one row of 24 counts
    per date before dates are compared, and only that calendar is broadcast.
    """
    hours = (
        clean.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).pivot("pickup_hour", list(range(24)))
        .agg(F.count(F.lit(1))).fillna(0)
    )
    days = hours.select("pickup_date", F.array(*(F.col(str(h)) for h in range(24))).alias("trips")).checkpoint(eager=True)
    earlier = F.broadcast(days.select(F.col("pickup_date").alias("similar_date"), F.col("trips").alias("then")))
    apart = F.aggregate(F.zip_with("trips", "then", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)
    rank = F.row_number().over(Window.partitionBy("pickup_date").orderBy("difference", F.desc("similar_date")))
    return (
        days.join(earlier, F.col("similar_date") < F.col("pickup_date")).withColumn("difference", apart)
        .withColumn("similarity_rank", rank).where(F.col("similarity_rank") <= SIMILAR_DATES)
        .select("pickup_date", "similarity_rank", "similar_date", "difference")
    )


def shareable_trips(clean: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES) -> DataFrame:
    """Per route, how many pairs of small parties could have shared a cab.

    Two trips can share if their pickups lie at most ``max_wait_minutes`` apart,
    and each shares with one other at most. Exact repeats count as one trip.
    Pickups that follow each other closely form a row, and a row of n trips
    gives n // 2 pairs, the most there can be. Rows are told apart by counting
    the long waits so far, inside each hour first and then over the hours, so a
    busy route is spread over many tasks.
    """
    route, at = ["PULocationID", "DOLocationID"], F.col("tpep_pickup_datetime")
    trips = (
        clean.where(F.col("passenger_count") <= MAX_PARTY).select(*SOURCE_COLUMNS).distinct()
        .groupBy(*route, hour_index(at).alias("hour"), at.alias("at")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    )
    hour = Window.partitionBy(*route, "hour").orderBy("at")
    wait = F.make_dt_interval(mins=F.lit(max_wait_minutes))
    # The first pickup of an hour is judged below, against the last one of the hour before.
    rows = trips.withColumn("row", F.sum((F.lag("at").over(hour) + wait < F.col("at")).cast("int")).over(hour)).fillna(0, ["row"])
    parts = rows.groupBy(*route, "hour", "row").agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy(*route).orderBy("hour", "row")
    starts = F.coalesce((F.lag("last").over(in_order) + wait < F.col("first")).cast("int"), F.lit(0))
    whole = parts.withColumn("starts", starts).withColumn("row", F.sum("starts").over(in_order)).groupBy(*route, "row").agg(F.sum("n").alias("n"))
    sums = whole.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("shared_pairs"))
    return sums.withColumn("cabs_saved_pct", 100 * F.col("shared_pairs") / F.col("trips"))
