"""Locations over the year and among each other: lasting levels of demand, and districts that exchange trips.

Trips are reduced to one count per location and date, or per pair of locations,
before anything is searched. A city has a few hundred locations, so what is left
is small however many trips there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest dates that a level of demand lasts.
MIN_DAYS = 28
#: What each level costs, as a share of the misfit of a single one.
LEVEL_COST = 0.05


def split_levels(counts: np.ndarray, min_days: int = MIN_DAYS, level_cost: float = LEVEL_COST) -> list[int]:
    """Where each level of ``counts`` starts, for the least sum of squares around the levels' means plus the cost of levels."""
    n, x = len(counts), counts - counts.mean()
    total, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    if (counts == counts[0]).all():
        return [0]
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(min_days, n + 1):
        starts = np.arange(end - min_days + 1)
        misfit = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        cost = best[starts] + misfit
        start[end] = int(np.argmin(cost))
        best[end] = cost[start[end]] + level_cost * squares[n]
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def demand_change_points(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per pickup location, the lasting levels of its daily trips from ``first`` to ``last``.

    Dates without trips count as 0. A level lasts at least four weeks, and
    another one must lower the squared distance of the dates from their levels
    by a twentieth of what it is for one level. The best division is found
    exactly, one location at a time.
    """
    if (last - first).days + 1 < MIN_DAYS:
        raise ValueError(f"levels need {MIN_DAYS} dates or more")
    date = F.to_date("tpep_pickup_datetime")
    days = (
        clean.where(date.between(F.lit(first), F.lit(last))).groupBy("PULocationID", date.alias("date"))
        .agg(F.count(F.lit(1)).alias("trips")).withColumn("day", F.date_diff("date", F.lit(first)))
    )

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((last - first).days + 1)
        counts[days.day] = days.trips
        starts = split_levels(counts)
        ends = [*starts[1:], len(counts)]
        rows = [(days.PULocationID.iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1), counts[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame(rows, columns=["PULocationID", "level_start", "level_end", "daily_trips"])

    return days.groupBy("PULocationID").applyInPandas(levels, "PULocationID long, level_start date, level_end date, daily_trips double")


def merge_districts(names: list[int], trips: np.ndarray) -> list[int]:
    """The district of each of ``names``, which rise, from the symmetric matrix of trips between them.

    The two districts whose trips exceed most what their sizes would give are
    merged, over and over; of equal ones, those with the smallest names.
    """
    total = int(trips.sum()) // 2
    exact = np.int64 if 4 * total * total < 1 << 62 else object
    between, district = trips.astype(exact), np.arange(len(names))
    size = between.sum(1)
    upper = np.triu(np.ones(between.shape, bool), 1)
    while upper.any():
        gain = np.where(upper, 2 * total * between - np.multiply.outer(size, size), 0)
        a, b = divmod(int(np.argmax(gain)), len(names))
        if gain[a, b] <= 0:
            break
        district[district == b] = a
        between[a] += between[b]
        between[:, a] += between[:, b]
        size[a] += size[b]
        size[b] = between[b] = between[:, b] = 0
        upper[b] = upper[:, b] = False
    return [names[d] for d in district]


def location_districts(clean: DataFrame) -> DataFrame:
    """Every location's district, with its trips to and from other locations and those that stay in the district.

    Districts mostly exchange trips among themselves and are named by their
    smallest location. Trips that end where they began don't count, and a
    location with no others is a district of its own. The search takes the
    trips per pair of locations, which a city's map bounds.
    """
    pairs = clean.groupBy(F.least("PULocationID", "DOLocationID").alias("a"), F.greatest("PULocationID", "DOLocationID").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.where("a is not null").checkpoint(eager=True)

    def search(pairs: pd.DataFrame) -> pd.DataFrame:
        names, at = np.unique(np.concatenate([pairs.a, pairs.b]), return_inverse=True)
        trips = np.zeros((len(names),) * 2, np.int64)
        a, b = at[: len(pairs)], at[len(pairs) :]
        trips[a, b] = trips[b, a] = pairs.n
        np.fill_diagonal(trips, 0)
        return pd.DataFrame({"location_id": names, "district": merge_districts(names.tolist(), trips)})

    places = pairs.groupBy().applyInPandas(search, "location_id long, district long").checkpoint(eager=True)
    ends = pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("location_id"), F.col(y).alias("other"), "n") for x, y in ("ab", "ba")))))
    others = places.select(F.col("location_id").alias("other"), F.col("district").alias("its_district"))
    counted = F.when(F.col("location_id") != F.col("other"), F.col("n")).otherwise(0)
    return (
        ends.join(places, "location_id").join(others, "other").groupBy("location_id", "district")
        .agg(F.sum(counted).alias("trips"), F.sum(F.when(F.col("district") == F.col("its_district"), counted).otherwise(0)).alias("district_trips"))
    )
