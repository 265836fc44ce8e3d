"""Cleaning and enrichment of source rows.

A trip is clean when every rule below passes. The rules are written as plain
comparisons on stored columns so that, over a stored layer, Catalyst pushes
them into the Parquet scan. Rows that fail keep the name of the first rule
they fail, which is what the quarantine stores.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.columns import amount_per_mile, speed_mph, trip_duration_minutes
from fareway.schema import DERIVED_COLUMNS, FACT_RAW_COLUMNS, SOURCE_COLUMNS, STAGING_RENAMES

# Duration bounds in minutes, both exclusive.
MIN_MINUTES = 1
MAX_MINUTES = 300
# Party-size bounds, both inclusive.
MIN_PASSENGERS = 1
MAX_PASSENGERS = 9


@dataclass(frozen=True)
class LoadRange:
    """Months from ``start`` to ``target``, both inclusive, as (year, month)."""

    start: tuple[int, int] = (2023, 1)
    target: tuple[int, int] = (2023, 12)

    @property
    def lower(self) -> dt.datetime:
        return dt.datetime(self.start[0], self.start[1], 1)

    @property
    def upper(self) -> dt.datetime:
        y, m = self.target
        return dt.datetime(y + (m == 12), m % 12 + 1, 1)

    def months(self) -> list[tuple[int, int]]:
        out = []
        y, m = self.start
        while (y, m) <= self.target:
            out.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


DEFAULT_RANGE = LoadRange()


def _minutes() -> Column:
    return trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _ntz(t: dt.datetime) -> Column:
    # By its text: a datetime literal is an instant, which the session's time zone would move.
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def picked_up_in(load_range: LoadRange) -> Column:
    """Whether a row's pickup lies in the range's months."""
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= _ntz(load_range.lower)) & (pickup < _ntz(load_range.upper))


def cleaning_rules(load_range: LoadRange | None) -> list[tuple[str, Column]]:
    """(reject reason, pass predicate) in the order rows are judged.

    A predicate that is NULL counts as failing.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rules = [
        ("fare_not_positive", F.col("fare_amount") > 0),
        ("distance_not_positive", F.col("trip_distance") > 0),
        (
            "passengers_out_of_range",
            F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS),
        ),
        ("pickup_missing", pickup.isNotNull()),
        ("dropoff_missing", dropoff.isNotNull()),
    ]
    if load_range is not None:
        rules.append(("outside_load_range", picked_up_in(load_range)))
    minutes = _minutes()
    rules.append(("duration_out_of_range", (minutes > MIN_MINUTES) & (minutes < MAX_MINUTES)))
    return rules


def clean_predicate(load_range: LoadRange | None) -> Column:
    """True exactly for clean trips."""
    pred = None
    for _, rule in cleaning_rules(load_range):
        pred = rule if pred is None else pred & rule
    return pred


def reject_reason(load_range: LoadRange | None) -> Column:
    """Name of the first failing rule; NULL for clean trips."""
    expr = None
    for name, rule in cleaning_rules(load_range):
        failed = ~F.coalesce(rule, F.lit(False))
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def with_trip_features(rows: DataFrame) -> DataFrame:
    """Add duration, speed, amount per mile and calendar columns."""
    minutes = _minutes()
    pickup = F.col("tpep_pickup_datetime")
    return rows.withColumns(
        {
            "trip_duration_minutes": minutes,
        }
    ).withColumns(
        {
            "speed_mph": speed_mph("trip_distance", "trip_duration_minutes"),
            "total_amount_per_mile": amount_per_mile("total_amount", "trip_distance"),
            "pickup_hour": F.hour(pickup),
            "pickup_day_of_week": F.dayofweek(pickup),
            "is_weekend": F.dayofweek(pickup).isin(1, 7),
            "pickup_year": F.year(pickup),
            "pickup_month": F.month(pickup),
        }
    )


def clean_trips(source: DataFrame, load_range: LoadRange | None = DEFAULT_RANGE) -> DataFrame:
    """Source rows passing every cleaning rule, with the derived columns.

    ``load_range=None`` drops the pickup-range rule, as a single-month load
    does. Repeated rows stay.
    """
    return with_trip_features(source.where(clean_predicate(load_range))).select(
        *SOURCE_COLUMNS, *DERIVED_COLUMNS
    )


def quarantine_rows(source: DataFrame, load_range: LoadRange | None = DEFAULT_RANGE) -> DataFrame:
    """Source rows that cleaning drops, with the first rule each fails."""
    return (
        source.withColumn("reject_reason", reject_reason(load_range))
        .where(F.col("reject_reason").isNotNull())
        .select(*SOURCE_COLUMNS, "reject_reason")
    )


def trip_facts(clean: DataFrame) -> DataFrame:
    """Gold trip facts: a surrogate key, eleven raw and eight derived columns.

    ``trip_id`` is unique and never NULL; it is neither consecutive nor
    stable between runs, so gold is always rebuilt in full.
    """
    return clean.select(
        F.monotonically_increasing_id().alias("trip_id"), *FACT_RAW_COLUMNS, *DERIVED_COLUMNS
    )


def staged_trips(facts: DataFrame) -> DataFrame:
    """Trip facts under the staging names the analytics models use."""
    return facts.withColumnsRenamed(STAGING_RENAMES)
