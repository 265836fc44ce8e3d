"""The cleaning rules in Spark against a plain-Python reading of the same
rules, over many generated trips with odd values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareway.operators import cleaning
from tests.rows import frame, trip

LOWER, UPPER = cleaning.DEFAULT_RANGE.lower, cleaning.DEFAULT_RANGE.upper

pickups = st.one_of(
    st.none(),
    st.sampled_from([LOWER, UPPER, LOWER - dt.timedelta(microseconds=1)]),
    st.datetimes(min_value=dt.datetime(2022, 12, 31), max_value=dt.datetime(2024, 1, 1, 2)),
)
# Seconds from pickup to dropoff, edges of the duration rule included.
gaps = st.one_of(
    st.none(),
    st.sampled_from([-60.0, 0.0, 59.0, 60.0, 60.5, 61.0, 17999.0, 18000.0, 18001.0]),
    st.floats(min_value=-600, max_value=20000, allow_nan=False),
)
trips = st.fixed_dictionaries(
    {
        "fare_amount": st.sampled_from([None, -5.0, 0.0, 0.01, 20.0]),
        "trip_distance": st.sampled_from([None, -1.0, 0.0, 0.1, 6.0]),
        "passenger_count": st.sampled_from([None, 0.0, 1.0, 4.0, 9.0, 9.5, 10.0]),
        "tpep_pickup_datetime": pickups,
        "gap": gaps,
    }
)


def _reason(r: dict, order: list[str]) -> str | None:
    """First rule the trip fails, read directly from the rules' wording."""
    p, d = r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]
    checks = {
        "fare_not_positive": r["fare_amount"] is not None and r["fare_amount"] > 0,
        "distance_not_positive": r["trip_distance"] is not None and r["trip_distance"] > 0,
        "passengers_out_of_range": r["passenger_count"] is not None and 1 <= r["passenger_count"] <= 9,
        "pickup_missing": p is not None,
        "dropoff_missing": d is not None,
        "outside_load_range": p is not None and LOWER <= p < UPPER,
    }
    if p is not None and d is not None:
        # Whole seconds: sub-second parts are dropped before subtracting.
        minutes = (d.replace(microsecond=0) - p.replace(microsecond=0)).total_seconds() / 60
        checks["duration_out_of_range"] = 1 < minutes < 300
    else:
        checks["duration_out_of_range"] = False
    return next((name for name in order if not checks[name]), None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trips, min_size=1, max_size=120))
def test_clean_rows_and_reject_reasons_match_the_rules(spark, drawn):
    rows = []
    for i, t in enumerate(drawn):
        p, gap = t["tpep_pickup_datetime"], t["gap"]
        d = None if p is None or gap is None else p + dt.timedelta(seconds=gap)
        rows.append(
            trip(
                PULocationID=i,
                fare_amount=t["fare_amount"],
                trip_distance=t["trip_distance"],
                passenger_count=t["passenger_count"],
                tpep_pickup_datetime=p,
                tpep_dropoff_datetime=d,
            )
        )
    order = [name for name, _ in cleaning.cleaning_rules(cleaning.DEFAULT_RANGE)]
    expected = {r["PULocationID"]: _reason(r, order) for r in rows}
    source = frame(spark, rows)
    judged = source.select("PULocationID", cleaning.reject_reason(cleaning.DEFAULT_RANGE).alias("why"))
    assert dict(tuple(r) for r in judged.collect()) == expected
    kept = {r.PULocationID for r in cleaning.clean_trips(source).select("PULocationID").collect()}
    assert kept == {i for i, why in expected.items() if why is None}
