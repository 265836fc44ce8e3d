"""Every task with reference SQL returns what that SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from fareway.tasks import analytics, layers, models, quality, reports
from fareway.tasks.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, run_duckdb

MODULES = (models, reports, quality, layers, analytics)
# Results whose row order is part of the answer.
ORDERED = {
    "monthly_overview",
    "monthly_revenue",
    "revenue_per_trip",
    "weekday_peaks",
    "weekend_peaks",
    "peak_fare_comparison",
    "revenue_by_weekday",
    "speed_by_hour",
    "speed_by_weekday",
    "card_tips_by_hour",
    "passenger_summary",
    "solo_vs_group",
    "payment_counts_by_file",
    "pending_months",
    "layer_reconciliation",
    "slowest_hours",
    "fastest_hours",
    "payment_summary",
    "surcharge_breakdown_by_month",
    "rate_code_summary",
    "vendor_month_summary",
    "store_and_forward_share",
    "charge_mismatch_by_file",
    "airport_trips_by_month",
    "tips_by_pickup_location",
    "trip_length_bands",
}


def task(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_task_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    columns, expected = run_duckdb(REFERENCE_SQL[name], data_dir)
    df = task(name)(spark, data_dir)
    assert_same_rows(df, columns, expected, ordered=name in ORDERED)
