"""Plan properties: partition pruning, pushed filters, no Python evaluation
in report plans, and results that do not depend on how the input is split."""

from __future__ import annotations

import contextlib
import io

import pytest

from fareway.operators import cleaning, summaries
from fareway.plans.bronze import bronze_rows
from fareway.sources.trips import read_trip_tables
from fareway.tasks import models, reports
from fareway.tasks.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

# Physical operators that hand rows to a Python worker.
PYTHON_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "MapInArrow",
    "FlatMapGroupsInPandas",
    "FlatMapCoGroupsInPandas",
    "AggregateInPandas",
    "WindowInPandas",
)
REPORT_TASKS = sorted(n for n in REFERENCE_SQL if hasattr(reports, n) or hasattr(models, n))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _lines(plan: str, prefix: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith(prefix)]


def test_card_report_pushes_its_filter_into_both_scans(spark, data_root):
    plan = _plan(reports.card_tips_by_hour(spark, f"{data_root}/sf0.001"))
    pushed = _lines(plan, "PushedFilters")
    assert len(pushed) == 2
    assert all("EqualTo(payment_type,1)" in p for p in pushed)
    # Only the columns the report and the cleaning rules use are read.
    for schema in _lines(plan, "ReadSchema"):
        assert "store_and_fwd_flag" not in schema and "tolls_amount" not in schema


@pytest.mark.parametrize("name", REPORT_TASKS)
def test_report_plans_run_without_python_workers(spark, data_root, name):
    task = getattr(reports, name, None) or getattr(models, name)
    plan = _plan(task(spark, f"{data_root}/sf0.001"))
    assert [n for n in PYTHON_NODES if n in plan] == []


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    source = read_trip_tables(spark, f"{data_root}/sf0.001")

    def hourly(src):
        facts = cleaning.trip_facts(cleaning.clean_trips(src))
        return summaries.hourly_stats(cleaning.staged_trips(facts))

    base = hourly(source)
    expected = [tuple(r) for r in base.collect()]
    assert_same_rows(hourly(source.repartition(13)), base.columns, expected)
    assert_same_rows(hourly(source.coalesce(1)), base.columns, expected)
