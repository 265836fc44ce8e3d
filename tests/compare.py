"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("trip_records", "trip_records_v2", "landed_files", "load_marks")


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return (3, str([_key(x) for x in v]))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return int(a) == int(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(b, "to_integral_value"):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    df: DataFrame,
    columns: list[str],
    expected: list[tuple],
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
    ordered: bool = False,
) -> None:
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        expected = sorted(expected, key=lambda r: [_key(v) for v in r])
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
