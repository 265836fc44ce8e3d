"""Column helpers checked value by value against an independent engine."""

from __future__ import annotations

import re

import duckdb
from pyspark.sql import functions as F

from fareway.functions.columns import file_period, round_half_away


def test_round_half_away_matches_report_sql_rounding(spark):
    # Thousandths and their negatives land on or next to every half-cent.
    values = [k / 1000 for k in range(-5000, 5001)] + [1.715, 2.675, 1.005, 0.125, -0.125]
    con = duckdb.connect()
    con.execute("CREATE TABLE v (i INTEGER, x DOUBLE)")
    con.executemany("INSERT INTO v VALUES (?, ?)", list(enumerate(values)))
    expected = {
        scale: dict(con.sql(f"SELECT i, round(x, {scale}) FROM v").fetchall()) for scale in (0, 1, 2)
    }
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    got = df.select(
        "i", *[round_half_away(F.col("x"), s).alias(f"r{s}") for s in (0, 1, 2)]
    ).collect()
    for r in got:
        for s in (0, 1, 2):
            assert r[f"r{s}"] == expected[s][r.i], (values[r.i], s, r[f"r{s}"], expected[s][r.i])


def test_file_period_is_found_with_one_match(spark):
    names = {
        "yellow_tripdata_2023-01.parquet": (2023, 1), "12023-011": (2023, 1), "2023-13_2024-02": (2023, 13),
        "2023-1.parquet": (None, None), "": (None, None), None: (None, None),
    }
    year, month = file_period("name")
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", year.alias("year"), month.alias("month"))
    assert {r.name: (r.year, r.month) for r in found.collect()} == names
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"regexp_extract\(name#\d+, [^ ]+, \d\)", plan))) == 1
