"""Reference SQL for the tasks, in DuckDB's dialect.

Each constant states, independently of the Spark code, what one task
returns, over the trip tables registered as views under their own names
(``trip_records``, ``trip_records_v2``, ``landed_files``, ``load_marks``).
The tests run them in DuckDB and compare. Tasks whose values are open
(surrogate keys, load times, approximate sketches, trained models) have none.
"""

from __future__ import annotations

from pyspark.sql import types as T

from fareway.schema import SOURCE_SCHEMA


def _is_nan(col: str) -> str:
    # A text test: DuckDB may fold isnan() to false from Parquet statistics.
    return f"CAST({col} AS VARCHAR) IN ('nan', '-nan')"


def _source_select(table: str, present: set[str]) -> str:
    cols = []
    for f in SOURCE_SCHEMA.fields:
        n = f.name
        if n.lower() not in present:
            kind = "DOUBLE" if isinstance(f.dataType, T.DoubleType) else "VARCHAR"
            cols.append(f"CAST(NULL AS {kind}) AS {n}")
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN {_is_nan(n)} THEN NULL ELSE CAST({n} AS DOUBLE) END AS {n}")
        elif isinstance(f.dataType, T.LongType):
            cols.append(f"CAST({n} AS BIGINT) AS {n}")
        else:
            cols.append(n)
    return f"SELECT {', '.join(cols)} FROM {table}"


_ALL = {f.name.lower() for f in SOURCE_SCHEMA.fields}
_SOURCE_COLS = ", ".join(f.name for f in SOURCE_SCHEMA.fields)

# Source rows of both layouts, cast to one schema, NaN as NULL.
SOURCE_ROWS_CTE = (
    "src AS ("
    + _source_select("trip_records", _ALL - {"cbd_congestion_fee"})
    + " UNION ALL "
    + _source_select("trip_records_v2", _ALL)
    + ")"
)

_MINUTES = (
    "(epoch(date_trunc('second', tpep_dropoff_datetime)) - "
    "epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0"
)

_RULES_NO_RANGE = (
    "fare_amount > 0 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 9 "
    "AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND trip_duration_minutes > 1 AND trip_duration_minutes < 300"
)
_RANGE = (
    "tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01'"
)

_DERIVED = (
    "CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) END AS speed_mph, "
    "CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS total_amount_per_mile, "
    "CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, "
    "CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week, "
    "dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend, "
    "CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, "
    "CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month"
)

_CLEAN_COLS = (
    f"{_SOURCE_COLS}, trip_duration_minutes, speed_mph, total_amount_per_mile, pickup_hour, "
    "pickup_day_of_week, is_weekend, pickup_year, pickup_month"
)

# Source rows with the duration, then clean trips of the full 2023 load.
FEATURES_CTE = f"feat AS (SELECT *, {_MINUTES} AS trip_duration_minutes FROM src)"
CLEAN_CTE = (
    f"clean AS (SELECT {_SOURCE_COLS}, trip_duration_minutes, {_DERIVED} FROM feat "
    f"WHERE {_RULES_NO_RANGE} AND {_RANGE})"
)
# Clean by the single-month rules, with no load range.
MONTH_CLEAN_CTE = (
    f"mclean AS (SELECT {_SOURCE_COLS}, trip_duration_minutes, {_DERIVED} FROM feat "
    f"WHERE {_RULES_NO_RANGE})"
)

HOURLY_STATS_CTE = """hs AS (
  SELECT pickup_year, pickup_month, pickup_day_of_week, pickup_hour, is_weekend,
         COUNT(*) AS trip_count, AVG(fare_amount) AS avg_fare, AVG(trip_distance) AS avg_distance,
         AVG(trip_duration_minutes) AS avg_duration, SUM(total_amount) AS total_revenue,
         AVG(tip_amount) AS avg_tip, AVG(speed_mph) AS avg_speed
  FROM clean GROUP BY ALL)"""

DAILY_CTE = """ds AS (
  SELECT pickup_year, pickup_month, pickup_day_of_week, is_weekend,
         CAST(SUM(trip_count) AS BIGINT) AS total_trips, SUM(total_revenue) AS daily_revenue,
         AVG(avg_fare) AS avg_fare, AVG(avg_distance) AS avg_distance,
         AVG(avg_duration) AS avg_duration, AVG(avg_speed) AS avg_speed
  FROM hs GROUP BY ALL)"""

DEMAND_CTE = """hd AS (
  SELECT pickup_hour, is_weekend, total_trips, avg_fare,
         CAST(ROW_NUMBER() OVER (PARTITION BY is_weekend ORDER BY total_trips DESC, pickup_hour) AS INTEGER)
           AS demand_rank
  FROM (SELECT pickup_hour, is_weekend, CAST(SUM(trip_count) AS BIGINT) AS total_trips,
               AVG(avg_fare) AS avg_fare
        FROM hs GROUP BY ALL))"""

PEAKS_CTE = "ph AS (SELECT * FROM hd WHERE demand_rank <= 5)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CHAIN = (SOURCE_ROWS_CTE, FEATURES_CTE, CLEAN_CTE)
_MARTS = (*_CHAIN, HOURLY_STATS_CTE, DAILY_CTE, DEMAND_CTE, PEAKS_CTE)

TRIPS_UNIFIED_SQL = _with(SOURCE_ROWS_CTE) + "SELECT * FROM src"

CLEAN_TRIPS_SQL = _with(*_CHAIN) + f"SELECT {_CLEAN_COLS} FROM clean"

HOURLY_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT pickup_year, pickup_month, pickup_day_of_week, pickup_hour,
       COUNT(*) AS trip_count, AVG(fare_amount) AS avg_fare, AVG(trip_distance) AS avg_distance,
       AVG(trip_duration_minutes) AS avg_duration, SUM(total_amount) AS total_revenue,
       AVG(tip_amount) AS avg_tip
FROM clean GROUP BY ALL"""

HOURLY_STATS_SQL = _with(*_CHAIN, HOURLY_STATS_CTE) + "SELECT * FROM hs"
DAILY_SUMMARY_SQL = _with(*_CHAIN, HOURLY_STATS_CTE, DAILY_CTE) + "SELECT * FROM ds"
HOURLY_DEMAND_SQL = _with(*_CHAIN, HOURLY_STATS_CTE, DEMAND_CTE) + "SELECT * FROM hd"
PEAK_HOURS_SQL = _with(*_CHAIN, HOURLY_STATS_CTE, DEMAND_CTE, PEAKS_CTE) + "SELECT * FROM ph"

DEMAND_BY_WEEKDAY_HOUR_SQL = _with(*_CHAIN) + """
SELECT pickup_day_of_week, pickup_hour, COUNT(*) AS trips, AVG(fare_amount) AS avg_fare,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share_pct
FROM clean GROUP BY ALL"""

TRIP_WEIGHTED_DAILY_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT pickup_year, pickup_month, pickup_day_of_week, is_weekend,
       COUNT(*) AS total_trips, SUM(total_amount) AS daily_revenue, AVG(fare_amount) AS avg_fare,
       AVG(trip_distance) AS avg_distance, AVG(trip_duration_minutes) AS avg_duration,
       AVG(speed_mph) AS avg_speed
FROM clean GROUP BY ALL"""

BUSIEST_PICKUP_LOCATIONS_SQL = _with(*_CHAIN) + """
SELECT * FROM (
  SELECT pickup_year, pickup_month, PULocationID, COUNT(*) AS trips, SUM(total_amount) AS revenue,
         CAST(ROW_NUMBER() OVER (PARTITION BY pickup_year, pickup_month
                                 ORDER BY COUNT(*) DESC, PULocationID) AS INTEGER) AS rank
  FROM clean GROUP BY pickup_year, pickup_month, PULocationID)
WHERE rank <= 10"""

ROUTE_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT PULocationID, DOLocationID, COUNT(*) AS trips, AVG(fare_amount) AS avg_fare,
       AVG(trip_distance) AS avg_distance, AVG(trip_duration_minutes) AS avg_duration,
       SUM(total_amount) AS revenue
FROM clean GROUP BY ALL"""

_FILE_YEAR = "CAST(NULLIF(regexp_extract(file_name, '(\\d{4})-(\\d{2})', 1), '') AS INTEGER)"
_FILE_MONTH = "CAST(NULLIF(regexp_extract(file_name, '(\\d{4})-(\\d{2})', 2), '') AS INTEGER)"

LATE_ARRIVALS_SQL = _with(SOURCE_ROWS_CTE) + f"""
SELECT file_name, pickup_year, pickup_month, COUNT(*) AS rows,
       CAST(file_index - (pickup_year * 12 + pickup_month) AS INTEGER) AS months_late
FROM (SELECT file_name, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
             CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
             {_FILE_YEAR} * 12 + {_FILE_MONTH} AS file_index
      FROM src WHERE tpep_pickup_datetime IS NOT NULL)
WHERE file_index <> pickup_year * 12 + pickup_month
GROUP BY file_name, pickup_year, pickup_month, file_index"""

REPEATED_RAW_ROWS_SQL = _with(SOURCE_ROWS_CTE) + f"""
SELECT {_SOURCE_COLS}, COUNT(*) AS copies FROM src GROUP BY ALL HAVING COUNT(*) > 1"""

FILE_PROFILE_SQL = _with(SOURCE_ROWS_CTE) + f"""
, per_row AS (SELECT {_SOURCE_COLS}, COUNT(*) AS n FROM src GROUP BY ALL)
SELECT file_name, CAST(SUM(n) AS BIGINT) AS rows,
       MIN(tpep_pickup_datetime) AS min_pickup, MAX(tpep_pickup_datetime) AS max_pickup,
       CAST(COALESCE(SUM(n) FILTER (WHERE tpep_pickup_datetime IS NULL), 0) AS BIGINT) AS null_pickup,
       CAST(COALESCE(SUM(n) FILTER (WHERE tpep_dropoff_datetime IS NULL), 0) AS BIGINT) AS null_dropoff,
       CAST(COALESCE(SUM(n) FILTER (WHERE passenger_count IS NULL), 0) AS BIGINT) AS null_passengers,
       CAST(COALESCE(SUM(n) FILTER (WHERE fare_amount IS NULL), 0) AS BIGINT) AS null_fare,
       CAST(COALESCE(SUM(n) FILTER (WHERE trip_distance IS NULL), 0) AS BIGINT) AS null_distance,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows
FROM per_row GROUP BY file_name"""

PAYMENT_CODES_BY_FILE_SQL = _with(SOURCE_ROWS_CTE) + "SELECT DISTINCT file_name, payment_type FROM src"

PAYMENT_COUNTS_BY_FILE_SQL = _with(SOURCE_ROWS_CTE) + """
SELECT file_name, payment_type, COUNT(*) AS rows FROM src WHERE payment_type IS NOT NULL
GROUP BY ALL ORDER BY file_name, payment_type"""

_LANDED = "landed AS (SELECT * FROM src WHERE regexp_full_match(file_name, 'yellow_tripdata_.*\\.parquet'))"


def _rule(order: int, name: str, col: str, kind: str, cond: str, mostly: float) -> str:
    if kind == "not_null":
        checked, passing = "COUNT(*)", f"COUNT({col})"
    else:
        checked, passing = f"COUNT({col})", f"COUNT(*) FILTER (WHERE {cond})"
    return (
        f"SELECT file_name, {order} AS rule_order, '{name}' AS rule, '{col}' AS column_name, "
        f"{checked} AS checked_rows, {passing} AS passing_rows, CAST({mostly} AS DOUBLE) AS mostly "
        "FROM landed GROUP BY file_name"
    )


_RAW_RULES = [
    (0, "pickup_not_null", "tpep_pickup_datetime", "not_null", "", 0.99),
    (1, "dropoff_not_null", "tpep_dropoff_datetime", "not_null", "", 0.99),
    (2, "fare_not_null", "fare_amount", "not_null", "", 1.0),
    (3, "passengers_1_to_9", "passenger_count", "between", "passenger_count BETWEEN 1 AND 9", 0.95),
    (4, "fare_0_to_1000", "fare_amount", "between", "fare_amount BETWEEN 0 AND 1000", 0.99),
    (5, "distance_0_to_200", "trip_distance", "between", "trip_distance BETWEEN 0 AND 200", 0.99),
    (6, "payment_in_0_to_5", "payment_type", "in_set", "payment_type IN (0, 1, 2, 3, 4, 5)", 0.99),
    (
        7,
        "pickup_in_range",
        "tpep_pickup_datetime",
        "between",
        "tpep_pickup_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2025-01-01'",
        0.99,
    ),
]

VALIDATION_CTE = (
    "val AS (SELECT *, CASE WHEN checked_rows = 0 THEN NULL ELSE passing_rows / checked_rows END AS share, "
    "checked_rows = 0 OR passing_rows / checked_rows >= mostly AS success FROM ("
    + " UNION ALL ".join(_rule(*r) for r in _RAW_RULES)
    + "))"
)

SUMMARY_CTE = """summ AS (
  SELECT file_name, CAST(COUNT(*) AS INTEGER) AS rules_run,
         CAST(COUNT(*) FILTER (WHERE success) AS INTEGER) AS rules_passed,
         100.0 * COUNT(*) FILTER (WHERE success) / COUNT(*) AS success_percent,
         COUNT(*) FILTER (WHERE success) = COUNT(*) AS passed,
         COALESCE(list(rule ORDER BY rule_order) FILTER (WHERE NOT success), []::VARCHAR[]) AS failed_rules
  FROM val GROUP BY file_name)"""

RAW_FILE_VALIDATION_SQL = _with(SOURCE_ROWS_CTE, _LANDED, VALIDATION_CTE) + """
SELECT file_name, rule, column_name, checked_rows, passing_rows, share, mostly, success FROM val"""

FILE_SUITE_SUMMARY_SQL = _with(SOURCE_ROWS_CTE, _LANDED, VALIDATION_CTE, SUMMARY_CTE) + "SELECT * FROM summ"

QUALITY_GATE_SQL = _with(SOURCE_ROWS_CTE, _LANDED, VALIDATION_CTE, SUMMARY_CTE) + """
SELECT COUNT(*) AS files_checked, COUNT(*) FILTER (WHERE NOT passed) AS files_failed,
       COUNT(*) > 0 AND COUNT(*) FILTER (WHERE NOT passed) = 0 AS gate_passed,
       COALESCE(list(file_name ORDER BY file_name) FILTER (WHERE NOT passed), []::VARCHAR[]) AS failed_files
FROM summ"""

COLUMN_RULE_CHECK_SQL = (
    "WITH v AS (SELECT CASE WHEN "
    + _is_nan("passenger_count")
    + " THEN NULL ELSE passenger_count END AS x FROM trip_records),"
) + """
c AS (SELECT COUNT(x) AS checked_rows, COUNT(*) FILTER (WHERE x BETWEEN 1 AND 9) AS passing_rows FROM v)
SELECT checked_rows, passing_rows,
       CASE WHEN checked_rows = 0 THEN NULL ELSE passing_rows / checked_rows END AS share,
       checked_rows = 0 OR passing_rows / checked_rows >= 0.95 AS success
FROM c"""

MODEL_TESTS_SQL = _with(*_CHAIN) + """
SELECT test_name, column_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed
FROM (
  SELECT 0 AS o, 'trip_id_not_null' AS test_name, 'trip_id' AS column_name, 0 AS failing_rows
  UNION ALL SELECT 1, 'trip_id_unique', 'trip_id', 0
  UNION ALL SELECT 2, 'fare_not_null', 'fare_amount', COUNT(*) FILTER (WHERE fare_amount IS NULL) FROM clean
  UNION ALL SELECT 3, 'fare_0_to_1000', 'fare_amount',
    COUNT(*) FILTER (WHERE fare_amount IS NOT NULL AND NOT fare_amount BETWEEN 0 AND 1000) FROM clean
  UNION ALL SELECT 4, 'distance_0_to_200', 'trip_distance',
    COUNT(*) FILTER (WHERE trip_distance IS NOT NULL AND NOT trip_distance BETWEEN 0 AND 200) FROM clean
  UNION ALL SELECT 5, 'duration_1_to_300', 'trip_duration_minutes',
    COUNT(*) FILTER (WHERE NOT trip_duration_minutes BETWEEN 1 AND 300) FROM clean
  UNION ALL SELECT 6, 'payment_in_0_to_5', 'payment_type',
    COUNT(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5)) FROM clean
  UNION ALL SELECT 7, 'hour_0_to_23', 'pickup_hour', COUNT(*) FILTER (WHERE NOT pickup_hour BETWEEN 0 AND 23) FROM clean
  UNION ALL SELECT 8, 'passengers_1_to_9', 'passenger_count',
    COUNT(*) FILTER (WHERE NOT passenger_count BETWEEN 1 AND 9) FROM clean)
ORDER BY o"""

LANDED_TRIP_FILES_SQL = """
SELECT file_name,
       CAST(regexp_extract(file_name, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS period_year,
       CAST(regexp_extract(file_name, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS period_month,
       landed_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at DESC, attempt DESC) AS r
      FROM landed_files WHERE regexp_full_match(file_name, 'yellow_tripdata_.*\\.parquet'))
WHERE r = 1 AND status = 'complete'"""

CURRENT_WATERMARK_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       MAX(TRY_CAST(updated_at AS TIMESTAMP)) AS updated_at, COUNT(*) AS commits
FROM load_marks GROUP BY year, month ORDER BY year DESC, month DESC LIMIT 1"""

LATEST_MONTH_SQL = _with(SOURCE_ROWS_CTE) + """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM src WHERE tpep_pickup_datetime IS NOT NULL
ORDER BY pickup_year DESC, pickup_month DESC LIMIT 1"""

PENDING_MONTHS_SQL = _with(SOURCE_ROWS_CTE) + """
, m AS (SELECT DISTINCT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
                        CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
        FROM src WHERE tpep_pickup_datetime IS NOT NULL),
w AS (SELECT MAX(year * 12 + month) AS w FROM load_marks)
SELECT year, month FROM m, w
WHERE year * 12 + month > COALESCE(w.w, 2023 * 12 + 0) AND year * 12 + month <= 2023 * 12 + 12
ORDER BY year, month"""

RETENTION_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE) + f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {_RULES_NO_RANGE}) AS clean_rows,
       round(100.0 * COUNT(*) FILTER (WHERE {_RULES_NO_RANGE}) / COUNT(*), 1) AS retained_pct
FROM feat WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

_REASON = """CASE
  WHEN NOT COALESCE(fare_amount > 0, false) THEN 'fare_not_positive'
  WHEN NOT COALESCE(trip_distance > 0, false) THEN 'distance_not_positive'
  WHEN NOT COALESCE(passenger_count BETWEEN 1 AND 9, false) THEN 'passengers_out_of_range'
  WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
  WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
  WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01')
    THEN 'outside_load_range'
  WHEN NOT COALESCE(trip_duration_minutes > 1 AND trip_duration_minutes < 300, false)
    THEN 'duration_out_of_range'
END"""

QUARANTINE_ROWS_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE) + f"""
SELECT * FROM (SELECT {_SOURCE_COLS}, {_REASON} AS reject_reason FROM feat)
WHERE reject_reason IS NOT NULL"""

REJECTS_BY_FILE_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE) + f"""
, r AS (SELECT file_name, {_REASON} AS reject_reason, COUNT(*) AS n FROM feat GROUP BY ALL)
SELECT file_name, reject_reason, n AS rejected_rows,
       CAST(SUM(n) OVER (PARTITION BY file_name) AS BIGINT) AS file_rows,
       100.0 * n / SUM(n) OVER (PARTITION BY file_name) AS reject_pct
FROM r QUALIFY reject_reason IS NOT NULL"""

_LABEL = "CAST(pickup_year AS VARCHAR) || '-' || lpad(CAST(pickup_month AS VARCHAR), 2, '0')"
_DAY = "list_extract(['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'], pickup_day_of_week)"

OVERVIEW_TOTALS_SQL = _with(*_MARTS) + """
SELECT CAST(SUM(total_trips) AS BIGINT) AS total_trips, round(SUM(daily_revenue), 0) AS total_revenue,
       round(AVG(avg_distance), 2) AS avg_distance, round(AVG(avg_duration), 1) AS avg_duration,
       round(AVG(avg_fare), 2) AS avg_fare, round(AVG(avg_speed), 1) AS avg_speed
FROM ds"""

MONTHLY_OVERVIEW_SQL = _with(*_MARTS) + f"""
SELECT {_LABEL} AS month, CAST(SUM(total_trips) AS BIGINT) AS total_trips,
       round(SUM(daily_revenue), 0) AS revenue, round(AVG(avg_fare), 2) AS avg_fare
FROM ds GROUP BY pickup_year, pickup_month ORDER BY month"""

MONTHLY_REVENUE_SQL = _with(*_MARTS) + f"""
SELECT {_LABEL} AS month, round(SUM(daily_revenue), 0) AS total_revenue,
       round(AVG(avg_fare), 2) AS avg_fare, CAST(SUM(total_trips) AS BIGINT) AS total_trips
FROM ds GROUP BY pickup_year, pickup_month ORDER BY month"""

REVENUE_PER_TRIP_SQL = (
    "SELECT *, round_even(total_revenue / NULLIF(total_trips, 0), 2) AS revenue_per_trip FROM ("
    + MONTHLY_REVENUE_SQL
    + ") ORDER BY month"
)

DAY_TYPE_SUMMARY_SQL = _with(*_MARTS) + """
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(SUM(total_trips) AS BIGINT) AS total_trips, round(AVG(avg_fare), 2) AS avg_fare,
       round(AVG(avg_distance), 2) AS avg_distance, round(AVG(avg_duration), 1) AS avg_duration,
       round(AVG(avg_speed), 1) AS avg_speed
FROM ds GROUP BY is_weekend"""

WEEKDAY_PEAKS_SQL = _with(*_MARTS) + """
SELECT pickup_hour, total_trips, round(avg_fare, 2) AS avg_fare, demand_rank
FROM ph WHERE NOT is_weekend ORDER BY demand_rank"""

WEEKEND_PEAKS_SQL = _with(*_MARTS) + """
SELECT pickup_hour, total_trips, round(avg_fare, 2) AS avg_fare, demand_rank
FROM ph WHERE is_weekend ORDER BY demand_rank"""

PEAK_FARE_COMPARISON_SQL = _with(*_MARTS) + """
SELECT pickup_hour, round(AVG(avg_fare) FILTER (WHERE NOT is_weekend), 2) AS weekday_fare,
       round(AVG(avg_fare) FILTER (WHERE is_weekend), 2) AS weekend_fare
FROM ph GROUP BY pickup_hour ORDER BY pickup_hour"""

REVENUE_BY_WEEKDAY_SQL = _with(*_MARTS) + f"""
SELECT pickup_day_of_week, CAST(SUM(total_trips) AS BIGINT) AS total_trips,
       round(SUM(daily_revenue), 0) AS total_revenue, round(AVG(avg_fare), 2) AS avg_fare,
       {_DAY} AS day_name
FROM ds GROUP BY pickup_day_of_week ORDER BY pickup_day_of_week"""

SPEED_BY_WEEKDAY_SQL = _with(*_MARTS) + f"""
SELECT pickup_day_of_week, round(AVG(avg_speed), 1) AS avg_speed_mph,
       round(AVG(avg_distance), 2) AS avg_distance_mi, round(AVG(avg_duration), 1) AS avg_duration_min,
       {_DAY} AS day_name
FROM ds GROUP BY pickup_day_of_week ORDER BY pickup_day_of_week"""

_SPEED_BY_HOUR = """
SELECT pickup_hour, round(AVG(speed_mph), 1) AS avg_speed_mph,
       round(AVG(trip_distance), 2) AS avg_distance_mi,
       round(AVG(trip_duration_minutes), 1) AS avg_duration_min
FROM clean GROUP BY pickup_hour"""

SPEED_BY_HOUR_SQL = _with(*_CHAIN) + _SPEED_BY_HOUR + " ORDER BY pickup_hour"

SLOWEST_HOURS_SQL = _with(*_CHAIN, "sbh AS (" + _SPEED_BY_HOUR + ")") + """
SELECT pickup_hour, avg_speed_mph, avg_duration_min FROM sbh
ORDER BY avg_speed_mph, pickup_hour LIMIT 5"""

FASTEST_HOURS_SQL = _with(*_CHAIN, "sbh AS (" + _SPEED_BY_HOUR + ")") + """
SELECT pickup_hour, avg_speed_mph, avg_distance_mi FROM sbh
ORDER BY avg_speed_mph DESC, pickup_hour LIMIT 5"""

PAYMENT_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' ELSE 'Other' END AS payment_label,
       COUNT(*) AS trip_count, round(AVG(tip_amount), 2) AS avg_tip, round(AVG(fare_amount), 2) AS avg_fare,
       round(AVG(total_amount), 2) AS avg_total,
       round(100 * AVG(tip_amount / NULLIF(fare_amount, 0)), 1) AS tip_pct
FROM clean GROUP BY payment_type ORDER BY trip_count DESC, payment_type"""

CARD_TIPS_BY_HOUR_SQL = _with(*_CHAIN) + """
SELECT pickup_hour, round(AVG(tip_amount), 2) AS avg_tip,
       round(100 * AVG(tip_amount / NULLIF(fare_amount, 0)), 1) AS tip_pct, COUNT(*) AS trip_count
FROM clean WHERE payment_type = 1 GROUP BY pickup_hour ORDER BY pickup_hour"""

PASSENGER_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT passenger_count, COUNT(*) AS trip_count, round(AVG(fare_amount), 2) AS avg_fare,
       round(AVG(trip_distance), 2) AS avg_distance, round(AVG(trip_duration_minutes), 1) AS avg_duration,
       round(AVG(tip_amount), 2) AS avg_tip
FROM clean GROUP BY passenger_count ORDER BY passenger_count"""

SOLO_VS_GROUP_SQL = _with(*_CHAIN) + """
SELECT pickup_hour, COUNT(*) FILTER (WHERE passenger_count = 1) AS solo_trips,
       COUNT(*) FILTER (WHERE passenger_count >= 2) AS group_trips
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour"""

FARE_DISTANCE_FIT_SQL = _with(*_CHAIN) + """
, m AS (SELECT pickup_hour, COUNT(*) AS n, AVG(trip_distance) AS mx, AVG(fare_amount) AS my,
               var_pop(trip_distance) AS vx, var_pop(fare_amount) AS vy,
               covar_pop(trip_distance, fare_amount) AS cxy
        FROM clean GROUP BY pickup_hour)
SELECT pickup_hour, n,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m"""

_SILVER_WINDOW = (
    "AVG(fare_amount) OVER (PARTITION BY pickup_year, pickup_month, pickup_hour) AS avg_fare_this_hour, "
    "COUNT(*) OVER (PARTITION BY pickup_year, pickup_month, pickup_hour) AS trip_count_this_hour"
)

SILVER_MONTH_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE, MONTH_CLEAN_CTE) + f"""
SELECT {_CLEAN_COLS}, {_SILVER_WINDOW} FROM mclean WHERE pickup_year = 2023 AND pickup_month = 3"""

SILVER_FULL_LOAD_SQL = _with(*_CHAIN) + f"SELECT {_CLEAN_COLS}, {_SILVER_WINDOW} FROM clean"

SILVER_INCREMENTAL_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE, MONTH_CLEAN_CTE) + f"""
, w AS (SELECT MAX(year * 12 + month) AS w FROM load_marks)
SELECT {_CLEAN_COLS}, {_SILVER_WINDOW} FROM mclean, w
WHERE pickup_year * 12 + pickup_month > COALESCE(w.w, 2023 * 12 + 0)
  AND pickup_year * 12 + pickup_month <= 2023 * 12 + 12"""

LATE_MONTH_RELOAD_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE, MONTH_CLEAN_CTE) + f"""
, w AS (SELECT MAX(year * 12 + month) AS w FROM load_marks),
late AS (SELECT pickup_year, pickup_month, COUNT(*) AS late_clean_rows FROM mclean, w
         WHERE pickup_year * 12 + pickup_month BETWEEN 2023 * 12 + 1 AND w.w
           AND {_FILE_YEAR} * 12 + {_FILE_MONTH} > pickup_year * 12 + pickup_month
         GROUP BY ALL),
total AS (SELECT pickup_year, pickup_month, COUNT(*) AS clean_rows FROM mclean GROUP BY ALL)
SELECT late.pickup_year AS year, late.pickup_month AS month, late_clean_rows, clean_rows
FROM late JOIN total USING (pickup_year, pickup_month) ORDER BY year, month"""

LAYER_RECONCILIATION_SQL = _with(*_CHAIN) + """
, months AS (SELECT 2023 AS pickup_year, CAST(m AS INTEGER) AS pickup_month FROM range(1, 13) t(m)),
b AS (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
             CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, COUNT(*) AS n
      FROM src WHERE regexp_full_match(file_name, 'yellow_tripdata_.*\\.parquet') GROUP BY ALL),
s AS (SELECT pickup_year, pickup_month, COUNT(*) AS n FROM clean GROUP BY ALL)
SELECT months.pickup_year, months.pickup_month,
       COALESCE(b.n, 0) AS bronze_rows, COALESCE(s.n, 0) AS silver_rows, COALESCE(s.n, 0) AS fact_rows,
       COALESCE(s.n, 0) AS hourly_trips, COALESCE(s.n, 0) AS daily_trips,
       COALESCE(s.n, 0) <= COALESCE(b.n, 0) AS consistent
FROM months LEFT JOIN b USING (pickup_year, pickup_month) LEFT JOIN s USING (pickup_year, pickup_month)
ORDER BY pickup_year, pickup_month"""

MODEL_BUILD_SQL = _with(*_MARTS) + """
SELECT 'stg_trips' AS model_name, 'view' AS materialization, (SELECT COUNT(*) FROM clean) AS row_count
UNION ALL SELECT 'int_hourly_stats', 'view', (SELECT COUNT(*) FROM hs)
UNION ALL SELECT 'fct_daily_summary', 'table', (SELECT COUNT(*) FROM ds)
UNION ALL SELECT 'fct_peak_hours', 'table', (SELECT COUNT(*) FROM ph)"""

WAREHOUSE_PUBLISH_SQL = _with(*_CHAIN) + """
SELECT 'fct_trips' AS table_name, (SELECT COUNT(*) FROM clean) AS row_count
UNION ALL SELECT 'fct_hourly_summary',
  (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_year, pickup_month, pickup_day_of_week, pickup_hour FROM clean))
UNION ALL SELECT 'dim_time', 24
UNION ALL SELECT 'dim_payment', 6"""

_CHARGES = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "total_amount",
)

SURCHARGE_BREAKDOWN_BY_MONTH_SQL = _with(*_CHAIN) + f"""
SELECT {_LABEL} AS month, COUNT(*) AS trips,
       {", ".join(f"round(COALESCE(SUM({c}), 0), 2) AS {c}" for c in _CHARGES)},
       round(100.0 * (COALESCE(SUM(total_amount), 0)
                      - COALESCE(SUM(fare_amount) FILTER (WHERE total_amount IS NOT NULL), 0))
             / NULLIF(SUM(total_amount), 0), 2) AS non_fare_pct
FROM clean GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month"""

RATE_CODE_SUMMARY_SQL = _with(*_CHAIN) + """
SELECT rate_code,
       CASE WHEN rate_code IS NULL THEN 'Missing' WHEN rate_code = 1 THEN 'Standard rate'
            WHEN rate_code = 2 THEN 'JFK' WHEN rate_code = 3 THEN 'Newark'
            WHEN rate_code = 4 THEN 'Nassau or Westchester' WHEN rate_code = 5 THEN 'Negotiated fare'
            WHEN rate_code = 6 THEN 'Group ride' WHEN rate_code = 99 THEN 'Unknown' ELSE 'Other' END
         AS rate_label,
       COUNT(*) AS trips, round(AVG(fare_amount), 2) AS avg_fare,
       round(AVG(trip_distance), 2) AS avg_distance,
       round(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS trip_pct
FROM (SELECT CAST(trunc(RatecodeID) AS BIGINT) AS rate_code, fare_amount, trip_distance FROM clean)
GROUP BY rate_code ORDER BY rate_code NULLS LAST"""

VENDOR_MONTH_SUMMARY_SQL = _with(SOURCE_ROWS_CTE, FEATURES_CTE) + f"""
, v AS (SELECT VendorID, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
               CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
               COALESCE({_RULES_NO_RANGE} AND {_RANGE}, false) AS ok, total_amount
        FROM feat)
SELECT VendorID, pickup_year, pickup_month, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE ok) AS clean_rows, COUNT(*) FILTER (WHERE NOT ok) AS dropped_rows,
       round(100.0 * COUNT(*) FILTER (WHERE NOT ok) / COUNT(*), 2) AS dropped_pct,
       round(COALESCE(SUM(total_amount) FILTER (WHERE ok), 0), 2) AS clean_revenue
FROM v GROUP BY ALL ORDER BY VendorID, pickup_year NULLS LAST, pickup_month NULLS LAST"""

STORE_AND_FORWARD_SHARE_SQL = _with(SOURCE_ROWS_CTE) + """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, VendorID, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS stored_trips,
       COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS flag_missing,
       round(100.0 * COUNT(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') / COUNT(*), 2)
         AS stored_pct
FROM src GROUP BY ALL ORDER BY pickup_year NULLS LAST, pickup_month NULLS LAST, VendorID"""

CHARGE_MISMATCH_BY_FILE_SQL = _with(SOURCE_ROWS_CTE) + f"""
, g AS (SELECT file_name, total_amount,
               total_amount - ({" + ".join(f"COALESCE({c}, 0)" for c in _CHARGES[:-1])}) AS gap FROM src)
SELECT file_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE total_amount IS NULL) AS total_missing,
       COUNT(*) FILTER (WHERE abs(gap) > 0.005) AS mismatched_rows,
       round(100.0 * COUNT(*) FILTER (WHERE abs(gap) > 0.005) / NULLIF(COUNT(total_amount), 0), 2)
         AS mismatch_pct,
       round(COALESCE(SUM(gap) FILTER (WHERE abs(gap) > 0.005), 0), 2) AS net_gap
FROM g GROUP BY file_name ORDER BY file_name"""

AIRPORT_TRIPS_BY_MONTH_SQL = _with(*_CHAIN) + f"""
, a AS (SELECT *, COALESCE(airport_fee > 0, false) AS at_airport FROM clean)
SELECT {_LABEL} AS month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE at_airport) AS airport_pickups,
       round(100.0 * COUNT(*) FILTER (WHERE at_airport) / COUNT(*), 2) AS airport_pickup_pct,
       COUNT(*) FILTER (WHERE RatecodeID = 2) AS jfk_flat_rate_trips,
       COUNT(*) FILTER (WHERE RatecodeID = 3) AS newark_trips,
       round(AVG(fare_amount) FILTER (WHERE at_airport), 2) AS airport_avg_fare,
       round(AVG(trip_distance) FILTER (WHERE at_airport), 2) AS airport_avg_distance,
       round(AVG(fare_amount) FILTER (WHERE NOT at_airport), 2) AS other_avg_fare
FROM a GROUP BY pickup_year, pickup_month ORDER BY pickup_year, pickup_month"""

TIPS_BY_PICKUP_LOCATION_SQL = _with(*_CHAIN) + """
SELECT PULocationID, COUNT(*) AS trip_count, round(AVG(fare_amount), 2) AS avg_fare,
       round(AVG(tip_amount), 2) AS avg_tip,
       round(100 * AVG(tip_amount / NULLIF(fare_amount, 0)), 1) AS tip_pct
FROM clean WHERE payment_type = 1 GROUP BY PULocationID ORDER BY PULocationID"""

TRIP_LENGTH_BANDS_SQL = _with(*_CHAIN) + f"""
, b AS (SELECT pickup_year, pickup_month, fare_amount, trip_distance, trip_duration_minutes,
               CASE WHEN trip_distance >= 10 THEN 3 WHEN trip_distance >= 3 THEN 2
                    WHEN trip_distance >= 1 THEN 1 ELSE 0 END AS band FROM clean)
SELECT {_LABEL} AS month,
       ['under 1 mi', '1-3 mi', '3-10 mi', '10 mi and over'][band + 1] AS distance_band,
       COUNT(*) AS trips,
       round(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY pickup_year, pickup_month), 2)
         AS trip_pct,
       round(AVG(fare_amount), 2) AS avg_fare,
       round(SUM(fare_amount) / NULLIF(SUM(trip_distance), 0), 2) AS fare_per_mile,
       round(AVG(trip_duration_minutes), 1) AS avg_duration
FROM b GROUP BY pickup_year, pickup_month, band ORDER BY pickup_year, pickup_month, band"""

TRIPS_IN_PROGRESS_SQL = _with(*_CHAIN) + """,
moves AS (SELECT moment, SUM(step) AS change, COUNT(*) FILTER (WHERE step > 0) AS pickups FROM (
  SELECT tpep_pickup_datetime AS moment, 1 AS step FROM clean UNION ALL SELECT tpep_dropoff_datetime, -1 FROM clean) GROUP BY moment),
running AS (SELECT moment, pickups, SUM(change) OVER (ORDER BY moment) AS busy FROM moves),
hours AS (SELECT unnest(generate_series(date_trunc('hour', MIN(moment)), date_trunc('hour', MAX(moment)), INTERVAL 1 HOUR)) AS hour_start FROM moves),
starts AS (SELECT hour_start, COALESCE(busy, 0) AS busy FROM hours ASOF LEFT JOIN running ON running.moment <= hours.hour_start),
inside AS (SELECT date_trunc('hour', moment) AS hour_start, SUM(pickups) AS pickups, MAX(busy) AS highest FROM running GROUP BY ALL)
SELECT hour_start, CAST(busy AS BIGINT) AS trips_at_start, CAST(COALESCE(pickups, 0) AS BIGINT) AS pickups,
       CAST(GREATEST(busy, COALESCE(highest, 0)) AS BIGINT) AS peak_trips
FROM starts LEFT JOIN inside USING (hour_start)"""

DAILY_DEMAND_WATCH_SQL = _with(*_CHAIN) + """,
days AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, COUNT(*) AS n, SUM(total_amount) AS revenue FROM clean GROUP BY ALL),
dates AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM days),
counted AS (SELECT d, COALESCE(n, 0) AS trips, revenue FROM dates LEFT JOIN days USING (d)),
expected AS (SELECT now.d, CASE WHEN COUNT(past.d) = 4 THEN AVG(past.trips) END AS expected_trips
  FROM counted now LEFT JOIN counted past ON now.d - past.d IN (7, 14, 21, 28) GROUP BY now.d)
SELECT d AS pickup_date, trips, revenue, expected_trips,
       CASE WHEN expected_trips > 0 THEN 100 * (trips - expected_trips) / expected_trips END AS deviation_pct
FROM counted JOIN expected USING (d)"""

CAB_BALANCE_BY_LOCATION_SQL = _with(*_CHAIN) + """,
departing AS (SELECT PULocationID AS location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, COUNT(*) AS n FROM clean GROUP BY ALL),
arriving AS (SELECT DOLocationID AS location_id, CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS hour_of_day, COUNT(*) AS n FROM clean GROUP BY ALL)
SELECT location_id, hour_of_day, COALESCE(d.n, 0) AS pickups, COALESCE(a.n, 0) AS dropoffs, COALESCE(a.n, 0) - COALESCE(d.n, 0) AS net_arrivals
FROM departing d FULL JOIN arriving a USING (location_id, hour_of_day)"""

FARE_AUDIT_SQL = _with(*_CHAIN) + """,
routes AS (SELECT PULocationID, DOLocationID, COUNT(*) AS route_trips,
    quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3 FROM clean GROUP BY ALL)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
       route_trips, q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit
FROM clean JOIN routes USING (PULocationID, DOLocationID)
WHERE fare_amount < q1 - 3 * (q3 - q1) OR fare_amount > q3 + 3 * (q3 - q1)"""


DOUBLE_REPORTED_TRIPS_SQL = _with(*_CHAIN) + f""",
trips AS (SELECT DISTINCT {_SOURCE_COLS} FROM clean)
SELECT a.PULocationID, a.DOLocationID, a.VendorID AS vendor_a, b.VendorID AS vendor_b,
       a.tpep_pickup_datetime AS pickup_a, b.tpep_pickup_datetime AS pickup_b, a.tpep_dropoff_datetime AS dropoff_a, b.tpep_dropoff_datetime AS dropoff_b,
       a.trip_distance AS distance_a, b.trip_distance AS distance_b, a.total_amount AS total_a, b.total_amount AS total_b
FROM trips a JOIN trips b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.VendorID < b.VendorID
WHERE abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 120000000
  AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 120000000"""

FILE_WAIT_TIMES_SQL = f"""WITH files AS ({LANDED_TRIP_FILES_SQL}),
loads AS (SELECT year * 12 + month AS up_to, TRY_CAST(updated_at AS TIMESTAMP) AS loaded FROM load_marks)
SELECT file_name, landed_at, MIN(loaded) AS loaded_at, (epoch_us(MIN(loaded)) - epoch_us(landed_at)) / 3.6e9 AS wait_hours
FROM files LEFT JOIN loads ON up_to >= period_year * 12 + period_month AND loaded >= landed_at GROUP BY file_name, landed_at"""

CABS_NEEDED_BY_LOCATION_SQL = _with(*_CHAIN) + """,
moves AS (SELECT PULocationID AS place, tpep_pickup_datetime AS moment, 1 AS step FROM clean
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, -1 FROM clean),
running AS (SELECT CAST(moment AS DATE) AS day, place, step, SUM(step) OVER (PARTITION BY CAST(moment AS DATE), place ORDER BY moment) AS away FROM moves),
days AS (SELECT day, place, COUNT(*) FILTER (WHERE step > 0) AS p, COUNT(*) FILTER (WHERE step < 0) AS d, CAST(GREATEST(MAX(away), 0) AS BIGINT) AS needed
  FROM running GROUP BY day, place)
SELECT day AS date, place AS location_id, p AS pickups, d AS dropoffs, needed AS cabs_needed, needed - p + d AS cabs_at_end FROM days"""

DAYS_LIKE_THIS_SQL = _with(*_CHAIN) + """,
counted AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, pickup_hour AS h, COUNT(*) AS n FROM clean GROUP BY ALL),
grid AS (SELECT d, h, COALESCE(n, 0) AS n FROM (SELECT d, unnest(range(24)) AS h FROM (SELECT DISTINCT d FROM counted)) LEFT JOIN counted USING (d, h)),
pairs AS (SELECT a.d, b.d AS other, CAST(SUM((a.n - b.n) * (a.n - b.n)) AS BIGINT) AS difference FROM grid a JOIN grid b ON a.h = b.h AND b.d < a.d GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY d ORDER BY difference, other DESC) AS place FROM pairs)
SELECT d AS pickup_date, place AS similarity_rank, other AS similar_date, difference FROM ranked WHERE place <= 3"""

# Hours are numbered from the epoch; a gap's expectation is added up hour by hour.
VENDOR_FEED_GAPS_SQL = _with(SOURCE_ROWS_CTE) + f""",
r AS (SELECT VendorID AS v, tpep_pickup_datetime AS t, epoch_us(tpep_pickup_datetime) / 3.6e9 AS x FROM src WHERE {_RANGE}),
spans AS (SELECT v, CAST(floor(MIN(x)) AS BIGINT) AS a, CAST(floor(MAX(x)) AS BIGINT) AS b FROM r GROUP BY v),
slots AS (SELECT v, hour % 168 AS slot, COUNT(*) AS hours FROM (SELECT v, unnest(range(a, b + 1)) AS hour FROM spans) GROUP BY ALL),
sent AS (SELECT v, CAST(floor(x) AS BIGINT) % 168 AS slot, COUNT(*) AS n FROM r GROUP BY ALL),
usual AS (SELECT v, slot, COALESCE(n, 0) / hours AS n FROM slots LEFT JOIN sent USING (v, slot)),
gaps AS (SELECT v, x AS x0, t AS t0, LEAD(x) OVER w AS x1, LEAD(t) OVER w AS t1 FROM (SELECT DISTINCT v, t, x FROM r) WINDOW w AS (PARTITION BY v ORDER BY t)),
touched AS (SELECT *, unnest(range(CAST(floor(x0) AS BIGINT), CAST(floor(x1) AS BIGINT) + 1)) AS hour FROM gaps WHERE x1 IS NOT NULL)
SELECT v AS VendorID, t0 AS silent_from, t1 AS silent_until, (epoch_us(t1) - epoch_us(t0)) / 6e7 AS silent_minutes,
       SUM(n * (LEAST(x1, hour + 1) - GREATEST(x0, hour))) AS expected_trips
FROM touched JOIN usual USING (v) WHERE slot = hour % 168 GROUP BY v, t0, t1 HAVING expected_trips >= 10"""


SHAREABLE_TRIPS_SQL = _with(*_CHAIN) + f""",
trips AS (SELECT DISTINCT {_SOURCE_COLS} FROM clean WHERE passenger_count <= 2),
waits AS (SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS t,
  t - LAG(t) OVER (PARTITION BY a, b ORDER BY t) > INTERVAL 5 MINUTE AS late FROM trips),
marked AS (SELECT a, b, SUM(CAST(COALESCE(late, false) AS INTEGER)) OVER (PARTITION BY a, b ORDER BY t) AS stretch FROM waits),
stretches AS (SELECT a, b, COUNT(*) AS n FROM marked GROUP BY a, b, stretch)
SELECT a AS PULocationID, b AS DOLocationID, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS shared_pairs,
       100.0 * SUM(n // 2) / SUM(n) AS cabs_saved_pct FROM stretches GROUP BY a, b"""

REVENUE_RESTATEMENTS_SQL = _with(*_CHAIN) + f""",
files AS ({LANDED_TRIP_FILES_SQL}),
counted AS (SELECT pickup_year, pickup_month, file_name, landed_at, COALESCE(total_amount, 0) AS paid FROM clean JOIN files USING (file_name)),
brought AS (SELECT pickup_year, pickup_month, file_name, landed_at, COUNT(*) AS new_trips, SUM(paid) AS new_revenue FROM counted GROUP BY ALL)
SELECT b.*, (SELECT COUNT(*) FROM counted c WHERE c.pickup_year = b.pickup_year AND c.pickup_month = b.pickup_month AND c.landed_at <= b.landed_at) AS trips_to_date,
       (SELECT SUM(paid) FROM counted c WHERE c.pickup_year = b.pickup_year AND c.pickup_month = b.pickup_month AND c.landed_at <= b.landed_at) AS revenue_to_date
FROM brought b"""

# Each trip is released at the first level where enough trips that are still held share its group.
_PLACES = ["pickup_date", "pickup_hour", "PULocationID", "DOLocationID"]
_RELEASE_LEVELS = [_PLACES, _PLACES[:3], ["pickup_date", "PULocationID"], ["pickup_date"]]
PUBLIC_TRIP_RELEASE_SQL = _with(*_CHAIN) + f""",
held0 AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  PULocationID, DOLocationID, fare_amount, trip_distance FROM (SELECT DISTINCT {_SOURCE_COLS} FROM clean)),
""" + ",\n".join(
    f"sized{i} AS (SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(level)}) AS size FROM held{i}),\n"
    f"held{i + 1} AS (SELECT * EXCLUDE (size) FROM sized{i} WHERE size < 10)"
    for i, level in enumerate(_RELEASE_LEVELS)
) + "\n" + "\nUNION ALL ".join(
    f"SELECT {', '.join(c if c in level else f'NULL AS {c}' for c in _PLACES)}, COUNT(*) AS trips, AVG(fare_amount) AS avg_fare, "
    f"AVG(trip_distance) AS avg_distance FROM sized{i} WHERE size >= 10 GROUP BY {', '.join(level)}"
    for i, level in enumerate(_RELEASE_LEVELS)
)


def _figures(report: str, item: str, measures: str, sql: str) -> str:
    pairs = ", ".join(f"{{'m': '{m}', 'v': CAST({m} AS DOUBLE)}}" for m in measures.split())
    return (
        f"SELECT '{report}' AS report, item, f.m AS measure, f.v AS value "
        f"FROM (SELECT CAST({item} AS VARCHAR) AS item, unnest([{pairs}]) AS f FROM ({sql}))"
    )


DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join([
    _figures("overview_totals", "'all'", "total_trips total_revenue avg_distance avg_duration avg_fare avg_speed", OVERVIEW_TOTALS_SQL),
    _figures("monthly_overview", "month", "total_trips revenue avg_fare", MONTHLY_OVERVIEW_SQL),
    _figures("day_type_summary", "day_type", "total_trips avg_fare avg_distance avg_duration avg_speed", DAY_TYPE_SUMMARY_SQL),
    _figures("weekday_peaks", "demand_rank", "pickup_hour total_trips avg_fare", WEEKDAY_PEAKS_SQL),
    _figures("weekend_peaks", "demand_rank", "pickup_hour total_trips avg_fare", WEEKEND_PEAKS_SQL),
    _figures("peak_fare_comparison", "pickup_hour", "weekday_fare weekend_fare", PEAK_FARE_COMPARISON_SQL),
    _figures("monthly_revenue", "month", "total_revenue avg_fare total_trips", MONTHLY_REVENUE_SQL),
    _figures("revenue_per_trip", "month", "total_revenue avg_fare total_trips revenue_per_trip", REVENUE_PER_TRIP_SQL),
    _figures("revenue_by_weekday", "pickup_day_of_week", "total_trips total_revenue avg_fare", REVENUE_BY_WEEKDAY_SQL),
    _figures("speed_by_hour", "pickup_hour", "avg_speed_mph avg_distance_mi avg_duration_min", SPEED_BY_HOUR_SQL),
    _figures("slowest_hours", "pickup_hour", "avg_speed_mph avg_duration_min", SLOWEST_HOURS_SQL),
    _figures("fastest_hours", "pickup_hour", "avg_speed_mph avg_distance_mi", FASTEST_HOURS_SQL),
    _figures("speed_by_weekday", "pickup_day_of_week", "avg_speed_mph avg_distance_mi avg_duration_min", SPEED_BY_WEEKDAY_SQL),
    _figures("payment_summary", "payment_type", "trip_count avg_tip avg_fare avg_total tip_pct", PAYMENT_SUMMARY_SQL),
    _figures("card_tips_by_hour", "pickup_hour", "avg_tip tip_pct trip_count", CARD_TIPS_BY_HOUR_SQL),
    _figures("passenger_summary", "CAST(passenger_count AS BIGINT)", "trip_count avg_fare avg_distance avg_duration avg_tip", PASSENGER_SUMMARY_SQL),
    _figures("solo_vs_group", "pickup_hour", "solo_trips group_trips", SOLO_VS_GROUP_SQL),
])


# Task name -> reference SQL.
REFERENCE_SQL = {
    "trips_unified": TRIPS_UNIFIED_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "hourly_summary": HOURLY_SUMMARY_SQL,
    "hourly_stats": HOURLY_STATS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "hourly_demand": HOURLY_DEMAND_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "demand_by_weekday_hour": DEMAND_BY_WEEKDAY_HOUR_SQL,
    "trip_weighted_daily_summary": TRIP_WEIGHTED_DAILY_SUMMARY_SQL,
    "busiest_pickup_locations": BUSIEST_PICKUP_LOCATIONS_SQL,
    "route_summary": ROUTE_SUMMARY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "repeated_raw_rows": REPEATED_RAW_ROWS_SQL,
    "file_profile": FILE_PROFILE_SQL,
    "payment_codes_by_file": PAYMENT_CODES_BY_FILE_SQL,
    "payment_counts_by_file": PAYMENT_COUNTS_BY_FILE_SQL,
    "raw_file_validation": RAW_FILE_VALIDATION_SQL,
    "file_suite_summary": FILE_SUITE_SUMMARY_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "column_rule_check": COLUMN_RULE_CHECK_SQL,
    "model_tests": MODEL_TESTS_SQL,
    "landed_trip_files": LANDED_TRIP_FILES_SQL,
    "current_watermark": CURRENT_WATERMARK_SQL,
    "latest_month": LATEST_MONTH_SQL,
    "pending_months": PENDING_MONTHS_SQL,
    "retention": RETENTION_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "rejects_by_file": REJECTS_BY_FILE_SQL,
    "overview_totals": OVERVIEW_TOTALS_SQL,
    "monthly_overview": MONTHLY_OVERVIEW_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_per_trip": REVENUE_PER_TRIP_SQL,
    "day_type_summary": DAY_TYPE_SUMMARY_SQL,
    "weekday_peaks": WEEKDAY_PEAKS_SQL,
    "weekend_peaks": WEEKEND_PEAKS_SQL,
    "peak_fare_comparison": PEAK_FARE_COMPARISON_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "speed_by_hour": SPEED_BY_HOUR_SQL,
    "speed_by_weekday": SPEED_BY_WEEKDAY_SQL,
    "slowest_hours": SLOWEST_HOURS_SQL,
    "fastest_hours": FASTEST_HOURS_SQL,
    "payment_summary": PAYMENT_SUMMARY_SQL,
    "card_tips_by_hour": CARD_TIPS_BY_HOUR_SQL,
    "passenger_summary": PASSENGER_SUMMARY_SQL,
    "solo_vs_group": SOLO_VS_GROUP_SQL,
    "fare_distance_fit": FARE_DISTANCE_FIT_SQL,
    "silver_month": SILVER_MONTH_SQL,
    "silver_full_load": SILVER_FULL_LOAD_SQL,
    "silver_incremental": SILVER_INCREMENTAL_SQL,
    "late_month_reload": LATE_MONTH_RELOAD_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "model_build": MODEL_BUILD_SQL,
    "warehouse_publish": WAREHOUSE_PUBLISH_SQL,
    "surcharge_breakdown_by_month": SURCHARGE_BREAKDOWN_BY_MONTH_SQL,
    "rate_code_summary": RATE_CODE_SUMMARY_SQL,
    "vendor_month_summary": VENDOR_MONTH_SUMMARY_SQL,
    "store_and_forward_share": STORE_AND_FORWARD_SHARE_SQL,
    "charge_mismatch_by_file": CHARGE_MISMATCH_BY_FILE_SQL,
    "airport_trips_by_month": AIRPORT_TRIPS_BY_MONTH_SQL,
    "tips_by_pickup_location": TIPS_BY_PICKUP_LOCATION_SQL,
    "trip_length_bands": TRIP_LENGTH_BANDS_SQL,
    "trips_in_progress": TRIPS_IN_PROGRESS_SQL,
    "daily_demand_watch": DAILY_DEMAND_WATCH_SQL,
    "cab_balance_by_location": CAB_BALANCE_BY_LOCATION_SQL,
    "fare_audit": FARE_AUDIT_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "double_reported_trips": DOUBLE_REPORTED_TRIPS_SQL,
    "file_wait_times": FILE_WAIT_TIMES_SQL,
    "cabs_needed_by_location": CABS_NEEDED_BY_LOCATION_SQL,
    "vendor_feed_gaps": VENDOR_FEED_GAPS_SQL,
    "days_like_this": DAYS_LIKE_THIS_SQL,
    "shareable_trips": SHAREABLE_TRIPS_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "public_trip_release": PUBLIC_TRIP_RELEASE_SQL,
}
