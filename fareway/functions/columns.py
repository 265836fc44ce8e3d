"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels of the payment codes (1-5); any other code is "Other".
PAYMENT_REPORT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}

# Payment dimension names keyed by code 0-5, as stored in gold.dim_payment.
PAYMENT_DIMENSION_NAMES = {
    0: "Credit card",
    1: "Cash",
    2: "No charge",
    3: "Dispute",
    4: "Unknown",
    5: "Voided trip",
}

# Short day names for day-of-week 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a zone-less timestamp.

    Sub-second parts are dropped, and zone-less values are read as wall-clock
    time, so daylight-saving changes of the session zone do not move them.
    """
    return F.unix_timestamp(_col(ts))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, read as wall-clock time."""
    return epoch_seconds(ts) * 1_000_000 + (F.date_part(F.lit("SECOND"), _col(ts)) % 1 * 1_000_000).cast("long")


def hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch of a zone-less timestamp, read as wall-clock time."""
    return F.floor(epoch_seconds(ts) / 3600).cast("int")


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Fractional minutes between the whole-second pickup and dropoff times."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(60)


def speed_mph(distance: Column | str, minutes: Column | str) -> Column:
    """Miles per hour, NULL unless the duration is positive."""
    m = _col(minutes)
    return F.when(m > 0, _col(distance) / (m / F.lit(60)))


def amount_per_mile(total: Column | str, distance: Column | str) -> Column:
    """Charged amount per mile, NULL unless the distance is positive."""
    d = _col(distance)
    return F.when(d > 0, _col(total) / d)


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    The value is scaled by ``10**scale`` before rounding, as report SQL
    engines round doubles: a mean such as 1.715, whose nearest double lies
    just below the half, scales to exactly 171.5 and rounds up to 1.72,
    where rounding the double's exact binary value would give 1.71.
    """
    if scale <= 0:
        return F.round(_col(c), scale)
    factor = F.lit(10.0**scale)
    return F.round(_col(c) * factor) / factor


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals, exact halves to the even digit."""
    return F.bround(_col(c), scale)


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` label of a year and month."""
    return F.concat(
        _col(year).cast("string"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0")
    )


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def day_name(day_of_week: Column | str) -> Column:
    """Short name of a day-of-week number, 1 = Sun; NULL outside 1-7."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.try_element_at(names, _col(day_of_week).cast("int"))


def payment_label(code: Column | str) -> Column:
    """Report label of a payment code; codes outside 1-5 read "Other"."""
    c = _col(code)
    expr = None
    for k, label in PAYMENT_REPORT_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise("Other")


def glob_to_regex(pattern: str) -> str:
    """Anchored regular expression for a file-name glob with ``*`` and ``?``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def file_period(file_name: Column | str) -> tuple[Column, Column]:
    """Year and month of the ``YYYY-MM`` in a landed file name; NULL if absent.

    Both are cut from one match, which Spark then looks for once per row.
    """
    period = F.regexp_extract(_col(file_name), r"\d{4}-\d{2}", 0)
    return period.substr(1, 4).try_cast("int"), period.substr(6, 2).try_cast("int")
