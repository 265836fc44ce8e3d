"""Column expressions shared by the operators: all built-in Spark functions."""

from fareway.functions.columns import (
    amount_per_mile,
    day_name,
    epoch_seconds,
    file_period,
    glob_to_regex,
    month_label,
    nan_to_null,
    payment_label,
    round_half_away,
    round_half_even,
    speed_mph,
    trip_duration_minutes,
    month_index,
)
