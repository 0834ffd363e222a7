"""Column expressions shared by every stage (all JVM-side, no Python UDFs)."""

from cabcarbon.functions.trip_columns import (
    DAY_NAMES,
    MONTH_NAMES,
    avg_mph,
    day_name,
    day_of_week,
    duration_seconds,
    exact_mean,
    exact_sum,
    file_month,
    file_year,
    hour_of_day,
    month_name,
    month_of_year,
    pickup_date,
    pickup_year,
    trip_co2_kgs,
    week_of_year,
)

__all__ = [
    "DAY_NAMES",
    "MONTH_NAMES",
    "avg_mph",
    "day_name",
    "day_of_week",
    "duration_seconds",
    "exact_mean",
    "exact_sum",
    "file_month",
    "file_year",
    "hour_of_day",
    "month_name",
    "month_of_year",
    "pickup_date",
    "pickup_year",
    "trip_co2_kgs",
    "week_of_year",
]
