"""Reference SQL for the trip inputs, used to check jobs against DuckDB.

These strings state, in plain SQL over the source tables ``yellow_tripdata``,
``green_tripdata`` and ``vehicle_emissions``, what the raw, cleaned and
enriched trips are. Query modules append their own ``SELECT`` to one of the
``WITH`` prefixes below. They are written for DuckDB.
"""

from __future__ import annotations

from collections.abc import Iterable

from cabcarbon.schema import FLEETS


def _file_list(fleet: str, years: Iterable[int]) -> str:
    f = FLEETS[fleet]
    return ", ".join(f"'{f.file_name(y, m)}'" for y in years for m in range(1, 13))


def _raw_select(fleet: str, years: Iterable[int] | None, extra: str) -> str:
    f = FLEETS[fleet]
    where = "" if years is None else f"WHERE source_file IN ({_file_list(fleet, years)})"
    pax = (
        "TRY_CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE round_even(passenger_count, 0) END AS INTEGER)"
        if fleet == "green"
        else "TRY_CAST(passenger_count AS INTEGER)"
    )
    return (
        f"SELECT '{fleet}' AS taxi_type, TRY_CAST(vendor_id AS INTEGER) AS vendor_id, "
        f"{f.pickup_column} AS pickup_ts, {f.dropoff_column} AS dropoff_ts, "
        f"{pax} AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance, source_file{extra} "
        f"FROM {f.table} {where}"
    )


def raw_cte(years: Iterable[int] | None = (2024,), extra_columns: tuple[str, ...] = ()) -> str:
    """``raw`` CTE body: both fleets in the raw layout."""
    extra = "".join(f", {c}" for c in extra_columns)
    return f"{_raw_select('yellow', years, extra)} UNION ALL {_raw_select('green', years, extra)}"


SECONDS_SQL = "EXTRACT(EPOCH FROM (dropoff_ts - pickup_ts))"

KEEP_CLEAN_SQL = (
    "(passenger_count IS NULL OR passenger_count <> 0) "
    "AND (trip_distance IS NULL OR trip_distance <> 0) "
    "AND (trip_distance IS NULL OR trip_distance <= 100) "
    f"AND ({SECONDS_SQL} IS NULL OR {SECONDS_SQL} <= 86400)"
)

TRIP_KEY_SQL = "taxi_type, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance"


def inputs_with(years: Iterable[int] | None = (2024,), extra_columns: tuple[str, ...] = ()) -> str:
    """``WITH raw, cleaned, enriched AS (...)`` prefix for a query."""
    extra = "".join(f", {c}" for c in extra_columns)
    return f"""
WITH raw AS ({raw_cte(years, extra_columns)}),
cleaned AS (
  SELECT {TRIP_KEY_SQL}, min(source_file) AS source_file{extra}
  FROM raw WHERE {KEEP_CLEAN_SQL}
  GROUP BY {TRIP_KEY_SQL}{extra}
),
enriched AS (
  SELECT c.taxi_type, c.vendor_id, c.pickup_ts, c.dropoff_ts, c.passenger_count, c.trip_distance, c.source_file,
         l.vehicle_type, CAST(l.co2_grams_per_mile AS BIGINT) AS co2_grams_per_mile,
         (c.trip_distance * l.co2_grams_per_mile) / 1000 AS trip_co2_kgs,
         CASE WHEN {SECONDS_SQL.replace('dropoff_ts', 'c.dropoff_ts').replace('pickup_ts', 'c.pickup_ts')} > 0
              THEN c.trip_distance / ({SECONDS_SQL.replace('dropoff_ts', 'c.dropoff_ts').replace('pickup_ts', 'c.pickup_ts')} / 3600)
              ELSE 0 END AS avg_mph,
         CAST(hour(c.pickup_ts) AS BIGINT) AS hour_of_day,
         CAST(dayofweek(c.pickup_ts) AS BIGINT) AS day_of_week,
         CAST(weekofyear(c.pickup_ts) AS BIGINT) AS week_of_year,
         CAST(month(c.pickup_ts) AS BIGINT) AS month_of_year{''.join(f', c.{x}' for x in extra_columns)}
  FROM cleaned c JOIN vehicle_emissions l ON l.vehicle_type = c.taxi_type || '_taxi'
  WHERE {SECONDS_SQL.replace('dropoff_ts', 'c.dropoff_ts').replace('pickup_ts', 'c.pickup_ts')} > 0
)
"""


# Exact six-decimal sum of trip CO2, as the jobs compute it.
EXACT_CO2_SUM_SQL = "CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE)"

# Inputs of the default year and of every year's files.
INPUTS_2024_SQL = inputs_with((2024,))
INPUTS_ALL_YEARS_SQL = inputs_with(None)
