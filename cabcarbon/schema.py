"""Column names, fleet layouts and the schemas of the stored tables.

Every stage works on one DataFrame holding all fleets, told apart by the
``taxi_type`` column, rather than on one table per fleet. Fleets differ only in
the names of their timestamp columns and the types of a few fields, which are
conformed once at ingest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Fleet:
    """Where a fleet's trips live and how its source columns are named."""

    name: str
    table: str
    pickup_column: str
    dropoff_column: str

    @property
    def vehicle_type(self) -> str:
        """The emission-factor lookup key for this fleet."""
        return f"{self.name}_taxi"

    def file_name(self, year: int, month: int) -> str:
        """Name of the monthly file holding this fleet's trips for a month."""
        return f"{self.name}_tripdata_{year:04d}-{month:02d}.parquet"


# Street-hail (yellow) and outer-borough (green) fleets with their
# timestamp column names as published in the monthly trip files.
FLEETS: dict[str, Fleet] = {
    "yellow": Fleet("yellow", "yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": Fleet("green", "green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

DEFAULT_FLEETS: tuple[str, ...] = ("yellow", "green")
DEFAULT_YEARS: tuple[int, ...] = (2024,)

LOOKUP_TABLE = "vehicle_emissions"

# Columns of a raw trip after ingest, in stored order.
RAW_TRIP_COLUMNS: tuple[str, ...] = (
    "taxi_type",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "source_file",
)

# Two rows are the same trip when they agree on all of these (NULLs equal).
TRIP_KEY: tuple[str, ...] = (
    "taxi_type",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
)

# Columns enrichment adds to a cleaned trip, in stored order.
ENRICHMENT_COLUMNS: tuple[str, ...] = (
    "vehicle_type",
    "co2_grams_per_mile",
    "trip_co2_kgs",
    "avg_mph",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
)

ENRICHED_TRIP_COLUMNS: tuple[str, ...] = RAW_TRIP_COLUMNS + ENRICHMENT_COLUMNS

LOOKUP_COLUMNS: tuple[str, ...] = (
    "vehicle_type",
    "fuel_type",
    "mpg_city",
    "mpg_highway",
    "co2_grams_per_mile",
    "vehicle_year_avg",
    "notes",
)

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("taxi_type", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ENRICHED_TRIP_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("co2_grams_per_mile", T.LongType()),
        T.StructField("trip_co2_kgs", T.DoubleType()),
        T.StructField("avg_mph", T.DoubleType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("week_of_year", T.LongType()),
        T.StructField("month_of_year", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("mpg_city", T.LongType()),
        T.StructField("mpg_highway", T.LongType()),
        T.StructField("co2_grams_per_mile", T.LongType()),
        T.StructField("vehicle_year_avg", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)


def fleets_for(names: tuple[str, ...] | list[str]) -> list[Fleet]:
    """Resolve fleet names (any case) to their layouts, rejecting unknown ones."""
    resolved = []
    for name in names:
        key = name.lower()
        if key not in FLEETS:
            raise ValueError(f"unknown fleet {name!r}; known fleets: {sorted(FLEETS)}")
        resolved.append(FLEETS[key])
    return resolved
