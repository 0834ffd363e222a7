"""Reading monthly trip records into the raw trip layout.

Each fleet's records are stored as one Parquet table (a file or a directory of
files) whose rows carry the name of the monthly file they arrived in
(``source_file``). A load selects monthly files by fleet and year, maps the
fleet's own column names and types onto the shared raw layout and stacks the
fleets into one DataFrame with a ``taxi_type`` column.

Column casts are chosen from each table's own physical schema, so a fleet
whose passenger count is stored as double and one storing bigint both arrive
as ``int``: floating values are rounded half to even, and NaN or out-of-range
values become NULL instead of failing the load.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.schema import DEFAULT_FLEETS, DEFAULT_YEARS, RAW_TRIP_COLUMNS, Fleet, fleets_for

_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table under a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def expected_files(fleets: Sequence[str] = DEFAULT_FLEETS, years: Iterable[int] = DEFAULT_YEARS) -> list[tuple[str, int, int, str]]:
    """Every monthly file a load of these fleets and years expects.

    Returns ``(fleet, year, month, file_name)`` tuples, months 1-12.
    """
    out = []
    for fleet in fleets_for(fleets):
        for year in sorted(set(years)):
            for month in range(1, 13):
                out.append((fleet.name, year, month, fleet.file_name(year, month)))
    return out


def _to_int(column: Column, dtype: T.DataType) -> Column:
    """Cast to int; floating input is rounded half to even, bad values give NULL."""
    if isinstance(dtype, _FLOATING):
        return F.bround(column, 0).try_cast("int")
    return column.try_cast("int")


def conform_fleet(df: DataFrame, fleet: Fleet, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Map one fleet's source rows onto the raw trip layout.

    ``extra_columns`` are carried through unchanged after the raw columns
    (for example pickup and drop-off zones for zone-level reports).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        F.lit(fleet.name).alias("taxi_type"),
        _to_int(F.col("vendor_id"), types["vendor_id"]).alias("vendor_id"),
        F.col(fleet.pickup_column).cast("timestamp_ntz").alias("pickup_ts"),
        F.col(fleet.dropoff_column).cast("timestamp_ntz").alias("dropoff_ts"),
        _to_int(F.col("passenger_count"), types["passenger_count"]).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("source_file").cast("string").alias("source_file"),
    ]
    cols += [F.col(c) for c in extra_columns]
    return df.select(*cols)


def read_fleet(spark: SparkSession, data_dir: str, fleet: Fleet) -> DataFrame:
    """The fleet's source table as stored, every column and row."""
    return spark.read.parquet(table_path(data_dir, fleet.table))


def select_files(df: DataFrame, fleet: Fleet, years: Iterable[int] | None) -> DataFrame:
    """Keep the rows of a fleet's monthly files for the given years.

    ``years=None`` keeps every row. The test is an ``IN`` list on
    ``source_file``, which Parquet row-group statistics can prune on.
    """
    if years is None:
        return df
    names = [fleet.file_name(y, m) for y in sorted(set(years)) for m in range(1, 13)]
    return df.filter(F.col("source_file").isin(names))


def raw_trips(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] | None = DEFAULT_YEARS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Raw trips of the selected fleets and years, one row per source row.

    Repeated rows are kept; nothing is filtered but the file selection.
    ``years=None`` selects every year's files.
    """
    parts = []
    for fleet in fleets_for(fleets):
        src = select_files(read_fleet(spark, data_dir, fleet), fleet, years)
        parts.append(conform_fleet(src, fleet, extra_columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RAW_TRIP_COLUMNS, *extra_columns)


def empty_raw_trips(spark: SparkSession) -> DataFrame:
    """An empty DataFrame in the raw trip layout."""
    from cabcarbon.schema import RAW_TRIP_SCHEMA

    return spark.createDataFrame([], RAW_TRIP_SCHEMA)
