"""Jobs over folders of monthly files as they are delivered, and re-delivered."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators.deliveries import changed_trips, file_changes
from cabcarbon.plans.stages import StageLocations
from cabcarbon.schema import DEFAULT_FLEETS, FLEETS, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from cabcarbon.session import job_dir
from cabcarbon.sources.file_checks import tolerant_raw_trips
from cabcarbon.sources.tables import read_table, write_table
from cabcarbon.sources.trip_files import expected_files


def load_monthly_files(
    spark: SparkSession,
    folder: str,
    years: Iterable[int],
    fleets: Sequence[str] = DEFAULT_FLEETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a folder's good monthly files into one raw trip table, and report on all.

    Files that are missing, damaged or lack a column are skipped whole and the
    load goes on. Returns a row per expected file with its status and its rows
    in the written table, ``raw_trips``.
    """
    out = StageLocations(job_dir(spark, "load_monthly_files", output_dir))
    expected = expected_files(fleets, years)
    rows, status = tolerant_raw_trips(spark, folder, {name: FLEETS[fleet] for fleet, _, _, name in expected})
    write_table(rows, out.raw_trips, partition_by=["taxi_type"], inputs=[folder])
    counts = read_table(spark, out.raw_trips, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    files = spark.createDataFrame(
        [(name, fleet, year, month, status[name]) for fleet, year, month, name in expected],
        "source_file string, taxi_type string, file_year int, file_month int, status string",
    )
    return files.join(counts, "source_file", "left").select(*files.columns, F.coalesce("n", F.lit(0)).alias("row_count"))


def review_redelivery(spark: SparkSession, stored: DataFrame, redelivered: DataFrame, output_dir: str | None = None) -> DataFrame:
    """What re-delivered files add to and remove from the stored trips.

    Both are raw trips and stay untouched. The trips that came or went are
    written to ``changed_trips`` with their counts; the result sums them up
    per file.
    """
    out = StageLocations(job_dir(spark, "review_redelivery", output_dir))
    write_table(changed_trips(stored, redelivered), out.changed_trips)
    return file_changes(stored, redelivered, read_table(spark, out.changed_trips))
