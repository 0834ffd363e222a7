"""Comparing a re-delivered set of monthly files with the trips already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.schema import TRIP_KEY


def changed_trips(stored: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Per file, the trips that one version holds more often than the other.

    Rows are alike when the trip key agrees, NULLs included. ``added`` and
    ``removed`` say how many rows of a trip came or went. Both versions go
    through one aggregation, which folds repeated rows before the shuffle.
    """
    key = ["source_file", *TRIP_KEY]
    both = stored.select(*key, F.lit(-1).alias("side")).unionByName(redelivered.select(*key, F.lit(1).alias("side")))
    change = both.groupBy(*key).agg(F.sum("side").alias("change")).filter("change != 0")
    return change.select(*key, F.greatest("change", F.lit(0)).alias("added"), F.greatest(-F.col("change"), F.lit(0)).alias("removed"))


def file_changes(stored: DataFrame, redelivered: DataFrame, changes: DataFrame) -> DataFrame:
    """Per file of either version, its rows in both and how they differ.

    ``changes`` are the ``changed_trips`` of the two versions; only the file
    names of the versions themselves are read again.
    """
    file, rows = ["source_file", "taxi_type"], F.count(F.lit(1))
    parts = (
        stored.groupBy(*file).agg(rows.alias("rows_stored"))
        .unionByName(redelivered.groupBy(*file).agg(rows.alias("rows_redelivered")), allowMissingColumns=True)
        .unionByName(changes.groupBy(*file).agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")), allowMissingColumns=True)
    )
    total = parts.groupBy(*file).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns[2:]])
    return total.select(*file, "rows_stored", "rows_redelivered", (F.col("rows_stored") - F.col("removed")).alias("unchanged"), "added", "removed")
