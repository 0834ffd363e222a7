"""Joining emission factors and deriving per-trip CO2, speed and calendar fields.

Each fleet's factor comes from the lookup at run time: the trip's
``vehicle_type`` is its fleet name followed by ``_taxi``, matched exactly
(case and spaces matter). The join is an inner equi-join, so a fleet with no
matching lookup row vanishes and a repeated row repeats the fleet's trips.

The lookup side is reduced to the fleets' own vehicle types before the join.
Spark knows the size of the lookup's file and broadcasts it if it is small, as
a hand-kept list is, so trips are not shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon import functions as tf
from cabcarbon.schema import DEFAULT_FLEETS, ENRICHED_TRIP_COLUMNS, fleets_for


def fleet_factors(lookup: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Lookup rows whose vehicle_type names one of the fleets, exactly."""
    names = [f.vehicle_type for f in fleets_for(fleets)]
    return lookup.filter(F.col("vehicle_type").isin(names)).select(
        "vehicle_type", F.col("co2_grams_per_mile").cast("long").alias("co2_grams_per_mile")
    )


def keep_positive_duration(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off is after the pickup; zero, negative and NULL go."""
    return trips.filter(tf.duration_seconds() > 0)


def add_trip_metrics(joined: DataFrame) -> DataFrame:
    """CO2, speed and calendar columns from the trip and its factor."""
    secs = tf.duration_seconds()
    return joined.withColumns(
        {
            "trip_co2_kgs": tf.trip_co2_kgs(),
            "avg_mph": tf.avg_mph(seconds=secs),
            "hour_of_day": tf.hour_of_day(),
            "day_of_week": tf.day_of_week(),
            "week_of_year": tf.week_of_year(),
            "month_of_year": tf.month_of_year(),
        }
    )


def join_factors(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Pair every trip with each factor row of its fleet's vehicle type."""
    keyed = trips.withColumn("vehicle_type", F.concat(F.col("taxi_type"), F.lit("_taxi")))
    return keyed.join(factors, "vehicle_type", "inner")


def enrich_trips(
    cleaned: DataFrame,
    lookup: DataFrame,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Cleaned trips with their factor and derived columns, one row per pair.

    Arithmetic with a NULL gives NULL; negative distances stay negative.
    ``extra_columns`` of ``cleaned`` are kept after the enriched columns.
    """
    factors = fleet_factors(lookup, fleets)
    joined = join_factors(keep_positive_duration(cleaned), factors)
    return add_trip_metrics(joined).select(*ENRICHED_TRIP_COLUMNS, *extra_columns)


def factor_multiplicity(lookup: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """``(taxi_type, factor_rows)``: lookup rows matching each fleet exactly."""
    spark = lookup.sparkSession
    wanted = spark.createDataFrame(
        [(f.name, f.vehicle_type) for f in fleets_for(fleets)], "taxi_type string, vehicle_type string"
    )
    counts = fleet_factors(lookup, fleets).groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("factor_rows"))
    return wanted.join(counts, "vehicle_type", "left").select(
        "taxi_type", F.coalesce(F.col("factor_rows"), F.lit(0)).cast("long").alias("factor_rows")
    )


def emission_factor_check(lookup: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet: exact, near-miss and distinct-factor counts and a status.

    ``status`` is ``ok`` for exactly one exactly-named row with a factor,
    ``missing`` for none, ``repeated`` for several and ``null_factor`` for a
    single row without a factor. A near miss equals the name after trimming
    and case folding but differs as written.
    """
    spark = lookup.sparkSession
    wanted = spark.createDataFrame(
        [(f.name, f.vehicle_type) for f in fleets_for(fleets)], "taxi_type string, vehicle_type string"
    )
    lk = lookup.select(
        F.col("vehicle_type").alias("lk_type"),
        F.lower(F.regexp_replace(F.col("vehicle_type"), r"^\s+|\s+$", "")).alias("lk_folded"),
        F.col("co2_grams_per_mile").alias("lk_factor"),
    )
    # The fleet list (one row per fleet) is the broadcast side; the lookup is
    # scanned once, whatever its size.
    pairs = lk.join(F.broadcast(wanted), F.lower(wanted["vehicle_type"]) == lk["lk_folded"], "inner")
    exact = F.col("lk_type") == F.col("vehicle_type")
    matched = pairs.groupBy("taxi_type").agg(
        F.count_if(exact).alias("exact_rows"),
        F.count_if(~exact).alias("near_rows"),
        F.count_distinct(F.when(exact, F.col("lk_factor"))).alias("distinct_factors"),
        F.count_if(exact & F.col("lk_factor").isNotNull()).alias("exact_with_factor"),
    )
    stats = wanted.join(matched, "taxi_type", "left").fillna(
        0, ["exact_rows", "near_rows", "distinct_factors", "exact_with_factor"]
    )
    status = (
        F.when(F.col("exact_rows") == 0, F.lit("missing"))
        .when(F.col("exact_rows") > 1, F.lit("repeated"))
        .when(F.col("exact_with_factor") == 1, F.lit("ok"))
        .otherwise(F.lit("null_factor"))
    )
    return stats.select(
        "taxi_type",
        "vehicle_type",
        F.col("exact_rows").cast("long"),
        F.col("near_rows").cast("long"),
        F.col("distinct_factors").cast("long"),
        status.alias("status"),
    )


class FactorCheckError(ValueError):
    """Raised by strict enrichment when a fleet's factor row is not usable."""


def require_valid_factors(lookup: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> None:
    """Fail when any fleet's factor check is not ``ok`` (strict enrichment)."""
    bad = [
        (r["taxi_type"], r["status"])
        for r in emission_factor_check(lookup, fleets).collect()
        if r["status"] != "ok"
    ]
    if bad:
        raise FactorCheckError(f"emission factors not usable for: {bad}")
