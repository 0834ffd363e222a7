"""Estimates the CO2 of trips that cleaning drops for an impossible distance."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds, exact_sum, hour_of_day, trip_co2_kgs
from cabcarbon.operators.cleaning import CLEANING_RULES, MAX_TRIP_MILES, dedupe_trips
from cabcarbon.operators.enrichment import fleet_factors, keep_positive_duration
from cabcarbon.plans import inputs
from cabcarbon.schema import DEFAULT_FLEETS, fleets_for
from cabcarbon.session import job_dir
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.tables import read_table, write_table

# Raw columns that tell something about a trip's length.
RECORD_COLUMNS = ("fare_amount", "tolls_amount", "total_amount", "ratecode_id", "pu_location_id", "do_location_id")
FEATURES = (*RECORD_COLUMNS, "seconds", "hour_of_day")
DISTANCE_RULES = ("zero_distance", "over_100_miles")


def trips_by_distance(raw: DataFrame) -> DataFrame:
    """Distinct trips that break no rule but those on distance, with their features.

    ``lost`` marks those that cleaning drops for their distance. Refunds
    repeat a fare with the opposite sign, so amounts count without it. Missing
    values become -1, which trees can tell from all others.
    """
    for rule in CLEANING_RULES:
        if rule.name not in DISTANCE_RULES:
            raw = raw.filter(rule.keeps())
    trips = dedupe_trips(keep_positive_duration(raw).drop("source_file"))
    lost = F.coalesce((F.col("trip_distance") == 0) | (F.col("trip_distance") > MAX_TRIP_MILES), F.lit(False))
    values = {c: F.abs(F.col(c).cast("double")) for c in RECORD_COLUMNS} | {"seconds": duration_seconds(), "hour_of_day": hour_of_day().cast("double")}
    features = [F.coalesce(F.nanvl(v, F.lit(-1.0)), F.lit(-1.0)).alias(c) for c, v in values.items()]
    return trips.select("taxi_type", "pickup_ts", "trip_distance", lost.alias("lost"), *features)


def co2_lost_to_cleaning(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    output_dir: str | None = None,
    test_from: str = "2024-10-01",
) -> DataFrame:
    """Learn each fleet's trip distance from fare, time and place; estimate the lost CO2.

    A random forest learns from trips of known distance picked up before
    ``test_from``; later ones tell its error beside that of always predicting
    the median. It then predicts the distance of the lost trips. Each fleet's
    model is saved under the job folder. Fleets without known trips are left out.
    """
    root = job_dir(spark, "co2_lost_to_cleaning", output_dir)
    path = os.path.join(root, "trips")
    write_table(trips_by_distance(inputs.raw(spark, data_dir, fleets, None, RECORD_COLUMNS)), path, partition_by=["taxi_type"])
    trips = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(read_table(spark, path))
    factors = fleet_factors(read_emission_factors(spark, data_dir), fleets)
    is_test = F.coalesce(F.col("pickup_ts") >= F.lit(test_from).cast("timestamp_ntz"), F.lit(False))
    miles = F.greatest(F.lit(0.0), F.least(F.lit(MAX_TRIP_MILES), F.col("prediction")))
    results = []
    for fleet in fleets_for(fleets):
        own = trips.filter(F.col("taxi_type") == fleet.name)
        factor = factors.filter(F.col("vehicle_type") == fleet.vehicle_type)
        # A fleet with several factor rows has each trip once per row, as in the enriched table.
        enriched = own.filter(~F.col("lost")).join(factor)
        known = enriched.filter("trip_distance > 0")
        train, test = known.filter(~is_test), known.filter(is_test)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("trip_distance", 0.5, 100_000).alias("median")).first()
        if not stats["n"]:
            continue
        model = RandomForestRegressor(labelCol="trip_distance", numTrees=20, maxDepth=9, seed=7).fit(train)
        model.write().overwrite().save(os.path.join(root, "models", fleet.name))
        error = lambda guess: F.avg(F.abs(F.col("trip_distance") - guess))
        held_out = model.transform(test).agg(F.count(F.lit(1)), error(F.lit(stats["median"])), error(miles)).first()
        lost = own.filter("lost")
        estimate = model.transform(lost).join(factor).agg(F.sum(trip_co2_kgs(miles))).first()
        total = enriched.agg(exact_sum(trip_co2_kgs())).first()
        results.append((fleet.name, stats["n"], *held_out, lost.count(), estimate[0] or 0.0, total[0]))
    return spark.createDataFrame(
        results,
        "taxi_type string, n_train bigint, n_test bigint, mae_baseline double, mae_model double, "
        "lost_trips bigint, lost_co2_kgs double, known_co2_kgs double",
    )
