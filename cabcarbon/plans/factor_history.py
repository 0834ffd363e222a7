"""Enrichment with the emission factor in force on the day of each trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cabcarbon.functions import pickup_date
from cabcarbon.operators.enrichment import add_trip_metrics, keep_positive_duration
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.plans.reference_sql import SECONDS_SQL, inputs_with
from cabcarbon.plans.stages import StageLocations, clean_stage, source_paths
from cabcarbon.schema import DEFAULT_FLEETS, ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA, fleets_for
from cabcarbon.session import job_dir
from cabcarbon.sources.tables import read_table, write_table
from cabcarbon.sources.trip_files import table_path


def factor_periods(revisions: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """The fleets' factors with the days on which each is in force.

    Of several revisions for the same day the one published last counts, then
    the highest factor. A period ends where the next one begins; the last one
    has no end. Revisions without a day or factor don't count.
    """
    usable = revisions.filter(
        F.col("vehicle_type").isin([f.vehicle_type for f in fleets_for(fleets)])
        & F.col("effective_from").isNotNull() & F.col("co2_grams_per_mile").isNotNull()
    )
    factor = F.col("co2_grams_per_mile").cast("long")
    chosen = usable.groupBy("vehicle_type", F.col("effective_from").alias("factor_from")).agg(
        F.max(F.struct("published_on", factor.alias("grams")))["grams"].alias("co2_grams_per_mile")
    )
    following = F.lead("factor_from").over(Window.partitionBy("vehicle_type").orderBy("factor_from"))
    return chosen.withColumn("factor_until", following)


def enrich_by_date(cleaned: DataFrame, periods: DataFrame) -> DataFrame:
    """Cleaned trips with the factor of their pickup date; trips before the first one are left out."""
    keyed = keep_positive_duration(cleaned).withColumn("trip_vehicle", F.concat("taxi_type", F.lit("_taxi")))
    day = pickup_date()
    in_force = (day >= F.col("factor_from")) & (F.col("factor_until").isNull() | (day < F.col("factor_until")))
    joined = keyed.join(periods, (F.col("trip_vehicle") == F.col("vehicle_type")) & in_force)
    return add_trip_metrics(joined).select(*ENRICHED_TRIP_COLUMNS, "factor_from")


def trips_without_factor(cleaned: DataFrame, periods: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet, trips picked up before its first factor came into force."""
    first = periods.groupBy("vehicle_type").agg(F.min("factor_from").alias("first_day"))
    names = cleaned.sparkSession.createDataFrame([(f.name, f.vehicle_type) for f in fleets_for(fleets)], "taxi_type string, vehicle_type string")
    days = keep_positive_duration(cleaned).groupBy("taxi_type", pickup_date().alias("day")).agg(F.count(F.lit(1)).alias("n"))
    missing = F.sum(F.when(F.col("first_day").isNull() | (F.col("day") < F.col("first_day")), F.col("n")))
    joined = names.join(first, "vehicle_type", "left").join(days, "taxi_type", "left")
    return joined.groupBy("taxi_type").agg(F.coalesce(missing, F.lit(0)).alias("trips_without_factor"))


def enrich_with_dated_factors(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Years = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the trips, enrich them with dated factors and store the result.

    A new revision changes only trips from its first day on. Beside the
    enriched table, ``trips_without_factor`` says how many trips of each fleet
    had none in force.
    """
    out = StageLocations(job_dir(spark, "enrich_with_dated_factors", output_dir))
    cleaned = clean_stage(spark, inputs.raw(spark, data_dir, fleets, years), source_paths(data_dir, fleets), out, fleets, monthly_files=years is not None)
    periods = factor_periods(spark.read.parquet(table_path(data_dir, "factor_revisions")), fleets)
    write_table(enrich_by_date(cleaned, periods), out.enriched_trips, partition_by=["taxi_type"], inputs=[out.cleaned_trips])
    write_table(trips_without_factor(cleaned, periods, fleets).coalesce(1), out.trips_without_factor)
    schema = StructType([*ENRICHED_TRIP_SCHEMA, StructField("factor_from", DateType())])
    return read_table(spark, out.enriched_trips, schema.fieldNames(), schema)


ENRICH_WITH_DATED_FACTORS_SQL = inputs_with(None) + f""",
trips AS (SELECT *, row_number() OVER () AS trip FROM cleaned WHERE {SECONDS_SQL} > 0),
ranked AS (
  SELECT t.*, r.vehicle_type, r.co2_grams_per_mile, r.effective_from, row_number() OVER (
           PARTITION BY trip ORDER BY effective_from DESC, published_on DESC NULLS LAST, co2_grams_per_mile DESC) AS place
  FROM trips t JOIN factor_revisions r ON r.vehicle_type = t.taxi_type || '_taxi' AND r.effective_from <= CAST(t.pickup_ts AS DATE)
  WHERE r.co2_grams_per_mile IS NOT NULL
)
SELECT taxi_type, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, source_file, vehicle_type, co2_grams_per_mile,
       trip_distance * co2_grams_per_mile / 1000 AS trip_co2_kgs, trip_distance / ({SECONDS_SQL} / 3600) AS avg_mph,
       hour(pickup_ts) AS hour_of_day, dayofweek(pickup_ts) AS day_of_week, weekofyear(pickup_ts) AS week_of_year,
       month(pickup_ts) AS month_of_year, effective_from AS factor_from
FROM ranked WHERE place = 1
"""
