"""Where and when the CO2 arises: flows between boroughs and an hourly inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds
from cabcarbon.operators.calendar_totals import exact_kgs
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.plans.reference_sql import INPUTS_ALL_YEARS_SQL, inputs_with
from cabcarbon.sources.trip_files import table_path

ZONE_COLUMNS = ("pu_location_id", "do_location_id")
UNKNOWN_BOROUGH = "Unknown"

# --- Flows between boroughs ---------------------------------------------------------


def borough_flows(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, miles and CO2 per fleet from borough to borough, with the pickup
    zone that adds most to each flow.

    ``enriched`` carries both zone ids; ``zones`` has one row per location_id.
    Trips are totalled per pair of zones first, so names are joined to that
    small result and no trip is shuffled for them. A zone without a row or a
    borough counts as ``Unknown``.
    """
    pairs = enriched.groupBy("taxi_type", *ZONE_COLUMNS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("trip_distance").try_cast("decimal(28,6)")).alias("miles"),
        F.sum(exact_kgs()).alias("kgs"),
    )
    pickup = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"), "zone")
    dropoff = zones.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("do_borough"))
    named = pairs.join(pickup, "pu_location_id", "left").join(dropoff, "do_location_id", "left")
    by_zone = named.groupBy(
        "taxi_type",
        F.coalesce("pu_borough", F.lit(UNKNOWN_BOROUGH)).alias("pickup_borough"),
        F.coalesce("do_borough", F.lit(UNKNOWN_BOROUGH)).alias("dropoff_borough"),
        "pu_location_id",
        "zone",
    ).agg(F.sum("trips").alias("trips"), F.sum("miles").alias("miles"), F.sum("kgs").alias("kgs"))
    # Structs compare field by field, NULL lowest: most CO2 first, then the lowest id.
    top = F.max(F.struct("kgs", -F.col("pu_location_id"), "pu_location_id", "zone"))
    flows = by_zone.groupBy("taxi_type", "pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trip_count"),
        F.sum("miles").cast("double").alias("total_miles"),
        F.sum("kgs").cast("double").alias("trip_co2_kgs"),
        top.alias("top"),
    )
    fleet_total = F.sum("trip_co2_kgs").over(Window.partitionBy("taxi_type"))
    return flows.select(
        "taxi_type", "pickup_borough", "dropoff_borough", "trip_count", "total_miles", "trip_co2_kgs",
        F.try_divide("trip_co2_kgs", fleet_total).alias("fleet_share"),
        F.col("top.pu_location_id").cast("int").alias("top_zone_id"),
        F.col("top.zone").alias("top_zone"),
    )


def borough_flow_report(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Flows between boroughs over all years' files; both zones take part in deduplication."""
    enriched = inputs.enriched(spark, data_dir, years=years, extra_columns=ZONE_COLUMNS)
    return borough_flows(enriched, spark.read.parquet(table_path(data_dir, "taxi_zones")))


BOROUGH_FLOW_REPORT_SQL = inputs_with(None, ZONE_COLUMNS) + """,
named AS (
  SELECT e.*, coalesce(p.borough, 'Unknown') AS pickup_borough, coalesce(d.borough, 'Unknown') AS dropoff_borough, p.zone
  FROM enriched e LEFT JOIN taxi_zones p ON p.location_id = e.pu_location_id
                  LEFT JOIN taxi_zones d ON d.location_id = e.do_location_id
),
flows AS (
  SELECT taxi_type, pickup_borough, dropoff_borough, count(*) AS trip_count,
         CAST(sum(CAST(trip_distance AS DECIMAL(28,6))) AS DOUBLE) AS total_miles,
         CAST(sum(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS trip_co2_kgs
  FROM named GROUP BY ALL
),
zones AS (
  SELECT taxi_type, pickup_borough, dropoff_borough, pu_location_id, zone, row_number() OVER (
           PARTITION BY taxi_type, pickup_borough, dropoff_borough
           ORDER BY sum(CAST(trip_co2_kgs AS DECIMAL(28,6))) DESC NULLS LAST, pu_location_id) AS place
  FROM named GROUP BY taxi_type, pickup_borough, dropoff_borough, pu_location_id, zone
)
SELECT taxi_type, pickup_borough, dropoff_borough, trip_count, total_miles, trip_co2_kgs,
       trip_co2_kgs / nullif(sum(trip_co2_kgs) OVER (PARTITION BY taxi_type), 0) AS fleet_share,
       pu_location_id AS top_zone_id, zone AS top_zone
FROM flows JOIN zones USING (taxi_type, pickup_borough, dropoff_borough) WHERE place = 1
"""


# --- Hourly inventory -----------------------------------------------------------------

# Shares of a trip can be tiny, so they are summed exactly at more decimals than whole trips.
SHARE_SUM_TYPE = "decimal(38,15)"


def hourly_inventory(enriched: DataFrame) -> DataFrame:
    """CO2 per fleet and clock hour, each trip spread evenly over its driving time.

    Hours are counted on the wall clock since 1970, without any time zone. A
    trip gives one row for each hour that it spends time in (25 at most after
    cleaning), and these are added up within each task before the shuffle.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start, end = duration_seconds(epoch, "pickup_ts"), duration_seconds(epoch, "dropoff_ts")
    trips = enriched.select("taxi_type", "trip_co2_kgs", start.alias("start"), end.alias("end"))
    last = F.ceil(F.col("end") / 3600) - 1
    parts = trips.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / 3600), last)))
    seconds = F.least(F.col("end"), (F.col("hour") + 1) * 3600) - F.greatest(F.col("start"), F.col("hour") * 3600)
    share = F.col("trip_co2_kgs") * seconds / (F.col("end") - F.col("start"))
    totals = parts.groupBy("taxi_type", "hour").agg(
        F.count(F.lit(1)).alias("trips_on_road"), F.sum(share.try_cast(SHARE_SUM_TYPE)).cast("double").alias("trip_co2_kgs")
    )
    hour_start = epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return totals.select("taxi_type", hour_start.alias("hour_start"), "trips_on_road", "trip_co2_kgs")


def hourly_emission_inventory(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """The hourly inventory of all years' files."""
    return hourly_inventory(inputs.enriched(spark, data_dir, years=years))


HOURLY_EMISSION_INVENTORY_SQL = INPUTS_ALL_YEARS_SQL + """,
parts AS (
  SELECT *, unnest(generate_series(date_trunc('hour', pickup_ts), dropoff_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM enriched
)
SELECT taxi_type, hour_start, count(*) AS trips_on_road,
       sum(trip_co2_kgs * epoch(least(dropoff_ts, hour_start + INTERVAL 1 HOUR) - greatest(pickup_ts, hour_start))
           / epoch(dropoff_ts - pickup_ts)) AS trip_co2_kgs
FROM parts GROUP BY taxi_type, hour_start
"""
