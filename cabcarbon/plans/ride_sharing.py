"""Trips that could have shared one cab, and the CO2 that this would have saved.

Along a route, trips that follow each other closely enough form a chain, and
taking them two by two from its start gives as many pairs as there can be. So a
trip's place in its chain, odd or even, decides. Chains may run on for days on
a busy route. To keep any task from sorting a whole route, each day is sorted
by itself, and a short summary of each day tells the next one how far the chain
had got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds
from cabcarbon.operators.calendar_totals import exact_kgs
from cabcarbon.operators.enrichment import enrich_trips, fleet_factors
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.plans.flows import ZONE_COLUMNS
from cabcarbon.plans.reference_sql import inputs_with
from cabcarbon.plans.stages import StageLocations
from cabcarbon.session import job_dir
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.tables import read_table, write_table

ROUTE = ("taxi_type", *ZONE_COLUMNS)
UNKNOWN_ZONES = (264, 265)
#: Seconds between two pickups that can share at most.
WAIT = 300


def shared_pairs(trips: DataFrame, wait: int = WAIT) -> DataFrame:
    """Pairs of ``trips`` on one route with pickups at most ``wait`` seconds apart.

    ``trips`` should be a stored table with the route, pickup_ts, dropoff_ts
    and trip_co2_kgs. Returns the route and both trips, ``earlier`` and
    ``later``. No trip is in two pairs, and no other choice has more pairs.
    """
    trip = F.struct("pickup_ts", "trip_co2_kgs", "dropoff_ts")
    rows = trips.select(*ROUTE, F.to_date("pickup_ts").alias("day"), trip.alias("trip"))
    in_day = Window.partitionBy(*ROUTE, "day").orderBy("trip")
    near = lambda before, after: F.coalesce(duration_seconds(before, after) <= wait, F.lit(False))
    rows = rows.withColumn("before", F.lag("trip").over(in_day)).withColumn("place", F.row_number().over(in_day))
    # Where a chain starts within the day; 0 if it may have come from the day before.
    breaks = F.when((F.col("place") > 1) & ~near(F.col("before.pickup_ts"), F.col("trip.pickup_ts")), F.col("place"))
    rows = rows.withColumn("start", F.coalesce(F.max(breaks).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))

    days = rows.groupBy(*ROUTE, "day").agg(F.min("trip")["pickup_ts"].alias("first"), F.max("trip").alias("last"), F.max("place").alias("trips"), F.max("start").alias("start"))
    by_day = Window.partitionBy(*ROUTE).orderBy("day")
    days = days.withColumn("last_before", F.lag("last").over(by_day))
    days = days.withColumn("goes_on", near(F.col("last_before.pickup_ts"), F.col("first")))
    days = days.withColumn("chain", F.sum(F.when((F.col("start") > 0) | ~F.col("goes_on"), 1).otherwise(0)).over(by_day))
    length = F.when(F.col("start") > 0, F.col("trips") - F.col("start") + 1).otherwise(F.col("trips"))
    days = days.withColumn("so_far", F.sum(length).over(Window.partitionBy(*ROUTE, "chain").orderBy("day")))
    days = days.withColumn("ahead", F.when(F.col("goes_on"), F.lag("so_far").over(by_day)).otherwise(0))

    placed = rows.join(days.select(*ROUTE, "day", "ahead", "last_before"), [*ROUTE, "day"])
    in_chain = F.when(F.col("start") > 0, F.col("place") - F.col("start") + 1).otherwise(F.col("place") + F.col("ahead"))
    return placed.filter(in_chain % 2 == 0).select(*ROUTE, F.coalesce("before", "last_before").alias("earlier"), F.col("trip").alias("later"))


def shared_ride_savings(spark: SparkSession, data_dir: str, years: Years = None, wait: int = WAIT, output_dir: str | None = None) -> DataFrame:
    """Trips, shared pairs and CO2 saved per fleet and pickup zone.

    A pair saves the smaller CO2 of its two trips. Writes the trips taking part
    and the pairs as tables of their own.
    """
    out = StageLocations(job_dir(spark, "shared_ride_savings", output_dir))
    factors = fleet_factors(read_emission_factors(spark, data_dir)).groupBy("vehicle_type").agg(F.max("co2_grams_per_mile").alias("co2_grams_per_mile"))
    cleaned = inputs.cleaned(spark, data_dir, years=years, extra_columns=ZONE_COLUMNS)
    trips = enrich_trips(cleaned, factors, extra_columns=ZONE_COLUMNS).filter(
        (F.col("trip_co2_kgs") > 0) & ~F.col("pu_location_id").isin(*UNKNOWN_ZONES) & ~F.col("do_location_id").isin(*UNKNOWN_ZONES))
    write_table(trips.select(*ROUTE, "pickup_ts", "dropoff_ts", "trip_co2_kgs"), out.route_trips, inputs=[data_dir])
    trips = read_table(spark, out.route_trips, schema=trips.select(*ROUTE, "pickup_ts", "dropoff_ts", "trip_co2_kgs").schema)
    pairs = shared_pairs(trips, wait)
    write_table(pairs, out.shared_pairs, inputs=[out.route_trips])
    pairs = read_table(spark, out.shared_pairs, schema=pairs.schema)
    zone = ["taxi_type", "pu_location_id"]
    saved = pairs.select(*zone, F.least("earlier.trip_co2_kgs", "later.trip_co2_kgs").alias("kgs")).groupBy(*zone).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(exact_kgs("kgs")).cast("double").alias("kgs"))
    return trips.groupBy(*zone).agg(F.count(F.lit(1)).alias("trip_count")).join(saved, zone, "left").select(
        *zone, "trip_count", F.coalesce("pairs", F.lit(0)).alias("pair_count"), F.coalesce("kgs", F.lit(0.0)).alias("saved_co2_kgs"))


SHARED_RIDE_SAVINGS_SQL = inputs_with(None, ZONE_COLUMNS) + f""",
trips AS (
  SELECT taxi_type, pu_location_id, do_location_id, pickup_ts, dropoff_ts, max(trip_co2_kgs) AS trip_co2_kgs FROM enriched
  WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
  GROUP BY taxi_type, pu_location_id, do_location_id, pickup_ts, dropoff_ts, vendor_id, passenger_count, trip_distance
  HAVING max(trip_co2_kgs) > 0
),
gaps AS (
  SELECT *, coalesce(epoch(pickup_ts - lag(pickup_ts) OVER route) > {WAIT}, true) AS apart, lag(trip_co2_kgs) OVER route AS before,
         row_number() OVER route AS place
  FROM trips WINDOW route AS (PARTITION BY taxi_type, pu_location_id, do_location_id ORDER BY pickup_ts, trip_co2_kgs, dropoff_ts)
),
chains AS (
  SELECT *, place - max(CASE WHEN apart THEN place END) OVER (
              PARTITION BY taxi_type, pu_location_id, do_location_id ORDER BY place) AS steps
  FROM gaps
)
SELECT taxi_type, pu_location_id, count(*) AS trip_count, count(*) FILTER (steps % 2 = 1) AS pair_count,
       coalesce(CAST(sum(CAST(least(before, trip_co2_kgs) AS DECIMAL(28,6))) FILTER (steps % 2 = 1) AS DOUBLE), 0) AS saved_co2_kgs
FROM chains GROUP BY taxi_type, pu_location_id
"""
