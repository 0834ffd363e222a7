"""How many of a fleet's trips are on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds
from cabcarbon.operators.enrichment import fleet_factors, keep_positive_duration
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.plans.reference_sql import INPUTS_ALL_YEARS_SQL
from cabcarbon.sources.lookup import read_emission_factors

SECONDS_A_DAY = 86_400


def peak_trips(trips: DataFrame) -> DataFrame:
    """Per fleet and date the most ``trips`` on the road at one instant, and the first such instant.

    A trip counts from its pickup up to its drop-off, on each date that it
    touches. It adds one where it starts or the date begins and takes one away
    where it ends. These steps are summed up per instant before they are sorted,
    so a date has no more rows than instants, however many trips it has.

    A date's steps are brought together first, so that tasks that still hold
    trips need not hold sums as well. The number of partitions is given, as
    steps take little room in a shuffle, but much more when they are sorted:
    left to merge partitions by size, Spark would make tasks large.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    end = F.col("dropoff_ts") - F.make_dt_interval(secs=F.lit(0.000001))
    days = F.sequence(F.to_date("pickup_ts"), F.to_date(end))
    parts = trips.select("taxi_type", "pickup_ts", "dropoff_ts", F.explode(days).alias("road_date"))
    since = lambda ts: (F.col(ts) - midnight(F.col("road_date"))).cast("decimal(18,6)")
    steps = F.array(
        F.struct(F.greatest(since("pickup_ts"), F.lit(0)).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(since("dropoff_ts"), F.lit(SECONDS_A_DAY)).alias("at"), F.lit(-1).alias("change")),
    )
    partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_date = parts.select("taxi_type", "road_date", F.inline(steps)).repartition(partitions, "taxi_type", "road_date")
    changes = by_date.groupBy("taxi_type", "road_date", "at").agg(F.sum("change").alias("change"))
    on_road = changes.withColumn("trips", F.sum("change").over(Window.partitionBy("taxi_type", "road_date").orderBy("at")))
    top = F.max(F.struct("trips", (-F.col("at")).alias("before")))
    return on_road.groupBy("taxi_type", "road_date").agg(top.alias("top")).select(
        "taxi_type", "road_date", F.col("top.trips").alias("peak_trips"),
        (midnight(F.col("road_date")) + F.make_dt_interval(secs=-F.col("top.before"))).alias("peak_from"))


def peak_trips_on_road(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """The busiest moment of each fleet on every date, over cleaned trips of fleets with a factor."""
    trips = keep_positive_duration(inputs.cleaned(spark, data_dir, years=years))
    known = fleet_factors(read_emission_factors(spark, data_dir)).select("vehicle_type")
    keyed = trips.withColumn("vehicle_type", F.concat("taxi_type", F.lit("_taxi")))
    return peak_trips(keyed.join(known, "vehicle_type", "left_semi"))


# Counts, at every start of a trip or date, the trips that are on the road then.
PEAK_TRIPS_ON_ROAD_SQL = INPUTS_ALL_YEARS_SQL + """,
parts AS (
  SELECT DISTINCT taxi_type, vendor_id, passenger_count, trip_distance, pickup_ts, dropoff_ts,
         unnest(generate_series(date_trunc('day', pickup_ts), dropoff_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM enriched
),
starts AS (SELECT DISTINCT taxi_type, day, greatest(pickup_ts, day) AS moment FROM parts),
counted AS (
  SELECT s.taxi_type, s.day, s.moment, count(*) AS n FROM starts s
  JOIN parts p ON p.taxi_type = s.taxi_type AND p.day = s.day AND p.pickup_ts <= s.moment AND p.dropoff_ts > s.moment
  GROUP BY ALL
)
SELECT taxi_type, CAST(day AS DATE) AS road_date, n AS peak_trips, moment AS peak_from
FROM counted QUALIFY row_number() OVER (PARTITION BY taxi_type, day ORDER BY n DESC, moment) = 1
"""
