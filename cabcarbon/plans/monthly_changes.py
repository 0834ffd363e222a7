"""Why monthly CO2 differs: from month to month, and between earlier and later reports."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions import file_month, file_year
from cabcarbon.functions.trip_columns import EXACT_SUM_TYPE
from cabcarbon.operators.calendar_totals import exact_kgs
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.plans.factor_history import ENRICH_WITH_DATED_FACTORS_SQL, enrich_by_date, factor_periods
from cabcarbon.plans.reference_sql import INPUTS_ALL_YEARS_SQL
from cabcarbon.sources.trip_files import table_path

DRIVERS = ("trips", "distance", "factor")


def _pickup_month() -> Column:
    return F.trunc("pickup_ts", "month").alias("pickup_month")


# --- What moved CO2 since the month before ------------------------------------------------


def change_drivers(enriched: DataFrame) -> DataFrame:
    """Splits each month's change in CO2 among more trips, longer trips and another factor.

    CO2 is trips x miles per trip x kilograms per mile. Switching the three one
    by one from last month's value to this month's moves the product each time;
    a driver's part is its mean move over all orders, so the parts add up to the
    change. Months without miles, or without trips in the month before, are left out.
    """
    monthly = enriched.groupBy("taxi_type", _pickup_month()).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_distance").try_cast(EXACT_SUM_TYPE)).cast("double").alias("miles"),
        F.sum(exact_kgs()).cast("double").alias("kgs"))
    monthly = monthly.select("taxi_type", "pickup_month", "kgs", F.struct(
        F.col("trips").cast("double").alias("trips"), F.try_divide("miles", "trips").alias("distance"), F.try_divide("kgs", "miles").alias("factor")).alias("now"))
    last = F.lag(F.struct("pickup_month", "kgs", "now")).over(Window.partitionBy("taxi_type").orderBy("pickup_month"))
    pairs = monthly.withColumn("last", last).filter(F.col("last.pickup_month") == F.add_months("pickup_month", -1))
    pairs = pairs.filter(F.col("now.factor").isNotNull() & F.col("last.now.factor").isNotNull())

    moves: dict[str, list[Column]] = {d: [] for d in DRIVERS}
    for order in permutations(DRIVERS):
        for i, driver in enumerate(order):
            rest = [F.col(f"now.{d}") if d in order[:i] else F.col(f"last.now.{d}") for d in order if d != driver]
            moves[driver].append((F.col(f"now.{driver}") - F.col(f"last.now.{driver}")) * rest[0] * rest[1])
    part = lambda d: F.round(sum(moves[d][1:], moves[d][0]) / len(moves[d]), 3).alias(f"{d}_kgs")
    return pairs.select("taxi_type", "pickup_month", F.round(F.col("kgs") - F.col("last.kgs"), 3).alias("change_kgs"), *map(part, DRIVERS))


def co2_change_drivers(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """The drivers of every monthly change, with each trip's factor as of its date."""
    periods = factor_periods(spark.read.parquet(table_path(data_dir, "factor_revisions")))
    return change_drivers(enrich_by_date(inputs.cleaned(spark, data_dir, years=years), periods))


CO2_CHANGE_DRIVERS_SQL = f"""
WITH monthly AS (
  SELECT taxi_type, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, CAST(count(*) AS DOUBLE) AS n,
         CAST(sum(CAST(trip_distance AS DECIMAL(28,6))) AS DOUBLE) AS miles, CAST(sum(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS kgs
  FROM ({ENRICH_WITH_DATED_FACTORS_SQL}) GROUP BY ALL
),
drivers AS (SELECT *, miles / n AS d, kgs / miles AS f FROM monthly WHERE miles <> 0)
SELECT b.taxi_type, b.pickup_month, round(b.kgs - a.kgs, 3) AS change_kgs,
       round((b.n - a.n) * (2 * a.d * a.f + a.d * b.f + b.d * a.f + 2 * b.d * b.f) / 6, 3) AS trips_kgs,
       round((b.d - a.d) * (2 * a.n * a.f + a.n * b.f + b.n * a.f + 2 * b.n * b.f) / 6, 3) AS distance_kgs,
       round((b.f - a.f) * (2 * a.n * a.d + a.n * b.d + b.n * a.d + 2 * b.n * b.d) / 6, 3) AS factor_kgs
FROM drivers a JOIN drivers b ON a.taxi_type = b.taxi_type AND b.pickup_month = a.pickup_month + INTERVAL 1 MONTH
"""


# --- How a month's total grew with later files -----------------------------------------------


def restatements(enriched: DataFrame, raw: DataFrame) -> DataFrame:
    """Every pickup month's total as it stood with each further month of files.

    A trip arrives with the first file that has a copy of it, as
    ``source_file`` of deduplicated trips says; ``raw`` only tells which files
    there are. Trips are totalled per pickup and file month first; all further
    steps run on that small table.
    """
    filed = F.make_date(file_year(), file_month(), F.lit(1)).alias("as_of_month")
    arrived = enriched.groupBy("taxi_type", _pickup_month(), filed).agg(F.count(F.lit(1)).alias("trips"), F.sum(exact_kgs()).alias("kgs"))
    files = raw.select("taxi_type", "source_file").distinct().select("taxi_type", filed).distinct()
    first = arrived.groupBy("taxi_type", "pickup_month").agg(F.min("as_of_month").alias("first_month"))
    grid = first.join(files, "taxi_type").filter(F.col("as_of_month") >= F.col("first_month")).drop("first_month")
    month = Window.partitionBy("taxi_type", "pickup_month").orderBy("as_of_month")
    so_far = grid.join(arrived, ["taxi_type", "pickup_month", "as_of_month"], "left").select(
        "taxi_type", "pickup_month", "as_of_month", F.sum("trips").over(month).alias("trip_count"), F.sum("kgs").over(month).cast("double").alias("trip_co2_kgs"))
    latest = F.last("trip_co2_kgs").over(month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return so_far.withColumn("share_of_latest", F.try_divide("trip_co2_kgs", latest))


def monthly_co2_restatements(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """How each month's CO2 grew as files came in, to judge when a figure is final."""
    return restatements(inputs.enriched(spark, data_dir, years=years), inputs.raw(spark, data_dir, years=years))


MONTHLY_CO2_RESTATEMENTS_SQL = INPUTS_ALL_YEARS_SQL + """,
trips AS (
  SELECT taxi_type, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, trip_co2_kgs,
         CAST(substr(source_file, -15, 7) || '-01' AS DATE) AS filed FROM enriched
),
files AS (SELECT DISTINCT taxi_type, CAST(substr(source_file, -15, 7) || '-01' AS DATE) AS as_of_month FROM raw),
totals AS (
  SELECT t.taxi_type, t.pickup_month, f.as_of_month, count(*) AS trip_count,
         CAST(sum(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS trip_co2_kgs
  FROM trips t JOIN files f ON f.taxi_type = t.taxi_type AND t.filed <= f.as_of_month GROUP BY ALL
)
SELECT *, trip_co2_kgs / nullif(arg_max(trip_co2_kgs, as_of_month) OVER (PARTITION BY taxi_type, pickup_month), 0) AS share_of_latest FROM totals
"""
