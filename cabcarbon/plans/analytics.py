"""Reporting jobs over enriched trips.

Each job reads the source tables under ``data_dir``, runs them through
``raw -> cleaned -> enriched`` and aggregates. The ``*_SQL`` constants state
the same result in DuckDB SQL over the source tables and serve as reference
checks for the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.functions import month_of_year, pickup_year
from cabcarbon.operators import calendar_totals as ct
from cabcarbon.operators import distribution as dist
from cabcarbon.operators import series as sr
from cabcarbon.operators.enrichment import keep_positive_duration
from cabcarbon.plans import inputs
from cabcarbon.plans.reference_sql import EXACT_CO2_SUM_SQL, INPUTS_2024_SQL, INPUTS_ALL_YEARS_SQL, inputs_with
from cabcarbon.schema import DEFAULT_FLEETS, DEFAULT_YEARS
from cabcarbon.sources.lookup import read_emission_factors

Years = Iterable[int] | None


# --- Calendar totals and extremes -----------------------------------------


def largest_trip_co2(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """CO2 of each fleet's single largest trip."""
    return ct.largest_trip_co2(inputs.enriched(spark, data_dir, years=years))


LARGEST_TRIP_CO2_SQL = INPUTS_2024_SQL + """
SELECT taxi_type, max(trip_co2_kgs) AS trip_co2_kgs FROM enriched GROUP BY taxi_type
"""


def co2_by_hour(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips and CO2 per fleet and pickup hour."""
    return ct.co2_by_hour(inputs.enriched(spark, data_dir, years=years))


CO2_BY_HOUR_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, hour_of_day, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY taxi_type, hour_of_day
"""


def co2_by_weekday(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips and CO2 per fleet and pickup weekday, Sunday = 0."""
    return ct.co2_by_weekday(inputs.enriched(spark, data_dir, years=years))


CO2_BY_WEEKDAY_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, day_of_week,
       CASE day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
       count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY taxi_type, day_of_week
"""


def co2_by_week(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips and CO2 per fleet and ISO week of pickup."""
    return ct.co2_by_week(inputs.enriched(spark, data_dir, years=years))


CO2_BY_WEEK_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, week_of_year, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY taxi_type, week_of_year
"""


def co2_by_month(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips and CO2 per fleet and pickup month, with names."""
    return ct.co2_by_month(inputs.enriched(spark, data_dir, years=years))


CO2_BY_MONTH_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, month_of_year, monthname(make_date(2000, CAST(month_of_year AS INTEGER), 1)) AS month_name,
       count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY taxi_type, month_of_year
"""


def _extremes_sql(column: str, names: str | None, out: tuple[str, str]) -> str:
    shown_h = f"{names.format(x='h.' + column)}" if names else f"h.{column}"
    shown_l = f"{names.format(x='l.' + column)}" if names else f"l.{column}"
    return INPUTS_2024_SQL + f"""
, totals AS (SELECT taxi_type, {column}, {EXACT_CO2_SUM_SQL} AS kgs FROM enriched GROUP BY taxi_type, {column}),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY kgs DESC NULLS LAST, {column}) AS rn FROM totals) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY kgs ASC NULLS LAST, {column}) AS rn FROM totals) WHERE rn = 1)
SELECT h.taxi_type, {shown_h} AS {out[0]}, h.kgs AS heaviest_kgs, {shown_l} AS {out[1]}, l.kgs AS lightest_kgs
FROM h JOIN l USING (taxi_type)
"""


_DAY_NAME_SQL = (
    "CASE {x} WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' "
    "WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END"
)
_MONTH_NAME_SQL = "monthname(make_date(2000, CAST({x} AS INTEGER), 1))"


def hour_extremes(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Per fleet, the heaviest and lightest pickup hour by total CO2."""
    return ct.hour_extremes(inputs.enriched(spark, data_dir, years=years))


HOUR_EXTREMES_SQL = _extremes_sql("hour_of_day", None, ("heaviest_hour", "lightest_hour"))


def weekday_extremes(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Per fleet, the names of the heaviest and lightest weekday by total CO2."""
    return ct.weekday_extremes(inputs.enriched(spark, data_dir, years=years))


WEEKDAY_EXTREMES_SQL = _extremes_sql("day_of_week", _DAY_NAME_SQL, ("heaviest_day", "lightest_day"))


def week_extremes(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Per fleet, the heaviest and lightest ISO week by total CO2."""
    return ct.week_extremes(inputs.enriched(spark, data_dir, years=years))


WEEK_EXTREMES_SQL = _extremes_sql("week_of_year", None, ("heaviest_week", "lightest_week"))


def month_extremes(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Per fleet, the names of the heaviest and lightest month by total CO2."""
    return ct.month_extremes(inputs.enriched(spark, data_dir, years=years))


MONTH_EXTREMES_SQL = _extremes_sql("month_of_year", _MONTH_NAME_SQL, ("heaviest_month", "lightest_month"))


def extremes_by_average(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Per fleet and grain, heaviest and lightest bucket by mean CO2 per trip."""
    return ct.extremes_by_average(inputs.enriched(spark, data_dir, years=years))


EXTREMES_BY_AVERAGE_SQL = INPUTS_2024_SQL + """
, cells AS (
  SELECT taxi_type, grain, bucket,
         CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) / COUNT(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS mean
  FROM (
    SELECT taxi_type, 'hour' AS grain, hour_of_day AS bucket, trip_co2_kgs FROM enriched
    UNION ALL SELECT taxi_type, 'weekday', day_of_week, trip_co2_kgs FROM enriched
    UNION ALL SELECT taxi_type, 'week', week_of_year, trip_co2_kgs FROM enriched
    UNION ALL SELECT taxi_type, 'month', month_of_year, trip_co2_kgs FROM enriched
  ) GROUP BY taxi_type, grain, bucket
),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, grain ORDER BY mean DESC NULLS LAST, bucket) rn FROM cells) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, grain ORDER BY mean ASC NULLS LAST, bucket) rn FROM cells) WHERE rn = 1)
SELECT h.taxi_type, h.grain, h.bucket AS heaviest_bucket, h.mean AS heaviest_mean,
       l.bucket AS lightest_bucket, l.mean AS lightest_mean
FROM h JOIN l USING (taxi_type, grain)
"""


def emissions_report(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Nine labelled findings per fleet (or ``no_data``) from one pass over enriched trips."""
    return ct.emissions_report(inputs.enriched(spark, data_dir, fleets, years), fleets)


EMISSIONS_REPORT_SQL = INPUTS_2024_SQL + f"""
, g AS (
  SELECT taxi_type, 'hour' AS grain, hour_of_day AS bucket, trip_co2_kgs FROM enriched
  UNION ALL SELECT taxi_type, 'weekday', day_of_week, trip_co2_kgs FROM enriched
  UNION ALL SELECT taxi_type, 'week', week_of_year, trip_co2_kgs FROM enriched
  UNION ALL SELECT taxi_type, 'month', month_of_year, trip_co2_kgs FROM enriched
),
t AS (SELECT taxi_type, grain, bucket, {EXACT_CO2_SUM_SQL} AS kgs FROM g GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, grain ORDER BY kgs DESC NULLS LAST, bucket) AS hr,
            row_number() OVER (PARTITION BY taxi_type, grain ORDER BY kgs ASC NULLS LAST, bucket) AS lr
  FROM t
),
found AS (
  SELECT taxi_type, 'heaviest_' || grain AS finding, grain, bucket, kgs FROM r WHERE hr = 1
  UNION ALL SELECT taxi_type, 'lightest_' || grain, grain, bucket, kgs FROM r WHERE lr = 1
  UNION ALL SELECT taxi_type, 'largest_trip', NULL, NULL, max(trip_co2_kgs) FROM enriched GROUP BY taxi_type
),
named AS (
  SELECT *, CASE grain WHEN 'weekday' THEN {_DAY_NAME_SQL.format(x="bucket")}
                       WHEN 'month' THEN {_MONTH_NAME_SQL.format(x="bucket")} END AS name,
         CAST(CAST(kgs AS DECIMAL(38,6)) AS VARCHAR) || ' kg CO2' AS amount
  FROM found
),
f AS (SELECT 'yellow' AS taxi_type UNION ALL SELECT 'green')
SELECT f.taxi_type, coalesce(n.finding, 'no_data') AS finding, CAST(n.bucket AS BIGINT) AS bucket, n.name,
       n.kgs AS trip_co2_kgs,
       CASE WHEN n.finding IS NULL THEN f.taxi_type || ' fleet has no enriched trips'
            WHEN n.finding = 'largest_trip' THEN f.taxi_type || ' fleet, trip with the highest emissions: ' || n.amount
            ELSE f.taxi_type || ' fleet, ' || CASE WHEN n.finding LIKE 'heaviest%' THEN 'highest' ELSE 'lowest' END
                 || ' total of any ' || n.grain || ': ' || coalesce(n.name, CAST(n.bucket AS VARCHAR)) || ' with ' || n.amount END AS label
FROM f LEFT JOIN named n USING (taxi_type)
"""


def monthly_co2_series(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """CO2 per fleet and month of year, in fleet and month order."""
    return ct.monthly_co2_series(inputs.enriched(spark, data_dir, years=years))


MONTHLY_CO2_SERIES_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, month_of_year, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY taxi_type, month_of_year ORDER BY taxi_type, month_of_year
"""


def yearly_co2_series(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Trips and CO2 per fleet and pickup year, over several years of files."""
    e = inputs.enriched(spark, data_dir, years=years)
    t = e.groupBy("taxi_type", pickup_year().cast("long").alias("year_of_data")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs")
    )
    return t.orderBy("taxi_type", "year_of_data")


YEARLY_CO2_SERIES_SQL = INPUTS_ALL_YEARS_SQL + f"""
SELECT taxi_type, CAST(year(pickup_ts) AS BIGINT) AS year_of_data, count(*) AS trip_count,
       {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY ALL ORDER BY taxi_type, year_of_data
"""


# --- Monthly and daily series ----------------------------------------------


def fleet_month_summary(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Trips, miles, CO2, mean speed and passengers per fleet, year and month."""
    return sr.fleet_month_summary(inputs.enriched(spark, data_dir, years=years))


FLEET_MONTH_SUMMARY_SQL = INPUTS_ALL_YEARS_SQL + f"""
SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, month_of_year, count(*) AS trip_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(38,6))) AS DOUBLE) AS total_miles,
       {EXACT_CO2_SUM_SQL} AS trip_co2_kgs, avg(avg_mph) AS mean_mph, CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM enriched GROUP BY ALL
"""


def daily_co2_series(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Trips and CO2 per fleet and pickup date."""
    return sr.daily_co2_series(inputs.enriched(spark, data_dir, years=years))


DAILY_CO2_SERIES_SQL = INPUTS_ALL_YEARS_SQL + f"""
SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY ALL
"""


def hour_weekday_co2_matrix(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips, total and mean CO2 per fleet, weekday and hour."""
    return sr.hour_weekday_co2_matrix(inputs.enriched(spark, data_dir, years=years))


HOUR_WEEKDAY_CO2_MATRIX_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, day_of_week, hour_of_day, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs,
       CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) / COUNT(trip_co2_kgs) AS DOUBLE) AS mean_co2_kgs
FROM enriched GROUP BY ALL
"""


def co2_by_vendor_month(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips and CO2 per fleet, vendor and month, with the share of the fleet's month."""
    return sr.co2_by_vendor_month(inputs.enriched(spark, data_dir, years=years))


CO2_BY_VENDOR_MONTH_SQL = INPUTS_2024_SQL + """
, t AS (SELECT taxi_type, vendor_id, month_of_year, count(*) AS trip_count,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL)
SELECT taxi_type, vendor_id, month_of_year, trip_count, CAST(kgs AS DOUBLE) AS trip_co2_kgs,
       CAST(CASE WHEN sum(kgs) OVER (PARTITION BY taxi_type, month_of_year) <> 0
            THEN kgs / sum(kgs) OVER (PARTITION BY taxi_type, month_of_year) END AS DOUBLE) AS share_of_fleet_month
FROM t
"""


def fleet_share_by_month(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Each fleet's share of all fleets' CO2 per pickup year and month."""
    return sr.fleet_share_by_month(inputs.enriched(spark, data_dir, years=years))


FLEET_SHARE_BY_MONTH_SQL = INPUTS_ALL_YEARS_SQL + """
, t AS (SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, month_of_year,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL)
SELECT taxi_type, pickup_year, month_of_year, CAST(kgs AS DOUBLE) AS trip_co2_kgs,
       CAST(sum(kgs) OVER (PARTITION BY pickup_year, month_of_year) AS DOUBLE) AS all_fleets_kgs,
       CAST(CASE WHEN sum(kgs) OVER (PARTITION BY pickup_year, month_of_year) <> 0
            THEN kgs / sum(kgs) OVER (PARTITION BY pickup_year, month_of_year) END AS DOUBLE) AS share
FROM t
"""


def cumulative_co2_by_month(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Running year-to-date CO2 per fleet by pickup month."""
    return sr.cumulative_co2_by_month(inputs.enriched(spark, data_dir, years=years))


CUMULATIVE_CO2_BY_MONTH_SQL = INPUTS_ALL_YEARS_SQL + """
, t AS (SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, month_of_year,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL)
SELECT taxi_type, pickup_year, month_of_year, CAST(kgs AS DOUBLE) AS trip_co2_kgs,
       CAST(sum(kgs) OVER (PARTITION BY taxi_type, pickup_year ORDER BY month_of_year
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS year_to_date_kgs
FROM t
"""


def month_over_month_change(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Monthly CO2 against the preceding calendar month."""
    return sr.month_over_month_change(inputs.enriched(spark, data_dir, years=years))


MONTH_OVER_MONTH_CHANGE_SQL = INPUTS_ALL_YEARS_SQL + """
, t AS (SELECT taxi_type, CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL)
SELECT t.taxi_type, t.pickup_month, CAST(t.kgs AS DOUBLE) AS trip_co2_kgs, CAST(p.kgs AS DOUBLE) AS previous_kgs,
       CAST(t.kgs - p.kgs AS DOUBLE) AS change_kgs,
       CAST(CASE WHEN p.kgs <> 0 THEN (t.kgs - p.kgs) / p.kgs END AS DOUBLE) AS change_ratio
FROM t LEFT JOIN t p ON p.taxi_type = t.taxi_type AND p.pickup_month = CAST(t.pickup_month - INTERVAL 1 MONTH AS DATE)
"""


def year_over_year_change(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Monthly CO2 against the same month one pickup year earlier."""
    return sr.year_over_year_change(inputs.enriched(spark, data_dir, years=years))


YEAR_OVER_YEAR_CHANGE_SQL = INPUTS_ALL_YEARS_SQL + """
, t AS (SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, month_of_year,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL)
SELECT t.taxi_type, t.pickup_year, t.month_of_year, CAST(t.kgs AS DOUBLE) AS trip_co2_kgs,
       CAST(p.kgs AS DOUBLE) AS prior_year_kgs,
       CAST(CASE WHEN p.kgs <> 0 THEN (t.kgs - p.kgs) / p.kgs END AS DOUBLE) AS change_ratio
FROM t LEFT JOIN t p ON p.taxi_type = t.taxi_type AND p.pickup_year = t.pickup_year - 1
                    AND p.month_of_year = t.month_of_year
"""


def rolling_28day_co2(spark: SparkSession, data_dir: str, years: Years = None, days: int = 28) -> DataFrame:
    """CO2 over the trailing 28 calendar days per fleet and pickup date."""
    return sr.rolling_co2(sr.daily_co2_series(inputs.enriched(spark, data_dir, years=years)), days)


ROLLING_28DAY_CO2_SQL = INPUTS_ALL_YEARS_SQL + """
, d AS (SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date,
               CAST(CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS DECIMAL(38,6)) AS kgs
        FROM enriched GROUP BY ALL)
SELECT a.taxi_type, a.pickup_date, CAST(sum(b.kgs) AS DOUBLE) AS rolling_kgs, count(*) AS days_present
FROM d a JOIN d b ON a.taxi_type = b.taxi_type AND b.pickup_date BETWEEN a.pickup_date - 27 AND a.pickup_date
GROUP BY a.taxi_type, a.pickup_date
"""


def co2_rollup_fleet_year_month(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """CO2 totals per month, year and fleet with subtotals and a grand total."""
    return sr.co2_rollup(inputs.enriched(spark, data_dir, years=years))


CO2_ROLLUP_FLEET_YEAR_MONTH_SQL = INPUTS_ALL_YEARS_SQL + """
, t AS (SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, month_of_year, trip_co2_kgs FROM enriched)
SELECT CASE grouping(taxi_type, pickup_year, month_of_year) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'fleet' ELSE 'all' END AS level,
       taxi_type, pickup_year, month_of_year, count(*) AS trip_count,
       CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS trip_co2_kgs
FROM t GROUP BY ROLLUP (taxi_type, pickup_year, month_of_year)
"""


def fleet_month_pivot(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Yellow and green monthly CO2 side by side, in month order."""
    return sr.fleet_month_pivot(ct.monthly_co2_series(inputs.enriched(spark, data_dir, years=years)))


FLEET_MONTH_PIVOT_SQL = INPUTS_2024_SQL + """
, m AS (SELECT taxi_type, month_of_year, CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS kgs
        FROM enriched GROUP BY ALL)
SELECT month_of_year, max(kgs) FILTER (WHERE taxi_type = 'yellow') AS yellow_kgs,
       max(kgs) FILTER (WHERE taxi_type = 'green') AS green_kgs,
       CAST(SUM(CAST(kgs AS DECIMAL(38,6))) AS DOUBLE) AS total_kgs
FROM m GROUP BY month_of_year ORDER BY month_of_year
"""


def co2_trend_fit(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Least-squares trend of each fleet's monthly CO2 over the loaded years."""
    return sr.co2_trend_fit(sr.fleet_month_summary(inputs.enriched(spark, data_dir, years=years)))


CO2_TREND_FIT_SQL = INPUTS_ALL_YEARS_SQL + """
, m AS (SELECT taxi_type, year(pickup_ts) AS y, month_of_year,
               CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS DOUBLE) AS kgs FROM enriched GROUP BY ALL),
p AS (SELECT taxi_type, CAST((y - 2022) * 12 + month_of_year - 1 AS DOUBLE) AS x, kgs FROM m WHERE kgs IS NOT NULL)
SELECT taxi_type, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(kgs, x) END AS slope_kgs_per_month,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(kgs, x) END AS intercept_kgs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(kgs) > 0 THEN regr_r2(kgs, x) END AS r_squared
FROM p GROUP BY taxi_type
"""


# --- Rankings ----------------------------------------------------------------


def top_trips_by_month(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS, k: int = 10) -> DataFrame:
    """The k highest-CO2 trips of each fleet and pickup month.

    A per-group row limit: Spark plans it as a partial top-k in every task
    before the shuffle, so only k rows per group and task move.
    """
    from pyspark.sql import Window

    e = inputs.enriched(spark, data_dir, years=years).filter(F.col("trip_co2_kgs").isNotNull())
    w = Window.partitionBy("taxi_type", "month_of_year").orderBy(
        F.desc("trip_co2_kgs"),
        F.asc_nulls_last("pickup_ts"),
        F.asc_nulls_last("dropoff_ts"),
        F.asc_nulls_last("vendor_id"),
        F.asc_nulls_last("passenger_count"),
        F.asc_nulls_last("trip_distance"),
    )
    ranked = e.withColumn("rank_in_month", F.row_number().over(w)).filter(F.col("rank_in_month") <= k)
    return ranked.select(
        "taxi_type", "month_of_year", F.col("rank_in_month").cast("int"), "pickup_ts", "dropoff_ts",
        "vendor_id", "passenger_count", "trip_distance", "trip_co2_kgs",
    )


TOP_TRIPS_BY_MONTH_SQL = INPUTS_2024_SQL + """
SELECT * FROM (
  SELECT taxi_type, month_of_year,
         CAST(row_number() OVER (PARTITION BY taxi_type, month_of_year ORDER BY trip_co2_kgs DESC,
              pickup_ts ASC NULLS LAST, dropoff_ts ASC NULLS LAST, vendor_id ASC NULLS LAST,
              passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST) AS INTEGER) AS rank_in_month,
         pickup_ts, dropoff_ts, vendor_id, passenger_count, trip_distance, trip_co2_kgs
  FROM enriched WHERE trip_co2_kgs IS NOT NULL
) WHERE rank_in_month <= 10
"""


def busiest_days(spark: SparkSession, data_dir: str, years: Years = None, k: int = 10) -> DataFrame:
    """Per fleet and pickup year, the k dates with the most CO2."""
    from pyspark.sql import Window

    d = sr.daily_co2_series(inputs.enriched(spark, data_dir, years=years)).withColumn(
        "pickup_year", F.year("pickup_date")
    )
    w = Window.partitionBy("taxi_type", "pickup_year").orderBy(F.desc_nulls_last("trip_co2_kgs"), F.asc("pickup_date"))
    r = d.withColumn("day_rank", F.row_number().over(w)).filter(F.col("day_rank") <= k)
    return r.select("taxi_type", "pickup_year", F.col("day_rank").cast("int"), "pickup_date", "trip_count", "trip_co2_kgs")


BUSIEST_DAYS_SQL = INPUTS_ALL_YEARS_SQL + f"""
, d AS (SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
               {EXACT_CO2_SUM_SQL} AS trip_co2_kgs FROM enriched GROUP BY ALL)
SELECT * FROM (
  SELECT taxi_type, CAST(year(pickup_date) AS INTEGER) AS pickup_year,
         CAST(row_number() OVER (PARTITION BY taxi_type, year(pickup_date)
                                 ORDER BY trip_co2_kgs DESC NULLS LAST, pickup_date) AS INTEGER) AS day_rank,
         pickup_date, trip_count, trip_co2_kgs
  FROM d
) WHERE day_rank <= 10
"""


def hour_rank_by_co2(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Every pickup hour ranked both ways by total CO2, with its share."""
    from pyspark.sql import Window

    h = ct.totals_by(inputs.enriched(spark, data_dir, years=years), "hour_of_day")
    heavy = Window.partitionBy("taxi_type").orderBy(F.desc_nulls_last("trip_co2_kgs"), "hour_of_day")
    light = Window.partitionBy("taxi_type").orderBy(F.asc_nulls_last("trip_co2_kgs"), "hour_of_day")
    fleet_total = F.sum(F.col("trip_co2_kgs").try_cast("decimal(38,6)")).over(Window.partitionBy("taxi_type"))
    kg = F.col("trip_co2_kgs").try_cast("decimal(38,6)")
    share = F.when(kg.isNotNull() & fleet_total.isNotNull() & (fleet_total != 0), kg / fleet_total)
    return h.select(
        "taxi_type",
        "hour_of_day",
        "trip_co2_kgs",
        F.row_number().over(heavy).cast("int").alias("heavy_rank"),
        F.row_number().over(light).cast("int").alias("light_rank"),
        share.cast("double").alias("share"),
    )


HOUR_RANK_BY_CO2_SQL = INPUTS_2024_SQL + f"""
, h AS (SELECT taxi_type, hour_of_day, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs FROM enriched GROUP BY ALL)
SELECT taxi_type, hour_of_day, trip_co2_kgs,
       CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC NULLS LAST, hour_of_day) AS INTEGER) AS heavy_rank,
       CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs ASC NULLS LAST, hour_of_day) AS INTEGER) AS light_rank,
       CAST(CAST(trip_co2_kgs AS DECIMAL(38,6)) / NULLIF(sum(CAST(trip_co2_kgs AS DECIMAL(38,6))) OVER (PARTITION BY taxi_type), 0) AS DOUBLE) AS share
FROM h
"""


def peak_hour_per_day(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Per fleet and pickup date, the hour with the most CO2 and its share of the day."""
    e = inputs.enriched(spark, data_dir, years=years)
    hours = e.groupBy("taxi_type", F.to_date("pickup_ts").alias("pickup_date"), "hour_of_day").agg(
        F.sum(ct.exact_kgs()).alias("kgs")
    )
    hb, hv = ct.heaviest("hour_of_day", "kgs")
    days = hours.groupBy("taxi_type", "pickup_date").agg(
        hb.alias("peak_hour"), hv.alias("peak_kgs"), F.sum("kgs").alias("day_kgs")
    )
    share = F.when(F.col("day_kgs").isNotNull() & (F.col("day_kgs") != 0), F.col("peak_kgs") / F.col("day_kgs"))
    return days.select(
        "taxi_type",
        "pickup_date",
        F.col("peak_hour").cast("long"),
        F.col("peak_kgs").cast("double"),
        F.col("day_kgs").cast("double"),
        share.cast("double").alias("peak_share"),
    )


PEAK_HOUR_PER_DAY_SQL = INPUTS_ALL_YEARS_SQL + """
, h AS (SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, hour_of_day,
               SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) AS kgs FROM enriched GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_date ORDER BY kgs DESC NULLS LAST, hour_of_day) AS rn,
             sum(kgs) OVER (PARTITION BY taxi_type, pickup_date) AS day_kgs FROM h)
SELECT taxi_type, pickup_date, hour_of_day AS peak_hour, CAST(kgs AS DOUBLE) AS peak_kgs, CAST(day_kgs AS DOUBLE) AS day_kgs,
       CAST(CASE WHEN day_kgs <> 0 THEN kgs / day_kgs END AS DOUBLE) AS peak_share
FROM r WHERE rn = 1
"""


# --- Breakdowns ----------------------------------------------------------------


def co2_by_passenger_count(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips, total and mean CO2 per fleet and passenger count (NULL its own group)."""
    from cabcarbon.functions import exact_mean

    e = inputs.enriched(spark, data_dir, years=years)
    return e.groupBy("taxi_type", "passenger_count").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs"),
        exact_mean("trip_co2_kgs").alias("mean_co2_kgs"),
    )


CO2_BY_PASSENGER_COUNT_SQL = INPUTS_2024_SQL + f"""
SELECT taxi_type, passenger_count, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs,
       CAST(SUM(CAST(trip_co2_kgs AS DECIMAL(28,6))) / COUNT(trip_co2_kgs) AS DOUBLE) AS mean_co2_kgs
FROM enriched GROUP BY ALL
"""


_ZONE_INPUTS_SQL = inputs_with((2024,), ("pu_location_id",))
_PAIR_INPUTS_SQL = inputs_with((2024,), ("pu_location_id", "do_location_id"))


def co2_by_pickup_zone(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips, miles and CO2 per fleet and pickup zone.

    The pickup zone takes part in deduplication. Zones are heavily skewed;
    partial aggregation folds each task's rows per zone before the shuffle,
    so a zone holding a large share of trips costs one row per task.
    """
    e = inputs.enriched(spark, data_dir, years=years, extra_columns=("pu_location_id",))
    return e.groupBy("taxi_type", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("trip_distance").try_cast("decimal(38,6)")).cast("double").alias("total_miles"),
        F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs"),
    )


CO2_BY_PICKUP_ZONE_SQL = _ZONE_INPUTS_SQL + f"""
SELECT taxi_type, pu_location_id, count(*) AS trip_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(38,6))) AS DOUBLE) AS total_miles, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY ALL
"""


def co2_by_dropoff_zone(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Trips, miles and CO2 per fleet and drop-off zone (where emissions end up).

    The drop-off zone takes part in deduplication, as the pickup zone does for
    ``co2_by_pickup_zone``; partial aggregation absorbs skewed zones.
    """
    e = inputs.enriched(spark, data_dir, years=years, extra_columns=("do_location_id",))
    return e.groupBy("taxi_type", "do_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.col("trip_distance").try_cast("decimal(38,6)")).cast("double").alias("total_miles"),
        F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs"),
    )


CO2_BY_DROPOFF_ZONE_SQL = inputs_with((2024,), ("do_location_id",)) + f"""
SELECT taxi_type, do_location_id, count(*) AS trip_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(38,6))) AS DOUBLE) AS total_miles, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
FROM enriched GROUP BY ALL
"""


def top_zone_pairs_by_co2(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS, k: int = 20) -> DataFrame:
    """Per fleet, the k pickup and drop-off zone pairs with the most CO2."""
    from pyspark.sql import Window

    e = inputs.enriched(spark, data_dir, years=years, extra_columns=("pu_location_id", "do_location_id"))
    pairs = e.groupBy("taxi_type", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs")
    )
    w = Window.partitionBy("taxi_type").orderBy(
        F.desc_nulls_last("trip_co2_kgs"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id")
    )
    r = pairs.withColumn("pair_rank", F.row_number().over(w)).filter(F.col("pair_rank") <= k)
    return r.select(
        "taxi_type", F.col("pair_rank").cast("int"), "pu_location_id", "do_location_id", "trip_count", "trip_co2_kgs"
    )


TOP_ZONE_PAIRS_BY_CO2_SQL = _PAIR_INPUTS_SQL + f"""
, p AS (SELECT taxi_type, pu_location_id, do_location_id, count(*) AS trip_count, {EXACT_CO2_SUM_SQL} AS trip_co2_kgs
        FROM enriched GROUP BY ALL)
SELECT * FROM (
  SELECT taxi_type, CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC NULLS LAST,
                 pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST) AS INTEGER) AS pair_rank,
         pu_location_id, do_location_id, trip_count, trip_co2_kgs
  FROM p
) WHERE pair_rank <= 20
"""


# --- Distributions ---------------------------------------------------------------


def speed_percentiles(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 and max of speed and CO2 per fleet."""
    return dist.speed_percentiles(inputs.enriched(spark, data_dir, years=years))


SPEED_PERCENTILES_SQL = INPUTS_2024_SQL + """
, v AS (
  SELECT taxi_type, 'avg_mph' AS measure, avg_mph AS value FROM enriched WHERE avg_mph IS NOT NULL AND NOT isnan(avg_mph)
  UNION ALL
  SELECT taxi_type, 'trip_co2_kgs', trip_co2_kgs FROM enriched WHERE trip_co2_kgs IS NOT NULL AND NOT isnan(trip_co2_kgs)
)
SELECT taxi_type, measure, count(*) AS n,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90, quantile_disc(value, 0.99) AS p99,
       max(value) AS max
FROM v GROUP BY taxi_type, measure
"""


def trip_co2_histogram(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS, width: float = 0.5) -> DataFrame:
    """Trips per fleet and half-kilogram CO2 bin."""
    return dist.trip_co2_histogram(inputs.enriched(spark, data_dir, years=years), width)


TRIP_CO2_HISTOGRAM_SQL = INPUTS_2024_SQL + """
SELECT taxi_type, CAST(floor(trip_co2_kgs / 0.5) AS BIGINT) AS bin, CAST(floor(trip_co2_kgs / 0.5) AS BIGINT) * 0.5 AS bin_low,
       count(*) AS trip_count
FROM enriched WHERE trip_co2_kgs IS NOT NULL AND NOT isnan(trip_co2_kgs) GROUP BY ALL
"""


def sigma_clipped_trip_co2(spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Robust mean trip CO2 per fleet by iterative three-sigma clipping."""
    e = inputs.enriched(spark, data_dir, years=years)
    vals = e.select("taxi_type", F.col("trip_co2_kgs").alias("value")).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    return dist.sigma_clip(vals)


def approx_speed_quantiles(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Approximate p50, p90, p99 of speed and CO2 per fleet, from mergeable sketches."""
    return dist.approx_measures(inputs.enriched(spark, data_dir, years=years), [50, 90, 99])


def approx_co2_quantiles_by_month(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Approximate median and 90th percentile of trip CO2 per fleet, year and month."""
    e = inputs.enriched(spark, data_dir, years=years)
    vals = e.select(
        "taxi_type", pickup_year().alias("pickup_year"), "month_of_year", F.col("trip_co2_kgs").alias("value")
    ).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return dist.approx_quantiles(vals, ["taxi_type", "pickup_year", "month_of_year"], [50, 90])


def sampled_monthly_co2_estimate(
    spark: SparkSession, data_dir: str, years: Years = None, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Monthly trips and CO2 per fleet estimated from a Bernoulli sample of trips."""
    s = dist.sample_trips(inputs.enriched(spark, data_dir, years=years), fraction, seed)
    t = s.groupBy("taxi_type", pickup_year().alias("pickup_year"), "month_of_year").agg(
        F.count(F.lit(1)).alias("sampled_trips"), F.sum(ct.exact_kgs()).cast("double").alias("kgs")
    )
    return t.select(
        "taxi_type",
        "pickup_year",
        "month_of_year",
        "sampled_trips",
        (F.col("sampled_trips") / F.lit(fraction)).alias("est_trip_count"),
        (F.col("kgs") / F.lit(fraction)).alias("est_co2_kgs"),
    )


def co2_per_passenger_mile(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """CO2 per passenger-mile per fleet and month, over trips with recorded passengers."""
    trips = inputs.enriched(spark, data_dir, fleets, None).filter((F.col("passenger_count") > 0) & F.col("trip_co2_kgs").isNotNull())
    return (
        trips.groupBy("taxi_type", pickup_year().alias("pickup_year"), "month_of_year")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(F.col("passenger_count") * F.col("trip_distance")).alias("passenger_miles"),
            F.sum(ct.exact_kgs()).cast("double").alias("trip_co2_kgs"),
        )
        .withColumn("co2_kgs_per_passenger_mile", F.try_divide("trip_co2_kgs", "passenger_miles"))
    )


def factor_sensitivity(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Monthly CO2 of each fleet under every factor of its vehicle class.

    The class is the fuel type of the fleet's own lookup rows. Trips are first
    added up by month; only those few rows meet the candidate factors.
    """
    lookup = read_emission_factors(spark, data_dir).select("vehicle_type", "fuel_type", F.col("co2_grams_per_mile").cast("long").alias("co2_grams_per_mile"))
    fleet = F.regexp_extract("vehicle_type", "^(.*)_taxi$", 1)
    own = lookup.filter(F.col("vehicle_type").isin([f"{f.lower()}_taxi" for f in fleets])).withColumn("taxi_type", fleet)
    fuels = own.select("taxi_type", "fuel_type").distinct()
    factors = own.select("taxi_type", "vehicle_type", "co2_grams_per_mile").union(
        lookup.join(fuels, "fuel_type").select("taxi_type", "vehicle_type", "co2_grams_per_mile")
    ).filter(F.col("co2_grams_per_mile").isNotNull()).distinct()
    trips = keep_positive_duration(inputs.cleaned(spark, data_dir, fleets, None))
    months = trips.groupBy("taxi_type", pickup_year().alias("pickup_year"), month_of_year().alias("month_of_year")).agg(
        F.sum(F.col("trip_distance").try_cast("decimal(28,6)")).cast("double").alias("miles")
    )
    each = Window.partitionBy("taxi_type", "pickup_year", "month_of_year")
    kgs = F.col("miles") * F.col("co2_grams_per_mile") / 1000
    return months.join(factors, "taxi_type").withColumn("trip_co2_kgs", kgs).select(
        "taxi_type", "pickup_year", "month_of_year", "vehicle_type", "co2_grams_per_mile", "trip_co2_kgs",
        F.min("trip_co2_kgs").over(each).alias("lowest_kgs"), F.max("trip_co2_kgs").over(each).alias("highest_kgs"),
    )
