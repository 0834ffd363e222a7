"""Data-quality jobs over raw trips: counts, rule audits, profiles and file reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds, file_month, file_year
from cabcarbon.operators import cleaning as cl
from cabcarbon.operators import distribution as dist
from cabcarbon.operators.enrichment import emission_factor_check as _factor_check
from cabcarbon.operators.enrichment import factor_multiplicity
from cabcarbon.plans import inputs
from cabcarbon.plans.reference_sql import INPUTS_2024_SQL, SECONDS_SQL, TRIP_KEY_SQL, raw_cte
from cabcarbon.schema import DEFAULT_FLEETS, DEFAULT_YEARS, TRIP_KEY, fleets_for
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.trip_files import expected_files

Years = Iterable[int] | None

_RAW_2024 = f"WITH raw AS ({raw_cte((2024,))})"
_RAW_ALL = f"WITH raw AS ({raw_cte(None)})"


def raw_row_counts(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Rows per fleet table (``yellow_trips``, ``green_trips``) and in the lookup."""
    return row_counts(inputs.raw(spark, data_dir, fleets, years), read_emission_factors(spark, data_dir), fleets)


def row_counts(raw: DataFrame, lookup: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """``(table_name, row_count)`` for each fleet's trips and for the lookup."""
    spark = raw.sparkSession
    per_fleet = raw.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(f.name, f"{f.name}_trips") for f in fleets_for(fleets)], "taxi_type string, table_name string")
    trips = names.join(per_fleet, "taxi_type", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )
    lk = lookup.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("vehicle_emissions").alias("table_name"), F.col("row_count").cast("long")
    )
    return trips.unionByName(lk)


RAW_ROW_COUNTS_SQL = _RAW_2024 + """
SELECT 'yellow_trips' AS table_name, (SELECT count(*) FROM raw WHERE taxi_type = 'yellow') AS row_count
UNION ALL SELECT 'green_trips', (SELECT count(*) FROM raw WHERE taxi_type = 'green')
UNION ALL SELECT 'vehicle_emissions', (SELECT count(*) FROM vehicle_emissions)
"""


def violation_counts(
    spark: SparkSession,
    data_dir: str,
    stage: str = "raw",
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Per fleet, rows breaking each cleaning rule, on raw or cleaned trips."""
    trips = _stage_trips(spark, data_dir, stage, fleets, years)
    return cl.violation_counts(trips, fleets)


def _stage_trips(spark, data_dir, stage, fleets, years) -> DataFrame:
    if stage == "raw":
        return inputs.raw(spark, data_dir, fleets, years)
    if stage == "cleaned":
        return inputs.cleaned(spark, data_dir, fleets, years)
    raise ValueError(f"stage must be 'raw' or 'cleaned', not {stage!r}")


VIOLATION_COUNTS_SQL = _RAW_2024 + f"""
, f AS (SELECT 'yellow' AS taxi_type UNION ALL SELECT 'green')
SELECT f.taxi_type,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE trip_distance > 100) AS over_100_miles,
       count(*) FILTER (WHERE {SECONDS_SQL} > 86400) AS over_24_hours
FROM f LEFT JOIN raw USING (taxi_type) GROUP BY f.taxi_type
"""


def count_duplicates(
    spark: SparkSession,
    data_dir: str,
    stage: str = "raw",
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Per fleet, total rows, distinct trips and surplus copies."""
    return cl.count_duplicates(_stage_trips(spark, data_dir, stage, fleets, years), fleets)


COUNT_DUPLICATES_SQL = _RAW_2024 + f"""
, f AS (SELECT 'yellow' AS taxi_type UNION ALL SELECT 'green'),
g AS (SELECT {TRIP_KEY_SQL}, count(*) AS c FROM raw GROUP BY ALL),
t AS (SELECT taxi_type, sum(c) AS total_rows, count(*) AS distinct_rows FROM g GROUP BY taxi_type)
SELECT f.taxi_type, CAST(coalesce(total_rows, 0) AS BIGINT) AS total_rows, coalesce(distinct_rows, 0) AS distinct_rows,
       CAST(coalesce(total_rows, 0) - coalesce(distinct_rows, 0) AS BIGINT) AS duplicate_rows
FROM f LEFT JOIN t USING (taxi_type)
"""


def cleaning_funnel(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Rows left per fleet after each cleaning and enrichment step, in step order."""
    raw = inputs.raw(spark, data_dir, fleets, years)
    mult = factor_multiplicity(read_emission_factors(spark, data_dir), fleets)
    return cl.cleaning_funnel(raw, mult, fleets)


CLEANING_FUNNEL_SQL = INPUTS_2024_SQL + f"""
, f AS (SELECT 'yellow' AS taxi_type UNION ALL SELECT 'green'),
d AS (SELECT DISTINCT {TRIP_KEY_SQL} FROM raw),
c AS (
  SELECT f.taxi_type,
    (SELECT count(*) FROM raw r WHERE r.taxi_type = f.taxi_type) AS s0,
    (SELECT count(*) FROM d WHERE d.taxi_type = f.taxi_type) AS s1,
    (SELECT count(*) FROM d WHERE d.taxi_type = f.taxi_type AND (passenger_count IS NULL OR passenger_count <> 0)) AS s2,
    (SELECT count(*) FROM d WHERE d.taxi_type = f.taxi_type AND (passenger_count IS NULL OR passenger_count <> 0)
        AND (trip_distance IS NULL OR trip_distance <> 0)) AS s3,
    (SELECT count(*) FROM d WHERE d.taxi_type = f.taxi_type AND (passenger_count IS NULL OR passenger_count <> 0)
        AND (trip_distance IS NULL OR trip_distance <> 0) AND (trip_distance IS NULL OR trip_distance <= 100)) AS s4,
    (SELECT count(*) FROM cleaned c WHERE c.taxi_type = f.taxi_type) AS s5,
    (SELECT count(*) FROM cleaned c WHERE c.taxi_type = f.taxi_type AND {SECONDS_SQL} > 0) AS s6,
    (SELECT count(*) FROM enriched e WHERE e.taxi_type = f.taxi_type) AS s7
  FROM f
),
s AS (
  SELECT taxi_type, unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS step_order,
         unnest(['raw', 'deduplicated', 'zero_passengers', 'zero_distance', 'over_100_miles', 'over_24_hours',
                 'positive_duration', 'factor_join']) AS step,
         unnest([s0, s1, s2, s3, s4, s5, s6, s7]) AS rows_left
  FROM c
)
SELECT taxi_type, CAST(step_order AS INTEGER) AS step_order, step, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(coalesce(lag(rows_left) OVER (PARTITION BY taxi_type ORDER BY step_order) - rows_left, 0) AS BIGINT) AS rows_removed
FROM s
"""


def trip_column_profile(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Nulls, NaNs, distinct values, min and max of the numeric raw fields per fleet."""
    raw = inputs.raw(spark, data_dir, fleets, years)
    fields = {
        "vendor_id": F.col("vendor_id").cast("double"),
        "passenger_count": F.col("passenger_count").cast("double"),
        "trip_distance": F.col("trip_distance"),
        "duration_seconds": duration_seconds(),
    }
    pairs = ", ".join(f"'{k}', `{k}`" for k in fields)
    long = raw.select("taxi_type", *[v.alias(k) for k, v in fields.items()]).select(
        "taxi_type", F.expr(f"stack({len(fields)}, {pairs}) as (field, value)")
    )
    v = F.col("value")
    usable = F.when(~F.isnan(v), v)
    return long.groupBy("taxi_type", "field").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(F.isnan(v)).alias("nan_count"),
        F.count_distinct(v).alias("distinct_count"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
    )


def late_trip_counts(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per monthly file, pickups before, inside and after the file's month."""
    raw = inputs.raw(spark, data_dir, fleets, years=None)
    fy, fm = file_year(), file_month()
    start = F.make_timestamp_ntz(fy, fm, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    month_start = F.make_date(fy, fm, F.lit(1))
    next_start = F.add_months(month_start, 1).cast("timestamp_ntz")
    p = F.col("pickup_ts")
    months_late = (
        (fy - F.year(p)) * 12 + (fm - F.month(p))
    )
    t = raw.select("source_file", "taxi_type", fy.alias("file_year"), fm.alias("file_month"), p.alias("p"),
                   start.alias("s"), next_start.alias("e"), months_late.alias("ml"))
    return t.groupBy("source_file", "taxi_type", "file_year", "file_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("p") < F.col("s")).alias("before_month"),
        F.count_if((F.col("p") >= F.col("s")) & (F.col("p") < F.col("e"))).alias("in_month"),
        F.count_if(F.col("p") >= F.col("e")).alias("after_month"),
        F.count_if(F.col("p").isNull()).alias("null_pickup"),
        F.max(F.when(F.col("p") < F.col("s"), F.col("ml"))).cast("int").alias("months_late_max"),
    )


LATE_TRIP_COUNTS_SQL = _RAW_ALL + """
, t AS (
  SELECT source_file, taxi_type,
         CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER) AS file_year,
         CAST(regexp_extract(source_file, '_(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER) AS file_month,
         pickup_ts AS p
  FROM raw
), b AS (SELECT *, make_timestamp(file_year, file_month, 1, 0, 0, 0) AS s,
                make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS e FROM t)
SELECT source_file, taxi_type, file_year, file_month, count(*) AS row_count,
       count(*) FILTER (WHERE p < s) AS before_month,
       count(*) FILTER (WHERE p >= s AND p < e) AS in_month,
       count(*) FILTER (WHERE p >= e) AS after_month,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup,
       CAST(max(CASE WHEN p < s THEN (file_year - year(p)) * 12 + (file_month - month(p)) END) AS INTEGER) AS months_late_max
FROM b GROUP BY ALL
"""


def cross_file_duplicates(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Trips recorded more than once over every year's files, with copies and files."""
    return cl.cross_file_duplicates(inputs.raw(spark, data_dir, fleets, years=None))


CROSS_FILE_DUPLICATES_SQL = _RAW_ALL + f"""
SELECT {TRIP_KEY_SQL}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM raw GROUP BY ALL HAVING count(*) >= 2
"""


def ingest_file_report(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Every expected monthly file with its row count and ``loaded``/``missing`` status."""
    raw = inputs.raw(spark, data_dir, fleets, years)
    return file_report(raw, fleets, years)


def file_report(raw: DataFrame, fleets: Sequence[str], years: Iterable[int]) -> DataFrame:
    """Expected files left-joined to row counts per ``source_file`` of ``raw``."""
    spark = raw.sparkSession
    expected = spark.createDataFrame(
        [(name, fleet, y, m) for fleet, y, m, name in expected_files(fleets, years)],
        "source_file string, taxi_type string, file_year int, file_month int",
    )
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    j = expected.join(counts, "source_file", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return j.select(
        "source_file", "taxi_type", "file_year", "file_month",
        F.when(n > 0, F.lit("loaded")).otherwise(F.lit("missing")).alias("status"), n.alias("row_count"),
    )


def emission_factor_check(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet: exact, near-miss and distinct factor rows and a status."""
    return _factor_check(read_emission_factors(spark, data_dir), fleets)


EMISSION_FACTOR_CHECK_SQL = """
WITH f AS (SELECT 'yellow' AS taxi_type, 'yellow_taxi' AS vehicle_type UNION ALL SELECT 'green', 'green_taxi'),
s AS (
  SELECT f.taxi_type, f.vehicle_type,
         count(*) FILTER (WHERE l.vehicle_type = f.vehicle_type) AS exact_rows,
         count(*) FILTER (WHERE l.vehicle_type <> f.vehicle_type
                          AND lower(regexp_replace(l.vehicle_type, '^\\s+|\\s+$', '', 'g')) = f.vehicle_type) AS near_rows,
         count(DISTINCT CASE WHEN l.vehicle_type = f.vehicle_type THEN l.co2_grams_per_mile END) AS distinct_factors,
         count(*) FILTER (WHERE l.vehicle_type = f.vehicle_type AND l.co2_grams_per_mile IS NOT NULL) AS with_factor
  FROM f LEFT JOIN vehicle_emissions l ON lower(regexp_replace(l.vehicle_type, '^\\s+|\\s+$', '', 'g')) = f.vehicle_type
  GROUP BY ALL
)
SELECT taxi_type, vehicle_type, exact_rows, near_rows, distinct_factors,
       CASE WHEN exact_rows = 0 THEN 'missing' WHEN exact_rows > 1 THEN 'repeated'
            WHEN with_factor = 1 THEN 'ok' ELSE 'null_factor' END AS status
FROM s
"""


def approx_distinct_trips(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per monthly file, rows and an estimate of distinct trips (HyperLogLog++)."""
    raw = inputs.raw(spark, data_dir, fleets, years=None)
    trip_hash = F.xxhash64(*TRIP_KEY)
    return raw.groupBy("source_file", "taxi_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(trip_hash, 0.01).alias("est_distinct_trips"),
    )


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet and pickup month, rows and an estimate of distinct zone pairs."""
    raw = inputs.raw(spark, data_dir, fleets, years=None, extra_columns=("pu_location_id", "do_location_id"))
    pair = F.xxhash64("pu_location_id", "do_location_id")
    return raw.groupBy(
        "taxi_type", F.year("pickup_ts").alias("pickup_year"), F.month("pickup_ts").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.approx_count_distinct(pair, 0.01).alias("distinct_pairs"))


def approx_heavy_hitter_zones(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Pickup zones holding at least 1% of a fleet's rows, with estimated counts."""
    raw = inputs.raw(spark, data_dir, fleets, years=None, extra_columns=("pu_location_id",))
    hh = dist.heavy_hitters(raw, "taxi_type", "pu_location_id", min_share=0.01)
    return hh.select("taxi_type", F.col("pu_location_id").cast("int"), F.col("est").alias("est_trips"))


def fleet_has_factor(spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """``(taxi_type, has_factor)``: whether the lookup has a row for each fleet."""
    m = factor_multiplicity(read_emission_factors(spark, data_dir), fleets)
    return m.select("taxi_type", (F.col("factor_rows") > 0).alias("has_factor"))
