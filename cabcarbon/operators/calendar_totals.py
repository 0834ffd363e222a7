"""CO2 totals by calendar bucket and the heaviest and lightest buckets.

All totals are exact six-decimal sums (see ``cabcarbon.functions.exact_sum``),
so ranking by total is reproducible and ties are real ties.

Ranking never sorts trips. Buckets are ranked on the aggregated totals with
``max_by`` / ``min_by`` over a struct key that encodes the ordering rules:
NULL totals rank last in both directions and equal totals go to the lowest
bucket number. This is an ordinary aggregation, so it needs no window and no
single-task sort, whatever the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions import day_name, month_name
from cabcarbon.functions.trip_columns import EXACT_SUM_TYPE
from cabcarbon.schema import DEFAULT_FLEETS

# Calendar grains of the report: grain name -> enriched column.
GRAINS: dict[str, str] = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}


def exact_kgs(c: str = "trip_co2_kgs") -> Column:
    """CO2 rounded to six decimals as an exactly summable decimal."""
    return F.col(c).try_cast(EXACT_SUM_TYPE)


def totals_by(enriched: DataFrame, *keys: str) -> DataFrame:
    """Trips and exact CO2 total per fleet and the given keys."""
    return enriched.groupBy("taxi_type", *keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(exact_kgs()).cast("double").alias("trip_co2_kgs"),
    )


def co2_by_hour(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet and pickup hour."""
    return totals_by(enriched, "hour_of_day")


def co2_by_weekday(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet and pickup weekday (0 = Sunday), with names."""
    t = totals_by(enriched, "day_of_week")
    return t.select("taxi_type", "day_of_week", day_name().alias("day_name"), "trip_count", "trip_co2_kgs")


def co2_by_week(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet and ISO week of pickup."""
    return totals_by(enriched, "week_of_year")


def co2_by_month(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet and pickup month, with names."""
    t = totals_by(enriched, "month_of_year")
    return t.select("taxi_type", "month_of_year", month_name().alias("month_name"), "trip_count", "trip_co2_kgs")


def heaviest(bucket: str, value: str) -> tuple[Column, Column]:
    """Bucket with the highest value and that value; NULLs last, ties to lowest bucket."""
    key = F.struct(F.col(value).isNotNull(), F.col(value), -F.col(bucket))
    return F.max_by(F.col(bucket), key), F.max_by(F.col(value), key)


def lightest(bucket: str, value: str) -> tuple[Column, Column]:
    """Bucket with the lowest value and that value; NULLs last, ties to lowest bucket."""
    key = F.struct(F.col(value).isNull(), F.col(value), F.col(bucket))
    return F.min_by(F.col(bucket), key), F.min_by(F.col(value), key)


def extremes(totals: DataFrame, bucket: str, value: str = "trip_co2_kgs", group: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """Per group, the heaviest and lightest bucket of a totals table."""
    hb, hv = heaviest(bucket, value)
    lb, lv = lightest(bucket, value)
    return totals.groupBy(*group).agg(
        hb.alias("heaviest_bucket"), hv.alias("heaviest_value"), lb.alias("lightest_bucket"), lv.alias("lightest_value")
    )


def hour_extremes(enriched: DataFrame) -> DataFrame:
    """Per fleet, the heaviest and lightest pickup hour by total CO2."""
    e = extremes(co2_by_hour(enriched), "hour_of_day")
    return e.select(
        "taxi_type",
        F.col("heaviest_bucket").alias("heaviest_hour"),
        F.col("heaviest_value").alias("heaviest_kgs"),
        F.col("lightest_bucket").alias("lightest_hour"),
        F.col("lightest_value").alias("lightest_kgs"),
    )


def weekday_extremes(enriched: DataFrame) -> DataFrame:
    """Per fleet, the names of the heaviest and lightest weekday by total CO2."""
    e = extremes(totals_by(enriched, "day_of_week"), "day_of_week")
    return e.select(
        "taxi_type",
        day_name("heaviest_bucket").alias("heaviest_day"),
        F.col("heaviest_value").alias("heaviest_kgs"),
        day_name("lightest_bucket").alias("lightest_day"),
        F.col("lightest_value").alias("lightest_kgs"),
    )


def week_extremes(enriched: DataFrame) -> DataFrame:
    """Per fleet, the heaviest and lightest ISO week by total CO2."""
    e = extremes(co2_by_week(enriched), "week_of_year")
    return e.select(
        "taxi_type",
        F.col("heaviest_bucket").alias("heaviest_week"),
        F.col("heaviest_value").alias("heaviest_kgs"),
        F.col("lightest_bucket").alias("lightest_week"),
        F.col("lightest_value").alias("lightest_kgs"),
    )


def month_extremes(enriched: DataFrame) -> DataFrame:
    """Per fleet, the names of the heaviest and lightest month by total CO2."""
    e = extremes(totals_by(enriched, "month_of_year"), "month_of_year")
    return e.select(
        "taxi_type",
        month_name("heaviest_bucket").alias("heaviest_month"),
        F.col("heaviest_value").alias("heaviest_kgs"),
        month_name("lightest_bucket").alias("lightest_month"),
        F.col("lightest_value").alias("lightest_kgs"),
    )


def largest_trip_co2(enriched: DataFrame) -> DataFrame:
    """Per fleet, the CO2 of its single largest trip (the value only)."""
    return enriched.groupBy("taxi_type").agg(F.max("trip_co2_kgs").alias("trip_co2_kgs"))


def grain_totals(enriched: DataFrame) -> DataFrame:
    """Exact totals, trip counts and CO2 counts per fleet, grain and bucket, in one pass.

    The trips are grouped once by fleet and all four calendar fields, which
    leaves at most 24 x 366 rows per fleet and year of pickups whatever the
    input size. That small result is unpivoted to ``(grain, bucket)`` and
    summed again; exact sums make the second level equal to four separate
    aggregations. Also carries each fleet's largest trip as ``max_kgs``.
    """
    cells = enriched.groupBy("taxi_type", *GRAINS.values()).agg(
        F.sum(exact_kgs()).alias("s"),
        F.count(exact_kgs()).alias("c"),
        F.count(F.lit(1)).alias("n"),
        F.max("trip_co2_kgs").alias("mx"),
    )
    pairs = ", ".join(f"'{g}', {c}" for g, c in GRAINS.items())
    long = cells.select(
        "taxi_type", "s", "c", "n", "mx", F.expr(f"stack({len(GRAINS)}, {pairs}) as (grain, bucket)")
    )
    return long.groupBy("taxi_type", "grain", "bucket").agg(
        F.sum("s").alias("total_dec"),
        F.sum("c").alias("co2_count"),
        F.sum("n").alias("trip_count"),
        F.max("mx").alias("max_kgs"),
    )


def extremes_by_average(enriched: DataFrame) -> DataFrame:
    """Per fleet and grain, heaviest and lightest bucket by mean CO2 per trip."""
    g = grain_totals(enriched).withColumn(
        "mean", (F.col("total_dec") / F.col("co2_count")).cast("double")
    )
    e = extremes(g, "bucket", "mean", group=("taxi_type", "grain"))
    return e.select(
        "taxi_type",
        "grain",
        F.col("heaviest_bucket").alias("heaviest_bucket"),
        F.col("heaviest_value").alias("heaviest_mean"),
        F.col("lightest_bucket").alias("lightest_bucket"),
        F.col("lightest_value").alias("lightest_mean"),
    )


# Words used in report labels for each grain.
_GRAIN_WORDS = {"hour": "hour", "weekday": "weekday", "week": "week", "month": "month"}


def _label(finding: Column, fleet: Column, grain: Column, shown: Column, kgs: Column) -> Column:
    direction = F.when(finding.startswith("heaviest"), F.lit("highest")).otherwise(F.lit("lowest"))
    word = F.coalesce(*[F.when(grain == g, F.lit(w)) for g, w in _GRAIN_WORDS.items()])
    amount = F.concat(kgs.try_cast("decimal(38,6)").cast("string"), F.lit(" kg CO2"))
    extreme = F.format_string("%s fleet, %s total of any %s: %s with %s", fleet, direction, word, shown, amount)
    largest = F.format_string("%s fleet, trip with the highest emissions: %s", fleet, amount)
    return F.when(finding == "largest_trip", largest).otherwise(extreme)


def emissions_report(enriched: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Nine findings per fleet from one pass over the enriched trips.

    ``largest_trip``, then ``heaviest_`` and ``lightest_`` hour, weekday, week
    and month by exact total CO2, each with its bucket number, the weekday or
    month name where one exists, the value and a readable label. A listed
    fleet without enriched trips gets a single ``no_data`` row.
    """
    spark = enriched.sparkSession
    g = grain_totals(enriched).withColumn("total", F.col("total_dec").cast("double"))
    hb, hv = heaviest("bucket", "total")
    lb, lv = lightest("bucket", "total")
    per_grain = g.groupBy("taxi_type", "grain").agg(
        hb.alias("hb"), hv.alias("hv"), lb.alias("lb"), lv.alias("lv"), F.max("max_kgs").alias("largest")
    )
    # Every finding comes out of this one chain: each (fleet, grain) row yields
    # its heaviest and lightest bucket, and the hour row also the largest trip.
    finding = F.explode(
        F.array(
            F.struct(F.concat(F.lit("heaviest_"), F.col("grain")).alias("finding"), F.col("grain").alias("grain"),
                     F.col("hb").alias("bucket"), F.col("hv").alias("kgs")),
            F.struct(F.concat(F.lit("lightest_"), F.col("grain")).alias("finding"), F.col("grain").alias("grain"),
                     F.col("lb").alias("bucket"), F.col("lv").alias("kgs")),
            F.when(
                F.col("grain") == "hour",
                F.struct(F.lit("largest_trip").alias("finding"), F.lit(None).cast("string").alias("grain"),
                         F.lit(None).cast("long").alias("bucket"), F.col("largest").alias("kgs")),
            ),
        )
    ).alias("f")
    rows = (
        per_grain.select("taxi_type", finding)
        .filter(F.col("f").isNotNull())
        .select("taxi_type", "f.finding", "f.grain", "f.bucket", "f.kgs")
    )
    name = (
        F.when(F.col("grain") == "weekday", day_name("bucket"))
        .when(F.col("grain") == "month", month_name("bucket"))
    )
    shown = F.coalesce(name, F.col("bucket").cast("string"))
    rows = rows.select(
        "taxi_type",
        "finding",
        F.col("bucket").cast("long").alias("bucket"),
        name.alias("name"),
        F.col("kgs").alias("trip_co2_kgs"),
        _label(F.col("finding"), F.col("taxi_type"), F.col("grain"), shown, F.col("kgs")).alias("label"),
    )
    listed = spark.createDataFrame([(f.lower(),) for f in fleets], "taxi_type string")
    # At most nine findings per fleet: the report rows are the broadcast side.
    out = listed.join(F.broadcast(rows), "taxi_type", "left")
    return out.select(
        "taxi_type",
        F.coalesce(F.col("finding"), F.lit("no_data")).alias("finding"),
        "bucket",
        "name",
        "trip_co2_kgs",
        F.coalesce(F.col("label"), F.format_string("%s fleet has no enriched trips", F.col("taxi_type"))).alias("label"),
    )


def monthly_co2_series(enriched: DataFrame) -> DataFrame:
    """CO2 per fleet and month of year, in fleet and month order."""
    t = enriched.groupBy("taxi_type", "month_of_year").agg(F.sum(exact_kgs()).cast("double").alias("trip_co2_kgs"))
    return t.orderBy("taxi_type", "month_of_year")
