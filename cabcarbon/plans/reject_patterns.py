"""What rejected trips have in common, to trace bad records to their source."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.operators.cleaning import rejection_reason
from cabcarbon.plans import inputs
from cabcarbon.plans.analytics import Years
from cabcarbon.schema import DEFAULT_FLEETS

#: Attributes of a pattern in the order in which it lists them.
ATTRIBUTES = ("hour_of_day", "payment_type", "pu_location_id", "ratecode_id", "store_and_fwd_flag", "vendor_id")


def _written(name: str, number: bool) -> Column:
    """``name=value``; the name alone for NULL and NaN."""
    value = F.col(name).cast("double")
    whole = F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(value.cast("string"))
    text = F.when(~F.isnan(value), whole) if number else F.col(name)
    return F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), text), F.lit("")))


def frequent_patterns(trips: DataFrame, least_share: float = 0.02) -> DataFrame:
    """Sets of attribute values that at least ``least_share`` of a fleet's rejected rows have.

    ``trips`` has taxi_type, ``ATTRIBUTES`` and a boolean ``rejected``. Rows
    with the same attributes are counted first. Only a value frequent among
    rejected rows can be part of a frequent pattern, so patterns are made of
    these alone; a value that isn't frequent takes no part in its row.
    """
    counts = [F.sum("rejected_count").alias("rejected_count"), F.sum("raw_count").alias("raw_count")]
    numbers = {f.name for f in trips.schema if f.dataType.typeName() != "string"}
    items = F.array(*[_written(a, a in numbers) for a in ATTRIBUTES])
    rows = trips.groupBy("taxi_type", items.alias("items")).agg(F.count_if("rejected").alias("rejected_count"), F.count(F.lit(1)).alias("raw_count"))
    fleets = rows.groupBy("taxi_type").agg(F.sum("rejected_count").alias("fleet_rejected"), F.sum("raw_count").alias("fleet_raw"))
    enough = (F.col("rejected_count") > 0) & (F.col("rejected_count") >= least_share * F.col("fleet_rejected"))
    single = rows.select("taxi_type", F.explode("items").alias("item"), "rejected_count", "raw_count").groupBy("taxi_type", "item").agg(*counts)
    # At most 1 / least_share values of each attribute are frequent, so this is one small row per fleet
    # and can be sent to every task.
    frequent = single.join(F.broadcast(fleets), "taxi_type").filter(enough).groupBy("taxi_type").agg(F.collect_list("item").alias("frequent"))
    rows = rows.join(F.broadcast(frequent), "taxi_type").withColumn("items", F.filter("items", lambda i: F.array_contains("frequent", i)))
    rows = rows.groupBy("taxi_type", "items").agg(*counts)
    sets = [c for n in range(1, len(ATTRIBUTES) + 1) for c in combinations(range(len(ATTRIBUTES)), n)]
    # Of a row with k items only sets of the first k places exist.
    chosen = F.filter(F.array(*[F.array(*map(F.lit, c)) for c in sets]), lambda c: F.element_at(c, -1) < F.size("items"))
    pattern = F.array_join(F.transform("choice", lambda i: F.get("items", i)), ", ")
    found = rows.withColumn("choice", F.explode(chosen)).groupBy("taxi_type", pattern.alias("pattern")).agg(*counts)
    lift = (F.col("rejected_count") / F.col("raw_count")) / (F.col("fleet_rejected") / F.col("fleet_raw"))
    return found.join(F.broadcast(fleets), "taxi_type").filter(enough).select("taxi_type", "pattern", "rejected_count", "raw_count", lift.alias("lift"))


def rejected_trip_patterns(
    spark: SparkSession, data_dir: str, fleets: Sequence[str] = DEFAULT_FLEETS, years: Years = None, least_share: float = 0.02
) -> DataFrame:
    """Patterns among the raw trips that break a cleaning rule or have no positive duration."""
    parts = []
    for fleet in fleets:
        # Fleets store some attributes in different types, so each is read by itself.
        raw = inputs.raw(spark, data_dir, [fleet], years, ("payment_type", "pu_location_id", "ratecode_id", "store_and_fwd_flag"))
        trips = raw.withColumns({"hour_of_day": F.hour("pickup_ts"), "rejected": rejection_reason().isNotNull()})
        parts.append(trips.select("taxi_type", "rejected", *[F.col(a).cast("double") if a in ("payment_type", "ratecode_id") else F.col(a) for a in ATTRIBUTES]))
    trips = parts[0]
    for p in parts[1:]:
        trips = trips.unionByName(p)
    return frequent_patterns(trips, least_share)
