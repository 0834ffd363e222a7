"""Cleaning rules, deduplication and the audits built on them.

One ordered rule list drives the filter, the violation audit, the rejection
quarantine and the step-by-step funnel, so the four can never disagree.

A rule *removes* a row only when its test is true. A test that meets a NULL is
not true, so the row stays (as a SQL ``DELETE ... WHERE`` would leave it). The
keep-side predicates are written as ``c IS NULL OR c <op> v`` so that Catalyst
can push them into the Parquet scan.

Deduplication is the one shuffle of full trip rows. Because every rule reads
only columns of the trip key, filtering first and deduplicating second gives
the same rows as the other order, and shuffles less. Partial aggregation
collapses copies inside each map task before the shuffle, so even a single
trip repeated across a third of the input sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions import duration_seconds
from cabcarbon.schema import DEFAULT_FLEETS, RAW_TRIP_COLUMNS, TRIP_KEY

MAX_TRIP_MILES = 100.0
MAX_TRIP_SECONDS = 86_400.0


@dataclass(frozen=True)
class Rule:
    """A cleaning rule: ``breaks`` is true for rows the rule removes."""

    name: str
    breaks: Callable[[], Column]
    keeps: Callable[[], Column]


def _pax() -> Column:
    return F.col("passenger_count")


def _miles() -> Column:
    return F.col("trip_distance")


# Cleaning rules in the order they are applied and reported.
CLEANING_RULES: tuple[Rule, ...] = (
    Rule("zero_passengers", lambda: _pax() == 0, lambda: _pax().isNull() | (_pax() != 0)),
    Rule("zero_distance", lambda: _miles() == 0, lambda: _miles().isNull() | (_miles() != 0)),
    # NaN compares greater than every number, so a NaN distance breaks this rule.
    Rule("over_100_miles", lambda: _miles() > MAX_TRIP_MILES, lambda: _miles().isNull() | (_miles() <= MAX_TRIP_MILES)),
    Rule(
        "over_24_hours",
        lambda: duration_seconds() > MAX_TRIP_SECONDS,
        lambda: duration_seconds().isNull() | (duration_seconds() <= MAX_TRIP_SECONDS),
    ),
)


def keep_clean(df: DataFrame) -> DataFrame:
    """Rows breaking no cleaning rule (one fused filter)."""
    cond = None
    for rule in CLEANING_RULES:
        cond = rule.keeps() if cond is None else cond & rule.keeps()
    return df.filter(cond)


def _first_monthly_file() -> Column:
    """The earliest of a fleet's monthly files, found by its month as a number.

    Spark hashes groups whose aggregates are numbers, but sorts all rows where
    one is a string.
    """
    month = F.min(F.replace(F.substring("source_file", -15, 7), F.lit("-"), F.lit("")).cast("int")).cast("string")
    return F.concat("taxi_type", F.lit("_tripdata_"), F.substring(month, 1, 4), F.lit("-"), F.substring(month, 5, 2), F.lit(".parquet"))


def dedupe_trips(df: DataFrame, extra_key: Sequence[str] = (), monthly_files: bool = False) -> DataFrame:
    """One row per group of rows equal on the trip key (NULLs equal).

    ``source_file`` is the smallest of the group's files, so the result does
    not depend on arrival order; other non-key columns come from any row. With
    ``monthly_files`` every ``source_file`` has to be named as the fleets'
    monthly files are, which saves sorting the trips.
    """
    key = [*TRIP_KEY, *extra_key]
    file = _first_monthly_file() if monthly_files else F.min("source_file")
    others = [c for c in df.columns if c not in key]
    aggs = [(file if c == "source_file" else F.first(c)).alias(c) for c in others]
    if not aggs:
        return df.dropDuplicates(key)
    return df.groupBy(*key).agg(*aggs).select(*df.columns)


def clean_trips(df: DataFrame, dedupe: bool = True, extra_key: Sequence[str] = (), monthly_files: bool = False) -> DataFrame:
    """Apply the cleaning rules and, by default, deduplicate.

    ``dedupe=False`` keeps repeated trips, as rule filters alone do.
    ``extra_key`` adds columns that must also agree for rows to be copies.
    ``monthly_files`` is as in ``dedupe_trips``. Cleaning its own output
    changes nothing.
    """
    kept = keep_clean(df)
    return dedupe_trips(kept, extra_key, monthly_files) if dedupe else kept


def violation_counts(trips: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet, rows breaking each rule; a row may count under several.

    Every listed fleet gets a row, with zeros when it has no trips. The counts
    come from one aggregation; the fleet list is joined on the small result.
    """
    aggs = [F.count_if(rule.breaks()).alias(rule.name) for rule in CLEANING_RULES]
    counts = trips.groupBy("taxi_type").agg(*aggs)
    return _per_fleet(trips, counts, fleets, [r.name for r in CLEANING_RULES])


def count_duplicates(trips: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Per fleet, rows, distinct trips and the surplus copies among them."""
    groups = trips.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("copies"))
    counts = groups.groupBy("taxi_type").agg(
        F.sum("copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
    return _per_fleet(trips, counts, fleets, ["total_rows", "distinct_rows", "duplicate_rows"])


def _per_fleet(trips: DataFrame, counts: DataFrame, fleets: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    spark = trips.sparkSession
    names = spark.createDataFrame([(f.lower(),) for f in fleets], "taxi_type string")
    # One count row per fleet: the counts are the broadcast side.
    out = names.join(F.broadcast(counts), "taxi_type", "left")
    return out.select(
        "taxi_type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in value_columns]
    )


def rejection_reason(positive_duration_rule: bool = True) -> Column:
    """The first rule (after deduplication) that drops a row, or NULL."""
    expr = None
    for rule in CLEANING_RULES:
        test = F.coalesce(rule.breaks(), F.lit(False))
        expr = F.when(test, F.lit(rule.name)) if expr is None else expr.when(test, F.lit(rule.name))
    if positive_duration_rule:
        secs = duration_seconds()
        expr = expr.when(secs.isNull() | (secs <= 0), F.lit("non_positive_duration"))
    return expr


def mark_copies(raw: DataFrame) -> DataFrame:
    """Adds ``is_copy``: true for every row but one of each group of copies.

    Each row gets an id; the kept row of a group is the one with the smallest
    ``(source_file, id)``. The keeper is found by an aggregation (partially
    aggregated before its shuffle) and joined back on the trip key, a join
    whose skewed keys adaptive execution splits, so even a trip repeated over
    a large share of the input is never gathered into one task. ``raw``
    should be a stored table, so that ids are stable if a task is re-run.
    """
    with_id = raw.withColumn("_row_id", F.monotonically_increasing_id())
    keepers = with_id.groupBy(*TRIP_KEY).agg(
        F.min(F.struct(F.col("source_file"), F.col("_row_id"))).getField("_row_id").alias("_keep_id")
    )
    keepers = keepers.select(*[F.col(c).alias(f"_k_{c}") for c in TRIP_KEY], "_keep_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in TRIP_KEY]
    joined = with_id.join(keepers, cond, "inner").drop(*[f"_k_{c}" for c in TRIP_KEY])
    return joined.withColumn("is_copy", F.col("_row_id") != F.col("_keep_id")).drop("_row_id", "_keep_id")


def tag_rejections(raw: DataFrame, fleet_has_factor: DataFrame) -> DataFrame:
    """Raw rows tagged with the first rule that drops them (NULL if kept).

    Order: duplicate, the cleaning rules, non-positive duration, no factor.
    ``fleet_has_factor`` lists ``(taxi_type, has_factor)`` for the fleets;
    it holds one row per fleet and is broadcast.
    """
    marked = mark_copies(raw)
    tagged = marked.join(F.broadcast(fleet_has_factor), "taxi_type", "left")
    reason = F.coalesce(
        F.when(F.col("is_copy"), F.lit("duplicate")),
        rejection_reason(),
        F.when(~F.coalesce(F.col("has_factor"), F.lit(False)), F.lit("no_factor")),
    )
    return tagged.withColumn("reason", reason).drop("is_copy", "has_factor")


def rejected_trips(raw: DataFrame, fleet_has_factor: DataFrame) -> DataFrame:
    """Every raw row that cleaning or enrichment drops, with its reason."""
    return tag_rejections(raw, fleet_has_factor).filter(F.col("reason").isNotNull()).select(*RAW_TRIP_COLUMNS, "reason")


# Steps of the cleaning funnel in order, with the rule or stage each applies.
FUNNEL_STEPS: tuple[str, ...] = (
    "raw",
    "deduplicated",
    "zero_passengers",
    "zero_distance",
    "over_100_miles",
    "over_24_hours",
    "positive_duration",
    "factor_join",
)


def cleaning_funnel(raw: DataFrame, factor_multiplicity: DataFrame, fleets: Sequence[str] = DEFAULT_FLEETS) -> DataFrame:
    """Rows left per fleet after each step, from one pass over distinct trips.

    Each distinct trip is classified once by the first step that removes it;
    counts per step then follow from running sums over the small per-fleet
    result. ``factor_multiplicity`` holds ``(taxi_type, factor_rows)``: how
    many lookup rows match each fleet, which scales the last step.
    """
    spark = raw.sparkSession
    distinct = raw.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("copies"))
    first_drop = F.coalesce(rejection_reason(), F.lit("kept"))
    dropped = distinct.groupBy("taxi_type").agg(
        F.sum("copies").alias("n"),
        F.count(F.lit(1)).alias("distinct_n"),
        *[F.count_if(first_drop == F.lit(r.name)).alias(r.name) for r in CLEANING_RULES],
        F.count_if(first_drop == F.lit("non_positive_duration")).alias("positive_duration"),
    )
    steps = spark.createDataFrame(
        [(f.lower(), i, s) for f in fleets for i, s in enumerate(FUNNEL_STEPS)],
        "taxi_type string, step_order int, step string",
    )
    per_fleet = (
        steps.select("taxi_type").distinct()
        .join(dropped, "taxi_type", "left")
        .join(factor_multiplicity, "taxi_type", "left")
        .fillna(0)
    )
    left = {
        "raw": F.col("n"),
        "deduplicated": F.col("distinct_n"),
    }
    running = F.col("distinct_n")
    for rule in CLEANING_RULES:
        running = running - F.col(rule.name)
        left[rule.name] = running
    running = running - F.col("positive_duration")
    left["positive_duration"] = running
    left["factor_join"] = running * F.col("factor_rows")
    case = None
    for name, value in left.items():
        case = F.when(F.col("step") == name, value) if case is None else case.when(F.col("step") == name, value)
    out = steps.join(per_fleet, "taxi_type", "left").withColumn("rows_left", case.cast("long"))
    from pyspark.sql import Window

    w = Window.partitionBy("taxi_type").orderBy("step_order")
    prev = F.lag("rows_left").over(w)
    return out.select(
        "taxi_type",
        "step_order",
        "step",
        "rows_left",
        F.coalesce(prev - F.col("rows_left"), F.lit(0)).cast("long").alias("rows_removed"),
    )


def cross_file_duplicates(trips: DataFrame) -> DataFrame:
    """Trips recorded more than once: copies, files and first and last file."""
    return (
        trips.groupBy(*TRIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(F.col("copies") >= 2)
    )
