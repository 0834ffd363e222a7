"""Distributions of trip values: percentiles, histograms, clipping, sketches.

Exact nearest-rank percentiles are computed without gathering a group into
one task: distinct values are cut into value ranges per group, ranked within
each range, and offset by the counts of the lower ranges (see
``exact_percentiles``). A single hot value is one row after the first step,
so skew cannot concentrate work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES: tuple[str, ...] = ("avg_mph", "trip_co2_kgs")


def measures_long(enriched: DataFrame, measures: Sequence[str] = MEASURES, group: Sequence[str] = ("taxi_type",)) -> DataFrame:
    """``(group..., measure, value)`` rows, NULL and NaN values left out."""
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in measures)
    long = enriched.select(*group, F.expr(f"stack({len(measures)}, {pairs}) as (measure, value)"))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_percentiles(
    values: DataFrame,
    group: Sequence[str],
    percents: Sequence[float],
    value: str = "value",
    buckets: int | None = None,
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Returns one row per group with ``n``, ``max`` and one column ``p<percent>``
    per percent (``p50``, ``p90`` ...).

    1. Values are collapsed to ``(group, value, cnt)``: a value repeated over a
       large share of rows becomes one row.
    2. Each group's distinct values are cut into ``buckets`` ranges at bounds
       taken from a quantile sketch. The bounds are computed once and kept as
       a small literal table (groups x buckets), broadcast to every step, so
       that is meant for a modest number of groups.
    3. Counts per (group, bucket) give each bucket's offset, the number of
       values in lower buckets (a window over that small table).
    4. A running count within each (group, bucket), ordered by value, plus
       the offset is each value's cumulative rank; the value whose range of
       ranks holds ceil(p n) is the percentile. Buckets spread the sort over
       ``groups x buckets`` tasks, so no group is sorted in one task.
    """
    spark = values.sparkSession
    group = list(group)
    nb = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("cnt"))
    fracs = [i / nb for i in range(1, nb)]
    sketch = counted.groupBy(*group).agg(
        F.sum("cnt").alias("n"),
        F.max(value).alias("max"),
        (F.percentile_approx(value, fracs, 10 * nb) if fracs else F.array().cast("array<double>")).alias("bounds"),
    )
    # A quantile sketch depends on the order partial sketches merge in, so the
    # bounds are computed once and reused as a literal table: every later step
    # must bucket each value the same way. Size: groups x buckets.
    bounds = spark.createDataFrame(sketch.collect(), sketch.schema)
    # Bucket = how many bounds lie at or below the value (0 .. nb-1).
    bucketed = counted.join(F.broadcast(bounds), group).withColumn(
        "bucket", F.size(F.filter("bounds", lambda b: b <= F.col(value)))
    )
    per_bucket = bucketed.groupBy(*group, "bucket").agg(F.sum("cnt").alias("bucket_cnt"))
    w = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, "bucket", F.coalesce(F.sum("bucket_cnt").over(w), F.lit(0)).alias("offset"))
    wl = Window.partitionBy(*group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = bucketed.join(offsets, [*group, "bucket"]).withColumn("upto", F.col("offset") + F.sum("cnt").over(wl))
    cols = []
    for p in percents:
        rank = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(p) / F.lit(100)))
        hit = (F.col("upto") >= rank) & (F.col("upto") - F.col("cnt") < rank)
        cols.append(F.max(F.when(hit, F.col(value))).alias(f"p{_pct_name(p)}"))
    return cum.groupBy(*group).agg(F.first("n").alias("n"), F.first("max").alias("max"), *cols)


def _pct_name(p: float) -> str:
    return str(int(p)) if float(p).is_integer() else str(p).replace(".", "_")


def speed_percentiles(enriched: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 and max of speed and CO2 per fleet and measure.

    Every fleet with enriched trips gets a row per measure; ``n`` is 0 and the
    rest NULL when a measure has no finite values.
    """
    spark = enriched.sparkSession
    vals = measures_long(enriched)
    pct = exact_percentiles(vals, ["taxi_type", "measure"], [50, 90, 99])
    measures = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    fleets = enriched.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("_n")).select("taxi_type")
    grid = fleets.crossJoin(F.broadcast(measures))
    out = grid.join(pct, ["taxi_type", "measure"], "left")
    return out.select(
        "taxi_type", "measure", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "p50", "p90", "p99", "max"
    )


def approx_quantiles(
    values: DataFrame, group: Sequence[str], percents: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles per group from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group and task, merged
    after the shuffle; with ``accuracy`` a, each returned value is an actual
    input value whose rank is within n / a of the exact rank.
    """
    fracs = [p / 100 for p in percents]
    agg = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", fracs, accuracy).alias("q")
    )
    return agg.select(*group, F.col("n").cast("long"), *[F.col("q")[i].alias(f"p{_pct_name(p)}") for i, p in enumerate(percents)])


def approx_measures(enriched: DataFrame, percents: Sequence[float], measures: Sequence[str] = MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every measure per fleet, as ``approx_quantiles`` gives them.

    One aggregation finds them side by side, so a fleet also has a row for a
    measure without values: ``n`` is 0 there and the percentiles are NULL.
    """
    value = {m: F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double")) for m in measures}
    found = enriched.groupBy("taxi_type").agg(*[
        F.struct(F.lit(m).alias("measure"), F.count(v).alias("n"), F.percentile_approx(v, [p / 100 for p in percents], accuracy).alias("q")).alias(m)
        for m, v in value.items()
    ])
    rows = found.select("taxi_type", F.explode(F.array(*measures)).alias("m"))
    return rows.select("taxi_type", "m.measure", "m.n", *[F.col("m.q")[i].alias(f"p{_pct_name(p)}") for i, p in enumerate(percents)])


def trip_co2_histogram(enriched: DataFrame, width: float = 0.5) -> DataFrame:
    """Trips per fleet and CO2 bin of ``width`` kg; bin = floor(x / width)."""
    x = F.col("trip_co2_kgs")
    b = F.floor(x / F.lit(width)).cast("long")
    return (
        enriched.filter(x.isNotNull() & ~F.isnan(x))
        .groupBy("taxi_type", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select("taxi_type", "bin", (F.col("bin") * F.lit(width)).alias("bin_low"), "trip_count")
    )


def sigma_clip(values: DataFrame, group: str = "taxi_type", sigmas: float = 3.0, max_rounds: int = 50) -> DataFrame:
    """Iterative sigma clipping per group; returns the final statistics.

    Round r computes the mean m and population standard deviation s of the
    values kept so far and keeps those with ``|x - m| <= sigmas * s``. Since
    each cut is an interval, the kept set is always the values inside the
    intersection of the cuts, so a round only carries two bounds per group.
    Clipping stops for a group when a round drops nothing, or after
    ``max_rounds``.

    Values are collapsed to ``(group, value, count)`` and cached, so a round is
    two small aggregations over that compact table; only per-group statistics
    (a few numbers per group) reach the driver between rounds.
    """
    spark = values.sparkSession
    compact = values.groupBy(group, "value").agg(F.count(F.lit(1)).alias("cnt")).persist()
    try:
        groups = [r[group] for r in compact.select(group).distinct().collect()]
        lo = {g: -math.inf for g in groups}
        hi = {g: math.inf for g in groups}
        prev_n: dict = {}
        last: dict = {}
        rounds = {g: 0 for g in groups}
        active = set(groups)
        for r in range(1, max_rounds + 2):
            if not active:
                break
            stats = _kept_stats(compact, group, {g: (lo[g], hi[g]) for g in active})
            for g in list(active):
                n, m, sd = stats[g]
                if g in prev_n and n == prev_n[g]:
                    # The previous round dropped nothing: its statistics are final.
                    rounds[g] = r - 2
                    active.discard(g)
                    continue
                if r == max_rounds + 1:
                    # Every round dropped something: report the final kept set.
                    rounds[g] = max_rounds
                    last[g] = (n, m, sd, last[g][3], last[g][4])
                    active.discard(g)
                    continue
                prev_n[g] = n
                last[g] = (n, m, sd, m - sigmas * sd, m + sigmas * sd)
                lo[g] = max(lo[g], m - sigmas * sd)
                hi[g] = min(hi[g], m + sigmas * sd)
        rows = [
            (g, int(rounds[g]), int(n), float(m), float(sd), float(low), float(high))
            for g, (n, m, sd, low, high) in last.items()
        ]
        return spark.createDataFrame(
            rows,
            f"{group} string, rounds int, n_kept bigint, clipped_mean double, clipped_std double, low double, high double",
        )
    finally:
        compact.unpersist()


def _kept_stats(compact: DataFrame, group: str, bounds: dict) -> dict:
    """Count, mean and population std of values within each group's bounds (two passes)."""
    spark = compact.sparkSession
    b_df = spark.createDataFrame(
        [(g, float(lo), float(hi)) for g, (lo, hi) in bounds.items()], f"{group} string, lo double, hi double"
    )
    kept = compact.join(F.broadcast(b_df), group).filter((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    first = kept.groupBy(group).agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("m")
    )
    second = (
        kept.join(F.broadcast(first), group)
        .groupBy(group, "n", "m")
        .agg(F.sqrt(F.sum(F.col("cnt") * (F.col("value") - F.col("m")) ** 2) / F.col("n")).alias("s"))
    )
    return {r[group]: (r["n"], r["m"], r["s"]) for r in second.collect()}


def heavy_hitters(df: DataFrame, group: str, item: str, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, in one pass.

    A sketch of at most ``tracked`` items per group keeps the counts, exactly
    while there are fewer items, and otherwise to within some n / ``tracked``.
    Returns ``(group, item, est, n)``.
    """
    top = F.expr(f"approx_top_k({item}, {math.ceil(1 / min_share)}, {tracked})")
    found = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select(group, "n", F.explode("top").alias("top"))
    return found.select(group, F.col("top.item").alias(item), F.col("top.count").alias("est"), "n").filter(F.col("est") >= min_share * F.col("n"))


def sample_trips(enriched: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each trip kept independently with probability ``fraction``."""
    return enriched.sample(withReplacement=False, fraction=fraction, seed=seed)

