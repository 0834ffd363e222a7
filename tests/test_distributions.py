"""Percentiles, sketches, clipping, sampling and models against brute force or stated bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import distribution as dist
from cabcarbon.plans import analytics, inputs, quality
from cabcarbon.schema import TRIP_KEY


def nearest_rank(values, p):
    v = np.sort(np.asarray(values))
    return float(v[max(1, math.ceil(len(v) * p / 100)) - 1])


def _values_df(spark, groups):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "g string, value double")


def test_exact_percentiles_match_brute_force_with_a_hot_value(spark):
    rng = random.Random(5)
    groups = {
        "a": [rng.gauss(10, 3) for _ in range(3000)] + [7.0] * 2000,  # one value holds 40% of rows
        "b": [rng.expovariate(0.2) for _ in range(1500)],
        "c": [42.0],
        "d": [1.0, 2.0],
    }
    got = {r["g"]: r for r in dist.exact_percentiles(_values_df(spark, groups), ["g"], [50, 90, 99], buckets=7).collect()}
    for g, xs in groups.items():
        for p in (50, 90, 99):
            assert got[g][f"p{p}"] == pytest.approx(nearest_rank(xs, p)), (g, p)
        assert got[g]["n"] == len(xs) and got[g]["max"] == pytest.approx(max(xs))


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    vals = dist.measures_long(inputs.enriched(spark, sf001, years=None))
    approx = dist.approx_quantiles(vals, ["taxi_type", "measure"], [50, 90, 99]).collect()
    for r in approx:
        xs = np.sort(np.array([v[0] for v in vals.filter(
            (F.col("taxi_type") == r["taxi_type"]) & (F.col("measure") == r["measure"])).select("value").collect()]))
        n = len(xs)
        for p in (50, 90, 99):
            v = r[f"p{p}"]
            lo, hi = np.searchsorted(xs, v, "left") + 1, np.searchsorted(xs, v, "right")
            target = max(1, math.ceil(n * p / 100))
            assert v in xs
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["taxi_type"], r["measure"], p)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    est = {r["source_file"]: r["est_distinct_trips"] for r in quality.approx_distinct_trips(spark, sf001).collect()}
    raw = inputs.raw(spark, sf001, years=None)
    exact = {r[0]: r[1] for r in raw.groupBy("source_file").agg(
        F.count_distinct(F.xxhash64(*TRIP_KEY))).collect()}
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, f
    pairs = quality.approx_distinct_zone_pairs(spark, sf001).collect()
    raw_z = inputs.raw(spark, sf001, years=None, extra_columns=("pu_location_id", "do_location_id"))
    exact_pairs = {
        (r[0], r[1], r[2]): r[3]
        for r in raw_z.groupBy("taxi_type", F.year("pickup_ts"), F.month("pickup_ts"))
        .agg(F.count_distinct("pu_location_id", "do_location_id")).collect()
    }
    for r in pairs:
        n = exact_pairs[(r["taxi_type"], r["pickup_year"], r["pickup_month"])]
        assert abs(r["distinct_pairs"] - n) <= 0.05 * n


def test_heavy_hitters_report_every_zone_over_one_percent(spark, sf001):
    got = {(r["taxi_type"], r["pu_location_id"]): r["est_trips"] for r in quality.approx_heavy_hitter_zones(spark, sf001).collect()}
    raw = inputs.raw(spark, sf001, years=None, extra_columns=("pu_location_id",))
    counts = raw.groupBy("taxi_type", "pu_location_id").count().collect()
    totals = {r[0]: r[1] for r in raw.groupBy("taxi_type").count().collect()}
    for fleet, zone, c in counts:
        n = totals[fleet]
        if c >= 0.01 * n:
            assert (fleet, zone) in got
        if c < 0.009 * n:
            assert (fleet, zone) not in got
        if (fleet, zone) in got:
            assert abs(got[(fleet, zone)] - c) <= 0.001 * n


def test_heavy_hitters_with_tiny_capacity_keep_the_error_bound(spark):
    rng = random.Random(3)
    # Made-up item stream: one item with 30% of rows, a long tail of rare ones.
    items = [1] * 3000 + [2] * 600 + [rng.randrange(100, 5000) for _ in range(6400)]
    rng.shuffle(items)
    df = spark.createDataFrame([("x", i) for i in items], "g string, item long").repartition(5)
    got = {r["item"]: r["est"] for r in dist.heavy_hitters(df, "g", "item", min_share=0.05, tracked=64).collect()}
    assert 1 in got and 2 in got
    assert abs(got[1] - 3000) <= 4 * 10_000 / 64


def test_measure_without_values_has_a_row(spark):
    trips = spark.createDataFrame([("green", 1.0, None), ("green", 3.0, float("nan")), ("yellow", 2.0, 5.0)], "taxi_type string, avg_mph double, trip_co2_kgs double")
    got = {tuple(r) for r in dist.approx_measures(trips, [50]).collect()}
    assert got == {("green", "avg_mph", 2, 1.0), ("green", "trip_co2_kgs", 0, None), ("yellow", "avg_mph", 1, 2.0), ("yellow", "trip_co2_kgs", 1, 5.0)}


def sigma_clip_brute(xs, k=3.0, rounds=50):
    kept = np.asarray(xs, dtype=float)
    dropped_rounds = 0
    for _ in range(rounds):
        m, s = kept.mean(), kept.std()
        nxt = kept[np.abs(kept - m) <= k * s]
        if len(nxt) == len(kept):
            return dropped_rounds, len(kept), m, s
        dropped_rounds += 1
        kept = nxt
    return dropped_rounds, len(kept), kept.mean(), kept.std()


def test_sigma_clip_matches_brute_force(spark):
    rng = random.Random(9)
    groups = {
        "a": [rng.gauss(5, 1) for _ in range(2000)] + [60.0, 80.0, -40.0, 25.0],
        "b": [rng.lognormvariate(0, 1) for _ in range(1500)],
        "c": [3.0, 3.0, 3.0],
    }
    got = {r["g"]: r for r in dist.sigma_clip(_values_df(spark, groups), group="g").collect()}
    for g, xs in groups.items():
        rounds, n, m, s = sigma_clip_brute(xs)
        assert got[g]["rounds"] == rounds and got[g]["n_kept"] == n, g
        assert got[g]["clipped_mean"] == pytest.approx(m) and got[g]["clipped_std"] == pytest.approx(s, abs=1e-9)
        assert got[g]["low"] == pytest.approx(m - 3 * s, abs=1e-9) and got[g]["high"] == pytest.approx(m + 3 * s, abs=1e-9)


def test_histogram_bins_match_floor_division(spark, sf0001):
    hist = {(r["taxi_type"], r["bin"]): r["trip_count"] for r in analytics.trip_co2_histogram(spark, sf0001).collect()}
    e = inputs.enriched(spark, sf0001).select("taxi_type", "trip_co2_kgs").collect()
    want: dict = {}
    for fleet, x in e:
        if x is not None and not math.isnan(x):
            key = (fleet, math.floor(x / 0.5))
            want[key] = want.get(key, 0) + 1
    assert hist == want


def test_full_sample_gives_exact_totals(spark, sf0001):
    est = analytics.sampled_monthly_co2_estimate(spark, sf0001, fraction=1.0).collect()
    exact = {(r["taxi_type"], r["pickup_year"], r["month_of_year"]): r for r in analytics.fleet_month_summary(spark, sf0001).collect()}
    for r in est:
        x = exact[(r["taxi_type"], r["pickup_year"], r["month_of_year"])]
        assert r["est_trip_count"] == x["trip_count"]
        assert r["est_co2_kgs"] == pytest.approx(x["trip_co2_kgs"])
