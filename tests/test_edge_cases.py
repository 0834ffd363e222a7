"""Cleaning, enrichment and report rules on hand-built trips at every boundary.

Each row below sits on one rule's edge (thresholds, NULLs, NaN, daylight-saving
gaps, ISO week boundaries, ties). ``outcome`` names the first step that
removes the row, or ``kept``.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import calendar_totals as ct
from cabcarbon.operators import cleaning as cl
from cabcarbon.operators.enrichment import emission_factor_check, enrich_trips
from cabcarbon.schema import LOOKUP_SCHEMA, RAW_TRIP_SCHEMA


def ts(s):
    return None if s is None else datetime.fromisoformat(s)


# (case, fleet, pickup, dropoff, passengers, miles, outcome, kg, mph, hour, dow, week, month)
EDGE_ROWS = [
    ("sunday", "yellow", "2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, "kept", 3.8, 20.0, 8, 0, 1, 1),
    ("exact copy", "yellow", "2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, "duplicate", None, None, None, None, None, None),
    ("copy in other fleet", "green", "2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, "kept", 3.5, 20.0, 8, 0, 1, 1),
    ("no passengers", "yellow", "2024-02-01 09:00:00", "2024-02-01 09:30:00", 0, 5.0, "zero_passengers", None, None, None, None, None, None),
    ("null passengers leap day", "yellow", "2024-02-29 00:00:00", "2024-02-29 00:15:00", None, 5.0, "kept", 1.9, 20.0, 0, 4, 9, 2),
    ("zero miles", "yellow", "2024-03-01 10:00:00", "2024-03-01 10:10:00", 1, 0.0, "zero_distance", None, None, None, None, None, None),
    ("breaks two rules", "green", "2024-03-02 10:00:00", "2024-03-02 10:10:00", 0, 0.0, "zero_passengers", None, None, None, None, None, None),
    ("dst gap", "yellow", "2024-03-10 02:30:00", "2024-03-10 03:15:00", 1, 9.0, "kept", 3.42, 12.0, 2, 0, 10, 3),
    ("exactly 100 miles", "yellow", "2024-04-06 23:00:00", "2024-04-07 01:00:00", 2, 100.0, "kept", 38.0, 50.0, 23, 6, 14, 4),
    ("just over 100", "yellow", "2024-04-08 12:00:00", "2024-04-08 14:00:00", 2, 100.01, "over_100_miles", None, None, None, None, None, None),
    ("nan miles", "yellow", "2024-04-09 12:00:00", "2024-04-09 13:00:00", 2, float("nan"), "over_100_miles", None, None, None, None, None, None),
    ("negative values", "yellow", "2024-05-01 12:00:00", "2024-05-01 12:30:00", -1, -2.0, "kept", -0.76, -4.0, 12, 3, 18, 5),
    ("null miles", "yellow", "2024-06-03 05:00:00", "2024-06-03 05:30:00", 1, None, "kept", None, None, 5, 1, 23, 6),
    ("exactly 24 h", "green", "2024-07-02 06:00:00", "2024-07-03 06:00:00", 1, 24.0, "kept", 8.4, 1.0, 6, 2, 27, 7),
    ("24 h and half a second", "green", "2024-07-04 06:00:00", "2024-07-05 06:00:00.500000", 1, 24.0, "over_24_hours", None, None, None, None, None, None),
    ("zero duration", "green", "2024-08-01 07:00:00", "2024-08-01 07:00:00", 1, 1.0, "non_positive_duration", None, None, None, None, None, None),
    ("negative duration", "green", "2024-11-03 01:50:00", "2024-11-03 01:10:00", 1, 4.0, "non_positive_duration", None, None, None, None, None, None),
    ("null drop-off", "green", "2024-11-04 07:00:00", None, 1, 1.0, "non_positive_duration", None, None, None, None, None, None),
    ("december in week 1", "green", "2024-12-30 18:00:00", "2024-12-30 18:30:00", 3, 6.0, "kept", 2.1, 12.0, 18, 1, 1, 12),
    ("stray year week 53", "green", "2021-01-01 18:00:00", "2021-01-01 18:30:00", 1, 4.0, "kept", 1.4, 8.0, 18, 5, 53, 1),
]

# Two-fleet factors for the edge cases: yellow 380 g/mile, green 350 g/mile.
FACTORS = [
    ("yellow_taxi", "gasoline", 25, 32, 380, 2018, None),
    ("green_taxi", "gasoline", 28, 36, 350, 2019, None),
    ("uber_x", "gasoline", 30, 38, 320, 2020, None),
]


def raw_df(spark, rows=EDGE_ROWS):
    data = [
        (fleet, 1, ts(p), ts(d), pax, miles, f"{fleet}_tripdata_2024-01.parquet")
        for (_, fleet, p, d, pax, miles, *_rest) in rows
    ]
    return spark.createDataFrame(data, RAW_TRIP_SCHEMA)


def lookup_df(spark, rows=FACTORS):
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_cleaning_keeps_and_removes_the_right_rows(zoned):
    cleaned = cl.clean_trips(raw_df(zoned)).collect()
    # 20 rows in: one exact copy and six rule breakers go, 13 stay (the three
    # non-positive durations leave only at enrichment).
    assert len(cleaned) == 13
    assert len(cl.clean_trips(raw_df(zoned), dedupe=False).collect()) == 14


def test_cleaning_twice_changes_nothing(zoned):
    once = cl.clean_trips(raw_df(zoned))
    twice = cl.clean_trips(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_enrichment_values(zoned):
    enriched = enrich_trips(cl.clean_trips(raw_df(zoned)), lookup_df(zoned)).collect()
    kept = [r for r in EDGE_ROWS if r[6] == "kept"]
    assert len(enriched) == len(kept) == 10
    by_key = {(r["taxi_type"], r["pickup_ts"]): r for r in enriched}
    for case, fleet, p, _, _, _, _, kg, mph, hour, dow, week, month in kept:
        row = by_key[(fleet, ts(p))]
        if kg is None:
            assert row["trip_co2_kgs"] is None and row["avg_mph"] is None, case
        else:
            assert math.isclose(row["trip_co2_kgs"], kg, rel_tol=1e-12), case
            assert math.isclose(row["avg_mph"], mph, rel_tol=1e-12), case
        assert (row["hour_of_day"], row["day_of_week"], row["week_of_year"], row["month_of_year"]) == (
            hour, dow, week, month
        ), case


def test_rejection_reasons_follow_rule_order(spark):
    has = spark.createDataFrame([("yellow", True), ("green", True)], "taxi_type string, has_factor boolean")
    rejected = cl.rejected_trips(raw_df(spark), has).collect()
    got = sorted((r["taxi_type"], str(r["pickup_ts"]), r["reason"]) for r in rejected)
    want = sorted(
        (fleet, str(ts(p)), outcome) for (_, fleet, p, _, _, _, outcome, *_r) in EDGE_ROWS if outcome != "kept"
    )
    assert got == want


def test_missing_factor_rejects_a_whole_fleet(spark):
    has = spark.createDataFrame([("yellow", True), ("green", False)], "taxi_type string, has_factor boolean")
    reasons = {r["reason"] for r in cl.rejected_trips(raw_df(spark), has).collect() if r["taxi_type"] == "green"}
    assert "no_factor" in reasons


def test_report_ties_and_null_totals(spark):
    enriched = enrich_trips(cl.clean_trips(raw_df(spark)), lookup_df(spark))
    rep = {(r["taxi_type"], r["finding"]): r for r in ct.emissions_report(enriched).collect()}
    # Yellow hour 5 has only a NULL total, so hour 12 (-0.76 kg) is lightest.
    assert rep[("yellow", "lightest_hour")]["bucket"] == 12
    # Green hours 8 and 18 tie at 3.5 kg; the lower hour wins.
    assert rep[("green", "lightest_hour")]["bucket"] == 8
    assert rep[("yellow", "largest_trip")]["trip_co2_kgs"] == pytest.approx(38.0)
    assert rep[("yellow", "heaviest_weekday")]["name"] == "Saturday"
    assert all(r["label"] for r in rep.values())
    assert len(rep) == 18


def test_report_marks_fleet_without_trips(spark):
    only_yellow = [r for r in EDGE_ROWS if r[1] == "yellow"]
    enriched = enrich_trips(cl.clean_trips(raw_df(spark, only_yellow)), lookup_df(spark))
    rows = ct.emissions_report(enriched).filter(F.col("taxi_type") == "green").collect()
    assert len(rows) == 1 and rows[0]["finding"] == "no_data" and "no enriched trips" in rows[0]["label"]


def test_repeated_factor_repeats_trips_and_missing_factor_empties_fleet(spark):
    doubled = FACTORS + [("yellow_taxi", "gasoline", 25, 32, 380, 2018, None)]
    no_green = [f for f in FACTORS if f[0] != "green_taxi"]
    cleaned = cl.clean_trips(raw_df(spark))
    e2 = enrich_trips(cleaned, lookup_df(spark, doubled)).groupBy("taxi_type").count().collect()
    assert dict(map(tuple, e2))["yellow"] == 2 * 6
    e3 = enrich_trips(cleaned, lookup_df(spark, no_green)).select("taxi_type").distinct().collect()
    assert [r[0] for r in e3] == ["yellow"]


def test_factor_names_must_match_exactly(spark):
    # Made-up lookup rows: a case and white-space variant and a repeated entry.
    rows = [
        ("Yellow_Taxi ", "gasoline", 25, 32, 380, 2018, None),
        ("green_taxi", "gasoline", 28, 36, 350, 2019, None),
        ("green_taxi", "gasoline", 28, 36, 360, 2019, "revised"),
    ]
    check = {r["taxi_type"]: r for r in emission_factor_check(lookup_df(spark, rows)).collect()}
    assert check["yellow"]["status"] == "missing" and check["yellow"]["near_rows"] == 1
    assert check["green"]["status"] == "repeated" and check["green"]["distinct_factors"] == 2


def test_violation_counts_ignore_nulls_and_count_nan(spark):
    counts = {r["taxi_type"]: r for r in cl.violation_counts(raw_df(spark)).collect()}
    assert counts["yellow"]["over_100_miles"] == 2
    assert counts["green"]["over_24_hours"] == 1
    assert counts["yellow"]["zero_passengers"] == 1


def test_count_duplicates_counts_surplus_copies(spark):
    d = {r["taxi_type"]: r for r in cl.count_duplicates(raw_df(spark)).collect()}
    assert d["yellow"]["duplicate_rows"] == 1 and d["green"]["duplicate_rows"] == 0
