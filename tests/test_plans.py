"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from cabcarbon.operators.cleaning import dedupe_trips
from cabcarbon.plans import analytics, inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_file_selection_and_rules_reach_the_parquet_scan(spark, sf001):
    text = formatted(analytics.co2_by_hour(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) >= 2
    for line in pushed[:2]:
        assert "In(source_file" in line
        assert "LessThanOrEqual(trip_distance,100.0)" in line


def test_scan_reads_only_the_columns_it_needs(spark, sf001):
    text = formatted(analytics.co2_by_hour(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "pickup" in line]
    for s in schemas:
        assert "fare_amount" not in s and "pu_location_id" not in s and "ratecode_id" not in s


def test_factor_join_is_broadcast_and_no_python_runs(spark, sf001):
    text = plan_text(analytics.emissions_report(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_shuffles_trip_rows_once(spark, sf001):
    text = formatted(analytics.emissions_report(spark, sf001))
    # One exchange keyed by the full trip key (deduplication); every other
    # exchange moves already-aggregated rows.
    trip_key_exchanges = re.findall(r"hashpartitioning\(taxi_type#\d+, vendor_id#\d+, pickup_ts", text)
    assert len(set(trip_key_exchanges)) == 1


def test_top_k_is_limited_before_its_shuffle(spark, sf001):
    text = plan_text(analytics.top_trips_by_month(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_deduplication_hashes_trips_instead_of_sorting_them(spark, sf001):
    for trips in (inputs.cleaned(spark, sf001), inputs.enriched(spark, sf001)):
        text = plan_text(trips)
        assert "HashAggregate" in text and "SortAggregate" not in text and "Sort [" not in text


def test_the_first_file_of_a_trip_is_the_same_either_way(spark, sf001):
    raw = inputs.raw(spark, sf001, years=None)
    by_month, by_name = dedupe_trips(raw, monthly_files=True), dedupe_trips(raw)
    assert by_month.exceptAll(by_name).isEmpty() and by_month.count() == by_name.count()
