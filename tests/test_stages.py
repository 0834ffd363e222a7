"""Stage jobs that write tables: refresh, guards, audits, resume and upsert."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import calendar_totals as ct
from cabcarbon.plans import analytics, inputs, quality, stages
from cabcarbon.schema import RAW_TRIP_COLUMNS, TRIP_KEY
from cabcarbon.sources.tables import UnsafeWriteError, write_table
from tests.conftest import assert_same_rows


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_load_twice_replaces_and_never_doubles(spark, sf0001, tmp_path):
    first = stages.load_raw_trips(spark, sf0001, output_dir=str(tmp_path)).count()
    second = stages.load_raw_trips(spark, sf0001, output_dir=str(tmp_path)).count()
    assert first == second == inputs.raw(spark, sf0001).count()
    assert os.path.isdir(tmp_path / "load_raw_trips" / "raw_trips" / "taxi_type=yellow")
    report = spark.read.parquet(str(tmp_path / "load_raw_trips" / "ingest_file_report"))
    assert report.count() == 24


def test_missing_month_is_reported_and_the_load_goes_on(spark, sf0001, tmp_path):
    out = stages.StageLocations(str(tmp_path))
    stored = stages.load_raw(spark, sf0001, out, years=[2022])
    report = {r["source_file"]: r for r in spark.read.parquet(out.ingest_file_report).collect()}
    # The green feed has no file for July 2022.
    assert report["green_tripdata_2022-07.parquet"]["status"] == "missing"
    assert report["yellow_tripdata_2022-07.parquet"]["status"] == "loaded"
    assert stored.count() > 0


def test_stage_refuses_to_write_over_its_input(spark, sf0001, tmp_path):
    df = spark.range(3)
    write_table(df, str(tmp_path / "t"))
    with pytest.raises(UnsafeWriteError):
        write_table(df, str(tmp_path / "t"), inputs=[str(tmp_path / "t")])
    with pytest.raises(UnsafeWriteError):
        write_table(df, str(tmp_path / "t" / "inner"), inputs=[str(tmp_path / "t")])


def test_overwrite_refuses_a_foreign_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(UnsafeWriteError):
        write_table(spark.range(3).withColumnRenamed("id", "other"), str(tmp_path / "t"))


def test_clean_stage_stores_and_audits(spark, sf0001, tmp_path):
    cleaned = stages.clean_trips(spark, sf0001, output_dir=str(tmp_path))
    audit = spark.read.parquet(str(tmp_path / "clean_trips" / "cleaning_audit")).collect()
    assert len(audit) == 2 and all(sum(v for k, v in r.asDict().items() if k != "taxi_type") == 0 for r in audit)
    lazy = inputs.cleaned(spark, sf0001)
    assert_same_rows(_rows(cleaned), _rows(lazy, RAW_TRIP_COLUMNS))


def test_end_to_end_equals_the_stage_jobs(spark, sf0001, tmp_path):
    report = stages.run_emissions_end_to_end(spark, sf0001, output_dir=str(tmp_path))
    assert_same_rows(_rows(report), _rows(analytics.emissions_report(spark, sf0001)))
    run = tmp_path / "run_emissions_end_to_end"
    enriched = spark.read.parquet(str(run / "enriched_trips"))
    assert enriched.count() == inputs.enriched(spark, sf0001).count()
    series = spark.read.parquet(str(run / "monthly_co2_series"))
    assert_same_rows(_rows(series, ["taxi_type", "month_of_year", "trip_co2_kgs"]), _rows(analytics.monthly_co2_series(spark, sf0001)))
    for table in ("raw_trips", "raw_row_counts", "ingest_file_report", "emission_factors", "cleaned_trips", "cleaning_audit"):
        assert os.path.isdir(run / table), table


def test_resumed_load_equals_one_uninterrupted_load(spark, sf0001, tmp_path):
    out = stages.StageLocations(str(tmp_path))
    with pytest.raises(stages.LoadInterrupted):
        stages.resumable_load(spark, sf0001, out, files_per_batch=5, stop_after_batches=2)
    partial = spark.read.parquet(out.load_ledger).count()
    assert partial == 10
    final = stages.resumable_load(spark, sf0001, out, files_per_batch=5)
    assert_same_rows(_rows(final), _rows(inputs.raw(spark, sf0001), RAW_TRIP_COLUMNS))
    assert spark.read.parquet(out.load_ledger).count() == 24
    counts = stages.loaded_file_counts(final)
    assert counts.count() == 24


def test_reloading_a_committed_file_does_not_double_it(spark, sf0001, tmp_path):
    out = stages.StageLocations(str(tmp_path))
    stages.resumable_load(spark, sf0001, out, files_per_batch=24)
    # Forget the ledger, as if the record of the last batch was lost, and load again.
    write_table(spark.createDataFrame([], "source_file string"), out.load_ledger)
    again = stages.resumable_load(spark, sf0001, out, files_per_batch=24)
    assert again.count() == inputs.raw(spark, sf0001).count()


def test_upsert_replaces_only_the_given_months(spark, sf0001, tmp_path):
    table = str(tmp_path / "enriched")
    everything = stages.upsert_enriched_months(spark, sf0001, table=table)
    per_file = _rows(everything)
    again = stages.upsert_enriched_months(spark, sf0001, months=[("yellow", 2024, 3), ("green", 2024, 3)], table=table)
    assert_same_rows(_rows(again), per_file)
    march = again.filter(F.col("source_file") == "yellow_tripdata_2024-03.parquet").count()
    assert march == stages.enrich_files(spark, sf0001, [("yellow", 2024, 3)]).count()


def test_quarantine_plus_enriched_trips_equal_raw(spark, sf0001, tmp_path):
    rejected = stages.rejected_trips_by_rule(spark, sf0001, output_dir=str(tmp_path))
    raw_n = inputs.raw(spark, sf0001).count()
    kept = inputs.enriched(spark, sf0001).select(*TRIP_KEY).distinct().count()
    assert rejected.count() + kept == raw_n
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"duplicate", "zero_passengers", "zero_distance", "over_100_miles", "over_24_hours",
                       "non_positive_duration", "no_factor"}
    funnel = {(r["taxi_type"], r["step"]): r["rows_left"] for r in quality.cleaning_funnel(spark, sf0001).collect()}
    by_reason = {(r[0], r[1]): r[2] for r in rejected.groupBy("taxi_type", "reason").count().collect()}
    for fleet in ("yellow", "green"):
        assert funnel[(fleet, "raw")] - funnel[(fleet, "deduplicated")] == by_reason.get((fleet, "duplicate"), 0)


def test_report_over_stored_enriched_table_is_the_same(spark, sf0001, tmp_path):
    stored = stages.enrich_trips(spark, sf0001, output_dir=str(tmp_path))
    assert_same_rows(_rows(ct.emissions_report(stored)), _rows(analytics.emissions_report(spark, sf0001)))
