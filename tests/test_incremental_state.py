"""Jobs that keep state between runs: late files, other sources, vanished months, replaced factors, empty results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabcarbon.plans import analytics, inputs, stages

MARCH = "yellow_tripdata_2024-03.parquet"


@pytest.fixture
def copy_of(spark, sf0001, tmp_path):
    """Writes the trip tables and the lookup to a new folder, each changed by a function."""

    def make(name, trips=lambda df: df, lookup=lambda df: df):
        for table, change in (("yellow_tripdata", trips), ("green_tripdata", trips), ("vehicle_emissions", lookup)):
            change(spark.read.parquet(f"{sf0001}/{table}.parquet")).write.mode("overwrite").parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return make


def test_resumed_load_keeps_sources_apart_and_takes_late_files(spark, sf0001, copy_of, tmp_path):
    counts = lambda data, **kw: {r.source_file: r.row_count for r in stages.resume_load_after_stop(spark, data, output_dir=str(tmp_path / "out"), **kw).collect()}
    plain = {r.source_file: r["count"] for r in inputs.raw(spark, sf0001).groupBy("source_file").count().collect()}
    early = copy_of("arriving", lambda df: df.where(F.col("source_file") != MARCH))
    assert counts(early) == {k: v for k, v in plain.items() if k != MARCH}
    assert counts(sf0001) == plain
    copy_of("arriving")
    assert counts(early) == plain
    assert all("2023" in name for name in counts(early, years=[2023])) and counts(early) == plain


def test_month_without_trips_left_disappears(spark, sf0001, copy_of, tmp_path):
    table = str(tmp_path / "table")
    whole = stages.upsert_enriched_months(spark, sf0001, table=table).groupBy("source_file").count().collect()
    before = stages.read_enriched_months(spark, table)
    seen = before.count()
    bad = copy_of("bad", lambda df: df.withColumn("trip_distance", F.lit(0.0)))
    after = stages.upsert_enriched_months(spark, bad, months=[("yellow", 2024, 3)], table=table)
    assert {r.source_file: r["count"] for r in after.groupBy("source_file").count().collect()} == {r.source_file: r["count"] for r in whole if r.source_file != MARCH}
    assert before.count() == seen  # a reader that began before the switch


def test_stages_without_rows(spark, sf0001, copy_of, tmp_path):
    assert stages.load_raw_trips(spark, sf0001, years=[1999], output_dir=str(tmp_path)).count() == 0
    bare = copy_of("bare", lookup=lambda df: df.limit(0))
    assert stages.enrich_trips(spark, bare, output_dir=str(tmp_path)).count() == 0
    report = stages.run_emissions_end_to_end(spark, bare, output_dir=str(tmp_path)).collect()
    assert sorted((r.taxi_type, r.finding) for r in report) == [("green", "no_data"), ("yellow", "no_data")]


def test_passenger_miles_and_factor_bounds(spark, sf0001):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for r in inputs.enriched(spark, sf0001, years=None).collect():
        if (r.passenger_count or 0) > 0 and r.trip_co2_kgs is not None:
            w = want[r.taxi_type, r.pickup_ts.year, r.month_of_year]
            w[0], w[1], w[2] = w[0] + 1, w[1] + r.passenger_count * r.trip_distance, w[2] + r.trip_co2_kgs
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.co2_per_passenger_mile(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for k, (n, miles, kgs) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], miles, abs_tol=1e-6) and math.isclose(got[k][2], kgs, abs_tol=1e-4)
    rows = analytics.factor_sensitivity(spark, sf0001).collect()
    assert rows and all(r.lowest_kgs <= r.trip_co2_kgs <= r.highest_kgs for r in rows)
    assert {r.vehicle_type for r in rows} > {"yellow_taxi", "green_taxi"}
