"""The estimate of CO2 lost to impossible distances."""

from __future__ import annotations

from cabcarbon.operators.cleaning import dedupe_trips
from cabcarbon.plans import inputs
from cabcarbon.plans.lost_trips import co2_lost_to_cleaning


def test_model_beats_the_median_and_lost_trips_are_counted_once(spark, sf001, tmp_path):
    got = {r["taxi_type"]: r for r in co2_lost_to_cleaning(spark, sf001, ["green"], str(tmp_path)).collect()}
    raw = inputs.raw(spark, sf001, ["green"], None)
    lost = dedupe_trips(raw).where(
        "(trip_distance = 0 OR trip_distance > 100) AND (passenger_count IS NULL OR passenger_count != 0) "
        "AND dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 24 HOURS"
    ).count()
    known = inputs.enriched(spark, sf001, ["green"], None).where("trip_distance > 0").count()
    row = got["green"]
    assert row["n_train"] + row["n_test"] == known and row["n_test"] >= 100
    assert row["mae_model"] < 0.8 * row["mae_baseline"]
    assert row["lost_trips"] == lost > 0
    assert 0 < row["lost_co2_kgs"] < lost * 100
