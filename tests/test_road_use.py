"""The most trips on the road at once."""

from __future__ import annotations

from datetime import date, datetime

from cabcarbon.plans.road_use import peak_trips
from tests.test_plans import plan_text


def test_steps_of_a_date_meet_before_they_are_summed_up(spark):
    at = lambda day, hour: datetime(2024, 3, day, hour)
    rows = [("green", at(1, 8), at(1, 10)), ("green", at(1, 9), at(1, 11)), ("green", at(1, 10), at(1, 12)), ("green", at(1, 23), at(2, 1))]
    peaks = peak_trips(spark.createDataFrame(rows, "taxi_type string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"))
    # Sums kept before the shuffle would share a task's memory with the trips.
    plan = plan_text(peaks).splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and not any("Aggregate" in line for line in plan[shuffles[0]:])
    assert sorted(tuple(r) for r in peaks.collect()) == [("green", date(2024, 3, 1), 2, at(1, 9)), ("green", date(2024, 3, 2), 1, at(2, 0))]
