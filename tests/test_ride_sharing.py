"""Shared rides on routes whose chains of trips run past midnight."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cabcarbon.plans.ride_sharing import shared_pairs


def test_chains_run_on_over_several_days(spark):
    # Trips made up for the test: long chains with a few gaps, over five days.
    rng = random.Random(2)
    trips = []
    for zone in range(12):
        at = datetime(2024, 3, 1, 20) + timedelta(seconds=rng.randrange(9000))
        for n in range(900):
            at += timedelta(seconds=rng.choice([400, 90_000]) if rng.random() < 0.004 * zone / 12 else rng.choice([0, 60, 299, 300]))
            trips.append(("green", zone, 7, at, at + timedelta(minutes=9), float(n % 50 + 1)))
    want = set()
    for zone in range(12):
        own = sorted((t[3], t[5], t[4]) for t in trips if t[1] == zone)
        i = 0
        while i + 1 < len(own):
            if (own[i + 1][0] - own[i][0]).total_seconds() <= 300:
                want.add((zone, own[i], own[i + 1]))
                i += 1
            i += 1
    schema = "taxi_type string, pu_location_id int, do_location_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_co2_kgs double"
    got = [(r.pu_location_id, tuple(r.earlier), tuple(r.later)) for r in shared_pairs(spark.createDataFrame(trips, schema)).collect()]
    assert set(got) == want and len(got) == len(want)
