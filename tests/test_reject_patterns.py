"""Frequent patterns of rejected trips against a plain count."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from cabcarbon.plans.reject_patterns import ATTRIBUTES, rejected_trip_patterns
from tests.conftest import assert_same_rows, duck_for
from cabcarbon.plans.reference_sql import KEEP_CLEAN_SQL, SECONDS_SQL, raw_cte


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_patterns_match_a_plain_count(spark, folder, request):
    data = request.getfixturevalue(folder)
    extra = ("payment_type", "pu_location_id", "ratecode_id", "store_and_fwd_flag")
    rows = duck_for(data).execute(f"""
        SELECT taxi_type, coalesce(NOT ({KEEP_CLEAN_SQL} AND {SECONDS_SQL} > 0), true) AS rejected, hour(pickup_ts), payment_type, pu_location_id,
               ratecode_id, store_and_fwd_flag, vendor_id FROM ({raw_cte(None, extra)})""").fetchall()
    written = lambda name, v: name if v is None or v != v else f"{name}={int(v) if isinstance(v, float) and v == int(v) else v}"
    bad, every, fleet = Counter(), Counter(), Counter()
    for taxi, rejected, *values in rows:
        items = [written(*x) for x in zip(ATTRIBUTES, values)]
        fleet[taxi, rejected] += 1
        for n in range(1, 7):
            for kept in combinations(items, n):
                every[taxi, ", ".join(kept)] += 1
                bad[taxi, ", ".join(kept)] += rejected
    n = {t: (fleet[t, True], fleet[t, True] + fleet[t, False]) for t, _ in fleet}
    want = [(t, p, c, every[t, p], c / every[t, p] / (n[t][0] / n[t][1])) for (t, p), c in bad.items() if c and c >= 0.02 * n[t][0]]
    assert len(want) > 50
    assert_same_rows(rejected_trip_patterns(spark, data).collect(), want)
