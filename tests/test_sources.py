"""Readers and sinks: CSV lookup, file selection, type conformance and write modes."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cabcarbon.plans import inputs
from cabcarbon.sources.lookup import read_emission_factors_csv
from cabcarbon.sources.tables import read_table, write_table


def test_csv_lookup_reads_with_header_and_types(spark, tmp_path):
    path = tmp_path / "vehicle_emissions.csv"
    # A six-column lookup layout without a notes column.
    path.write_text(
        "vehicle_type,fuel_type,mpg_city,mpg_highway,co2_grams_per_mile,vehicle_year_avg\n"
        "yellow_taxi,gasoline,25,32,380,2018\n"
        "green_taxi,gasoline,28,36,350,2019\n"
    )
    df = read_emission_factors_csv(spark, str(path))
    rows = {r["vehicle_type"]: r for r in df.collect()}
    assert rows["yellow_taxi"]["co2_grams_per_mile"] == 380 and rows["green_taxi"]["notes"] is None
    assert dict(df.dtypes)["co2_grams_per_mile"] == "bigint"


def test_create_if_absent_keeps_the_first_table(spark, tmp_path):
    target = str(tmp_path / "t")
    write_table(spark.range(3), target, mode="ignore")
    write_table(spark.range(10), target, mode="ignore")
    assert read_table(spark, target).count() == 3


def test_append_adds_rows(spark, tmp_path):
    target = str(tmp_path / "t")
    write_table(spark.range(3), target)
    write_table(spark.range(2), target, mode="append")
    assert read_table(spark, target).count() == 5


def _trip_table(path, pax_type, pax_values, prefix):
    n = len(pax_values)
    t = pa.table({
        "vendor_id": pa.array([1] * n, pa.int32()),
        f"{prefix}_pickup_datetime": pa.array([datetime(2024, 1, 1, 8)] * n, pa.timestamp("us")),
        f"{prefix}_dropoff_datetime": pa.array([datetime(2024, 1, 1, 9)] * n, pa.timestamp("us")),
        "extra_column": pa.array(["x"] * n),
        "passenger_count": pa.array(pax_values, pax_type),
        "trip_distance": pa.array([1.5] * n, pa.float64()),
        "source_file": pa.array([f"{'yellow' if prefix == 'tpep' else 'green'}_tripdata_2024-01.parquet"] * (n - 1)
                                + [f"{'yellow' if prefix == 'tpep' else 'green'}_tripdata_2023-12.parquet"]),
    })
    pq.write_table(t, path)


def test_fleets_are_conformed_by_their_own_schema(spark, tmp_path):
    _trip_table(tmp_path / "yellow_tripdata.parquet", pa.int64(), [1, 2, 3, 4], "tpep")
    # Doubles round half to even; NaN and values out of int range become NULL.
    _trip_table(tmp_path / "green_tripdata.parquet", pa.float64(), [2.5, 3.5, float("nan"), 1e12, 1.0], "lpep")
    raw = inputs.raw(spark, str(tmp_path))
    assert raw.columns == ["taxi_type", "vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "source_file"]
    key = lambda t: (t[0], -1 if t[1] is None else t[1])
    rows = sorted(((r["taxi_type"], r["passenger_count"]) for r in raw.collect()), key=key)
    want = [("yellow", 1), ("yellow", 2), ("yellow", 3), ("green", 2), ("green", 4), ("green", None), ("green", None)]
    assert rows == sorted(want, key=key)
    assert inputs.raw(spark, str(tmp_path), years=None).count() == 9
