"""Delivered folders with damaged and incomplete files, re-deliveries and first set-ups."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cabcarbon.plans.deliveries import load_monthly_files, review_redelivery
from cabcarbon.schema import RAW_TRIP_SCHEMA
from cabcarbon.sources.tables import create_absent_tables


def _month(path, name, pax, drop=None):
    n = len(pax)
    cols = {
        "vendor_id": pa.array([2] * n, pa.int32()),
        "tpep_pickup_datetime": pa.array([datetime(2024, 1, 2, 8)] * n, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([datetime(2024, 1, 2, 8, 20)] * n, pa.timestamp("us")),
        "passenger_count": pax,
        "trip_distance": pa.array([2.0] * n, pa.float64()),
    }
    if drop:
        cols.pop(drop)
    pq.write_table(pa.table(cols), path / name)


def test_bad_files_are_reported_and_the_rest_load(spark, tmp_path):
    name = "yellow_tripdata_2024-{:02d}.parquet".format
    folder = tmp_path / "delivered"
    folder.mkdir()
    _month(folder, name(1), pa.array([1, 2], pa.int64()))
    _month(folder, name(2), pa.array([1.0, 2.5, 3.0], pa.float64()))
    _month(folder, name(3), pa.array([1], pa.int64()), drop="trip_distance")
    # Made-up damage: not Parquet at all, empty, and rows overwritten before a sound footer.
    (folder / name(4)).write_bytes(b"this is not a parquet file")
    (folder / name(5)).write_bytes(b"")
    _month(folder, name(6), pa.array([1] * 500, pa.int64()))
    whole = (folder / name(6)).read_bytes()
    (folder / name(6)).write_bytes(bytes(300) + whole[300:])
    report = load_monthly_files(spark, str(folder), [2024], ["yellow"], str(tmp_path / "out"))
    got = {r["file_month"]: (r["status"], r["row_count"]) for r in report.collect()}
    bad = {3: ("incomplete", 0), 4: ("damaged", 0), 5: ("damaged", 0), 6: ("damaged", 0)}
    assert got == {m: ("missing", 0) for m in range(7, 13)} | bad | {1: ("loaded", 2), 2: ("loaded", 3)}
    rows = spark.read.parquet(str(tmp_path / "out/load_monthly_files/raw_trips"))
    assert sorted(r["passenger_count"] for r in rows.collect()) == [1, 1, 2, 2, 3]
    assert dict(rows.dtypes)["passenger_count"] == "int"
    assert {r["source_file"] for r in rows.collect()} == {name(1), name(2)}


def test_a_folder_without_any_good_file_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "delivered").mkdir()
    (tmp_path / "delivered" / "notes.txt").write_text("no trips yet")
    report = load_monthly_files(spark, str(tmp_path / "delivered"), [2024], output_dir=str(tmp_path / "out"))
    assert {(r["status"], r["row_count"]) for r in report.collect()} == {("missing", 0)}


def _trips(spark, *rows):
    at = datetime(2024, 1, 2, 8)
    return spark.createDataFrame([("yellow", 1, at, at, pax, miles, file) for pax, miles, file in rows], RAW_TRIP_SCHEMA)


def test_redelivered_rows_are_compared_with_their_repeats(spark, tmp_path):
    stored = _trips(spark, (1, 2.0, "a"), (1, 2.0, "a"), (None, 3.0, "a"), (1, 1.0, "gone"), (2, 5.0, "same"))
    again = _trips(spark, (1, 2.0, "a"), (None, 3.0, "a"), (None, 3.0, "a"), (4, 4.0, "a"), (2, 5.0, "same"), (1, 1.0, "new"))
    got = review_redelivery(spark, stored, again, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "yellow", 3, 4, 2, 2, 1), ("gone", "yellow", 1, 0, 0, 0, 1), ("same", "yellow", 1, 1, 1, 0, 0), ("new", "yellow", 0, 1, 0, 1, 0)}
    changed = spark.read.parquet(str(tmp_path / "review_redelivery/changed_trips"))
    assert {(r["trip_distance"], r["added"], r["removed"]) for r in changed.collect()} == {(2.0, 0, 1), (3.0, 1, 0), (4.0, 1, 0), (1.0, 0, 1), (1.0, 1, 0)}


def test_existing_tables_are_left_alone(spark, tmp_path):
    _trips(spark).write.parquet(str(tmp_path / "empty"))
    _trips(spark, (1, 1.0, "a")).write.parquet(str(tmp_path / "full"))
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    new = _trips(spark, (1, 2.0, "b"), (1, 2.0, "b"))
    tables = dict.fromkeys(("empty", "full", "stopped", "absent"), new)
    first = {tuple(r) for r in create_absent_tables(tables, str(tmp_path)).collect()}
    assert first == {("empty", "kept", 0), ("full", "kept", 1), ("stopped", "created", 2), ("absent", "created", 2)}
    again = {tuple(r) for r in create_absent_tables(tables, str(tmp_path)).collect()}
    assert again == {(name, "kept", n) for name, _, n in first}
