"""Writing and reading stored tables (Parquet datasets under a root folder).

Stage outputs are immutable datasets at their own locations, one per stage;
a full refresh replaces a table's contents, and an upsert replaces only the
partitions it touches. Two guards protect data the library does not own:

- a job never writes to the location it reads from (Spark would delete the
  input before failing), and
- a non-empty location is only overwritten when it already holds a Parquet
  table with the same columns, i.e. an earlier version of the same table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UnsafeWriteError(RuntimeError):
    """Raised when a write would replace its own input or foreign data."""


def normalize_location(path: str) -> str:
    """Comparable form of a location: scheme-less local paths made absolute."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.normpath(os.path.abspath(parsed.path if parsed.scheme else path))
    return path.rstrip("/")


def _inside(child: str, parent: str) -> bool:
    c, p = normalize_location(child), normalize_location(parent)
    return c == p or c.startswith(p.rstrip("/") + "/")


def check_output_apart(output: str, inputs: Sequence[str]) -> None:
    """Fail if the output location equals, contains or lies inside an input."""
    for src in inputs:
        if _inside(output, src) or _inside(src, output):
            raise UnsafeWriteError(f"output {output!r} overlaps input {src!r}; write the stage to a location of its own")


def existing_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Columns of the Parquet table at ``path``; None if nothing is there."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    inputs: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    ``mode="overwrite"`` is a full refresh; ``"ignore"`` leaves an existing
    table alone; ``"append"`` adds rows. ``inputs`` lists the locations the
    job read, which the output must not overlap.
    """
    check_output_apart(path, inputs)
    if mode == "overwrite":
        cols = existing_columns(df.sparkSession, path)
        if cols and sorted(cols) != sorted(df.columns):
            raise UnsafeWriteError(f"{path!r} holds a table with other columns {cols}; refusing to replace it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], inputs: Sequence[str] = ()) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Uses dynamic partition overwrite: new files are staged and each touched
    partition is swapped in at job commit, so a failed job leaves the table as
    it was.
    """
    check_output_apart(path, inputs)
    cols = existing_columns(df.sparkSession, path)
    if cols and sorted(cols) != sorted(df.columns):
        raise UnsafeWriteError(f"{path!r} holds a table with other columns {cols}; refusing to change it")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def create_absent_tables(tables: Mapping[str, DataFrame], root: str, inputs: Sequence[str] = ()) -> DataFrame:
    """Write each of ``tables`` under ``root`` unless a table of its name is there.

    An existing table keeps its rows, whatever they are, even none. A folder
    without any data file is what a first write leaves when it is stopped, so
    it counts as absent. Returns ``table_name``, ``action`` (``created`` or
    ``kept``) and ``row_count`` per table.
    """
    reports = []
    for name, rows in tables.items():
        path = os.path.join(root, name)
        kept = bool(existing_columns(rows.sparkSession, path))
        if not kept:
            write_table(rows, path, inputs=inputs, mode="append")
        stored = read_table(rows.sparkSession, path)
        reports.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit("kept" if kept else "created").alias("action"), "row_count"))
    return reduce(DataFrame.union, reports)


def source_tag(data_dir: str) -> str:
    """A short name for a source, so that jobs over different sources keep apart."""
    return hashlib.sha1(normalize_location(data_dir).encode()).hexdigest()[:12]


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: StructType | str | None = None
) -> DataFrame:
    """Read a stored table, optionally in a given column order.

    With ``schema`` a table without any rows can be read as well: it has no
    file to take the columns from.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df
