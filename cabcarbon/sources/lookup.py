"""Reading the hand-kept emission-factor lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.schema import LOOKUP_COLUMNS, LOOKUP_SCHEMA, LOOKUP_TABLE
from cabcarbon.sources.trip_files import table_path


def read_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup exactly as stored: all rows, repeats and variants kept."""
    df = spark.read.parquet(table_path(data_dir, LOOKUP_TABLE))
    types = {f.name: f.dataType for f in LOOKUP_SCHEMA.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in LOOKUP_COLUMNS])


def read_emission_factors_csv(spark: SparkSession, path: str) -> DataFrame:
    """A lookup kept as CSV with a header row, typed like the Parquet lookup.

    Columns missing from the file (such as ``notes``) come back as NULL.
    """
    df = spark.read.csv(path, header=True, inferSchema=False)
    present = set(df.columns)
    types = {f.name: f.dataType for f in LOOKUP_SCHEMA.fields}
    cols = []
    for c in LOOKUP_COLUMNS:
        if c in present:
            cols.append(F.col(c).try_cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)
