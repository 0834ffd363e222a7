"""The three trip inputs every analytic job starts from, as lazy plans.

``raw`` -> ``cleaned`` -> ``enriched`` compose into one plan per job, so
Catalyst prunes columns down to what the job reads and pushes the file
selection and the cleaning filters into the Parquet scan. Nothing here
triggers an action except the size check of the factor lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.schema import DEFAULT_FLEETS, DEFAULT_YEARS
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.trip_files import raw_trips


def raw(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] | None = DEFAULT_YEARS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Raw trips of the selected fleets and years (``None``: every year)."""
    return raw_trips(spark, data_dir, fleets, years, extra_columns)


def cleaned(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] | None = DEFAULT_YEARS,
    dedupe: bool = True,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Cleaned trips; ``extra_columns`` also take part in deduplication."""
    r = raw(spark, data_dir, fleets, years, extra_columns)
    return clean_trips(r, dedupe=dedupe, extra_key=extra_columns, monthly_files=years is not None)


def enriched(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] | None = DEFAULT_YEARS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Enriched trips with factors taken from the lookup at run time."""
    c = cleaned(spark, data_dir, fleets, years, extra_columns=extra_columns)
    return enrich_trips(c, read_emission_factors(spark, data_dir), fleets, extra_columns)
