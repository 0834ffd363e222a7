"""Stage jobs that write tables: load, clean, enrich, quarantine, report.

Every stage writes an immutable dataset to a location of its own (never over
its input) under an output folder, and the next stage reads what was written.
Stored tables are partitioned by fleet, so a job over one fleet reads only its
folder. Spark's commit protocol makes each write all-or-nothing, and a task
lost with its executor is simply re-run.

The output folder defaults to ``cabcarbon.session.output_root``; every job
also takes ``output_dir`` explicitly.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabcarbon.functions import file_month, file_year
from cabcarbon.operators import calendar_totals as ct
from cabcarbon.operators import cleaning as cl
from cabcarbon.operators.enrichment import enrich_trips as _enrich
from cabcarbon.operators.enrichment import factor_multiplicity, require_valid_factors
from cabcarbon.plans import inputs
from cabcarbon.plans.quality import file_report, row_counts
from cabcarbon.schema import DEFAULT_FLEETS, DEFAULT_YEARS, ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA, LOOKUP_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from cabcarbon.session import job_dir
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.tables import check_output_apart, existing_columns, read_table, replace_partitions, source_tag, write_table
from cabcarbon.schema import FLEETS
from cabcarbon.sources.trip_files import empty_raw_trips, expected_files, table_path


@dataclass(frozen=True)
class StageLocations:
    """Where one run keeps its stage tables."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return os.path.join(self.root, name)


def source_paths(data_dir: str, fleets: Sequence[str]) -> list[str]:
    return [table_path(data_dir, FLEETS[f.lower()].table) for f in fleets]


# --- Load -------------------------------------------------------------------------


def load_raw(
    spark: SparkSession,
    data_dir: str,
    out: StageLocations,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Write the raw trip table (full refresh, partitioned by fleet) and its reports.

    Also writes ``raw_row_counts`` (per fleet and for the lookup) and
    ``ingest_file_report`` (every expected monthly file, ``missing`` when it
    has no rows; the load goes on without it). Returns the stored raw table.
    """
    years = list(years)
    raw = inputs.raw(spark, data_dir, fleets, years)
    write_table(raw, out.raw_trips, partition_by=["taxi_type"], inputs=source_paths(data_dir, fleets))
    stored = read_table(spark, out.raw_trips, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA)
    lookup = read_emission_factors(spark, data_dir)
    write_table(row_counts(stored, lookup, fleets).coalesce(1), out.raw_row_counts)
    write_table(file_report(stored, fleets, years).coalesce(1), out.ingest_file_report)
    return stored


def load_raw_trips(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the selected years of both fleets' monthly files into one raw table."""
    out = StageLocations(job_dir(spark, "load_raw_trips", output_dir))
    return load_raw(spark, data_dir, out, fleets, years)


def load_factors(spark: SparkSession, data_dir: str, out: StageLocations) -> DataFrame:
    """Write the emission-factor lookup unchanged (full refresh) and return it."""
    write_table(read_emission_factors(spark, data_dir).coalesce(1), out.emission_factors)
    return read_table(spark, out.emission_factors, LOOKUP_COLUMNS)


def load_emission_factors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the factor lookup as a table for the enrichment join."""
    return load_factors(spark, data_dir, StageLocations(job_dir(spark, "load_emission_factors", output_dir)))


# --- Clean ------------------------------------------------------------------------


class AuditError(RuntimeError):
    """Raised when a stored stage still breaks a rule it was cleaned of."""


def clean_stage(
    spark: SparkSession,
    raw: DataFrame,
    input_locations: Sequence[str],
    out: StageLocations,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    dedupe: bool = True,
    monthly_files: bool = True,
) -> DataFrame:
    """Clean stored raw trips into their own table and audit what was written.

    The audit re-reads the cleaned table (its four rule columns only) and
    counts rows still breaking each rule per fleet; it is stored as
    ``cleaning_audit`` and the job fails if any count is not zero.
    """
    cleaned = cl.clean_trips(raw, dedupe=dedupe, monthly_files=monthly_files)
    write_table(cleaned, out.cleaned_trips, partition_by=["taxi_type"], inputs=input_locations)
    stored = read_table(spark, out.cleaned_trips, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA)
    audit = cl.violation_counts(stored, fleets)
    write_table(audit.coalesce(1), out.cleaning_audit)
    bad = [r.asDict() for r in read_table(spark, out.cleaning_audit).collect() if any(r[c] for c in r.asDict() if c != "taxi_type")]
    if bad:
        raise AuditError(f"cleaned trips still break cleaning rules: {bad}")
    return stored


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Remove duplicate and implausible trips, store the result and audit it."""
    name = "clean_trips" if dedupe else "clean_trips_without_dedupe"
    out = StageLocations(job_dir(spark, name, output_dir))
    raw = inputs.raw(spark, data_dir, fleets, years)
    return clean_stage(spark, raw, source_paths(data_dir, fleets), out, fleets, dedupe)


def clean_trips_without_dedupe(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Rule filters only, without deduplication: repeated trips stay.

    Returns the plan without storing it; ``clean_trips(..., dedupe=False)``
    stores and audits the same rows.
    """
    return cl.clean_trips(inputs.raw(spark, data_dir, fleets, years), dedupe=False)


# --- Enrich -----------------------------------------------------------------------


def enrich_stage(
    spark: SparkSession,
    cleaned: DataFrame,
    input_locations: Sequence[str],
    lookup: DataFrame,
    out: StageLocations,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    strict_factors: bool = False,
) -> DataFrame:
    """Enrich stored cleaned trips into their own table, partitioned by fleet.

    With ``strict_factors`` the job stops before enriching when a fleet's
    factor row is missing, repeated or NULL.
    """
    if strict_factors:
        require_valid_factors(lookup, fleets)
    enriched = _enrich(cleaned, lookup, fleets)
    write_table(enriched, out.enriched_trips, partition_by=["taxi_type"], inputs=input_locations)
    return read_table(spark, out.enriched_trips, ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA)


def enrich_trips(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
    strict_factors: bool = False,
) -> DataFrame:
    """Join cleaned trips to their fleet's factor and store CO2, speed and calendar columns."""
    out = StageLocations(job_dir(spark, "enrich_trips", output_dir))
    cleaned = inputs.cleaned(spark, data_dir, fleets, years)
    lookup = read_emission_factors(spark, data_dir)
    return enrich_stage(spark, cleaned, source_paths(data_dir, fleets), lookup, out, fleets, strict_factors)


# --- Quarantine -------------------------------------------------------------------


def rejected_trips_by_rule(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every raw trip that cleaning or enrichment drops to a quarantine table.

    The raw trips are stored first, so that row identities used to pick the
    one kept copy of each duplicate group are stable if a task is re-run.
    """
    out = StageLocations(job_dir(spark, "rejected_trips_by_rule", output_dir))
    stored = load_raw(spark, data_dir, out, fleets, years)
    has_factor = factor_multiplicity(read_emission_factors(spark, data_dir), fleets).select(
        "taxi_type", (F.col("factor_rows") > 0).alias("has_factor")
    )
    rejected = cl.rejected_trips(stored, has_factor)
    write_table(rejected, out.quarantine, partition_by=["taxi_type"], inputs=[out.raw_trips])
    return read_table(spark, out.quarantine, [*RAW_TRIP_COLUMNS, "reason"], StructType([*RAW_TRIP_SCHEMA, StructField("reason", StringType())]))


# --- End to end -------------------------------------------------------------------


def run_emissions_end_to_end(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load, clean, enrich and report, writing every stage; returns the report.

    Written under the run folder: ``raw_trips``, ``raw_row_counts``,
    ``ingest_file_report``, ``emission_factors``, ``cleaned_trips``,
    ``cleaning_audit``, ``enriched_trips``, ``emissions_report`` and
    ``monthly_co2_series``. Any failing stage raises and stops the run.
    """
    out = StageLocations(job_dir(spark, "run_emissions_end_to_end", output_dir))
    raw = load_raw(spark, data_dir, out, fleets, years)
    lookup = load_factors(spark, data_dir, out)
    cleaned = clean_stage(spark, raw, [out.raw_trips], out, fleets)
    enriched = enrich_stage(spark, cleaned, [out.cleaned_trips], lookup, out, fleets)
    write_table(ct.emissions_report(enriched, fleets).coalesce(1), out.emissions_report, inputs=[out.enriched_trips])
    write_table(ct.monthly_co2_series(enriched).coalesce(1), out.monthly_co2_series, inputs=[out.enriched_trips])
    return read_table(spark, out.emissions_report, ["taxi_type", "finding", "bucket", "name", "trip_co2_kgs", "label"])


# --- Resumable load ---------------------------------------------------------------


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a number of committed batches."""


def resumable_load(
    spark: SparkSession,
    data_dir: str,
    out: StageLocations,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    files_per_batch: int = 6,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Load monthly files in batches so a stopped load can resume exactly.

    The raw table is partitioned by fleet and ``file_key`` (the file's name);
    each batch replaces exactly its files' partitions (dynamic partition
    overwrite), so a batch that ran half way and is run again leaves no
    partial or doubled file. After a batch commits, its files are appended to
    a ledger; a restart loads only files not in the ledger. A file without rows
    stays out of it, so that it is loaded once it arrives. A file whose rows
    were committed but whose ledger entry was lost is loaded again and
    replaced, never doubled. Returns the rows of the selected files.

    ``stop_after_batches`` ends the load with ``LoadInterrupted`` after that
    many batches, as an operator stopping the job would.
    """
    years = list(years)
    expected = [(fleet, name) for fleet, _, _, name in expected_files(fleets, years)]
    done = set()
    try:
        done = {r["source_file"] for r in read_table(spark, out.load_ledger, schema="source_file string").collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    todo = [e for e in expected if e[1] not in done]
    batches = [todo[i:i + files_per_batch] for i in range(0, len(todo), files_per_batch)]
    for n, batch in enumerate(batches):
        if stop_after_batches is not None and n >= stop_after_batches:
            raise LoadInterrupted(f"stopped after {n} batches")
        names = [name for _, name in batch]
        batch_fleets = sorted({f for f, _ in batch})
        rows = inputs.raw(spark, data_dir, batch_fleets, years).filter(F.col("source_file").isin(names))
        rows = rows.withColumn("file_key", F.col("source_file"))
        replace_partitions(rows, out.resumable_raw_trips, ["taxi_type", "file_key"], inputs=source_paths(data_dir, fleets))
        committed = read_table(spark, out.resumable_raw_trips, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA)
        write_table(committed.select("source_file").filter(F.col("source_file").isin(names)).distinct(), out.load_ledger, mode="append")
    if existing_columns(spark, out.resumable_raw_trips):
        stored = read_table(spark, out.resumable_raw_trips, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA)
        return stored.filter(F.col("source_file").isin([name for _, name in expected]))
    return empty_raw_trips(spark)


def loaded_file_counts(stored: DataFrame) -> DataFrame:
    """Rows per loaded monthly file, with the fleet and the file's year and month."""
    return stored.groupBy("source_file", "taxi_type").agg(F.count(F.lit(1)).alias("row_count")).select(
        "source_file", "taxi_type", file_year().alias("file_year"), file_month().alias("file_month"), "row_count"
    )


def resume_load_after_stop(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[str] = DEFAULT_FLEETS,
    years: Iterable[int] = DEFAULT_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run (or resume) the batched raw load to completion and report rows per file."""
    out = StageLocations(os.path.join(job_dir(spark, "resume_load_after_stop", output_dir), source_tag(data_dir)))
    stored = resumable_load(spark, data_dir, out, fleets, years)
    return loaded_file_counts(stored)


# --- Upsert of re-delivered months -----------------------------------------------------


def enrich_files(
    spark: SparkSession, data_dir: str, files: Sequence[tuple[str, int, int]], fleets: Sequence[str] = DEFAULT_FLEETS
) -> DataFrame:
    """Enrichment of each listed file on its own: duplicates removed within a file only.

    ``files`` holds ``(fleet, year, month)``. Returns enriched rows with the
    ``file_month`` partition key (``yyyy-mm`` of the file).
    """
    names = [FLEETS[f].file_name(y, m) for f, y, m in files]
    wanted_fleets = sorted({f for f, _, _ in files})
    years = sorted({y for _, y, _ in files})
    raw = inputs.raw(spark, data_dir, wanted_fleets, years).filter(F.col("source_file").isin(names))
    cleaned = cl.clean_trips(raw, dedupe=True, extra_key=("source_file",))
    enriched = _enrich(cleaned, read_emission_factors(spark, data_dir), wanted_fleets)
    return enriched.withColumn("file_month", F.format_string("%04d-%02d", file_year(), file_month()))


#: Which version of the enriched rows holds each fleet-month; readers follow the latest manifest.
MANIFEST_SCHEMA = "taxi_type string, file_month string, version string, manifest int"


def latest_manifest(spark: SparkSession, table: str) -> DataFrame:
    """The fleet-months of the enriched table and the version that holds each."""
    path = f"{table}/manifests"
    if not existing_columns(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    every = read_table(spark, path, schema=MANIFEST_SCHEMA)
    return every.filter(F.col("manifest") == every.agg(F.max("manifest")).first()[0])


def read_enriched_months(spark: SparkSession, table: str) -> DataFrame:
    """The whole enriched table as the latest manifest has it."""
    manifest = latest_manifest(spark, table)
    schema = StructType([*ENRICHED_TRIP_SCHEMA, StructField("file_month", StringType()), StructField("version", StringType())])
    rows = read_table(spark, f"{table}/versions", schema=schema)
    return rows.join(manifest, ["taxi_type", "file_month", "version"], "left_semi").select(*ENRICHED_TRIP_COLUMNS)


def upsert_enriched_months(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[tuple[str, int, int]] | None = None,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Re-enrich re-delivered fleet-months and replace just those in the stored table.

    Each run writes its fleet-months as a new version and then, in one small
    file, a manifest that points the listed months to it. Until that file is
    there readers see the old months, afterwards the new ones, and a failed run
    changes nothing. A month without surviving trips becomes empty. Upserting
    the same month twice gives the same table. ``months=None`` upserts every
    month of the default year for both fleets. Returns the whole table.
    """
    if months is None:
        months = [(f, y, m) for f, y, m, _ in expected_files(DEFAULT_FLEETS, DEFAULT_YEARS)]
    path = table or os.path.join(job_dir(spark, "upsert_enriched_months", output_dir), "enriched_by_file_month")
    check_output_apart(path, source_paths(data_dir, DEFAULT_FLEETS))
    version = uuid.uuid4().hex
    rows = enrich_files(spark, data_dir, months).withColumn("version", F.lit(version))
    rows = rows.repartition("taxi_type", "file_month", F.pmod(F.hash("pickup_ts"), F.lit(8)))
    rows.write.mode("append").partitionBy("version", "taxi_type", "file_month").parquet(f"{path}/versions")

    before = latest_manifest(spark, path)
    number = (before.agg(F.max("manifest")).first()[0] or 0) + 1
    listed = spark.createDataFrame([(f, f"{y:04d}-{m:02d}", version) for f, y, m in months], "taxi_type string, file_month string, version string")
    kept = before.join(listed, ["taxi_type", "file_month"], "left_anti").select("taxi_type", "file_month", "version")
    kept.union(listed).coalesce(1).write.parquet(f"{path}/manifests/manifest={number}")
    return read_enriched_months(spark, path)
