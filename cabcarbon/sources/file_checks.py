"""Loading a folder of monthly trip files in which some are damaged or incomplete.

Each file's footer is read first, several at a time. A file without a readable
footer is ``damaged``; one that lacks a column of the raw layout is
``incomplete``. Damage further inside shows when the columns are decoded: a
scan that skips what it can't read then finds fewer rows than the footers
state. Only files that pass both are loaded, so a file is loaded whole or not
at all.

Files are scanned together with all others of the same schema, so a column
stored as int64 in one month and double in another still arrives as one type.
Only names, schemas and row counts of files pass through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.schema import Fleet
from cabcarbon.sources.trip_files import conform_fleet, empty_raw_trips

#: Footers read at the same time.
FOOTERS_AT_ONCE = 16


def required_columns(fleet: Fleet) -> tuple[str, ...]:
    """Source columns a file must have to be loaded for this fleet."""
    return ("vendor_id", fleet.pickup_column, fleet.dropoff_column, "passenger_count", "trip_distance")


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Paths of the files in a folder by name, empty ones included (contents are not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    return {path.rsplit("/", 1)[-1]: path for path in map(unquote, files)}


def footer_schema(spark: SparkSession, path: str) -> StructType | None:
    """The columns of a Parquet file; None if its footer can't be read."""
    try:
        return spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError):
        return None


def _scan(spark: SparkSession, paths: list[str], schema: StructType, skip_damage: bool = False) -> DataFrame:
    """Rows of files of one schema, each with the name of its file."""
    read = spark.read.schema(schema).option("ignoreCorruptFiles", str(skip_damage).lower())
    return read.parquet(*paths).withColumn("source_file", F.col("_metadata.file_name"))


def _whole_files(spark: SparkSession, paths: list[str], schema: StructType, fleet: Fleet) -> set[str]:
    """Names of the files whose needed columns can be decoded in every row."""
    files = _scan(spark, paths, schema, skip_damage=True).groupBy("source_file")
    stated = {r["source_file"]: r["n"] for r in files.agg(F.count(F.lit(1)).alias("n")).collect()}
    # The checksum makes the scan decode the columns.
    read = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*required_columns(fleet))).alias("checksum")).collect()
    decoded = {r["source_file"]: r["n"] for r in read}
    names = (p.rsplit("/", 1)[-1] for p in paths)
    return {n for n in names if stated.get(n, 0) == decoded.get(n, 0)}


def tolerant_raw_trips(spark: SparkSession, folder: str, expected: Mapping[str, Fleet]) -> tuple[DataFrame, dict[str, str]]:
    """Raw trips of the loadable files among ``expected`` (file name to fleet),
    and each expected file's status: ``loaded``, ``missing``, ``damaged`` or
    ``incomplete``. ``source_file`` is the name of the file itself.
    """
    paths = {name: path for name, path in list_files(spark, folder).items() if name in expected}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = dict(zip(paths, pool.map(lambda p: footer_schema(spark, p), paths.values())))
    status, groups = dict.fromkeys(expected, "missing"), defaultdict(list)
    for name, schema in schemas.items():
        if schema is None:
            status[name] = "damaged"
        elif set(required_columns(expected[name])) - set(schema.fieldNames()):
            status[name] = "incomplete"
        else:
            groups[expected[name], schema.json()].append(name)
    parts = [empty_raw_trips(spark)]
    for (fleet, _), names in groups.items():
        schema = schemas[names[0]]
        whole = _whole_files(spark, [paths[n] for n in names], schema, fleet)
        status |= {n: "loaded" if n in whole else "damaged" for n in names}
        if whole:
            parts.append(conform_fleet(_scan(spark, sorted(paths[n] for n in whole), schema), fleet))
    return reduce(DataFrame.unionByName, parts), status
