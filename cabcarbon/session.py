"""Session helpers: a tuned local session and the folders jobs write to.

On a cluster the session comes from the platform; jobs then only read two
settings from it:

- ``spark.cabcarbon.output.dir``: root under which stage tables are written. When
  unset, tables go under the shared checkpoint folder the cluster names in
  ``spark.checkpoint.dir``, and failing that under the SQL warehouse folder.
- ``spark.checkpoint.dir``: shared folder for reliable checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cabcarbon.output.dir"


def local_session(cores: str | int = "*", shuffle_partitions: int = 8, app_name: str = "cabcarbon") -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed shuffle partitions; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder for stage tables written by jobs (see module docstring).

    Only a local session may leave both settings unset: executors of a cluster
    don't share the warehouse folder of a machine.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return os.path.join(ckpt, "cabcarbon-tables")
    master = spark.conf.get("spark.master", "")
    if master == "local" or master.startswith("local["):
        return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "cabcarbon")
    raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder holding one job's stage tables."""
    return os.path.join(output_dir or output_root(spark), job)
