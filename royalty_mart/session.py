"""Spark session settings the mart relies on.

The mart needs three behaviours from every session it runs in:

* ANSI mode, so that a 100 % commission, an overflowing decimal or a bad
  date raises instead of silently turning into NULL;
* a UTC session time zone, so that placeholder timestamps such as
  ``0001-01-01 00:00:00`` are never shifted;
* adaptive query execution, so that joins against small per-process
  tables become broadcasts from measured sizes and skewed process keys are
  split at run time.

``configure`` applies these to an existing session (a cluster session keeps
its own resources); ``local_session`` builds a local one for tests and timing.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

MART_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the mart's runtime settings to ``spark`` and return it."""
    for key, value in MART_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "royalty_mart",
                  checkpoint_dir: str | None = None,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session with the mart settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in MART_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder, for jobs that store intermediate rows.

    A local session without one gets a temporary folder. On a cluster the
    folder must be shared by all executors, so it has to be named.
    """
    found = checkpoint_root(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver "
                           "and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="royalty-mart-"))
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root under which the mart's tables are stored by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/royalty_mart"
