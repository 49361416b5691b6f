"""Incremental maintenance of payout tables while payout lines stream in.

* ``run_stream_fact_payout``: payout lines arrive as Parquet files in a
  folder; each micro-batch is joined to the static lookups (process
  context, report usage, deduction shares), which are computed and stored
  once when the stream starts rather than recomputed for every batch (a
  stream-static join: inner joins to the first two, left join to the
  shares), and appended to the fact table by the
  Parquet file sink. The sink's commit log and the source offsets in the
  checkpoint folder make every file count exactly once across stops and
  restarts: a batch that was written but not committed is written again
  under the same batch id and only the committed files are read back.
* ``run_stream_payout_totals``: running line counts and amounts per load
  year and process. The aggregate's state lives in the checkpoint; every
  micro-batch rewrites the whole (small: one row per year and process)
  result table, so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.plans.facts import fact_payout_from_staging, payout_context, staging_plans
from royalty_mart.plans.loads import default_store
from royalty_mart.schemas import MONEY_SUM, PAYOUT_FACT_COLUMNS, input_schema
from royalty_mart.sources.store import file_names, read_table
from royalty_mart.sources.tables import Inputs

# File names of payout line files in an input folder.
PAYOUT_FILES = "payout_lines*.parquet"


def payout_line_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None,
                       file_filter: str | None = None) -> DataFrame:
    """Payout lines arriving as Parquet files in the folder ``source``.

    ``file_filter`` is a file-name glob that picks the payout files when the
    folder holds other tables too.
    """
    reader = spark.readStream.schema(input_schema("payout_lines"))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def payout_files(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The folder to stream payout lines under ``root`` from, and the file names to take.

    A dataset of part files is a folder of its own; a single file lies beside
    other tables.
    """
    dataset = f"{root.rstrip('/')}/payout_lines.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(dataset)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return dataset, None
    return root, PAYOUT_FILES


def source_tag(source: str) -> str:
    """A short stable name for an input folder, so two sources never share a table."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def progress_folder(name: str, store_root: str) -> str:
    """Where a stream keeps its progress: beside its output in the store.

    Progress and output must live and go together: progress kept elsewhere
    could outlive a replaced output, and a restart would then skip files
    whose rows are no longer there.
    """
    return f"{store_root.rstrip('/')}/_progress/{name}"


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stream's output table; empty (with its schema) before the first batch."""
    return read_table(spark, path) if file_names(spark, path) else spark.createDataFrame([], schema)


def run_stream_fact_payout(spark: SparkSession, root: str, source: str, output: str,
                           progress: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, file_filter: str | None = None):
    """Start the incremental payout fact; returns the ``StreamingQuery``.

    ``root`` holds the static inputs (processes, deductions, report rows);
    ``source`` is the folder payout line files arrive in.
    """
    inputs = Inputs(spark, root)
    st = staging_plans(inputs.processes, inputs.deductions, inputs.report_rows)
    context = payout_context(st, materialized=True)
    lines = payout_line_stream(spark, source, max_files_per_trigger, file_filter)
    fact = fact_payout_from_staging(lines, context)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", progress).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def build_running_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("load_year", F.col("processkey").alias("process_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY_SUM).alias("amount_sum"))


def run_stream_payout_totals(spark: SparkSession, source: str, output: str, progress: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, file_filter: str | None = None):
    """Start the running totals; returns the ``StreamingQuery``."""
    totals = build_running_totals(
        payout_line_stream(spark, source, max_files_per_trigger, file_filter))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", progress).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_fact_payout(spark: SparkSession, root: str) -> DataFrame:
    """Bring the incremental payout fact up to date with the lines under ``root``.

    Lines already processed by an earlier run are skipped (saved progress),
    so running it again adds nothing; returns the fact table.
    """
    store = default_store(spark)
    name = f"stream_fact_payout/{source_tag(root)}"
    output = store.path(name)
    source, names = payout_files(spark, root)
    query = run_stream_fact_payout(
        spark, root, source, output, progress_folder(name, store.root), file_filter=names)
    query.awaitTermination()
    return _read_output(spark, output, ", ".join(f"{n} {t}" for n, t in PAYOUT_FACT_COLUMNS)
                        + ", load_year int")


def stream_payout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bring the running totals up to date with the lines under ``root``."""
    store = default_store(spark)
    name = f"stream_payout_totals/{source_tag(root)}"
    output = store.path(name)
    source, names = payout_files(spark, root)
    query = run_stream_payout_totals(
        spark, source, output, progress_folder(name, store.root), file_filter=names)
    query.awaitTermination()
    return _read_output(spark, output,
                        "load_year int, process_key bigint, lines bigint, amount_sum decimal(28,4)")
