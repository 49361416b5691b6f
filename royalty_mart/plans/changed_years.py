"""Reloading only the load years whose input changed.

Each year's input is summed up in a checksum per table that does not depend on the
order of rows but notices one more copy of a row. The checksums are stored with the
facts; a year whose checksums differ from the stored ones is loaded again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from royalty_mart.plans.facts import facts_to_store
from royalty_mart.plans.loads import FACT_KEYS, MartStore, load_years
from royalty_mart.plans.staging import build_stg_report_process
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.sources.store import append_rows, exclusive, file_names, replace_table, replace_years
from royalty_mart.sources.tables import Inputs

CHECKSUMS, HISTORY = "input_checksums", "reload_history"
CHECKSUM_SCHEMA = "load_year int, table_name string, n bigint, checksum decimal(38,0)"
RESULT_SCHEMA = ("load_year int, reloaded boolean, paid_before decimal(28,4), paid_after decimal(28,4), "
                 "reserved_before decimal(28,4), reserved_after decimal(28,4)")


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns of a row that also tells where its nulls are."""
    values = [F.to_json(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema]
    return F.xxhash64(*values, *[F.isnull(c) for c in df.columns]).cast("decimal(38,0)")


def _summed(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, row_hash(df).alias("h")).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("h").alias("checksum"))


def input_checksums(inputs: Inputs) -> DataFrame:
    """(load_year, table_name, n, checksum) of what each year's facts are built from.

    Report rows count for every year that has a process paid on them, whatever year
    they are filed under; they are summed per process before they meet the years.
    """
    own = {"payout_lines": inputs.payout_lines, "reserved_lines": inputs.reserved_lines,
           "processes": inputs.processes, "deductions": inputs.deductions}
    found = _summed(inputs.report_rows, "processkey").join(
        build_stg_report_process(inputs.processes).select(
            "load_year", F.col("report_process_key").alias("processkey")).distinct(), "processkey").groupBy("load_year").agg(
        F.sum("n").alias("n"), F.sum("checksum").alias("checksum")).select(
        "load_year", F.lit("report_rows").alias("table_name"), "n", "checksum")
    for name, df in own.items():
        found = found.unionByName(_summed(df, "load_year").withColumn("table_name", F.lit(name)))
    return found.select("load_year", "table_name", "n", F.col("checksum").cast("decimal(38,0)").alias("checksum"))


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one before its first load."""
    if file_names(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def reload_changed_years(spark: SparkSession, inputs: Inputs, store: MartStore) -> DataFrame:
    """Load both facts for the years whose input differs from that of their last load.

    Returns each load year of the payout and reserved lines with whether it was loaded
    and its money before and after; loaded years are also added to a history. Other years' files stay as they are. Checksums are
    stored last, so a run that stops midway is repeated by the next.
    """
    plans = facts_to_store(inputs)
    facts = {"fact_payout": (plans["fact_payout"], "amount_distributed"),
             "fact_reservation": (plans["fact_reservation"], "reserved_amount")}

    def money() -> list[dict[int, object]]:
        return [dict(_stored(spark, store.path(name), plan.schema).groupBy("load_year")
                     .agg(F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)).collect())
                for name, (plan, amount) in facts.items()]

    with exclusive(spark, store.root):
        # A handful of rows for each load year.
        now = {tuple(r) for r in input_checksums(inputs).collect()}
        then = {tuple(r) for r in _stored(spark, store.path(CHECKSUMS), CHECKSUM_SCHEMA).collect()}
        changed = sorted({year for year, *_ in now ^ then})
        before = money()
        if changed:
            for name, (plan, _) in facts.items():
                replace_years(plan, store.path(name), changed, FACT_KEYS[name])
            replace_table(spark.createDataFrame(sorted(now), CHECKSUM_SCHEMA).coalesce(1), store.path(CHECKSUMS))
        after = money()
        years = sorted({*load_years(inputs.payout_lines), *load_years(inputs.reserved_lines)})
        paid, held = zip(before, after)
        found = spark.createDataFrame(
            [(y, y in changed, *(m.get(y, Decimal(0)) for m in (*paid, *held))) for y in years], RESULT_SCHEMA)
        if changed:
            append_rows(found.where("reloaded").withColumn("reloaded_at", F.current_timestamp()).coalesce(1),
                        store.path(HISTORY))
    return found
