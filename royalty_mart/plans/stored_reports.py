"""Reports taken from stored facts: the standing report pack, and searches that skip files.

The facts are written once; every report then reads only the columns it needs of
them, and no report joins a line to its process or report rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.plans import dimensions as D
from royalty_mart.plans import reports as R
from royalty_mart.plans.facts import counted, fact_reservation_from
from royalty_mart.plans.loads import (
    FACT_KEYS,
    MartStore,
    one_at_a_time,
    run_store_fact,
)
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.session import configure
from royalty_mart.sources.store import materialize, replace_table, write_clustered
from royalty_mart.sources.tables import Inputs

#: Rows of a stored part when a fact is searched by date, and the least number of parts.
PART_ROWS, LEAST_PARTS = 1_000_000, 64


def report_pack(spark: SparkSession, inputs: Inputs, fact: DataFrame, fact_res: DataFrame) -> dict[str, DataFrame]:
    """The standing payout reports by name, all from the given counted facts."""
    holders = materialize(D.checked_dim_rights_holder(inputs).select(
        "ip_base_key", "ip_base_name", "member_type", "country_code", "date_of_death"))
    return {
        "payout_by_area_right": R.build_payout_by_area_right(fact),
        "payout_by_holder": R.build_payout_by_holder(fact),
        "payout_by_society": R.build_payout_by_society(
            fact, D.build_dim_society(inputs.payout_lines, inputs.code_lists)),
        "payout_by_country": R.build_payout_by_country(fact),
        "payout_by_role": R.build_payout_by_role(fact, D.build_dim_role(spark)),
        "top_works_per_year": R.build_top_works_per_year(fact),
        "holder_payouts_with_profile": R.build_holder_payouts_with_profile(fact, holders),
        "holder_year_over_year": R.build_holder_year_over_year(fact),
        "usage_lag_years": R.build_usage_lag_years(fact),
        "analogy_payouts": R.build_analogy_payouts(fact, inputs.processes),
        "deceased_holders_paid": R.build_deceased_holders_paid(fact, holders),
        "reservation_vs_payout_by_process": R.build_reservation_vs_payout_by_process(fact, fact_res),
        "production_payouts": R.build_production_payouts(
            fact, D.build_dim_production(inputs.report_rows, inputs.payout_lines)),
    }


@one_at_a_time
def write_report_pack(spark: SparkSession, root: str, fact: DataFrame, fact_res: DataFrame,
                      store: MartStore | None = None) -> DataFrame:
    """Write every report of the pack as a table; returns rows and money per report and load year."""
    controls = []
    for name, report in report_pack(spark, Inputs(spark, root), fact, fact_res).items():
        path = store.path(f"report_{name}")
        replace_table(report, path)
        stored = spark.read.schema(report.schema).parquet(path)
        year = F.col("load_year") if "load_year" in report.columns else F.lit(None)
        controls.append(stored.groupBy(year.cast("int").alias("load_year")).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("paid").cast(MONEY_SUM).alias("paid"))
            .select(F.lit(name).alias("report_name"), "load_year", "row_count", "paid"))
    found = controls[0]
    for more in controls[1:]:
        found = found.unionByName(more)
    return found


def payout_report_pack(spark: SparkSession, root: str) -> DataFrame:
    """Both facts stored once and all standing payout reports taken from them, with control totals."""
    fact, fact_res = (counted(run_store_fact(configure(spark), root, name))
                      for name in ("fact_payout", "fact_reservation"))
    return write_report_pack(spark, root, fact, fact_res)


def rows_read_per_month(stored: DataFrame, date_columns: list[str], amount: str) -> DataFrame:
    """For each month of each date column, its rows and those of the files that a search for it opens.

    A file is opened when the month lies between its first and its last date, which is
    what its statistics tell a reader.
    """
    located = stored.select(*date_columns, amount, F.col("_metadata.file_path").alias("part"))
    days = F.explode(F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("day")) for c in date_columns]))
    # One small row for each file, date column and month.
    months = materialize(
        located.select("part", amount, days.alias("d"))
        .groupBy("part", "d.date_column", F.trunc("d.day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("reserved")))
    parts = months.groupBy("part", "date_column").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("n").alias("part_rows"))
    total = parts.groupBy("date_column").agg(F.sum("part_rows").alias("total_rows"))
    found = (months.where(F.col("month").isNotNull()).groupBy("date_column", "month")
             .agg(F.sum("n").alias("row_count"), F.sum("reserved").cast(MONEY_SUM).alias("reserved")))
    opened = (found.select("date_column", "month").join(parts, "date_column")
              .where(F.col("month").between(F.col("first"), F.col("last")))
              .groupBy("date_column", "month").agg(F.sum("part_rows").alias("rows_read")))
    return found.join(opened, ["date_column", "month"]).join(total, "date_column").select(
        "date_column", "month", "row_count", "reserved", "rows_read", "total_rows")


@one_at_a_time
def run_write_date_skipping(spark: SparkSession, root: str, store: MartStore | None = None,
                            part_rows: int = PART_ROWS) -> DataFrame:
    """Store the reservation fact for searches by either date, and tell what each month's search reads."""
    inputs = Inputs(configure(spark), root)
    fact = fact_reservation_from(inputs)
    path = store.path("reservation_by_date")
    parts = max(LEAST_PARTS, inputs.reserved_lines.count() // part_rows)
    write_clustered(fact, path, FACT_KEYS["fact_reservation"], parts=parts)
    return rows_read_per_month(spark.read.schema(fact.schema).parquet(path), ["date_of_use", "settled_date"],
                               "reserved_amount")


def write_date_skipping(spark: SparkSession, root: str) -> DataFrame:
    """How much of the stored reservation fact a search by month reads, for either of its dates."""
    return run_write_date_skipping(spark, root)
