"""Staging tables of a yearly load.

Each builder is a pure plan over input DataFrames and covers every load year
at once, keyed by ``load_year``; passing ``year`` restricts the plan to one
year (the filter reaches the Parquet scans). The facts read these plans
directly, so within one job Catalyst sees the whole chain and prunes what a
fact does not use.

* ``stg_commission``        commission factor, percentage and type per process
* ``stg_deduction_shares``  deductions bucketed into stipend / member / other
* ``stg_report_process``    process -> process whose usage reports it is paid on
* ``stg_approved_process``  processes in final phase with approved status
* ``stg_report_rows``       report rows (from all years) a year's processes use
* ``stg_report_works``      the works on those report rows
* ``stg_work_grading``      effective grading of each work's latest distribution
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions import commission_factor, norm_code, share_of
from royalty_mart.functions.money import bucket_sum
from royalty_mart.sources.store import assert_unique
from royalty_mart.sources.tables import Inputs, scan_year
from royalty_mart.schemas import MONEY_SUM

# Deduction types with their own bucket.
STIPEND_FUND = 3
MEMBER_FUND = 4
# Approved, final processes.
FINAL_PHASE = "D7"
APPROVED_STATUS = "+"
# Only type-2 attributes of a work are gradings; b-e are the graded classes.
GRADING_ATTRIBUTE = 2
GRADES = ("b", "c", "d", "e")
DEFAULT_GRADE = "a"


# --------------------------------------------------------------------------- builders

def build_stg_commission(processes: DataFrame, year: int | None = None) -> DataFrame:
    """Per (load_year, process): max factor, max percentage, max type.

    The three maxima are independent, so one row may mix commission rows.
    A 100 % commission fails the query (division by zero under ANSI mode).
    """
    elems = (scan_year(processes, year)
             .select("load_year", "processkey", F.explode("commissions").alias("c"))
             .select("load_year", "processkey",
                     F.col("c.commissionpercent").alias("p"),
                     F.col("c.commtype").alias("t")))
    return elems.groupBy("load_year", "processkey").agg(
        F.max(commission_factor("p")).alias("commission_factor"),
        F.max("p").alias("commission_percent"),
        F.max("t").alias("commission_type"),
    ).select("load_year", F.col("processkey").alias("process_key"), "commission_factor",
             "commission_percent", "commission_type")


def build_stg_deduction_shares(deductions: DataFrame, year: int | None = None) -> DataFrame:
    """Deductions per (year, process, right type) in three buckets plus their shares.

    Rows of NULL deduction type count in the total but in no bucket, so the
    shares may sum below 1; groups whose total is 0 or NULL are dropped.
    """
    d = (scan_year(deductions, year)
         .withColumn("type_of_right", norm_code("typeofright"))
         .where(F.col("type_of_right").isNotNull()))
    dt = F.col("deducttype")
    sums = d.groupBy("load_year", "processkey", "type_of_right").agg(
        bucket_sum("deductamount", dt == STIPEND_FUND).alias("deduct_stip"),
        bucket_sum("deductamount", dt == MEMBER_FUND).alias("deduct_mem"),
        bucket_sum("deductamount", dt.isNotNull() & ~dt.isin(STIPEND_FUND, MEMBER_FUND))
        .alias("deduct_other"),
        F.sum("deductamount").cast(MONEY_SUM).alias("deduct_total"),
    ).where(F.col("deduct_total").isNotNull() & (F.col("deduct_total") != 0))
    return sums.select(
        "load_year", F.col("processkey").alias("process_key"), "type_of_right",
        "deduct_stip", "deduct_mem", "deduct_other", "deduct_total",
        share_of("deduct_stip", "deduct_total").alias("stip_share"),
        share_of("deduct_mem", "deduct_total").alias("mem_share"),
        share_of("deduct_other", "deduct_total").alias("other_share"),
    )


def build_stg_report_process(processes: DataFrame, year: int | None = None) -> DataFrame:
    """Each process row -> its analogy targets, or itself when it has none.

    One hop only; repeated rows and repeated targets each give a row.
    """
    keys = F.col("selectedprocesskeys")
    targets = F.when(F.size(keys) > 0, keys).otherwise(F.array(F.col("processkey")))
    return scan_year(processes, year).select(
        "load_year", F.col("processkey").alias("process_key"),
        F.explode(targets).alias("report_process_key"))


def build_stg_approved_process(processes: DataFrame, year: int | None = None) -> DataFrame:
    """Process rows in phase D7 with status ``+`` (trailing blanks and case ignored)."""
    p = scan_year(processes, year)
    approved = ((norm_code("distributionphase") == FINAL_PHASE)
                & (norm_code("distributionstatus") == APPROVED_STATUS))
    return p.where(approved).select(
        "load_year", F.col("processkey").alias("process_key"),
        F.col("distributionareacode").alias("dist_area_code"))


def report_rows_used(processes: DataFrame, report_rows: DataFrame,
                      year: int | None) -> DataFrame:
    """Report rows of any year used by a year's processes, once per using year.

    The (year, report process) pairs are made distinct first, so a process
    listed several times does not repeat its rows; the join then is an inner
    equi-join on the report process key. The pair set is small per year and
    AQE broadcasts it when its measured size allows.
    """
    used = (build_stg_report_process(processes, year)
            .where(F.col("report_process_key").isNotNull())
            .select(F.col("load_year").alias("using_year"), "report_process_key")
            .distinct())
    rows = report_rows.drop("load_year")
    return rows.join(used, rows["processkey"] == used["report_process_key"], "inner")


def build_stg_report_rows(processes: DataFrame, report_rows: DataFrame,
                          year: int | None = None) -> DataFrame:
    """Country and date of use of the report rows a year's processes are paid on."""
    return report_rows_used(processes, report_rows, year).select(
        F.col("using_year").alias("load_year"), F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"), F.col("reportrowkey").alias("report_row_key"),
        F.col("countryofuse").alias("country_of_use"), F.col("dateofuse").alias("date_of_use"))


def build_stg_report_works(processes: DataFrame, report_rows: DataFrame,
                           year: int | None = None) -> DataFrame:
    """Works and durations on the report rows a year's processes are paid on."""
    rows = report_rows_used(processes, report_rows.select(
        "processkey", "reportkey", "reportrowkey", "works", "load_year"), year)
    return rows.select(
        F.col("using_year").alias("load_year"), F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"), F.col("reportrowkey").alias("report_row_key"),
        F.explode("works").alias("w"),
    ).select("load_year", "process_key", "report_key", "report_row_key",
             F.col("w.workkey").alias("work_key"), F.col("w.duration").alias("duration"))


def work_registrations(work_versions: DataFrame) -> DataFrame:
    """One row per attribute element of a work version (repeated rows included)."""
    return work_versions.select(
        "iceworkkey", "distributionkey", F.explode("attributes").alias("a")
    ).select("iceworkkey", "distributionkey",
             F.col("a.localattributetype").alias("attr_type"),
             F.col("a.localattributevalue").alias("attr_value"))


def build_stg_work_grading(work_versions: DataFrame) -> DataFrame:
    """Per work, the grading of its latest distribution plus every value ever seen.

    The latest distribution counts registrations of every type; only the
    output rows must be type 2. Values that differ only in case or trailing
    blanks are one class, listed by their binary-smallest spelling.
    """
    regs = work_registrations(work_versions)
    latest = regs.groupBy("iceworkkey").agg(F.max("distributionkey").alias("distributionkey"))
    classes = (regs.where(F.col("attr_value").isNotNull())
               .groupBy("iceworkkey", F.lower(F.rtrim("attr_value")).alias("cls"))
               .agg(F.min("attr_value").alias("spelling"))
               .groupBy("iceworkkey")
               .agg(F.count(F.lit(1)).alias("grade_count"),
                    F.concat(F.array_join(F.array_sort(F.collect_list("spelling")), ";"),
                             F.lit(";")).alias("grade_list")))
    graded = (regs.join(latest, ["iceworkkey", "distributionkey"], "inner")
              .where(F.col("attr_type") == GRADING_ATTRIBUTE))
    grade = F.when(F.rtrim("attr_value").isin(*GRADES), F.col("attr_value")).otherwise(
        F.lit(DEFAULT_GRADE))
    return graded.join(classes, "iceworkkey", "left").select(
        F.col("distributionkey").alias("dist_key"), F.col("iceworkkey").alias("ice_work_key"),
        grade.alias("grade"),
        F.coalesce(F.col("grade_count"), F.lit(0).cast("bigint")).alias("grade_count"),
        F.col("grade_list"))


# --------------------------------------------------------------------------- queries

def stg_commission(spark: SparkSession, root: str) -> DataFrame:
    """Commission factor, percentage and type per process and load year."""
    return build_stg_commission(Inputs(spark, root).processes)


def stg_deduction_shares(spark: SparkSession, root: str) -> DataFrame:
    """Deduction buckets and shares per process, year and right type."""
    return build_stg_deduction_shares(Inputs(spark, root).deductions)


def stg_report_process(spark: SparkSession, root: str) -> DataFrame:
    """Process -> report process mapping of every year."""
    return build_stg_report_process(Inputs(spark, root).processes)


def stg_approved_process(spark: SparkSession, root: str) -> DataFrame:
    """Approved final processes of every year."""
    return build_stg_approved_process(Inputs(spark, root).processes)


def stg_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Report rows used by each year's processes."""
    i = Inputs(spark, root)
    return build_stg_report_rows(i.processes, i.report_rows)


def stg_report_works(spark: SparkSession, root: str) -> DataFrame:
    """Works on the report rows used by each year's processes."""
    i = Inputs(spark, root)
    return build_stg_report_works(i.processes, i.report_rows)


def stg_work_grading(spark: SparkSession, root: str) -> DataFrame:
    """Effective grading per work; fails when a work would get two rows."""
    grading = build_stg_work_grading(Inputs(spark, root).work_versions)
    assert_unique(grading, ["ice_work_key"], "stg_work_grading")
    return grading
