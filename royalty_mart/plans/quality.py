"""Data-quality reports: what the mart drops, what would break it, what looks wrong.

* ``dropped_payout_lines``   payout lines the payout fact drops, with the first reason
* ``strict_cast_violations`` input values that would make a strict conversion fail
* ``share_overallocation``   line groups whose shares add up to more than 100 %
* ``duplicate_payout_lines`` lines repeated identically in every column

Each line-level test is a left join of the lines to a *distinct* key set
(one row per key), flagged with a marker column, so no line is multiplied
and every repeated line is reported on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions.dates import is_valid_yyyymmdd
from royalty_mart.functions.text import is_digits
from royalty_mart.plans.facts import StagingSet, staging_plans
from royalty_mart.plans.loads import MartStore, one_at_a_time
from royalty_mart.plans.members import build_stg_member
from royalty_mart.sources.store import read_table, replace_table
from royalty_mart.sources.tables import Inputs

DROP_REASONS = ("no_approved_process", "no_commission", "no_report_row", "no_report_work")
MEMBER_CODE_COLUMNS = ("mdmdst", "mdstav", "mdknkd", "mdsbyt", "mdstop")
MEMBER_DATE_COLUMNS = ("crtdte", "mdafdt", "mdatdt", "mdaudt", "mdstdt", "mdsodt")


def _flag(lines: DataFrame, keys: DataFrame, on: list[tuple[str, str]], flag: str) -> DataFrame:
    """``lines`` with boolean ``flag``: does a row of ``keys`` match on the column pairs?"""
    k = keys.select(*[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)]).distinct() \
        .withColumn(flag, F.lit(True))
    cond = None
    for i, (left, _) in enumerate(on):
        c = lines[left] == k[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = lines.join(k, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(on))]).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def build_dropped_payout_lines(payout_lines: DataFrame, st: StagingSet) -> DataFrame:
    """Payout lines without a fact row, each with the first test it fails.

    The report tests use one relation keyed by (year, process, report, row):
    the report rows reachable through the process's report processes, each
    with the set of work keys listed on them (bounded by one row's works).
    So the lines are joined once for both the row and the work test.
    """
    lines = payout_lines.select("load_year", "processkey", "reportkey", "reportrowkey", "workkey",
                                "amount")
    rp = (st.report_process.where(F.col("report_process_key").isNotNull())
          .select("load_year", "process_key", "report_process_key").distinct())
    works = st.report_works.select(F.col("load_year").alias("y"), F.col("process_key").alias("r"),
                                   "report_key", "report_row_key", "work_key")
    rows = (st.report_rows.select(F.col("load_year").alias("y"), F.col("process_key").alias("r"),
                                  "report_key", "report_row_key")
            .withColumn("work_key", F.lit(None).cast("bigint")))
    report_keys = (rows.unionByName(works)
                   .groupBy("y", "r", "report_key", "report_row_key")
                   .agg(F.collect_set("work_key").alias("work_keys")))
    by_process = (rp.join(report_keys, (rp["load_year"] == report_keys["y"])
                          & (rp["report_process_key"] == report_keys["r"]))
                  .groupBy("load_year", "process_key", "report_key", "report_row_key")
                  .agg(F.flatten(F.collect_set("work_keys")).alias("work_keys"))
                  .select(F.col("load_year").alias("b_year"), F.col("process_key").alias("b_process"),
                          F.col("report_key").alias("b_report"),
                          F.col("report_row_key").alias("b_row"), "work_keys"))
    f = _flag(lines, st.approved, [("load_year", "load_year"), ("processkey", "process_key")],
              "has_approved")
    f = _flag(f, st.commission, [("load_year", "load_year"), ("processkey", "process_key")],
              "has_commission")
    f = f.join(by_process, (f["load_year"] == by_process["b_year"])
               & (f["processkey"] == by_process["b_process"])
               & (f["reportkey"] == by_process["b_report"])
               & (f["reportrowkey"] == by_process["b_row"]), "left")
    has_row = F.col("b_year").isNotNull()
    has_work = has_row & F.coalesce(F.array_contains("work_keys", F.col("workkey")), F.lit(False))
    reason = (F.when(~F.col("has_approved"), F.lit(DROP_REASONS[0]))
              .when(~F.col("has_commission"), F.lit(DROP_REASONS[1]))
              .when(~has_row, F.lit(DROP_REASONS[2]))
              .when(~has_work, F.lit(DROP_REASONS[3])))
    return f.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "load_year", F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"), F.col("reportrowkey").alias("report_row_key"),
        F.col("workkey").alias("work_key"), "amount", "reason")


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One scan of ``df``: (table, column, value) for every failing check."""
    items = F.array(*[
        F.when(bad, F.struct(F.lit(col).alias("column_name"), value.alias("value")))
        for col, value, bad in checks])
    return (df.select(F.explode(items).alias("v")).where(F.col("v").isNotNull())
            .select(F.lit(table).alias("table_name"), "v.column_name", "v.value"))


def build_strict_cast_violations(work_versions: DataFrame, holder_versions: DataFrame,
                                 members: DataFrame, processes: DataFrame) -> DataFrame:
    wd = F.col("workduration")
    hms_digits = F.concat(F.substring(wd, 1, 2), F.substring(wd, 4, 2), F.substring(wd, 7, 2))
    works = _violations(work_versions, "work_versions", [
        ("workduration", wd, wd.isNotNull() & (wd != "") & ~hms_digits.rlike("^[0-9]{6}$"))])
    aff = F.trim("localsocietyaffnbr")
    holders = _violations(holder_versions, "holder_versions", [
        ("localsocietyaffnbr", F.col("localsocietyaffnbr"),
         aff.isNotNull() & (aff != "") & ~is_digits(aff))])
    member_checks = []
    for c in MEMBER_CODE_COLUMNS:
        t = F.trim(c)
        member_checks.append((c, F.col(c), t.isNotNull() & (t != "") & ~is_digits(t)))
    for c in MEMBER_DATE_COLUMNS:
        v = F.col(c)
        member_checks.append((c, v.cast("string"),
                              v.isNotNull() & (v != 0) & ~is_valid_yyyymmdd(v)))
    mem = _violations(members, "members", member_checks)
    full = (processes.where(F.exists("commissions", lambda c: c["commissionpercent"] == 100))
            .select(F.lit("processes").alias("table_name"),
                    F.lit("commissionpercent").alias("column_name"),
                    F.lit("100.00").alias("value")))
    return (works.unionByName(holders).unionByName(mem).unionByName(full)
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def build_share_overallocation(payout_lines: DataFrame) -> DataFrame:
    return (payout_lines.groupBy(
        "load_year", F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"), F.col("reportrowkey").alias("report_row_key"),
        F.col("workkey").alias("work_key"), F.col("typeofright").alias("type_of_right"))
        .agg(F.sum("shareprc").cast("decimal(15,2)").alias("total_share"),
             F.count(F.lit(1)).alias("lines"))
        .where(F.col("total_share") > 100))


def build_duplicate_payout_lines(payout_lines: DataFrame) -> DataFrame:
    """Lines identical in every column (NULLs equal), with their number of copies.

    Whole lines are only grouped where their hash repeats, so that no task holds
    all the different lines it reads.
    """
    line_hash = F.xxhash64(*payout_lines.columns)
    repeated = (payout_lines.groupBy(line_hash.alias("line_hash")).agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("line_hash"))
    return (payout_lines.join(repeated.hint("shuffle_hash"), line_hash == F.col("line_hash"), "left_semi")
            .groupBy(*payout_lines.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("load_year", F.col("processkey").alias("process_key"),
                    F.col("reportkey").alias("report_key"),
                    F.col("reportrowkey").alias("report_row_key"),
                    F.col("workkey").alias("work_key"),
                    F.col("iceipbasekey").alias("ice_ip_base_key"), "amount", "copies"))


def build_member_status_summary(profile: DataFrame) -> DataFrame:
    return profile.groupBy("member_type", "status", "country_code").agg(
        F.count(F.lit(1)).alias("members"))


# --------------------------------------------------------------------------- queries

@one_at_a_time
def run_quarantine(spark: SparkSession, root: str, store: MartStore | None = None) -> DataFrame:
    """Write the payout lines that the fact drops as a table and return it."""
    i = Inputs(spark, root)
    dropped = build_dropped_payout_lines(
        i.payout_lines, staging_plans(i.processes, i.deductions, i.report_rows))
    path = store.path("quarantine_payout_lines")
    replace_table(dropped, path, ["load_year", "process_key", "report_key", "report_row_key", "work_key"])
    return read_table(spark, path)


def dropped_payout_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: payout lines the fact drops, written as a table and returned."""
    return run_quarantine(spark, root)


def strict_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values that would fail a strict conversion, per table, column and value."""
    i = Inputs(spark, root)
    return build_strict_cast_violations(i.work_versions, i.holder_versions, i.members,
                                        i.processes)


def share_overallocation(spark: SparkSession, root: str) -> DataFrame:
    """Line groups whose shares add up to more than 100 %."""
    return build_share_overallocation(Inputs(spark, root).payout_lines)


def duplicate_payout_lines(spark: SparkSession, root: str) -> DataFrame:
    """Payout lines repeated identically in every column."""
    return build_duplicate_payout_lines(Inputs(spark, root).payout_lines)


def member_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Authors and publishers per member type, status and country."""
    i = Inputs(spark, root)
    return build_member_status_summary(build_stg_member(i.members, i.code_lists))
