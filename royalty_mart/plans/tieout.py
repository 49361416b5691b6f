"""Tying the facts back to the lines they were built from.

How many fact rows a line yields depends only on the keys it is joined by. So lines
are summed per key first, and each key then learns how many rows a line of it gives:
no line is copied, and a key that very many lines share is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions.text import zero_pad
from royalty_mart.plans.facts import (
    COPIES,
    RESERVATION_APPROVALS,
    StagingSet,
    counted_report_rows,
    process_context,
    report_usage,
    staging_plans,
)
from royalty_mart.plans.legacy import (
    LEGACY_WORK_NUMBER_DIGITS,
    build_current_legacy_holder_refs,
    build_current_legacy_work_refs,
    holder_name_numbers,
)
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.sources.tables import Inputs

LINE_KEY = ["load_year", "processkey", "reportkey", "reportrowkey"]


def _summed(lines: DataFrame, keys: list[str], amount: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM).alias("amount"))


def _same(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> Column:
    """All ``pairs`` of columns are equal."""
    found = F.lit(True)
    for a, b in pairs.items():
        found = found & (left[a] == right[b])
    return found


def _totals(fact_name: str, keyed: DataFrame) -> DataFrame:
    """One row per load year from rows of (load_year, n, amount, rows): ``rows`` fact rows for each of ``n`` lines."""
    zero = F.lit(0).cast(MONEY_SUM)

    def lines(when: Column) -> Column:
        return F.sum(F.when(when, F.col("n")).otherwise(0)).cast("bigint")

    def money(value: Column) -> Column:
        return F.coalesce(F.sum(value).cast(MONEY_SUM), zero)

    dropped, times = F.col("rows") == 0, F.col("rows").cast("int")
    return keyed.groupBy("load_year").agg(
        lines(F.lit(True)).alias("lines_in"), money(F.col("amount")).alias("amount_in"),
        lines(dropped).alias("lines_dropped"),
        money(F.when(dropped, F.col("amount"))).alias("amount_dropped"),
        lines(F.col("rows") > 1).alias("lines_multiplied"),
        F.sum(F.col("n") * F.col("rows")).cast("bigint").alias("rows_out"),
        money(F.col("amount") * times).alias("amount_out"),
    ).select(F.lit(fact_name).alias("fact_name"), "*",
             (F.col("amount_out") - F.col("amount_in") + F.col("amount_dropped"))
             .cast(MONEY_SUM).alias("amount_extra"))


def _with_rows(keyed: DataFrame, st: StagingSet, usage: DataFrame, on: dict[str, str],
               takes_part: Column) -> DataFrame:
    """``keyed`` with the number of fact rows (``rows``) that a line of each key yields."""
    ctx = process_context(st)
    part = keyed.where(takes_part)
    part = part.join(ctx, _same(part, ctx, {"load_year": "ctx_year", "processkey": "ctx_process"}))
    found = part.join(usage, _same(part, usage, on))
    keys = [c for c in keyed.columns if c not in ("n", "amount")]
    rows = found.groupBy(*[F.col(k).alias(f"k_{k}") for k in keys]).agg(F.sum(COPIES).alias("rows"))
    matched = F.lit(True)
    for k in keys:
        matched = matched & F.col(k).eqNullSafe(F.col(f"k_{k}"))
    return keyed.join(rows, matched, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))


def build_payout_tieout(payout_lines: DataFrame, st: StagingSet) -> DataFrame:
    keyed = _summed(payout_lines, [*LINE_KEY, "workkey"], "amount")
    return _totals("payout", _with_rows(keyed, st, report_usage(st), {
        "load_year": "ru_year", "report_process_key": "ru_process", "reportkey": "ru_report",
        "reportrowkey": "ru_row", "workkey": "ru_work"}, F.lit(True)))


def build_reservation_tieout(reserved_lines: DataFrame, st: StagingSet) -> DataFrame:
    admitted = F.coalesce(F.col("approvedfordistribution").isin(*RESERVATION_APPROVALS), F.lit(False))
    keyed = _summed(reserved_lines.withColumn("admitted", admitted), [*LINE_KEY, "admitted"], "reservedamount")
    rows = counted_report_rows(st).select(
        F.col("load_year").alias("rr_year"), F.col("process_key").alias("rr_process"),
        F.col("report_key").alias("rr_report"), F.col("report_row_key").alias("rr_row"),
        F.col("n_rows").alias(COPIES))
    return _totals("reservation", _with_rows(keyed, st, rows, {
        "load_year": "rr_year", "report_process_key": "rr_process", "reportkey": "rr_report",
        "reportrowkey": "rr_row"}, F.col("admitted")))


def build_legacy_tieout(legacy_lines: DataFrame, work_refs: DataFrame, legacy_holder_refs: DataFrame,
                        holder_versions: DataFrame) -> DataFrame:
    """Every legacy line stays; it yields a row for each pair of a matching work and a matching holder name."""
    works = build_current_legacy_work_refs(work_refs).groupBy(F.col("reference").alias("ref")).agg(
        F.count(F.lit(1)).alias("n_works"))
    names = holder_name_numbers(holder_versions).groupBy(F.col("n_number").alias("vecaen")).agg(
        F.count(F.lit(1)).alias("n_names"))
    holders = (build_current_legacy_holder_refs(legacy_holder_refs).join(names, "vecaen", "left")
               .groupBy(F.col("veikey").alias("ipkey"))
               .agg(F.sum(F.coalesce("n_names", F.lit(1))).alias("n_holders")))
    keyed = _summed(legacy_lines, ["workkey", "ipkey"], "amount").withColumn(
        "ref", zero_pad("workkey", LEGACY_WORK_NUMBER_DIGITS))
    rows = F.coalesce("n_works", F.lit(1)) * F.coalesce("n_holders", F.lit(1))
    return _totals("legacy", keyed.join(works, "ref", "left").join(holders, "ipkey", "left").select(
        F.lit(None).cast("int").alias("load_year"), "n", "amount", rows.alias("rows")))


def mart_tieout(spark: SparkSession, root: str) -> DataFrame:
    """Money that went into each fact, was dropped, was counted more than once, and came out."""
    i = Inputs(spark, root)
    st = staging_plans(i.processes, None, i.report_rows)
    return (build_payout_tieout(i.payout_lines, st)
            .unionByName(build_reservation_tieout(i.reserved_lines, st))
            .unionByName(build_legacy_tieout(i.legacy_lines, i.work_refs, i.legacy_holder_refs, i.holder_versions)))
