"""Payout and reservation facts.

The payout fact is a star join of payout lines to their process context
and their report usage:

1. *Process context* (small, one row per approved process x commission x
   report process of a year) = approved processes ⋈ commission ⋈ report
   process mapping, all on (load_year, process). Lines join it on their own
   process; AQE broadcasts it from its measured size, so the hot process
   that carries a tenth of all lines causes no skewed shuffle here.
2. *Report usage* = report rows ⋈ report works on (year, report process,
   report, row), with equal rows and equal work entries counted rather than
   listed (see ``report_usage``). Lines join it on (year, report process,
   report, row, work), a fine-grained composite key that spreads even the
   hot process evenly, and are replicated by the combination count.
3. Deduction shares (small, per process and right type) join optionally.

Inner joins drop lines without an approved process, commission, report row
or report work, and repeated analogy or process rows multiply lines: that is
the mart's rule, and ``dropped_payout_lines`` reports what was dropped.

Money is rebuilt from the net amount in exact decimals: commission is
``factor x net`` rounded half up to 4 places, gross = commission + net.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from royalty_mart.functions import (
    allocate,
    commission_on,
    composite_key,
    date_of_use,
    gross_from,
    norm_code,
    settled_date,
)
from royalty_mart.plans.staging import (
    build_stg_approved_process,
    build_stg_commission,
    build_stg_deduction_shares,
    build_stg_report_process,
    build_stg_report_rows,
    build_stg_report_works,
)
from royalty_mart.schemas import MONEY, PAYOUT_FACT_COLUMNS
from royalty_mart.sources.store import materialize
from royalty_mart.sources.tables import Inputs, scan_year

# Approval codes of reserved lines that enter the reservation fact.
RESERVATION_APPROVALS = (0, 1, 2, 5, 6, 7, 8, 9)

#: Rows of the process context up to which every task gets all of it, so that the lines
#: meet it where they are.
MOST_SENT = 2_000_000

#: In a counted fact, how many rows of the fact each row stands for.
COPIES = "copies"

PAYOUT_FACT_NAMES = [name for name, _ in PAYOUT_FACT_COLUMNS] + ["load_year"]
RESERVATION_FACT_COLUMNS: list[tuple[str, str]] = [
    ("dist_key", "bigint"),
    ("dist_area_code_key", "string"),
    ("dist_code_group_key", "int"),
    ("dist_code_key", "string"),
    ("process_key", "bigint"),
    ("report_key", "bigint"),
    ("report_row_key", "bigint"),
    ("ice_work_key", "bigint"),
    ("commission_type_key", "smallint"),
    ("country_of_use_code", "string"),
    ("approved_for_distribution", "smallint"),
    ("res_status", "smallint"),
    ("work_key", "bigint"),
    ("usage_key", "bigint"),
    ("date_of_use", "date"),
    ("settled_date", "date"),
    ("reserved_share", "decimal(5,2)"),
    ("amount_to_distribute", "decimal(18,4)"),
    ("commission_amount", "decimal(18,4)"),
    ("commission_percent", "decimal(5,2)"),
    ("reserved_amount", "decimal(18,4)"),
    ("load_year", "int"),
]


@dataclass(frozen=True)
class StagingSet:
    """The staging relations the facts read: plans, or tables read back from the store."""

    approved: DataFrame
    commission: DataFrame
    report_process: DataFrame
    deduction_shares: DataFrame | None
    report_rows: DataFrame
    report_works: DataFrame
    context: DataFrame | None = None


def staging_plans(processes: DataFrame, deductions: DataFrame | None, report_rows: DataFrame,
                  year: int | None = None) -> StagingSet:
    """Staging as lazy plans over the inputs (restricted to ``year`` if given).

    Without ``deductions`` there are no deduction shares (the reservation
    fact does not use them).
    """
    return StagingSet(
        approved=build_stg_approved_process(processes, year),
        commission=build_stg_commission(processes, year),
        report_process=build_stg_report_process(processes, year),
        deduction_shares=(None if deductions is None
                          else build_stg_deduction_shares(deductions, year)),
        report_rows=build_stg_report_rows(processes, report_rows, year),
        report_works=build_stg_report_works(processes, report_rows, year),
    )


def process_context(st: StagingSet) -> DataFrame:
    """Approved process x commission x report process, per (load_year, process)."""
    if st.context is not None:
        return st.context
    keys = ["load_year", "process_key"]
    return (st.approved.join(st.commission, keys, "inner").join(st.report_process, keys, "inner")
            .select(F.col("load_year").alias("ctx_year"), F.col("process_key").alias("ctx_process"),
                    "dist_area_code", "commission_factor", "commission_percent",
                    "commission_type", "report_process_key"))


def measured(lookup: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """``lookup`` computed once and counted.

    Before it has run, Spark cannot know how small it is, and shuffles all lines
    to it. Counted first, it is sent to every task unless it has over ``most`` rows.
    """
    lookup = materialize(lookup)
    return F.broadcast(lookup) if lookup.count() <= most else lookup


def with_measured_context(st: StagingSet) -> StagingSet:
    """``st`` with its process context computed once and counted."""
    return replace(st, context=measured(process_context(st)))


REPORT_KEY = ["load_year", "process_key", "report_key", "report_row_key"]


def counted_report_rows(st: StagingSet) -> DataFrame:
    """Report rows used per year, counted per (key, country, date of use)."""
    return (st.report_rows.groupBy(*REPORT_KEY, "country_of_use", "date_of_use")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def report_usage(st: StagingSet) -> DataFrame:
    """Report row x report work combinations, counted instead of listed.

    Equal report rows and equal work entries are counted per report-row key
    first, and the counts are joined on that key: the pair (row variant,
    work entry) then stands for ``n_rows x n_works`` combinations, exactly
    the rows an explicit join of the two staging relations would give. So a
    report row repeated many times never multiplies itself inside one task;
    only payout lines that match it are replicated, as the fact requires.
    The counts are pre-aggregated map-side before any shuffle, so even a
    copy group holding a large share of all report rows collapses to one
    row per task instead of landing whole in one task.
    """
    rows = counted_report_rows(st)
    works = (st.report_works.groupBy(*REPORT_KEY, "work_key", "duration")
             .agg(F.count(F.lit(1)).alias("n_works")))
    return rows.join(works, REPORT_KEY, "inner").select(
        F.col("load_year").alias("ru_year"), F.col("process_key").alias("ru_process"),
        F.col("report_key").alias("ru_report"), F.col("report_row_key").alias("ru_row"),
        F.col("work_key").alias("ru_work"), "country_of_use", F.col("date_of_use").alias("ru_date"),
        "duration", (F.col("n_rows") * F.col("n_works")).alias(COPIES))


def listed(counted: DataFrame) -> DataFrame:
    """The rows of a counted fact as often as they occur, without their count."""
    return (counted.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col(COPIES).cast("int"))))
            .drop("__copy", COPIES))


def counted(fact: DataFrame) -> DataFrame:
    """A fact listed row by row, such as a stored one, in the shape of a counted fact."""
    return fact.withColumn(COPIES, F.lit(1))


@dataclass(frozen=True)
class PayoutContext:
    """What the payout fact joins lines to: process context, report usage, shares."""

    process: DataFrame
    usage: DataFrame
    shares: DataFrame


def payout_context(st: StagingSet, materialized: bool = False) -> PayoutContext:
    """The payout fact's lookups; ``materialized`` computes them once and stores them.

    A stream joins every micro-batch to these relations, so it asks for
    them materialized: otherwise each batch would recompute the staging
    aggregates and report-row counts from the inputs.
    """
    ctx = PayoutContext(
        process=process_context(st),
        usage=report_usage(st),
        shares=st.deduction_shares.select(
            F.col("load_year").alias("ds_year"), F.col("process_key").alias("ds_process"),
            F.col("type_of_right").alias("ds_right"), "stip_share", "mem_share", "other_share"))
    if materialized:
        ctx = PayoutContext(*(materialize(df) for df in (ctx.process, ctx.usage, ctx.shares)))
    return ctx


def payout_lines_in_context(lines: DataFrame, st: StagingSet | PayoutContext) -> DataFrame:
    """Payout lines joined to process context and report usage (inner joins).

    ``copies`` says how many fact rows each result row stands for.
    """
    pc = st if isinstance(st, PayoutContext) else payout_context(st)
    ctx, usage = pc.process, pc.usage
    with_ctx = lines.join(ctx, (lines["load_year"] == ctx["ctx_year"])
                          & (lines["processkey"] == ctx["ctx_process"]), "inner")
    return with_ctx.join(
        usage,
        (with_ctx["load_year"] == usage["ru_year"])
        & (with_ctx["report_process_key"] == usage["ru_process"])
        & (with_ctx["reportkey"] == usage["ru_report"])
        & (with_ctx["reportrowkey"] == usage["ru_row"])
        & (with_ctx["workkey"] == usage["ru_work"]),
        "inner")


def build_fact_payout(payout_lines: DataFrame, processes: DataFrame, deductions: DataFrame,
                      report_rows: DataFrame, year: int | None = None) -> DataFrame:
    """The payout fact: one row per line and matching context combination."""
    return fact_payout_from_staging(scan_year(payout_lines, year),
                                    staging_plans(processes, deductions, report_rows, year))


def fact_payout_from_staging(lines: DataFrame, st: StagingSet | PayoutContext) -> DataFrame:
    """The payout fact over given payout lines and staging relations (or their context)."""
    return listed(counted_payout_from_staging(lines, st))


def counted_payout_from_staging(lines: DataFrame, st: StagingSet | PayoutContext) -> DataFrame:
    """The payout fact with equal combinations of one line counted in ``copies``.

    Sums need no more than that, so reports never copy a line.
    """
    pc = st if isinstance(st, PayoutContext) else payout_context(st)
    joined = payout_lines_in_context(lines, pc)
    shares = pc.shares
    tor = norm_code("typeofright")
    full = joined.join(shares, (joined["load_year"] == shares["ds_year"])
                       & (joined["processkey"] == shares["ds_process"])
                       & (tor == shares["ds_right"]), "left")
    net = F.col("amount") + F.col("deductamount")
    commission = commission_on(net, "commission_factor")
    return full.select(
        F.col("distributionkey").alias("dist_key"),
        F.col("dist_area_code").alias("dist_area_code_key"),
        F.col("distributioncodegroupcode").alias("dist_code_group_key"),
        F.col("distributioncode").alias("dist_code_key"),
        F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"),
        F.col("reportrowkey").alias("report_row_key"),
        F.col("iceworkkey").alias("ice_work_key"),
        F.col("iceipbasekey").alias("ice_ip_base_key"),
        F.col("iceipnamekey").alias("ice_ip_name_key"),
        F.col("commisiontype").alias("commission_type_key"),
        F.col("societycode").alias("society_code"),
        F.col("usagereportsocietycode").alias("usage_report_society_code"),
        F.col("helpsocietycode").alias("help_society_code"),
        composite_key("selectiontype", "localprodkey").alias("production_key"),
        F.col("country_of_use").alias("country_of_use_code"),
        F.col("caecode").alias("cae_code"),
        F.col("typeofright").alias("type_of_right"),
        F.col("workkey").alias("work_key"),
        F.col("usagekey").alias("usage_key"),
        F.col("car"),
        date_of_use("ru_date").alias("date_of_use"),
        F.col("currency").alias("currency_code"),
        F.col("numberofuses").alias("number_of_uses_by_work"),
        F.col("duration").alias("duration_sec_by_work"),
        F.col("shareprc").alias("share_prc"),
        gross_from(net, commission).alias("amount_to_distribute"),
        commission.alias("commission_amount"),
        F.col("commission_percent"),
        net.cast(MONEY).alias("amount_after_commission"),
        F.col("deductamount").alias("deduct_amount_tot"),
        allocate("deductamount", "stip_share").alias("deduct_amount_stip"),
        allocate("deductamount", "mem_share").alias("deduct_amount_mem"),
        allocate("deductamount", "other_share").alias("deduct_amount_other"),
        F.col("amount").alias("amount_distributed"),
        F.col("load_year"),
        COPIES,
    )


def build_fact_reservation(reserved_lines: DataFrame, processes: DataFrame,
                           report_rows: DataFrame, year: int | None = None) -> DataFrame:
    """The reservation fact: admitted reserved lines with gross and commission rebuilt."""
    return fact_reservation_from_staging(scan_year(reserved_lines, year),
                                         staging_plans(processes, None, report_rows, year))


def fact_reservation_from_staging(reserved_lines: DataFrame, st: StagingSet) -> DataFrame:
    """The reservation fact over given reserved lines and staging relations."""
    return listed(counted_reservation_from_staging(reserved_lines, st))


def counted_reservation_from_staging(reserved_lines: DataFrame, st: StagingSet) -> DataFrame:
    """The reservation fact with equal report rows of one line counted in ``copies``."""
    lines = reserved_lines.where(F.col("approvedfordistribution").isin(*RESERVATION_APPROVALS))
    ctx = process_context(st)
    rows = counted_report_rows(st).select(
        F.col("load_year").alias("rr_year"), F.col("process_key").alias("rr_process"),
        F.col("report_key").alias("rr_report"), F.col("report_row_key").alias("rr_row"),
        "country_of_use", F.col("date_of_use").alias("rr_date"), F.col("n_rows").alias(COPIES))
    with_ctx = lines.join(ctx, (lines["load_year"] == ctx["ctx_year"])
                          & (lines["processkey"] == ctx["ctx_process"]), "inner")
    full = with_ctx.join(rows, (with_ctx["load_year"] == rows["rr_year"])
                         & (with_ctx["report_process_key"] == rows["rr_process"])
                         & (with_ctx["reportkey"] == rows["rr_report"])
                         & (with_ctx["reportrowkey"] == rows["rr_row"]), "inner")
    net = F.col("reservedamount")
    commission = commission_on(net, "commission_factor")
    return full.select(
        F.col("distributionkey").alias("dist_key"),
        F.col("dist_area_code").alias("dist_area_code_key"),
        F.col("distributioncodegroupcode").alias("dist_code_group_key"),
        F.col("distributioncode").alias("dist_code_key"),
        F.col("processkey").alias("process_key"),
        F.col("reportkey").alias("report_key"),
        F.col("reportrowkey").alias("report_row_key"),
        F.col("iceworkkey").alias("ice_work_key"),
        F.col("commission_type").alias("commission_type_key"),
        F.col("country_of_use").alias("country_of_use_code"),
        F.col("approvedfordistribution").alias("approved_for_distribution"),
        F.col("resstatus").alias("res_status"),
        F.col("workkey").alias("work_key"),
        F.col("usagekey").alias("usage_key"),
        date_of_use("rr_date").alias("date_of_use"),
        settled_date("settledtimestp").alias("settled_date"),
        F.col("reservedshare").alias("reserved_share"),
        gross_from(net, commission).alias("amount_to_distribute"),
        commission.alias("commission_amount"),
        F.col("commission_percent"),
        F.col("reservedamount").alias("reserved_amount"),
        F.col("load_year"),
        COPIES,
    )


def fact_payout_from(inputs: Inputs, year: int | None = None) -> DataFrame:
    return build_fact_payout(inputs.payout_lines, inputs.processes, inputs.deductions,
                             inputs.report_rows, year)


def fact_reservation_from(inputs: Inputs) -> DataFrame:
    return build_fact_reservation(inputs.reserved_lines, inputs.processes, inputs.report_rows)


def facts_to_store(inputs: Inputs) -> dict[str, DataFrame]:
    """Both facts of all load years by name, with one measured process context between them."""
    st = with_measured_context(staging_plans(inputs.processes, inputs.deductions, inputs.report_rows))
    return {"fact_payout": fact_payout_from_staging(inputs.payout_lines, st),
            "fact_reservation": fact_reservation_from_staging(inputs.reserved_lines, st)}


def counted_payout_from(inputs: Inputs) -> DataFrame:
    return counted_payout_from_staging(
        inputs.payout_lines, staging_plans(inputs.processes, inputs.deductions, inputs.report_rows))


def counted_reservation_from(inputs: Inputs) -> DataFrame:
    return counted_reservation_from_staging(
        inputs.reserved_lines, staging_plans(inputs.processes, None, inputs.report_rows))
