"""Reports over the payout and reservation facts.

Every report is an aggregate of a counted fact: a row stands for as many fact
rows as its ``copies`` say, so sums multiply and no line is ever copied. Spark
prunes the fact to the columns the report uses and combines sums map-side before
the shuffle on the report's grouping keys. Lookups into dimensions are equi-joins
that AQE turns into broadcasts when the dimension is small. The builders also take
stored facts, through ``counted``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from royalty_mart.functions import composite_key, display_name, norm_code, share_of
from royalty_mart.plans.facts import (
    COPIES,
    counted_payout_from,
    counted_reservation_from,
    listed,
    measured,
)
from royalty_mart.operators import frequent_keys, latest_snapshot, spread_lookup
from royalty_mart.plans.staging import build_stg_report_process
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.sources.tables import Inputs

TOP_WORKS = 10

#: Lines of one process, work, holder or production that one task may get together.
MOST_TOGETHER = 250_000

#: Rows of a code dimension up to which every task gets all of it.
MOST_CODES = 100_000


def _times(col: Column | str) -> Column:
    """A value as often as its row occurs."""
    return (F.col(col) if isinstance(col, str) else col) * F.col(COPIES).cast("int")


def _sum(col: Column | str, alias: str) -> Column:
    return F.sum(_times(col)).cast(MONEY_SUM).alias(alias)


def _uses() -> Column:
    return F.sum(F.col("number_of_uses_by_work") * F.col(COPIES).cast("bigint")).alias("uses")


def _lines() -> Column:
    return F.sum(F.col(COPIES).cast("bigint")).alias("lines")


# --------------------------------------------------------------------------- builders

def build_payout_by_area_right(fact: DataFrame) -> DataFrame:
    """Money per load year, normalised area and normalised right type."""
    return fact.groupBy(
        "load_year", norm_code("dist_area_code_key").alias("area"),
        norm_code("type_of_right").alias("type_of_right"),
    ).agg(
        _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
        _sum("deduct_amount_tot", "deductions"), _sum("deduct_amount_stip", "stip"),
        _sum("deduct_amount_mem", "mem"), _sum("deduct_amount_other", "other"),
        _sum("amount_distributed", "paid"), _lines(),
    )


def build_payout_by_holder(fact: DataFrame) -> DataFrame:
    return fact.groupBy("load_year", "ice_ip_base_key").agg(
        _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
        _sum("amount_distributed", "paid"), _lines(),
        F.count_distinct("ice_work_key").alias("works"))


def build_payout_by_society(fact: DataFrame, dim_society: DataFrame) -> DataFrame:
    sums = fact.groupBy("load_year", "society_code").agg(_sum("amount_distributed", "paid"),
                                                         _lines())
    dim = dim_society.select(F.col("society_code").alias("d_code"), "society_name",
                             "country_code")
    joined = sums.join(dim, sums["society_code"].eqNullSafe(dim["d_code"]), "left")
    return joined.select("load_year", "society_code", "society_name", "country_code", "paid",
                         "lines")


def build_payout_by_country(fact: DataFrame) -> DataFrame:
    return fact.groupBy("load_year", "country_of_use_code").agg(
        _sum("amount_distributed", "paid"),
        _uses(), _lines())


def build_top_works_per_year(fact: DataFrame, top: int = TOP_WORKS) -> DataFrame:
    """Works ranked by money paid per year; ties at the boundary all kept.

    The window runs over one row per (year, work) after the aggregate, and
    ``rank() <= top`` plans as a per-partition group limit before the sort.
    """
    paid = (fact.where(F.col("ice_work_key").isNotNull())
            .groupBy("load_year", "ice_work_key").agg(_sum("amount_distributed", "paid"))
            .where(F.col("paid").isNotNull()))
    w = Window.partitionBy("load_year").orderBy(F.col("paid").desc())
    return (paid.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


def build_holder_payouts_with_profile(fact: DataFrame, dim_holder: DataFrame) -> DataFrame:
    sums = (fact.where(F.col("ice_ip_base_key").isNotNull())
            .groupBy("load_year", "ice_ip_base_key").agg(_sum("amount_distributed", "paid")))
    dim = dim_holder.select(F.col("ip_base_key").alias("ice_ip_base_key"), "ip_base_name",
                            "member_type", "country_code")
    return sums.join(dim, "ice_ip_base_key", "left").select(
        "load_year", "ice_ip_base_key", "ip_base_name", "member_type", "country_code", "paid")


def build_production_payouts(fact: DataFrame, dim_production: DataFrame) -> DataFrame:
    sums = fact.groupBy("production_key").agg(_sum("amount_distributed", "paid"), _lines())
    dim = dim_production.select(F.col("production_key").alias("d_key"), "production_name")
    joined = sums.join(dim, sums["production_key"] == dim["d_key"], "left")
    return joined.select("production_key", "production_name", "paid", "lines")


def build_reservation_by_approval(fact_res: DataFrame) -> DataFrame:
    return fact_res.groupBy("load_year", "approved_for_distribution", "res_status").agg(
        _sum("reserved_amount", "reserved"), _sum("amount_to_distribute", "gross"), _lines(),
        F.sum(F.when(F.col("settled_date").isNotNull(), F.col(COPIES)).otherwise(0))
        .cast("bigint").alias("settled_lines"))


def build_unsettled_reservations(fact_res: DataFrame) -> DataFrame:
    return (fact_res.where(F.col("settled_date").isNull())
            .groupBy("load_year", "process_key")
            .agg(_sum("reserved_amount", "reserved"), _lines(),
                 F.min("date_of_use").alias("first_use")))


def build_analogy_payouts(fact: DataFrame, processes: DataFrame) -> DataFrame:
    """Payouts of processes paid on another process's reports, with that report's year."""
    sums = fact.groupBy("load_year", "process_key").agg(_sum("amount_distributed", "paid"),
                                                        _lines())
    targets = (build_stg_report_process(processes)
               .where(F.col("report_process_key").isNotNull()
                      & (F.col("report_process_key") != F.col("process_key")))
               .select("load_year", "process_key", "report_process_key").distinct())
    report_year = processes.groupBy(F.col("processkey").alias("report_process_key")).agg(
        F.max("load_year").alias("report_year"))
    return (sums.join(targets, ["load_year", "process_key"], "inner")
            .join(report_year, "report_process_key", "left")
            .select("load_year", "process_key", "report_process_key", "report_year", "paid",
                    "lines"))


def build_usage_lag_years(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("date_of_use").isNotNull())
            .groupBy("load_year",
                     (F.col("load_year") - F.year("date_of_use")).cast("int").alias("lag_years"))
            .agg(_sum("amount_distributed", "paid"), _lines()))


def build_holder_year_over_year(fact: DataFrame) -> DataFrame:
    """Each holder-year's payout next to the holder's payout of the year before.

    A self-join of the per-(holder, year) sums on (holder, year - 1): the
    sums are one row per holder and year, so no holder's history is ever
    gathered into one task the way a window per holder would.
    """
    per_year = (fact.where(F.col("ice_ip_base_key").isNotNull())
                .groupBy("ice_ip_base_key", "load_year")
                .agg(_sum("amount_distributed", "paid")))
    prev = per_year.select(F.col("ice_ip_base_key").alias("p_key"),
                           (F.col("load_year") + 1).alias("p_year"),
                           F.col("paid").alias("paid_prev"))
    joined = per_year.join(prev, (per_year["ice_ip_base_key"] == prev["p_key"])
                           & (per_year["load_year"] == prev["p_year"]), "left")
    return joined.select("ice_ip_base_key", "load_year", "paid", "paid_prev",
                         (F.col("paid") - F.col("paid_prev")).cast(MONEY_SUM).alias("change"))


def build_distinct_works_per_year(payout_lines: DataFrame) -> DataFrame:
    return payout_lines.groupBy("load_year").agg(
        F.count_distinct("iceworkkey").alias("works"),
        F.count_distinct("iceipbasekey").alias("holders"),
        F.count_distinct("workkey").alias("report_works"),
        F.count_distinct("processkey").alias("processes"))


def build_approx_distinct_works_per_year(payout_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the distinct counts (relative error ~``rsd``)."""
    return payout_lines.groupBy("load_year").agg(
        F.approx_count_distinct("iceworkkey", rsd).cast("double").alias("works"),
        F.approx_count_distinct("iceipbasekey", rsd).cast("double").alias("holders"),
        F.approx_count_distinct("workkey", rsd).cast("double").alias("report_works"))


def build_approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 of paid amounts; rank error at most n / accuracy."""
    q = F.percentile_approx("amount_distributed", [0.5, 0.9, 0.99], accuracy)
    amounts = fact.where(F.col("amount_distributed").isNotNull()).select(
        "load_year", "dist_area_code_key", "amount_distributed", COPIES)
    return (listed(amounts).groupBy("load_year", "dist_area_code_key")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("load_year", "dist_area_code_key", "n",
                    F.col("q")[0].cast("decimal(18,4)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,4)").alias("p90"),
                    F.col("q")[2].cast("decimal(18,4)").alias("p99")))


def build_reservation_vs_payout_by_process(fact: DataFrame, fact_res: DataFrame) -> DataFrame:
    paid = fact.groupBy("load_year", "process_key").agg(_sum("amount_distributed", "paid"))
    reserved = fact_res.groupBy("load_year", "process_key").agg(
        _sum("reserved_amount", "reserved"))
    return paid.join(reserved, ["load_year", "process_key"], "full_outer").select(
        "load_year", "process_key", "paid", "reserved")


def build_commission_reconciliation(fact: DataFrame) -> DataFrame:
    sums = (fact.where(F.col("amount_to_distribute").isNotNull())
            .groupBy("load_year", "process_key")
            .agg(_sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
                 _sum("amount_after_commission", "net")))
    diff = (F.col("gross") - F.col("commission") - F.col("net")).cast(MONEY_SUM)
    rate = F.when(F.col("net") != 0, share_of("commission", "net"))
    return sums.select("load_year", "process_key", "gross", "commission", "net",
                       diff.alias("diff"), rate.alias("effective_rate"))


def build_deduction_split_residual(fact: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY_SUM)
    sums = fact.groupBy("load_year", "process_key").agg(
        F.coalesce(_sum("deduct_amount_tot", "total"), zero).alias("deduct_total"),
        F.coalesce(_sum(F.col("deduct_amount_stip") + F.col("deduct_amount_mem")
                        + F.col("deduct_amount_other"), "split"), zero).alias("split_total"))
    return (sums.withColumn("residual",
                            (F.col("deduct_total") - F.col("split_total")).cast(MONEY_SUM))
            .where(F.col("residual") != 0))


def build_deceased_holders_paid(fact: DataFrame, dim_holder: DataFrame) -> DataFrame:
    """Payout rows used after a registered death of their holder.

    The earliest death date per holder decides: a row is later than some
    death date exactly when it is later than the earliest one, so each fact
    row joins one row per holder and counts once.
    """
    deaths = (dim_holder.where(F.col("date_of_death").isNotNull())
              .groupBy(F.col("ip_base_key").alias("ice_ip_base_key"))
              .agg(F.min("date_of_death").alias("death_date")))
    rows = fact.join(deaths, "ice_ip_base_key", "inner").where(
        F.col("date_of_use") > F.col("death_date"))
    return rows.groupBy("load_year", "ice_ip_base_key").agg(
        _sum("amount_distributed", "paid"), _lines(), F.min("death_date").alias("death_date"))


def build_payout_star_export(fact: DataFrame, payout_lines: DataFrame, dim_process: DataFrame,
                             dim_work: DataFrame, dim_holder: DataFrame, dim_society: DataFrame,
                             dim_country: DataFrame, dim_production: DataFrame,
                             most: int = MOST_TOGETHER) -> DataFrame:
    """The payout fact with labels from six dimensions (optional, multiplying matches).

    The fact is narrowed to the exported columns first and each dimension to
    its key and label, so every join shuffles as little as possible; societies
    and countries come last, as they are few enough to need no shuffle.
    A few processes, works, holders and productions have a large share of all
    lines: those with more than ``most`` of ``payout_lines`` are dealt over several tasks.
    """
    line = F.xxhash64("process_key", "report_key", "report_row_key", "work_key", "usage_key", "ice_ip_name_key")
    f = listed(fact.select("load_year", "process_key", "ice_work_key", "ice_ip_base_key",
                           "amount_distributed", "society_code", "country_of_use_code",
                           "production_key", line.alias("line"), COPIES))
    p = dim_process.select(F.col("process_key").alias("p_key"), "phase")
    w = dim_work.select(F.col("ice_work_key").alias("w_key"), "work_label")
    h = dim_holder.select(F.col("ip_base_key").alias("h_key"), "ip_base_label", "member_type")
    s = dim_society.select(F.col("society_code").alias("s_key"), "society_name")
    c = dim_country.select(F.col("country_code").alias("c_key"), "country_name_en")
    pr = dim_production.select(F.col("production_key").alias("pr_key"), "production_label")
    j, parts = f, payout_lines.count() // (2 * most)
    for key, lookup, lookup_key, of_line in (
            ("process_key", p, "p_key", F.col("processkey")), ("ice_work_key", w, "w_key", F.col("iceworkkey")),
            ("ice_ip_base_key", h, "h_key", F.col("iceipbasekey")),
            ("production_key", pr, "pr_key", composite_key("selectiontype", "localprodkey"))):
        j = spread_lookup(j, key, lookup, lookup_key, frequent_keys(payout_lines.select(of_line), most), "line", parts)
    j = j.join(s, j["society_code"] == s["s_key"], "left")
    j = j.join(c, j["country_of_use_code"] == c["c_key"], "left")
    return j.select("load_year", "process_key", "ice_work_key", "ice_ip_base_key",
                    "amount_distributed", "phase", "work_label", "ip_base_label", "member_type",
                    "society_name", "country_name_en", "production_label")


def build_holder_snapshot_changes(holder_versions: DataFrame) -> DataFrame:
    """Holders registered under two or more display names across distributions.

    Names are first made distinct per (holder, distribution, name), then one
    aggregate per holder gives the counts, the first and last distribution,
    and (through the max of a (distribution, count) struct) the number of
    names in the last distribution.
    """
    named = holder_versions.select(
        "iceipbasekey", "distributionkey",
        display_name("ipbfirstname", "ipbname").alias("name"))
    per_dist = named.groupBy("iceipbasekey", "distributionkey").agg(
        F.count_distinct("name").alias("dist_names"))
    dist_span = per_dist.groupBy("iceipbasekey").agg(
        F.min("distributionkey").alias("first_dist"),
        F.max("distributionkey").alias("last_dist"),
        F.max(F.struct("distributionkey", "dist_names"))["dist_names"].alias("latest_names"))
    names = (named.where(F.col("name").isNotNull())
             .groupBy("iceipbasekey").agg(F.count_distinct("name").alias("names"))
             .where(F.col("names") >= 2))
    return names.join(dist_span, "iceipbasekey", "inner").select(
        F.col("iceipbasekey").alias("ice_ip_base_key"), "names", "first_dist", "last_dist",
        "latest_names")


def build_payout_by_code_group(fact: DataFrame, dim_code_group: DataFrame) -> DataFrame:
    """Money per load year and distribution code group, labelled from its dimension."""
    sums = fact.groupBy("load_year", "dist_code_group_key").agg(
        _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
        _sum("amount_distributed", "paid"), _lines())
    dim = dim_code_group.select(F.col("dist_code_group_key").alias("g_key"), "code_group_label")
    return (sums.join(dim, sums["dist_code_group_key"] == dim["g_key"], "left")
            .select("load_year", "dist_code_group_key", "code_group_label", "gross",
                    "commission", "paid", "lines"))


def build_payout_by_commission_type(fact: DataFrame, dim_commission_type: DataFrame) -> DataFrame:
    """Gross and commission per load year and commission type of the lines."""
    sums = fact.groupBy("load_year", "commission_type_key").agg(
        _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
        _lines())
    dim = dim_commission_type.groupBy(F.col("commission_type_key").alias("t_key")).agg(
        F.min("commission_type_label").alias("commission_type_label"))
    return (sums.join(dim, sums["commission_type_key"] == dim["t_key"], "left")
            .select("load_year", "commission_type_key", "commission_type_label", "gross",
                    "commission", "lines"))


def build_payout_by_distribution_code(fact: DataFrame, dim_code: DataFrame) -> DataFrame:
    """Payout per load year and distribution code, labelled from its dimension."""
    sums = fact.groupBy("load_year", "dist_code_key").agg(
        _sum("amount_distributed", "paid"), _uses(), _lines())
    dim = dim_code.select(F.col("dist_code_key").alias("d_key"), "dist_code_label")
    return (sums.join(dim, sums["dist_code_key"] == dim["d_key"], "left")
            .select("load_year", "dist_code_key", "dist_code_label", "paid", "uses", "lines"))


def build_payout_by_role(fact: DataFrame, dim_role: DataFrame) -> DataFrame:
    """Payout per load year and creator role; roles outside the role list keep rows of their own."""
    role = F.upper(F.trim("cae_code"))
    sums = fact.groupBy("load_year", role.alias("role")).agg(_sum("amount_distributed", "paid"), _lines())
    return sums.join(dim_role, sums["role"] == dim_role["cae_code"], "left").select(
        "load_year", "role", F.col("cae_code").isNotNull().alias("in_role_list"), "paid", "lines")


def build_holder_name_payouts(fact: DataFrame, dim_name: DataFrame) -> DataFrame:
    """Payout per holder name and load year, with every label the name dimension holds."""
    sums = (fact.where(F.col("ice_ip_name_key").isNotNull())
            .groupBy("load_year", "ice_ip_name_key")
            .agg(_sum("amount_distributed", "paid"), _lines()))
    dim = dim_name.select(F.col("ip_name_key").alias("n_key"), "ip_name_label", "ip_base_key")
    return (sums.join(dim, sums["ice_ip_name_key"] == dim["n_key"], "left")
            .select("load_year", "ice_ip_name_key", "ip_name_label", "ip_base_key", "paid",
                    "lines"))


def build_reservation_release_by_year(fact_res: DataFrame) -> DataFrame:
    """Settled reservations per load year and settlement year."""
    return (fact_res.where(F.col("settled_date").isNotNull())
            .groupBy("load_year", F.year("settled_date").alias("settled_year"))
            .agg(_sum("reserved_amount", "released"), _sum("amount_to_distribute", "gross"),
                 _lines()))


def build_holder_statements(fact: DataFrame, work_versions: DataFrame) -> DataFrame:
    """What each work earned a holder in a distribution, per right, with the statement's total.

    The total adds up the statement's own rows, which are joined to it rather than
    gathered: a holder with very many works never lands in one task.
    """
    statement = ["dist_key", "ice_ip_base_key"]
    rows = (fact.where(F.col("ice_ip_base_key").isNotNull())
            .groupBy(*statement, "ice_work_key", norm_code("type_of_right").alias("type_of_right"))
            .agg(_uses(), _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
                 _sum("deduct_amount_tot", "deductions"), _sum("amount_distributed", "paid"), _lines()))
    total = rows.groupBy(*statement).agg(F.sum("paid").cast(MONEY_SUM).alias("statement_paid"))
    titles = latest_snapshot(work_versions, ["iceworkkey"], "distributionkey").groupBy(
        F.col("iceworkkey").alias("ice_work_key")).agg(F.max("worktitle").alias("work_title"))
    return rows.join(total, statement).join(titles, "ice_work_key", "left").select(
        *statement, "ice_work_key", "type_of_right", "work_title", "uses", "gross", "commission",
        "deductions", "paid", "lines", "statement_paid")


def _agreed(col: str) -> Column:
    """The value that all rows of a group have, else null; a null differs from any value."""
    same = (F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col))
    return F.when(same, F.min(col)).alias(col)


def build_payout_by_gender_county(fact: DataFrame, dim_holder: DataFrame) -> DataFrame:
    """Payout per load year, gender and county of the paid holders.

    A holder registered more than once counts under a value only if all its rows agree.
    """
    traits = dim_holder.groupBy(F.col("ip_base_key").alias("ice_ip_base_key")).agg(
        _agreed("gender"), _agreed("county"))
    sums = fact.groupBy("load_year", "ice_ip_base_key").agg(_sum("amount_distributed", "paid"), _lines())
    return sums.join(traits, "ice_ip_base_key", "left").groupBy("load_year", "gender", "county").agg(
        F.count("ice_ip_base_key").alias("holders"), F.sum("paid").cast(MONEY_SUM).alias("paid"),
        F.sum("lines").alias("lines"))


def build_payout_by_distribution_event(fact: DataFrame, fact_res: DataFrame,
                                       dim_distribution: DataFrame) -> DataFrame:
    """Money paid out and held back per distribution event.

    Both facts are summed per distribution before they are stacked, so the calendar
    is joined to one row per distribution.
    """
    paid = fact.groupBy("dist_key").agg(
        _sum("amount_to_distribute", "gross"), _sum("commission_amount", "commission"),
        _sum("amount_distributed", "paid"))
    held = fact_res.groupBy("dist_key").agg(_sum("reserved_amount", "reserved"))
    money = ["gross", "commission", "paid", "reserved"]
    per_dist = paid.unionByName(held, allowMissingColumns=True).groupBy("dist_key").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in money])
    event = ["dist_event_key", "dist_event_desc", "dist_event_order_date"]
    return per_dist.join(dim_distribution.select("dist_key", *event), "dist_key", "left").groupBy(*event).agg(
        F.count_distinct("dist_key").alias("distributions"), *[F.sum(c).cast(MONEY_SUM).alias(c) for c in money])


def build_expected_releases(fact: DataFrame, fact_res: DataFrame) -> DataFrame:
    """What each holder will get when the amounts still held back are released.

    A work's unsettled reservations are split by what its holders were paid for it,
    in whole ten-thousandths; what rounding leaves over goes to the best-paid holder.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    pool = (fact_res.where(F.col("settled_date").isNull()).groupBy("ice_work_key")
            .agg(F.coalesce(_sum("reserved_amount", "pool"), zero).alias("pool")))
    paid = (fact.where(F.col("ice_work_key").isNotNull() & F.col("ice_ip_base_key").isNotNull())
            .groupBy(F.col("ice_work_key").alias("work"), "ice_ip_base_key")
            .agg(_sum("amount_distributed", "paid")).where(F.col("paid") > 0))
    total = paid.groupBy("work").agg(
        F.sum("paid").cast(MONEY_SUM).alias("total"),
        F.max(F.struct("paid", (-F.col("ice_ip_base_key")).alias("lowest"))).alias("best"))
    shares = pool.join(paid.join(total, "work"), F.col("ice_work_key") == F.col("work"), "left")

    def units(col: str) -> str:
        return f"CAST({col} * 10000 AS DECIMAL(18,0))"

    part = F.expr(f"sign(pool) * ((2 * abs({units('pool')}) * {units('paid')} + {units('total')}) div (2 * {units('total')}))")
    shares = shares.withColumn("expected", (part.cast("decimal(24,0)") / 10000).cast(MONEY_SUM))
    given = shares.groupBy(F.col("work").alias("w")).agg(F.sum("expected").cast(MONEY_SUM).alias("given"))
    is_best = F.col("ice_ip_base_key") == -F.col("best.lowest")
    return shares.join(given, F.col("work") == F.col("w"), "left").select(
        "ice_work_key", "ice_ip_base_key", "paid",
        F.when(F.col("work").isNull(), F.col("pool"))
        .when(is_best, F.col("expected") + F.col("pool") - F.col("given"))
        .otherwise(F.col("expected")).cast(MONEY_SUM).alias("expected"))


# --------------------------------------------------------------------------- queries

def payout_by_area_right(spark: SparkSession, root: str) -> DataFrame:
    """Gross, commission, deductions and payout per year, area and right type."""
    return build_payout_by_area_right(counted_payout_from(Inputs(spark, root)))


def payout_by_holder(spark: SparkSession, root: str) -> DataFrame:
    """Gross, commission and payout per holder and year, with distinct works paid."""
    return build_payout_by_holder(counted_payout_from(Inputs(spark, root)))


def payout_by_society(spark: SparkSession, root: str) -> DataFrame:
    """Payout per year and society with the society's name and country."""
    from royalty_mart.plans.dimensions import build_dim_society
    i = Inputs(spark, root)
    return build_payout_by_society(counted_payout_from(i),
                                   build_dim_society(i.payout_lines, i.code_lists))


def payout_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Payout and number of uses per year and country of use."""
    return build_payout_by_country(counted_payout_from(Inputs(spark, root)))


def top_works_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-paid works of each year, ties kept."""
    return build_top_works_per_year(counted_payout_from(Inputs(spark, root)))


def holder_payouts_with_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payout per holder and year with display name, member type and country."""
    from royalty_mart.plans.dimensions import checked_dim_rights_holder
    i = Inputs(spark, root)
    return build_holder_payouts_with_profile(
        counted_payout_from(i), checked_dim_rights_holder(i))


def production_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payout per production over all years with the production's name."""
    from royalty_mart.plans.dimensions import build_dim_production
    i = Inputs(spark, root)
    return build_production_payouts(counted_payout_from(i),
                                    build_dim_production(i.report_rows, i.payout_lines))


def reservation_by_approval(spark: SparkSession, root: str) -> DataFrame:
    """Reserved and gross amounts per year, approval code and status."""
    return build_reservation_by_approval(counted_reservation_from(Inputs(spark, root)))


def unsettled_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Unsettled reserved amounts per year and process with the oldest use."""
    return build_unsettled_reservations(counted_reservation_from(Inputs(spark, root)))


def analogy_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payouts of processes paid on other processes' reports."""
    i = Inputs(spark, root)
    return build_analogy_payouts(counted_payout_from(i), i.processes)


def usage_lag_years(spark: SparkSession, root: str) -> DataFrame:
    """Payout by years between use and load year."""
    return build_usage_lag_years(counted_payout_from(Inputs(spark, root)))


def holder_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's payout per year next to the year before."""
    return build_holder_year_over_year(counted_payout_from(Inputs(spark, root)))


def distinct_works_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct works, holders, report works and processes per year."""
    return build_distinct_works_per_year(Inputs(spark, root).payout_lines)


def approx_distinct_works_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct works, holders and report works per year."""
    return build_approx_distinct_works_per_year(Inputs(spark, root).payout_lines)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of paid amounts per year and area."""
    return build_approx_amount_quantiles(counted_payout_from(Inputs(spark, root)))


def reservation_vs_payout_by_process(spark: SparkSession, root: str) -> DataFrame:
    """Paid and reserved amounts per year and process."""
    i = Inputs(spark, root)
    return build_reservation_vs_payout_by_process(counted_payout_from(i), counted_reservation_from(i))


def commission_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gross = commission + net check and effective rate per year and process."""
    return build_commission_reconciliation(counted_payout_from(Inputs(spark, root)))


def deduction_split_residual(spark: SparkSession, root: str) -> DataFrame:
    """Deductions the splits leave unassigned, per year and process."""
    return build_deduction_split_residual(counted_payout_from(Inputs(spark, root)))


def deceased_holders_paid(spark: SparkSession, root: str) -> DataFrame:
    """Payouts for uses after the holder's registered death."""
    from royalty_mart.plans.dimensions import checked_dim_rights_holder
    i = Inputs(spark, root)
    return build_deceased_holders_paid(
        counted_payout_from(i), checked_dim_rights_holder(i))


def payout_star_export(spark: SparkSession, root: str) -> DataFrame:
    """Wide export of the payout fact with dimension labels."""
    from royalty_mart.plans import dimensions as D
    i = Inputs(spark, root)
    return build_payout_star_export(
        counted_payout_from(i), i.payout_lines, D.build_dim_process(i.processes), D.checked_dim_work(i),
        D.checked_dim_rights_holder(i),
        measured(D.build_dim_society(i.payout_lines, i.code_lists).select("society_code", "society_name"), MOST_CODES),
        measured(D.build_dim_country(i.report_rows, i.code_lists).select("country_code", "country_name_en"), MOST_CODES),
        D.build_dim_production(i.report_rows, i.payout_lines))


def holder_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rights holders whose display name changed between distributions."""
    return build_holder_snapshot_changes(Inputs(spark, root).holder_versions)


def payout_by_code_group(spark: SparkSession, root: str) -> DataFrame:
    """Gross, commission and payout per year and distribution code group."""
    from royalty_mart.plans.dimensions import build_dim_code_group
    i = Inputs(spark, root)
    return build_payout_by_code_group(counted_payout_from(i), build_dim_code_group(i.processes))


def payout_by_commission_type(spark: SparkSession, root: str) -> DataFrame:
    """Gross and commission per year and commission type."""
    from royalty_mart.plans.dimensions import build_dim_commission_type
    i = Inputs(spark, root)
    return build_payout_by_commission_type(counted_payout_from(i),
                                           build_dim_commission_type(spark, i.code_lists))


def payout_by_distribution_code(spark: SparkSession, root: str) -> DataFrame:
    """Payout and uses per year and distribution code."""
    from royalty_mart.plans.dimensions import build_dim_distribution_code
    i = Inputs(spark, root)
    return build_payout_by_distribution_code(counted_payout_from(i),
                                             build_dim_distribution_code(i.code_lists))


def payout_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Payout per year and creator role, checked against the role list."""
    from royalty_mart.plans.dimensions import build_dim_role
    return build_payout_by_role(counted_payout_from(Inputs(spark, root)), build_dim_role(spark))


def holder_name_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payout per holder name and year with the name's label and holder."""
    from royalty_mart.plans.dimensions import build_dim_holder_name
    i = Inputs(spark, root)
    return build_holder_name_payouts(counted_payout_from(i), build_dim_holder_name(i.holder_versions))


def reservation_release_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Reserved amounts released per settlement year against the load year reserved in."""
    return build_reservation_release_by_year(counted_reservation_from(Inputs(spark, root)))


def holder_statements(spark: SparkSession, root: str) -> DataFrame:
    """Royalty statements: each holder's works and rights per distribution, from gross to payout."""
    i = Inputs(spark, root)
    return build_holder_statements(counted_payout_from(i), i.work_versions)


def payout_by_gender_county(spark: SparkSession, root: str) -> DataFrame:
    """Payout and number of paid holders per year, gender and county."""
    from royalty_mart.plans.dimensions import checked_dim_rights_holder
    i = Inputs(spark, root)
    return build_payout_by_gender_county(counted_payout_from(i), checked_dim_rights_holder(i))


def payout_by_distribution_event(spark: SparkSession, root: str) -> DataFrame:
    """Money paid out and held back per distribution event."""
    from royalty_mart.plans.dimensions import build_dim_distribution
    i = Inputs(spark, root)
    return build_payout_by_distribution_event(
        counted_payout_from(i), counted_reservation_from(i), build_dim_distribution(i.distributions))


def expected_releases(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of what each holder receives when the amounts still held back are released."""
    i = Inputs(spark, root)
    return build_expected_releases(counted_payout_from(i), counted_reservation_from(i))
