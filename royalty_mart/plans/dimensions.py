"""Dimensions of the mart, rebuilt whole from all years' inputs.

No dimension reads another; two read staging (work grading, member
profile). Snapshot entities (works, holders, names) take their latest
distribution with ``latest_snapshot`` (ties kept). Text maxima compare by
code point and are independent of each other, so one output row may mix
source rows. Lookups into the fixed code lists are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions import (
    composite_key,
    concat_label,
    death_date,
    display_name,
    duration_seconds,
    norm_code,
    whole_number_text,
)
from royalty_mart.functions.dates import date_from_number, quarter_align
from royalty_mart.operators import key_domain, latest_snapshot
from royalty_mart.operators.relational import routed_lookup
from royalty_mart.plans.members import STG_MEMBER_COLUMNS, build_stg_member
from royalty_mart.plans.staging import build_stg_work_grading
from royalty_mart.sources.store import assert_unique
from royalty_mart.sources.tables import Inputs, code_list

OTHER_AREA_GROUP = "Övriga"
UNKNOWN_SOCIETY = "Okänt sällskap"
UNKNOWN_SOCIETY_COUNTRY = "--"
UNKNOWN_COUNTRY = "Okänt land"
NO_PRODUCTION = "Ingen produktion"
NO_COMMISSION = "Inget kommissionsavdrag"
NO_EVENT_KEY = -1
NO_EVENT_DESC = "Ej kopplade avräkningar"
NO_EVENT_ORDER_DATE = "2200-01-01"
MISSING_DATE_LABEL = "<Saknar datum>"
COMMISSION_TYPE_CODE = "C"
# Creator roles of the role dimension.
ROLE_CODES = ("A", "AD", "AR", "C", "CA", "E", "SA", "SE", "SR", "TR")
# Performing and mechanical rights.
RIGHT_TYPES = ("PR", "MR")
# Reserve approval codes that have a dimension member.
APPROVAL_CODES = (1, 2, 5, 6, 7, 8, 9)


def _codes(code_lists: DataFrame, listname: str) -> DataFrame:
    return F.broadcast(code_list(code_lists, listname))


# --------------------------------------------------------------------------- code-list dims

def build_dim_area(code_lists: DataFrame) -> DataFrame:
    return _codes(code_lists, "area").select(
        F.col("code").alias("area_key"), F.col("description").alias("area_desc"),
        concat_label("description", "code").alias("area_label"),
        F.coalesce(F.col("description2"), F.lit(OTHER_AREA_GROUP)).alias("area_group"))


def build_dim_distribution_code(code_lists: DataFrame) -> DataFrame:
    return _codes(code_lists, "distribution_code").groupBy(
        F.col("code").alias("dist_code_key")).agg(
        F.max("description").alias("dist_code_desc"),
        F.max(concat_label("description", "code")).alias("dist_code_label"))


def build_dim_commission_type(spark: SparkSession, code_lists: DataFrame) -> DataFrame:
    rows = _codes(code_lists, "deduction_type").where(
        norm_code("parentcode") == COMMISSION_TYPE_CODE)
    key = F.trim("code").cast("smallint")
    coded = rows.select(key.alias("commission_type_key"),
                        F.col("description").alias("commission_type"),
                        concat_label("description", key).alias("commission_type_label"))
    none = spark.createDataFrame(
        [(0, NO_COMMISSION, NO_COMMISSION)],
        "commission_type_key smallint, commission_type string, commission_type_label string")
    return coded.unionByName(none).distinct()


def build_dim_reserve_approval(code_lists: DataFrame) -> DataFrame:
    key = F.trim("code").cast("smallint")
    return (_codes(code_lists, "approval").where(key.isin(*APPROVAL_CODES))
            .select(key.alias("approval_key"), F.col("description").alias("approval_desc"),
                    concat_label("description", key).alias("approval_label")))


def build_dim_reserve_status(code_lists: DataFrame) -> DataFrame:
    key = F.trim("code").cast("smallint")
    return _codes(code_lists, "reserve_status").select(
        key.alias("res_status_key"), F.col("description").alias("res_status_desc"),
        concat_label("description", key).alias("res_status_label"))


def build_dim_role(spark: SparkSession) -> DataFrame:
    """The fixed list of creator roles used in role code columns."""
    return spark.createDataFrame([(c,) for c in ROLE_CODES], "cae_code string")


def build_dim_right_type(spark: SparkSession) -> DataFrame:
    """Performing (PR) and mechanical (MR) rights."""
    return spark.createDataFrame([(c,) for c in RIGHT_TYPES], "type_of_right string")


# --------------------------------------------------------------------------- process dims

def build_dim_code_group(processes: DataFrame) -> DataFrame:
    desc = F.col("distributioncodegroupdescriptionswe")
    return processes.groupBy(F.col("distributioncodegroup").alias("dist_code_group_key")).agg(
        F.max(desc).alias("code_group_desc"),
        F.max(concat_label(desc, "distributioncodegroup")).alias("code_group_label"))


def build_dim_process(processes: DataFrame) -> DataFrame:
    return processes.select(
        F.col("processkey").alias("process_key"), F.col("distributionkey").alias("dist_key"),
        F.col("distributionareacode").alias("dist_area_code_key"),
        F.col("distributioncodegroup").alias("dist_code_group_key"),
        F.col("distributioncodegroupdescriptionswe").alias("dist_code_group_desc"),
        F.col("distributioncodegroupfromdate").alias("from_date"),
        F.col("distributioncodegrouptodate").alias("to_date"),
        F.col("distributionphase").alias("phase"), F.col("distributionstatus").alias("status"),
        F.col("distcomment").alias("comment"))


def _dated_label(desc: Column, day: Column, key: Column) -> Column:
    """``desc -- date (key)``; a missing date is named as such."""
    return F.concat(desc, F.lit(" -- "), F.coalesce(day.cast("string"), F.lit(MISSING_DATE_LABEL)),
                    F.lit(" ("), key.cast("string"), F.lit(")"))


def build_dim_distribution(distributions: DataFrame) -> DataFrame:
    """Dated own distributions and approved partner runs with their distribution event.

    Partner keys are offset by one million, as the two numberings overlap, and
    their descriptions prefixed. Distributions without an event get the "not
    linked" one. Dates of settlement events are raised to the event's quarter.
    """
    partner = F.col("partner") == 1
    runs = partner & (F.rtrim("status") == SECOND_SOURCE_APPROVED) & F.rtrim("stage").isin(*SECOND_SOURCE_RUN_TYPES)
    found = distributions.where(runs | (~partner & F.col("distributiondate").isNotNull())).select(
        (F.col("distributionkey") + F.when(partner, SECOND_SOURCE_OFFSET).otherwise(0)).alias("dist_key"),
        F.concat(F.when(partner, SECOND_SOURCE_PREFIX).otherwise(""), "description").alias("dist_desc"),
        F.to_date("distributiondate").alias("dist_date"),
        F.coalesce("disteventkey", F.lit(NO_EVENT_KEY)).alias("dist_event_key"),
        F.coalesce("disteventdesc", F.lit(NO_EVENT_DESC)).alias("dist_event_desc"),
        F.coalesce("disteventorderdate", F.lit(NO_EVENT_ORDER_DATE).cast("date")).alias("dist_event_order_date"))
    desc, day, key = F.col("dist_desc"), F.col("dist_date"), F.col("dist_key")
    settlement = F.lower("dist_event_desc").startswith(ALIGNED_EVENT_PREFIX.lower())
    return found.select(
        "dist_key", "dist_desc", concat_label(desc, key).alias("dist_label"),
        _dated_label(desc, day, key).alias("dist_date_label"), "dist_date",
        "dist_event_key", "dist_event_desc", "dist_event_order_date",
        quarter_align(day, F.col("dist_event_order_date"), settlement).alias("dist_date_aligned"))


# Distribution runs of the second source are keyed from this offset, and
# their event mapping is keyed by run number modulo the run range.
SECOND_SOURCE_OFFSET = 1_000_000
SECOND_SOURCE_RUN_RANGE = 100_000
SECOND_SOURCE_PREFIX = "NCB - "
SECOND_SOURCE_APPROVED = "+"
SECOND_SOURCE_RUN_TYPES = ("11", "08")
ALIGNED_EVENT_PREFIX = "Avräkning"


def build_distribution_calendar(distributions: DataFrame, second_source_runs: DataFrame,
                                distribution_events: DataFrame, run_events: DataFrame,
                                events: DataFrame) -> DataFrame:
    """Distributions of both sources with their distribution event and aligned date.

    ``distributions``: (distributionkey, description, distributiondate);
    ``second_source_runs``: (anatnr, anatxt, chgdte, anjbss, anjbst);
    ``distribution_events``: (distributionkey, disteventkey);
    ``run_events``: (distatnr, disteventkey);
    ``events``: (disteventkey, disteventdesc, disteventorderdate).

    Dated distributions and approved second-source runs (keys offset by one
    million, descriptions prefixed) are stacked; the event comes from the
    distribution mapping, or for second-source keys from the run mapping by
    key modulo the run range, else the "not linked" member. Dates of events
    named ``Avräkning...`` are raised to the event's quarter anchor.
    """
    own = distributions.where(F.col("distributiondate").isNotNull()).select(
        F.col("distributionkey").alias("dist_key"), F.col("description").alias("dist_desc"),
        F.col("distributiondate").alias("dist_ts"))
    runs = second_source_runs.where(
        (F.col("anjbss") == SECOND_SOURCE_APPROVED)
        & F.col("anjbst").isin(*SECOND_SOURCE_RUN_TYPES)).select(
        (F.col("anatnr") + SECOND_SOURCE_OFFSET).alias("dist_key"),
        F.concat(F.lit(SECOND_SOURCE_PREFIX), F.col("anatxt")).alias("dist_desc"),
        F.col("chgdte").alias("dist_ts"))
    dist = own.unionByName(runs)
    routed = routed_lookup(
        dist, F.col("dist_key"),
        distribution_events.select(F.col("distributionkey").alias("map_key"),
                                   F.col("disteventkey").alias("target")),
        run_events.select(F.col("distatnr").alias("map_key"),
                          F.col("disteventkey").alias("target")),
        F.col("dist_key") >= SECOND_SOURCE_OFFSET,
        F.col("dist_key") % SECOND_SOURCE_RUN_RANGE, "dist_event_key", NO_EVENT_KEY)
    ev = events.select(F.col("disteventkey").alias("e_key"), F.col("disteventdesc").alias("e_desc"),
                       F.col("disteventorderdate").alias("e_date"))
    j = routed.join(ev, routed["dist_event_key"] == ev["e_key"], "left")
    day = F.to_date("dist_ts")
    desc = F.coalesce(F.col("e_desc"), F.lit(NO_EVENT_DESC))
    order_date = F.coalesce(F.col("e_date"), F.lit(NO_EVENT_ORDER_DATE).cast("date"))
    return j.select(
        "dist_key", "dist_desc", concat_label("dist_desc", "dist_key").alias("dist_label"),
        _dated_label(F.col("dist_desc"), day, F.col("dist_key")).alias("dist_date_label"),
        day.alias("dist_date"), F.coalesce("e_key", F.lit(NO_EVENT_KEY)).alias("dist_event_key"), desc.alias("dist_event_desc"),
        order_date.alias("dist_event_order_date"),
        quarter_align(day, order_date, desc.startswith(ALIGNED_EVENT_PREFIX))
        .alias("dist_date_aligned"))


# --------------------------------------------------------------------------- payout dims

def build_dim_society(payout_lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every society code on payout lines with name and country, unknown ones defaulted."""
    codes = key_domain(payout_lines, ["societycode", "usagereportsocietycode",
                                      "helpsocietycode"], "society_code")
    countries = _codes(code_lists, "country").select(
        F.col("code").alias("c_code"), F.col("description").alias("country_name_sv"),
        F.col("description2").alias("country_name_en"))
    societies = _codes(code_lists, "society").select(
        F.col("code").alias("s_code"), F.col("parentcode").alias("s_country"),
        F.col("description").alias("s_name"))
    known = societies.join(countries, societies["s_country"] == countries["c_code"], "inner")
    joined = codes.join(F.broadcast(known), codes["society_code"] == known["s_code"], "left")
    matched = F.col("s_code").isNotNull()
    return joined.select(
        "society_code",
        F.when(matched, F.col("s_name")).otherwise(
            F.concat(F.col("society_code"), F.lit(f" - {UNKNOWN_SOCIETY}"))).alias("society_name"),
        F.when(matched, F.col("s_country")).otherwise(F.lit(UNKNOWN_SOCIETY_COUNTRY))
        .alias("country_code"),
        "country_name_sv", "country_name_en")


def build_dim_country(report_rows: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Countries of use; each unmatched value (NULL included) adds a default row."""
    values = report_rows.select("countryofuse").distinct()
    countries = _codes(code_lists, "country").select(
        F.col("code").alias("c_code"), F.col("description").alias("sv"),
        F.col("description2").alias("en"))
    joined = values.join(countries, values["countryofuse"] == countries["c_code"], "left")
    return joined.select(
        F.coalesce(F.col("c_code"), F.lit("")).alias("country_code"),
        F.coalesce(F.col("sv"), F.lit(UNKNOWN_COUNTRY)).alias("country_name_sv"),
        F.coalesce(F.col("en"), F.lit(UNKNOWN_COUNTRY)).alias("country_name_en"))


def build_dim_production(report_rows: DataFrame, payout_lines: DataFrame) -> DataFrame:
    """Productions keyed ``system-number`` from each report row's latest process.

    The latest process is chosen per (system, production, report, row) with
    NULLs forming groups (an aggregate joined back null-safely), then rows
    are grouped by production key. A "no production" member is added for
    each system with production-0 payout lines.
    """
    grp = ["selecttype", "localprodkey", "reportkey", "reportrowkey"]
    latest = report_rows.groupBy(*grp).agg(F.max("processkey").alias("max_process"))
    r = report_rows.alias("r")
    m = latest.alias("m")
    cond = F.col("r.processkey") == F.col("m.max_process")
    for k in grp:
        cond = cond & F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}"))
    kept = r.join(m, cond, "inner").select("r.*")
    key = composite_key("selecttype", "localprodkey")
    prods = kept.groupBy(key.alias("production_key")).agg(
        F.max("productionname").alias("production_name"),
        F.max(concat_label("productionname", key)).alias("production_label"),
        F.max("totalmusicduration").alias("music_duration_sec"))
    none = (payout_lines.where(F.col("localprodkey") == 0).select("selectiontype").distinct()
            .select(F.concat(F.col("selectiontype"), F.lit("-0")).alias("production_key"),
                    F.lit(NO_PRODUCTION).alias("production_name"),
                    F.lit(NO_PRODUCTION).alias("production_label"),
                    F.lit(0).alias("music_duration_sec")))
    return prods.unionByName(none)


# --------------------------------------------------------------------------- works and holders

def build_dim_work(work_versions: DataFrame, grading: DataFrame | None = None) -> DataFrame:
    """Work attributes from each work's latest distribution, with its grading."""
    if grading is None:
        grading = build_stg_work_grading(work_versions)
    latest = latest_snapshot(work_versions, ["iceworkkey"], "distributionkey")
    per_work = latest.groupBy("iceworkkey", "distributionkey").agg(
        F.max("worktitle").alias("work_title"),
        duration_seconds(F.max("workduration")).alias("duration_sec"),
        F.max("iceworkkeyorig").alias("ice_work_key_orig"))
    originals = work_versions.groupBy(
        F.col("iceworkkey").alias("o_key"), F.col("distributionkey").alias("o_dist")).agg(
        F.max("worktitleoriginal").alias("orig_title"))
    with_orig = per_work.join(
        originals, (per_work["ice_work_key_orig"] == originals["o_key"])
        & (per_work["distributionkey"] == originals["o_dist"]), "left")
    g = grading.select(F.col("ice_work_key").alias("g_key"), "grade", "grade_count",
                       "grade_list")
    full = with_orig.join(g, with_orig["iceworkkey"] == g["g_key"], "left")
    return full.select(
        F.col("iceworkkey").alias("ice_work_key"), F.col("distributionkey").alias("dist_key"),
        "work_title", concat_label("work_title", "iceworkkey").alias("work_label"),
        "duration_sec", "ice_work_key_orig", "orig_title",
        concat_label("orig_title", "ice_work_key_orig").alias("orig_label"),
        F.coalesce(F.col("grade"), F.lit("a")).alias("grade"),
        F.coalesce(F.col("grade_count"), F.lit(1).cast("bigint")).alias("grade_count"),
        F.coalesce(F.col("grade_list"), F.lit("")).alias("grade_list"))


def build_dim_rights_holder(holder_versions: DataFrame, members: DataFrame,
                            code_lists: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Each holder's latest registration(s), named, with the member profile."""
    if profile is None:
        profile = build_stg_member(members, code_lists)
    latest = latest_snapshot(holder_versions, ["iceipbasekey"], "distributionkey")
    name = display_name("ipbfirstname", "ipbname")
    holders = latest.select(
        F.col("iceipbasekey").alias("ip_base_key"), name.alias("ip_base_name"),
        concat_label(name, "iceipbasekey").alias("ip_base_label"),
        death_date("dateofdeath").alias("date_of_death"),
        whole_number_text("localsocietyaffnbr").alias("affiliation"))
    p = profile.select(*[F.col(c).alias(f"p_{c}") for c in STG_MEMBER_COLUMNS])
    joined = holders.join(p, holders["affiliation"] == p["p_member_number"], "left")
    return joined.select("ip_base_key", "ip_base_name", "ip_base_label", "date_of_death",
                         *[F.col(f"p_{c}").alias(c) for c in STG_MEMBER_COLUMNS])


def build_dim_holder_name(holder_versions: DataFrame) -> DataFrame:
    """Each name's latest registration with its holder from the same distribution."""
    regs = holder_versions.select(
        "iceipbasekey", "distributionkey", F.explode("names").alias("n")
    ).select("iceipbasekey", "distributionkey", F.col("n.iceipnamekey").alias("iceipnamekey"),
             F.col("n.ipifirstname").alias("ipifirstname"), F.col("n.ipiname").alias("ipiname"))
    latest = latest_snapshot(regs, ["iceipnamekey"], "distributionkey")
    holders = holder_versions.select(
        F.col("iceipbasekey").alias("h_key"), F.col("distributionkey").alias("h_dist"),
        concat_label(display_name("ipbfirstname", "ipbname"), "iceipbasekey")
        .alias("ip_base_label"))
    joined = latest.join(holders, (latest["iceipbasekey"] == holders["h_key"])
                         & (latest["distributionkey"] == holders["h_dist"]), "inner")
    name = display_name("ipifirstname", "ipiname")
    return joined.select(
        F.col("iceipnamekey").alias("ip_name_key"), name.alias("ip_name"),
        concat_label(name, "iceipnamekey").alias("ip_name_label"),
        F.col("iceipbasekey").alias("ip_base_key"), "ip_base_label")


# --------------------------------------------------------------------------- legacy dims

def build_dim_legacy_distribution(legacy_lines: DataFrame, register: DataFrame) -> DataFrame:
    """One row per distribution key on legacy lines, described by the register where it has the key."""
    per_dist = legacy_lines.groupBy(F.col("distributionkey").alias("dist_key")).agg(
        F.concat_ws(",", F.array_sort(F.collect_set("distributionareacode"))).alias("area_codes"),
        F.count_distinct("processkey").alias("process_count"),
        F.count(F.lit(1)).alias("line_count"))
    known = register.select(
        F.col("distributionkey").alias("key"),
        F.col("distributioncodegroupdescriptionswe").alias("dist_desc"),
        date_from_number("distributiondate").alias("dist_date"))
    desc, day, key = F.col("dist_desc"), F.col("dist_date"), F.col("dist_key")
    return per_dist.join(known, F.col("dist_key") == F.col("key"), "left").select(
        "dist_key", "dist_desc", concat_label(desc, key).alias("dist_label"), "dist_date",
        _dated_label(desc, day, key).alias("dist_date_label"),
        "area_codes", "process_count", "line_count")


def build_dim_legacy_process(legacy_lines: DataFrame, register: DataFrame) -> DataFrame:
    """One row per process key on legacy lines, described by the register where it has the key."""
    per_proc = legacy_lines.groupBy(F.col("processkey").alias("process_key")).agg(
        F.max("distributionkey").alias("dist_key"),
        F.max("distributionareacode").alias("dist_area_code_key"))
    known = register.drop("distributionkey")
    return per_proc.join(known, F.col("process_key") == F.col("processkey"), "left").select(
        "process_key", "dist_key", "dist_area_code_key",
        F.col("distributioncodegroupdescriptionswe").alias("dist_code_group_desc"),
        F.col("distributioncodegroupfromdate").alias("from_date"),
        F.col("distributioncodegrouptodate").alias("to_date"),
        F.col("distributionphase").alias("phase"), F.col("distributionstatus").alias("status"))


def build_dim_mandate(legacy_lines: DataFrame, mandates: DataFrame) -> DataFrame:
    """One row per mandate id on legacy lines; ids that the register lacks have NULLs."""
    ids = legacy_lines.where(F.col("mandateid").isNotNull()).select("mandateid").distinct()
    return ids.join(mandates, "mandateid", "left").select(
        F.col("mandateid").alias("mandate_id"), F.col("mandatename").alias("mandate_name"),
        F.col("mandaterights").alias("mandate_rights"), F.col("typeofrule").alias("type_of_rule"),
        F.col("ruleprio").alias("rule_prio"), F.col("allwriters").alias("all_writers"),
        F.col("inclwriter").alias("incl_writer"))


def checked_dim_work(inputs: Inputs) -> DataFrame:
    """The work dimension, once it is sure that no work has two gradings."""
    grading = build_stg_work_grading(inputs.work_versions)
    assert_unique(grading, ["ice_work_key"], "stg_work_grading")
    return build_dim_work(inputs.work_versions, grading)


def checked_dim_rights_holder(inputs: Inputs) -> DataFrame:
    """The rights-holder dimension, once it is sure that no member has two profiles."""
    profile = build_stg_member(inputs.members, inputs.code_lists)
    assert_unique(profile, ["member_number"], "stg_member")
    return build_dim_rights_holder(inputs.holder_versions, inputs.members, inputs.code_lists, profile)


# --------------------------------------------------------------------------- queries

def dim_area(spark: SparkSession, root: str) -> DataFrame:
    """Distribution areas with label and area group."""
    return build_dim_area(Inputs(spark, root).code_lists)


def dim_code_group(spark: SparkSession, root: str) -> DataFrame:
    """Distribution code groups with description and label."""
    return build_dim_code_group(Inputs(spark, root).processes)


def dim_distribution_code(spark: SparkSession, root: str) -> DataFrame:
    """Distribution codes with description and label."""
    return build_dim_distribution_code(Inputs(spark, root).code_lists)


def dim_process(spark: SparkSession, root: str) -> DataFrame:
    """Every process of every year."""
    return build_dim_process(Inputs(spark, root).processes)


def dim_distribution(spark: SparkSession, root: str) -> DataFrame:
    """One row per distribution key with description, date and event."""
    return build_dim_distribution(Inputs(spark, root).distributions)


def dim_society(spark: SparkSession, root: str) -> DataFrame:
    """Society codes used on payout lines with name and country."""
    i = Inputs(spark, root)
    return build_dim_society(i.payout_lines, i.code_lists)


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Countries of use with Swedish and English names."""
    i = Inputs(spark, root)
    return build_dim_country(i.report_rows, i.code_lists)


def dim_work(spark: SparkSession, root: str) -> DataFrame:
    """Works from their latest distribution with grading; fails when a work has two gradings."""
    return checked_dim_work(Inputs(spark, root))


def dim_production(spark: SparkSession, root: str) -> DataFrame:
    """Productions keyed ``system-number`` plus no-production members."""
    i = Inputs(spark, root)
    return build_dim_production(i.report_rows, i.payout_lines)


def dim_rights_holder(spark: SparkSession, root: str) -> DataFrame:
    """Rights holders from their latest registration with member profile; fails when a member has two profiles."""
    return checked_dim_rights_holder(Inputs(spark, root))


def dim_holder_name(spark: SparkSession, root: str) -> DataFrame:
    """Holder names from their latest registration with the holder of that distribution."""
    return build_dim_holder_name(Inputs(spark, root).holder_versions)


def dim_role(spark: SparkSession, root: str) -> DataFrame:
    """The fixed creator-role list."""
    return build_dim_role(spark)


def dim_right_type(spark: SparkSession, root: str) -> DataFrame:
    """Performing and mechanical rights."""
    return build_dim_right_type(spark)


def dim_commission_type(spark: SparkSession, root: str) -> DataFrame:
    """Commission deduction types plus the no-commission member."""
    return build_dim_commission_type(spark, Inputs(spark, root).code_lists)


def dim_reserve_approval(spark: SparkSession, root: str) -> DataFrame:
    """Reserve approval codes 1, 2 and 5-9."""
    return build_dim_reserve_approval(Inputs(spark, root).code_lists)


def dim_reserve_status(spark: SparkSession, root: str) -> DataFrame:
    """Reserve status codes."""
    return build_dim_reserve_status(Inputs(spark, root).code_lists)


def dim_mandate(spark: SparkSession, root: str) -> DataFrame:
    """Mandates that legacy lines are paid under."""
    i = Inputs(spark, root)
    return build_dim_mandate(i.legacy_lines, i.mandates)


def dim_legacy_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of the legacy ledger."""
    i = Inputs(spark, root)
    return build_dim_legacy_distribution(i.legacy_lines, i.legacy_distributions)


def dim_legacy_process(spark: SparkSession, root: str) -> DataFrame:
    """Processes of the legacy ledger."""
    i = Inputs(spark, root)
    return build_dim_legacy_process(i.legacy_lines, i.legacy_processes)
