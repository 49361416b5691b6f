"""The legacy ledger conformed to the payout fact's shape.

Legacy lines carry a legacy work number and a legacy holder key. They are
resolved to current keys through two cross-references reduced to their
current rows with ``drop_superseded`` (a row survives unless a row of the
same reference has a strictly higher version; NULL versions always stay):

* work: the legacy number zero-padded to 9 digits equals a current work
  reference, which must be of type NDREF *after* the reduction, so a newer
  reference of another type hides an older NDREF one;
* holder: legacy key -> current cross-reference -> international name
  number -> the holder names registered with that number.

All resolutions are optional (left joins); the result unions by name with
the current payout fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions import zero_pad
from royalty_mart.operators import conform_schema, drop_superseded
from royalty_mart.plans.facts import fact_payout_from
from royalty_mart.schemas import MONEY_SUM, PAYOUT_FACT_COLUMNS
from royalty_mart.sources.tables import Inputs

LEGACY_WORK_REFERENCE_TYPE = "NDREF"
LEGACY_WORK_NUMBER_DIGITS = 9
LEGACY_FACT_COLUMNS = PAYOUT_FACT_COLUMNS + [("mandate_id", "bigint")]
UNION_COLUMNS = PAYOUT_FACT_COLUMNS + [("load_year", "int"), ("mandate_id", "bigint"),
                                       ("source", "string")]


def build_current_legacy_work_refs(work_refs: DataFrame) -> DataFrame:
    current = drop_superseded(work_refs, ["reference"], "refseqnbr")
    return current.where(F.col("reftype") == LEGACY_WORK_REFERENCE_TYPE)


def build_current_legacy_holder_refs(legacy_holder_refs: DataFrame) -> DataFrame:
    return drop_superseded(legacy_holder_refs, ["veikey"], "vetkey")


def holder_name_numbers(holder_versions: DataFrame) -> DataFrame:
    """Distinct (name key, holder key, international name number > 0) registrations."""
    names = holder_versions.select("iceipbasekey", F.explode("names").alias("n"))
    return (names.select(F.col("n.iceipnamekey").alias("n_name_key"),
                         F.col("iceipbasekey").alias("n_base_key"),
                         F.col("n.ipinamenbr").alias("n_number"))
            .where(F.col("n_number") > 0).distinct())


def build_legacy_fact(legacy_lines: DataFrame, work_refs: DataFrame,
                      legacy_holder_refs: DataFrame, holder_versions: DataFrame) -> DataFrame:
    works = build_current_legacy_work_refs(work_refs).select(
        F.col("reference").alias("w_ref"), F.col("workkey").alias("w_key"))
    refs = build_current_legacy_holder_refs(legacy_holder_refs).select(
        F.col("veikey").alias("h_key"), F.col("vecaen").alias("h_number"))
    names = holder_name_numbers(holder_versions)
    lines = legacy_lines.withColumn("padded_work", zero_pad("workkey", LEGACY_WORK_NUMBER_DIGITS))
    j = lines.join(works, lines["padded_work"] == works["w_ref"], "left")
    j = j.join(refs, j["ipkey"] == refs["h_key"], "left")
    j = j.join(names, j["h_number"] == names["n_number"], "left")
    return conform_schema(j, LEGACY_FACT_COLUMNS, {
        "dist_key": F.col("distributionkey"),
        "dist_area_code_key": F.col("distributionareacode"),
        "dist_code_key": F.col("distributioncode"),
        "process_key": F.col("processkey"),
        "report_key": F.col("reportkey"),
        "report_row_key": F.col("reportrowkey"),
        "ice_work_key": F.col("w_key"),
        "ice_ip_base_key": F.col("n_base_key"),
        "ice_ip_name_key": F.col("n_name_key"),
        "society_code": F.col("societycode"),
        "usage_report_society_code": F.col("usagereportsocietycode"),
        "cae_code": F.col("caecode"),
        "work_key": F.col("workkey"),
        "usage_key": F.col("usagekey"),
        "number_of_uses_by_work": F.col("numberofuses"),
        "duration_sec_by_work": F.col("workduration"),
        "share_prc": F.col("shareprc"),
        "mandate_id": F.col("mandateid"),
        "amount_distributed": F.col("amount"),
    })


def legacy_fact_from(inputs: Inputs) -> DataFrame:
    return build_legacy_fact(inputs.legacy_lines, inputs.work_refs, inputs.legacy_holder_refs,
                             inputs.holder_versions)


def build_union_payout_facts(current: DataFrame, legacy: DataFrame) -> DataFrame:
    cur = conform_schema(current.withColumn("source", F.lit("current")), UNION_COLUMNS)
    leg = conform_schema(legacy.withColumn("source", F.lit("legacy")), UNION_COLUMNS)
    return cur.unionByName(leg)


def build_unresolved_legacy_lines(legacy: DataFrame) -> DataFrame:
    return legacy.groupBy("dist_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ice_work_key").isNull(), 1)).alias("work_unresolved"),
        F.count(F.when(F.col("ice_ip_base_key").isNull(), 1)).alias("holder_unresolved"),
        F.sum("amount_distributed").cast(MONEY_SUM).alias("paid"))


def build_legacy_vs_current_by_work(union: DataFrame) -> DataFrame:
    return (union.where(F.col("ice_work_key").isNotNull())
            .groupBy("ice_work_key")
            .agg(F.sum(F.when(F.col("source") == "current", F.col("amount_distributed")))
                 .cast(MONEY_SUM).alias("current_paid"),
                 F.sum(F.when(F.col("source") == "legacy", F.col("amount_distributed")))
                 .cast(MONEY_SUM).alias("legacy_paid")))


# --------------------------------------------------------------------------- queries

def current_legacy_work_refs(spark: SparkSession, root: str) -> DataFrame:
    """Newest work references per reference, then only NDREF ones."""
    return build_current_legacy_work_refs(Inputs(spark, root).work_refs)


def current_legacy_holder_refs(spark: SparkSession, root: str) -> DataFrame:
    """Newest cross-reference versions per legacy holder key."""
    return build_current_legacy_holder_refs(Inputs(spark, root).legacy_holder_refs)


def legacy_payout_fact(spark: SparkSession, root: str) -> DataFrame:
    """Legacy ledger lines in the payout fact's shape with resolved keys."""
    return legacy_fact_from(Inputs(spark, root))


def union_payout_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy payout facts stacked by column name."""
    i = Inputs(spark, root)
    return build_union_payout_facts(fact_payout_from(i), legacy_fact_from(i))


def unresolved_legacy_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy distribution, rows lacking a resolved work or holder key."""
    return build_unresolved_legacy_lines(legacy_fact_from(Inputs(spark, root)))


def legacy_vs_current_by_work(spark: SparkSession, root: str) -> DataFrame:
    """Per work, current against legacy payouts."""
    i = Inputs(spark, root)
    return build_legacy_vs_current_by_work(
        build_union_payout_facts(fact_payout_from(i), legacy_fact_from(i)))
