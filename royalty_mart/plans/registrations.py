"""What works and rights holders were called over time, and works registered more than once.

The dimensions keep only the latest registration; these reports keep the others, with
the money paid under each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from royalty_mart.functions import display_name
from royalty_mart.operators import latest_snapshot
from royalty_mart.operators.graph import lowest_connected
from royalty_mart.plans.facts import COPIES, counted_payout_from
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.sources.tables import Inputs


def name_periods(versions: DataFrame, entity: str, key: str, name: Column) -> DataFrame:
    """(entity, entity_key, name, from_dist, to_dist, first): runs of distributions with the same name.

    The windows run over one row per distribution that registers the entity.
    """
    named = versions.groupBy(F.col(key).alias("entity_key"), "distributionkey").agg(F.max(name).alias("name"))
    order = Window.partitionBy("entity_key").orderBy("distributionkey")
    before = F.lag(F.struct("name")).over(order)  # null on the first row only
    starts = named.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("name").eqNullSafe(F.col("before.name")))
    return starts.select(
        F.lit(entity).alias("entity"), "entity_key", "name", F.col("distributionkey").alias("from_dist"),
        F.lead("distributionkey").over(order).alias("to_dist"), F.col("before").isNull().alias("first"))


def _paid_per_period(periods: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """``periods`` with the lines and money of the payouts that fall into each; earlier ones belong to the first."""
    sums = fact.groupBy(F.col(key).alias("k"), "dist_key").agg(
        F.sum(F.col(COPIES).cast("bigint")).alias("n"),
        F.sum(F.col("amount_distributed") * F.col(COPIES).cast("int")).cast(MONEY_SUM).alias("money"))
    within = ((F.col("first") | (F.col("dist_key") >= F.col("from_dist")))
              & (F.col("to_dist").isNull() | (F.col("dist_key") < F.col("to_dist"))))
    found = periods.join(sums, (F.col("entity_key") == F.col("k")) & within, "left")
    return found.groupBy("entity", "entity_key", "name", "from_dist", "to_dist").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.sum("money").cast(MONEY_SUM).alias("paid"))


def build_registration_history(fact: DataFrame, work_versions: DataFrame, holder_versions: DataFrame) -> DataFrame:
    works = name_periods(work_versions, "work", "iceworkkey", F.col("worktitle"))
    holders = name_periods(holder_versions, "holder", "iceipbasekey", display_name("ipbfirstname", "ipbname"))
    return _paid_per_period(works, fact, "ice_work_key").unionByName(
        _paid_per_period(holders, fact, "ice_ip_base_key"))


def build_duplicate_works(fact: DataFrame, work_refs: DataFrame, work_versions: DataFrame) -> DataFrame:
    """Works that a chain of shared catalogue references connects, with what was paid under each."""
    links = work_refs.where(F.trim("reference") != "").select(
        F.col("workkey").alias("node"), F.struct("reftype", "reference").alias("via")).distinct()
    groups = lowest_connected(links)
    sizes = groups.groupBy("low").agg(F.count(F.lit(1)).alias("works")).where("works > 1")
    titles = latest_snapshot(work_versions, ["iceworkkey"], "distributionkey").groupBy("iceworkkey").agg(
        F.max("worktitle").alias("work_title"))
    paid = fact.groupBy(F.col("ice_work_key").alias("paid_work")).agg(
        F.sum(F.col("amount_distributed") * F.col(COPIES).cast("int")).cast(MONEY_SUM).alias("paid"))
    return (groups.join(sizes, "low").join(titles, F.col("node") == F.col("iceworkkey"), "left")
            .join(paid, F.col("node") == F.col("paid_work"), "left")
            .select(F.col("node").alias("ice_work_key"), F.col("low").alias("main_work_key"), "works", "work_title", "paid"))


def registration_history(spark: SparkSession, root: str) -> DataFrame:
    """Every title and holder name ever registered, from when to when, with the money paid under it."""
    i = Inputs(spark, root)
    return build_registration_history(counted_payout_from(i), i.work_versions, i.holder_versions)


def duplicate_works(spark: SparkSession, root: str) -> DataFrame:
    """Works that are probably registered more than once, as they share a catalogue reference."""
    i = Inputs(spark, root)
    return build_duplicate_works(counted_payout_from(i), i.work_refs, i.work_versions)
