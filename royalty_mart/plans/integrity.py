"""Whether every key in the facts finds exactly one dimension row.

A fact's keys are turned into rows of (column, value) and summed per value, so one
pass over the fact checks all its dimensions, and a dimension meets one row per value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.plans import dimensions as D
from royalty_mart.plans.facts import COPIES, counted_payout_from, counted_reservation_from
from royalty_mart.schemas import MONEY_SUM
from royalty_mart.sources.tables import Inputs

#: The dimension and its key that each key column of the facts refers to.
DIMENSION_OF = {
    "dist_area_code_key": ("dim_area", "area_key"),
    "dist_code_group_key": ("dim_code_group", "dist_code_group_key"),
    "dist_code_key": ("dim_distribution_code", "dist_code_key"),
    "process_key": ("dim_process", "process_key"),
    "ice_work_key": ("dim_work", "ice_work_key"),
    "ice_ip_base_key": ("dim_rights_holder", "ip_base_key"),
    "ice_ip_name_key": ("dim_holder_name", "ip_name_key"),
    "commission_type_key": ("dim_commission_type", "commission_type_key"),
    "society_code": ("dim_society", "society_code"),
    "usage_report_society_code": ("dim_society", "society_code"),
    "help_society_code": ("dim_society", "society_code"),
    "production_key": ("dim_production", "production_key"),
    "country_of_use_code": ("dim_country", "country_code"),
    "cae_code": ("dim_role", "cae_code"),
    "type_of_right": ("dim_right_type", "type_of_right"),
    "approved_for_distribution": ("dim_reserve_approval", "approval_key"),
    "res_status": ("dim_reserve_status", "res_status_key"),
}


def dimension_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    """(key_column, key, n): how many dimension rows have each key, for every key column."""
    return reduce(DataFrame.unionByName, [
        dimensions[name].where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("n")).withColumn("key_column", F.lit(column))
        for column, (name, key) in DIMENSION_OF.items()])


def build_star_integrity(fact_name: str, fact: DataFrame, amount: str, keys: DataFrame) -> DataFrame:
    """Null, unknown and ambiguous keys of one counted fact, per load year and key column."""
    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("key"))
                                  for c in DIMENSION_OF if c in fact.columns]))
    copies = F.col(COPIES).cast("int")
    used = (fact.select("load_year", copies.alias("n_lines"), (F.coalesce(amount, F.lit(0)) * copies).alias("money"), columns.alias("k"))
            .groupBy("load_year", "k.key_column", "k.key")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("money").alias("money")))
    found = used.join(keys, ["key_column", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("n").isNull()

    def lines(when: Column) -> Column:
        return F.sum(F.when(when, F.col("n_lines")).otherwise(0)).cast("bigint")

    return found.groupBy("load_year", "key_column").agg(
        F.sum("n_lines").cast("bigint").alias("lines"), lines(F.col("key").isNull()).alias("null_keys"),
        lines(orphan).alias("orphans"), F.count_if(orphan).alias("orphan_keys"),
        F.sum(F.when(orphan, F.col("money")).otherwise(0)).cast(MONEY_SUM).alias("orphan_amount"),
        lines(F.coalesce(F.col("n") > 1, F.lit(False))).alias("ambiguous"),
    ).select(F.lit(fact_name).alias("fact_name"), "*")


def star_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Keys of both facts that are null, unknown or ambiguous in their dimension, and the money affected.

    Works with two gradings and members with two profiles, which stop a load, count as ambiguous here.
    """
    i = Inputs(spark, root)
    unchecked = {"dim_work": D.build_dim_work(i.work_versions),
                 "dim_rights_holder": D.build_dim_rights_holder(i.holder_versions, i.members, i.code_lists)}
    names = {name for name, _ in DIMENSION_OF.values()} - unchecked.keys()
    keys = dimension_keys(unchecked | {name: getattr(D, name)(spark, root) for name in names})
    return (build_star_integrity("payout", counted_payout_from(i), "amount_distributed", keys)
            .unionByName(build_star_integrity("reservation", counted_reservation_from(i), "reserved_amount", keys)))
