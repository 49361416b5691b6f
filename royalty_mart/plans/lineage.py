"""Chains in the data: analogies between processes, arrangements of works.

* ``analogy_chain_roots``  for each process, the processes whose own reports
  finally carry it, following analogies to their end
* ``work_original_roots``  for each work, the root original work it is an
  arrangement of, following original-work links to the end
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.operators import latest_snapshot
from royalty_mart.operators.graph import follow_to_root, reachable_ends
from royalty_mart.sources.tables import Inputs


def analogy_edges(processes: DataFrame) -> DataFrame:
    """Distinct process -> analogy target edges of all years, self-loops left out."""
    return (processes.select(F.col("processkey").alias("src"),
                             F.explode("selectedprocesskeys").alias("dst"))
            .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def build_analogy_chain_roots(processes: DataFrame) -> DataFrame:
    nodes = processes.select(F.col("processkey").alias("node")).distinct()
    ends = reachable_ends(nodes, analogy_edges(processes))
    return ends.select(F.col("node").alias("process_key"),
                       F.col("end").alias("end_process_key"), "hops")


def work_originals(work_versions: DataFrame) -> DataFrame:
    """Each work's original: the max original key over its latest distribution's rows."""
    latest = latest_snapshot(work_versions, ["iceworkkey"], "distributionkey")
    return latest.groupBy(F.col("iceworkkey").alias("node")).agg(
        F.max("iceworkkeyorig").alias("parent"))


def build_work_original_roots(work_versions: DataFrame) -> DataFrame:
    roots = follow_to_root(work_originals(work_versions))
    return roots.select(F.col("node").alias("ice_work_key"),
                        F.col("root").alias("root_work_key"), "depth")


def analogy_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """End processes reachable through analogies from every process, with hop counts."""
    return build_analogy_chain_roots(Inputs(spark, root).processes)


def work_original_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root original work and depth of every work."""
    return build_work_original_roots(Inputs(spark, root).work_versions)
