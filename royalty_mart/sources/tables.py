"""Input scans.

Each input is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema. Yearly inputs carry a ``load_year`` column; a year slice is
a plain filter, which Spark pushes into the Parquet scan (row-group skipping,
or partition pruning when the dataset is partitioned by ``load_year``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.schemas import INPUT_SCHEMAS, input_schema
from royalty_mart.session import configure


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(input_schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_year(df: DataFrame, year: int | None) -> DataFrame:
    """One load year of a yearly input; ``None`` keeps every year."""
    if year is None:
        return df
    return df.where(F.col("load_year") == F.lit(int(year)))


class Inputs:
    """Lazy access to the input tables under one root folder.

    Attributes are DataFrames; nothing is read until an action runs, and
    Catalyst prunes every scan to the columns and rows a plan uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise KeyError(f"unknown input table {name!r}")
        return read_input(self.spark, self.root, name)

    @cached_property
    def payout_lines(self) -> DataFrame:
        return self.table("payout_lines")

    @cached_property
    def reserved_lines(self) -> DataFrame:
        return self.table("reserved_lines")

    @cached_property
    def processes(self) -> DataFrame:
        return self.table("processes")

    @cached_property
    def deductions(self) -> DataFrame:
        return self.table("deductions")

    @cached_property
    def report_rows(self) -> DataFrame:
        return self.table("report_rows")

    @cached_property
    def work_versions(self) -> DataFrame:
        return self.table("work_versions")

    @cached_property
    def holder_versions(self) -> DataFrame:
        return self.table("holder_versions")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def legacy_lines(self) -> DataFrame:
        return self.table("legacy_lines")

    @cached_property
    def legacy_holder_refs(self) -> DataFrame:
        return self.table("legacy_holder_refs")

    @cached_property
    def work_refs(self) -> DataFrame:
        return self.table("work_refs")

    @cached_property
    def code_lists(self) -> DataFrame:
        return self.table("code_lists")

    @cached_property
    def distributions(self) -> DataFrame:
        return self.table("distributions")

    @cached_property
    def legacy_distributions(self) -> DataFrame:
        return self.table("legacy_distributions")

    @cached_property
    def legacy_processes(self) -> DataFrame:
        return self.table("legacy_processes")

    @cached_property
    def mandates(self) -> DataFrame:
        return self.table("mandates")

    def code_list(self, listname: str) -> DataFrame:
        """Rows of one code list. Code lists are a fixed, small table."""
        return code_list(self.code_lists, listname)


def code_list(code_lists: DataFrame, listname: str) -> DataFrame:
    """Rows of ``code_lists`` with the given ``listname``."""
    return code_lists.where(F.col("listname") == F.lit(listname))
