"""Load jobs that write the mart.

* ``load_staging``    the six per-year staging tables of a year, plus the two
                      year-independent ones (work grading, member profile)
* ``load_dimensions`` every dimension, written whole
* ``load_year``       staging, dimensions and both facts for a year
* ``restart_year_load`` finish a year whose earlier load stopped midway
* ``load_catalogue``  the work-catalogue reference copy
* ``load_legacy``     the conformed legacy payout fact and the legacy dimensions
* ``refresh_mart``    all of these in a new version that is published as a whole

Order of work in a load: validate first (100 % commissions, works with two
grading rows, members with two profile rows), then write. A validation
failure raises before any table is touched. Per-year tables are replaced
for the loaded years only (``replace_years``: one dynamic partition
overwrite, then an explicit overwrite of any loaded year left without new
rows), so other years stay as they are and an empty year ends up empty.
Independent tables are written by concurrent jobs. The facts read the staging tables just
written, not the input plans again: that reuses the work and cuts the
lineage, so a lost executor only recomputes from stored staging.

Every write overwrites its target whole, which is what makes a rerun
repeatable: whatever a stopped run left in a target (a missing table, a
partial year folder, uncommitted task files) is replaced by the rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.plans import dimensions as D
from royalty_mart.plans.facts import (
    StagingSet,
    fact_payout_from_staging,
    fact_reservation_from_staging,
    facts_to_store,
)
from royalty_mart.plans.legacy import build_legacy_fact
from royalty_mart.plans.members import build_stg_member_candidates
from royalty_mart.plans.staging import (
    build_stg_approved_process,
    build_stg_commission,
    build_stg_deduction_shares,
    build_stg_report_process,
    build_stg_report_rows,
    build_stg_report_works,
    build_stg_work_grading,
)
from royalty_mart.session import configure, warehouse_root
from royalty_mart.sources.store import (
    UniqueKeyViolation,
    assert_unique,
    check_unique,
    current_version,
    exclusive,
    interleaved,
    publish_version,
    read_table,
    replace_table,
    replace_years,
)
from royalty_mart.sources.tables import Inputs, scan_year

LOAD_RESULT_SCHEMA = "table_name string, load_year int, row_count bigint"

# Per-year staging tables and the keys they are stored ordered by.
YEAR_STAGING_KEYS = {
    "stg_commission": ["process_key"],
    "stg_deduction_shares": ["process_key", "type_of_right"],
    "stg_report_process": ["process_key"],
    "stg_approved_process": ["process_key"],
    "stg_report_rows": ["process_key", "report_key", "report_row_key"],
    "stg_report_works": ["process_key", "report_key", "report_row_key", "work_key"],
}
# Facts are stored ordered by date of use for date-range skipping, the reservation
# fact by both its dates, so that a search by either skips files. The keys
# after the dates only break ties: a range partitioner cannot split rows with
# equal keys, so without them a date (or NULL) shared by a large share of
# the lines would be written by one task.
FACT_KEYS = {
    "fact_payout": ["date_of_use", "process_key", "report_key", "report_row_key", "work_key"],
    "fact_reservation": [interleaved("date_of_use", "settled_date"), "date_of_use", "settled_date",
                         "process_key", "report_key", "report_row_key"],
}
# Year-independent tables and their storage order.
WHOLE_TABLE_KEYS = {
    "stg_work_grading": ["ice_work_key"],
    "stg_member": ["member_number"],
    "dim_area": ["area_key"],
    "dim_code_group": ["dist_code_group_key"],
    "dim_distribution_code": ["dist_code_key"],
    "dim_process": ["process_key"],
    "dim_society": ["society_code"],
    "dim_country": ["country_code"],
    "dim_work": ["ice_work_key"],
    "dim_production": ["production_key"],
    "dim_rights_holder": ["ip_base_key"],
    "dim_holder_name": ["ip_name_key"],
    "dim_role": ["cae_code"],
    "dim_right_type": ["type_of_right"],
    "dim_commission_type": ["commission_type_key"],
    "dim_reserve_approval": ["approval_key"],
    "dim_reserve_status": ["res_status_key"],
}
# Tables that only the legacy and catalogue loads and a refresh of the whole mart write.
OTHER_TABLE_KEYS = {
    "dim_distribution": ["dist_key"],
    "dim_mandate": ["mandate_id"],
    "dim_legacy_distribution": ["dist_key"],
    "dim_legacy_process": ["process_key"],
    "fact_legacy_payout": ["dist_key", "process_key", "report_key", "report_row_key"],
    "catalogue_reference": ["workkey", "reference", "refseqnbr"],
}


class FullCommissionError(RuntimeError):
    """A process carries a 100 % commission, whose gross-up divides by zero."""


@dataclass
class MartStore:
    """Where the mart's tables live: one folder per table under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def default_store(spark: SparkSession) -> MartStore:
    return MartStore(warehouse_root(spark))


# --------------------------------------------------------------------------- validation

def full_commission_processes(processes: DataFrame, year: int | None = None) -> DataFrame:
    """(load_year, process) pairs with a commission element of exactly 100 %."""
    return (scan_year(processes, year)
            .select("load_year", "processkey", F.explode("commissions").alias("c"))
            .where(F.col("c.commissionpercent") == 100)
            .select("load_year", "processkey").distinct())


def validate(inputs: Inputs, years: list[int] | None) -> None:
    """Raise before any write if the load would fail part-way."""
    processes = inputs.processes
    if years is not None:
        processes = processes.where(F.col("load_year").isin(*years))

    def commissions():
        bad = full_commission_processes(processes).limit(5).collect()
        if bad:
            raise FullCommissionError(
                "100 % commission on " + ", ".join(f"{r.load_year}/{r.processkey}" for r in bad))

    def gradings():
        assert_unique(build_stg_work_grading(inputs.work_versions), ["ice_work_key"],
                      "stg_work_grading")

    def profiles():
        assert_unique(build_stg_member_candidates(inputs.members, inputs.code_lists),
                      ["member_number"], "stg_member")

    _parallel([commissions, gradings, profiles])


def unique_key_violations(inputs: Inputs) -> DataFrame:
    """Keys that would stop a load: works with two grading rows, members with two profiles."""
    works = check_unique(build_stg_work_grading(inputs.work_versions), ["ice_work_key"]).select(
        F.lit("stg_work_grading").alias("table_name"),
        F.col("ice_work_key").cast("bigint").alias("key_value"), "row_count")
    members = check_unique(build_stg_member_candidates(inputs.members, inputs.code_lists),
                           ["member_number"]).select(
        F.lit("stg_member").alias("table_name"),
        F.col("member_number").cast("bigint").alias("key_value"), "row_count")
    return works.unionByName(members)


# --------------------------------------------------------------------------- table sets

def year_staging_plans(inputs: Inputs) -> dict[str, DataFrame]:
    """Per-year staging plans over every year; writers keep the years they load."""
    p, rr = inputs.processes, inputs.report_rows
    return {
        "stg_commission": build_stg_commission(p),
        "stg_deduction_shares": build_stg_deduction_shares(inputs.deductions),
        "stg_report_process": build_stg_report_process(p),
        "stg_approved_process": build_stg_approved_process(p),
        "stg_report_rows": build_stg_report_rows(p, rr),
        "stg_report_works": build_stg_report_works(p, rr),
    }


def whole_table_plans(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    grading = build_stg_work_grading(inputs.work_versions)
    profile = build_stg_member_candidates(inputs.members, inputs.code_lists)
    return {
        "stg_work_grading": grading,
        "stg_member": profile,
        "dim_area": D.build_dim_area(inputs.code_lists),
        "dim_code_group": D.build_dim_code_group(inputs.processes),
        "dim_distribution_code": D.build_dim_distribution_code(inputs.code_lists),
        "dim_process": D.build_dim_process(inputs.processes),
        "dim_society": D.build_dim_society(inputs.payout_lines, inputs.code_lists),
        "dim_country": D.build_dim_country(inputs.report_rows, inputs.code_lists),
        "dim_work": D.build_dim_work(inputs.work_versions, grading),
        "dim_production": D.build_dim_production(inputs.report_rows, inputs.payout_lines),
        "dim_rights_holder": D.build_dim_rights_holder(inputs.holder_versions, inputs.members,
                                                       inputs.code_lists, profile),
        "dim_holder_name": D.build_dim_holder_name(inputs.holder_versions),
        "dim_role": D.build_dim_role(spark),
        "dim_right_type": D.build_dim_right_type(spark),
        "dim_commission_type": D.build_dim_commission_type(spark, inputs.code_lists),
        "dim_reserve_approval": D.build_dim_reserve_approval(inputs.code_lists),
        "dim_reserve_status": D.build_dim_reserve_status(inputs.code_lists),
    }


def legacy_dimension_plans(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "dim_legacy_distribution": D.build_dim_legacy_distribution(inputs.legacy_lines,
                                                                   inputs.legacy_distributions),
        "dim_legacy_process": D.build_dim_legacy_process(inputs.legacy_lines, inputs.legacy_processes),
    }


def stored_staging(spark: SparkSession, inputs: Inputs, store: MartStore,
                   years: list[int]) -> StagingSet:
    """The staging tables of ``years`` as written to the store.

    A table without rows has no files to tell its columns; its plan does.
    """
    plans = year_staging_plans(inputs)

    def t(name: str) -> DataFrame:
        return (spark.read.schema(plans[name].schema).parquet(store.path(name))
                .where(F.col("load_year").isin(*years)))
    return StagingSet(
        approved=t("stg_approved_process"), commission=t("stg_commission"),
        report_process=t("stg_report_process"), deduction_shares=t("stg_deduction_shares"),
        report_rows=t("stg_report_rows"), report_works=t("stg_report_works"))


# --------------------------------------------------------------------------- writers

# Independent tables are written by concurrent Spark jobs: each job is small
# next to the cluster, so running several at once keeps executors busy.
WRITE_THREADS = 8

# Dimensions built only from the fixed code lists (or constants): their size
# is bounded, so each is written as one sorted file without a sampling job.
BOUNDED_TABLES = {"dim_area", "dim_distribution_code", "dim_role", "dim_right_type",
                  "dim_commission_type", "dim_reserve_approval", "dim_reserve_status"}


def _parallel(tasks):
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _year_task(store: MartStore, name: str, plan: DataFrame, keys: list[str], years: list[int]):
    def run():
        counts = replace_years(plan, store.path(name), years, keys)
        return [(name, y, counts[y]) for y in sorted(counts)]
    return run


def _whole_task(spark: SparkSession, store: MartStore, name: str, plan: DataFrame):
    def run():
        keys = (WHOLE_TABLE_KEYS | OTHER_TABLE_KEYS)[name]
        if name in BOUNDED_TABLES:
            plan.coalesce(1).sortWithinPartitions(*keys).write.mode("overwrite").parquet(
                store.path(name))
        else:
            replace_table(plan, store.path(name), keys)
        return [(name, None, read_table(spark, store.path(name)).count())]
    return run


def _run(tasks) -> list[tuple]:
    out: list[tuple] = []
    for rows in _parallel(tasks):
        out += rows
    return out


def year_staging_tasks(inputs: Inputs, store: MartStore, years: list[int]):
    return [_year_task(store, n, plan, YEAR_STAGING_KEYS[n], years)
            for n, plan in year_staging_plans(inputs).items()]


def whole_table_tasks(spark: SparkSession, inputs: Inputs, store: MartStore,
                      names: list[str] | None = None):
    return [_whole_task(spark, store, n, plan)
            for n, plan in whole_table_plans(spark, inputs).items()
            if names is None or n in names]


def write_year_facts(spark: SparkSession, inputs: Inputs, store: MartStore,
                     years: list[int]) -> list[tuple]:
    st = stored_staging(spark, inputs, store, years)
    plans = {
        "fact_payout": fact_payout_from_staging(inputs.payout_lines, st),
        "fact_reservation": fact_reservation_from_staging(inputs.reserved_lines, st),
    }
    return _run([_year_task(store, n, plan, FACT_KEYS[n], years) for n, plan in plans.items()])


def payout_years(inputs: Inputs) -> list[int]:
    """Load years present on payout lines (a handful of values)."""
    return load_years(inputs.payout_lines)


def load_years(lines: DataFrame) -> list[int]:
    rows = lines.select("load_year").distinct().collect()
    return sorted(r.load_year for r in rows if r.load_year is not None)


def _result(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)


# --------------------------------------------------------------------------- jobs

def one_at_a_time(job):
    """Let ``job`` change a store only while no other load does."""
    @wraps(job)
    def run(spark: SparkSession, root: str, *args, store: MartStore | None = None, **kwargs):
        store = store or default_store(spark)
        with exclusive(spark, store.root):
            return job(spark, root, *args, store=store, **kwargs)
    return run


@one_at_a_time
def run_load_staging(spark: SparkSession, root: str, years: list[int] | None = None,
                     store: MartStore | None = None) -> DataFrame:
    """Write the per-year staging tables of ``years`` and the two whole ones."""
    inputs = Inputs(configure(spark), root)
    store = store or default_store(spark)
    years = payout_years(inputs) if years is None else [int(y) for y in years]
    validate(inputs, years)
    rows = _run(year_staging_tasks(inputs, store, years)
                + whole_table_tasks(spark, inputs, store, ["stg_work_grading", "stg_member"]))
    return _result(spark, rows)


@one_at_a_time
def run_load_dimensions(spark: SparkSession, root: str,
                        store: MartStore | None = None) -> DataFrame:
    inputs = Inputs(configure(spark), root)
    store = store or default_store(spark)
    validate(inputs, [])
    return _result(spark, _run(whole_table_tasks(spark, inputs, store)))


@one_at_a_time
def run_load_year(spark: SparkSession, root: str, years: list[int] | None = None,
                  store: MartStore | None = None) -> DataFrame:
    """Load the given years (default: every year on payout lines).

    Staging of all the years and the year-independent tables are written
    first (concurrently), then both facts from the stored staging.
    """
    inputs = Inputs(configure(spark), root)
    store = store or default_store(spark)
    years = payout_years(inputs) if years is None else [int(y) for y in years]
    validate(inputs, years)
    rows = _run(year_staging_tasks(inputs, store, years) + whole_table_tasks(spark, inputs, store))
    rows += write_year_facts(spark, inputs, store, years)
    return _result(spark, rows)


def run_restart_year_load(spark: SparkSession, root: str, years: list[int] | None = None,
                          store: MartStore | None = None) -> DataFrame:
    """Finish a stopped load: rewrite every table of the years.

    Every target a yearly load writes is overwritten again, which discards
    whatever partial output the stopped run left there, so the store ends
    exactly as after one uninterrupted run and a second restart changes
    nothing.
    """
    return run_load_year(spark, root, years, store=store)


@one_at_a_time
def run_load_catalogue(spark: SparkSession, root: str,
                       store: MartStore | None = None) -> DataFrame:
    inputs = Inputs(configure(spark), root)
    store = store or default_store(spark)
    _whole_task(spark, store, "catalogue_reference", inputs.work_refs)()
    return read_table(spark, store.path("catalogue_reference"))


@one_at_a_time
def run_load_legacy(spark: SparkSession, root: str,
                    store: MartStore | None = None) -> DataFrame:
    inputs = Inputs(configure(spark), root)
    store = store or default_store(spark)
    fact = build_legacy_fact(inputs.legacy_lines, inputs.work_refs, inputs.legacy_holder_refs,
                             inputs.holder_versions)
    _run([_whole_task(spark, store, name, plan) for name, plan in {
        "fact_legacy_payout": fact, **legacy_dimension_plans(inputs)}.items()])
    return read_table(spark, store.path("fact_legacy_payout"))


def run_refresh_mart(spark: SparkSession, root: str, store: MartStore | None = None) -> DataFrame:
    """Rebuild every table of the mart in a folder of its own, then publish them together.

    Until the last table is written, readers find the former version through
    ``current_mart``; a failed run publishes nothing. Former versions stay until whoever
    runs the store removes them, as readers may still be using them.
    """
    inputs, store = Inputs(configure(spark), root), store or default_store(spark)
    version = uuid.uuid4().hex
    new = MartStore(f"{store.root}/{version}")
    years = payout_years(inputs)
    validate(inputs, years)
    whole = {
        "fact_legacy_payout": build_legacy_fact(inputs.legacy_lines, inputs.work_refs,
                                                inputs.legacy_holder_refs, inputs.holder_versions),
        "catalogue_reference": inputs.work_refs,
        "dim_distribution": D.build_dim_distribution(inputs.distributions),
        "dim_mandate": D.build_dim_mandate(inputs.legacy_lines, inputs.mandates),
        **legacy_dimension_plans(inputs),
    }
    rows = _run(year_staging_tasks(inputs, new, years) + whole_table_tasks(spark, inputs, new)
                + [_whole_task(spark, new, name, plan) for name, plan in whole.items()])
    rows += write_year_facts(spark, inputs, new, years)
    publish_version(spark, store.root, version)
    named = {"fact_legacy_payout": "load_legacy", "catalogue_reference": "load_catalogue"}
    return _result(spark, [(named.get(name, name), year, n) for name, year, n in rows])


def current_mart(spark: SparkSession, store: MartStore | None = None) -> MartStore | None:
    """The tables that the last finished ``run_refresh_mart`` published; None before the first."""
    store = store or default_store(spark)
    version = current_version(spark, store.root)
    return MartStore(f"{store.root}/{version}") if version else None


@one_at_a_time
def run_store_fact(spark: SparkSession, root: str, name: str, store: MartStore | None = None) -> DataFrame:
    """Write one fact for every load year of its lines, replacing those years only, and return the stored table."""
    inputs = Inputs(configure(spark), root)
    plan = facts_to_store(inputs)[name]
    years = load_years(inputs.payout_lines if name == "fact_payout" else inputs.reserved_lines)
    replace_years(plan, store.path(name), years, FACT_KEYS[name])
    return spark.read.schema(plan.schema).parquet(store.path(name)).where(F.col("load_year").isin(*years))


@one_at_a_time
def run_store_dimension(spark: SparkSession, root: str, name: str,
                        build: Callable[[SparkSession, str], DataFrame],
                        store: MartStore | None = None) -> DataFrame:
    """Write one dimension whole and return the stored table."""
    replace_table(build(configure(spark), root), store.path(name), WHOLE_TABLE_KEYS[name])
    return read_table(spark, store.path(name))


# --------------------------------------------------------------------------- queries

def fact_payout(spark: SparkSession, root: str) -> DataFrame:
    """The payout fact of every load year, stored and read back."""
    return run_store_fact(spark, root, "fact_payout")


def fact_reservation(spark: SparkSession, root: str) -> DataFrame:
    """The reservation fact of every load year, stored and read back."""
    return run_store_fact(spark, root, "fact_reservation")


def dim_work(spark: SparkSession, root: str) -> DataFrame:
    """The work dimension, stored and read back."""
    return run_store_dimension(spark, root, "dim_work", D.dim_work)


def dim_production(spark: SparkSession, root: str) -> DataFrame:
    """The production dimension, stored and read back."""
    return run_store_dimension(spark, root, "dim_production", D.dim_production)


def dim_rights_holder(spark: SparkSession, root: str) -> DataFrame:
    """The rights-holder dimension, stored and read back."""
    return run_store_dimension(spark, root, "dim_rights_holder", D.dim_rights_holder)


def dim_holder_name(spark: SparkSession, root: str) -> DataFrame:
    """The holder-name dimension, stored and read back."""
    return run_store_dimension(spark, root, "dim_holder_name", D.dim_holder_name)


def refresh_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole mart and publish its tables together."""
    return run_refresh_mart(spark, root)


def load_staging(spark: SparkSession, root: str) -> DataFrame:
    """Write the staging tables for every load year on payout lines."""
    return run_load_staging(spark, root)


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and write every dimension whole."""
    return run_load_dimensions(spark, root)


def load_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly load of every year present on payout lines."""
    return run_load_year(spark, root)


def restart_year_load(spark: SparkSession, root: str) -> DataFrame:
    """Resume the yearly loads so the store ends as after uninterrupted runs."""
    return run_restart_year_load(spark, root)


def load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Copy the work-catalogue references whole, ordered by work key."""
    return run_load_catalogue(spark, root)


def load_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Write the legacy payout fact whole and return it."""
    return run_load_legacy(spark, root)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that must stop a load before writing."""
    return unique_key_violations(Inputs(configure(spark), root))

