"""Physical-plan checks: no Python in the hot path, no pair explosions, pushdown reaches scans."""

from __future__ import annotations

import pytest

from royalty_mart.plans import dimensions, facts, legacy, lineage, members, quality, reports, staging
from royalty_mart.sources.tables import Inputs

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def payout_fact(spark, root):
    return facts.fact_payout_from(Inputs(spark, root))


def reservation_fact(spark, root):
    return facts.fact_reservation_from(Inputs(spark, root))


QUERIES = [
    staging.stg_commission, staging.stg_deduction_shares, staging.stg_report_rows,
    staging.stg_report_works, members.stg_member, payout_fact, reservation_fact,
    dimensions.dim_work, dimensions.dim_production, dimensions.dim_rights_holder,
    dimensions.dim_holder_name, dimensions.dim_society, dimensions.dim_country,
    legacy.legacy_payout_fact, legacy.union_payout_facts, reports.payout_by_area_right,
    reports.top_works_per_year, reports.holder_year_over_year, reports.payout_star_export,
    reports.deceased_holders_paid, reports.analogy_payouts, reports.holder_snapshot_changes,
    quality.strict_cast_violations, quality.duplicate_payout_lines,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_pair_explosion(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_year_filter_reaches_the_scans(spark, sf0001):
    i = Inputs(spark, sf0001)
    plan = plan_of(facts.fact_payout_from(i, year=2017))
    assert "EqualTo(load_year,2017)" in plan
    # report rows of every year stay in: no year filter on their scan
    report_scans = [line for line in plan.splitlines()
                    if "FileScan parquet" in line and "report_rows.parquet" in line]
    assert report_scans and all("load_year,2017" not in line for line in report_scans)


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = plan_of(reports.payout_by_area_right(spark, sf0001))
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "payout_lines.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        for unused in ("currency", "caecode", "societycode", "usagekey"):
            assert unused not in schema, unused


@pytest.mark.parametrize("query", [reports.payout_by_area_right, reports.holder_year_over_year,
                                   reports.top_works_per_year, reports.holder_statements])
def test_reports_never_copy_a_line(spark, sf0001, query):
    assert "array_repeat" not in plan_of(query(spark, sf0001))


def test_window_top_k_is_limited_before_its_shuffle(spark, sf0001):
    plan = plan_of(reports.top_works_per_year(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_code_lists_are_broadcast(spark, sf0001):
    plan = plan_of(members.member_address(spark, sf0001))
    assert "BroadcastExchange" in plan
    assert "code_lists" in plan


def test_graph_walk_plan_has_no_python(spark, sf0001):
    plan = plan_of(lineage.analogy_chain_roots(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan
