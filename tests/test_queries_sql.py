"""Dimensions, member profile, legacy ledger, reports and quality checks against DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from royalty_mart.plans import (
    dimensions,
    integrity,
    loads_sql,
    dimensions_sql as dsql,
    legacy,
    lineage,
    loads,
    members,
    quality,
    registrations,
    reports,
    reports_sql as rsql,
    stored_reports,
    tieout,
)
from royalty_mart.streaming import payout_stream

CASES = {
    "dim_area": (dimensions.dim_area, dsql.DIM_AREA_SQL),
    "dim_code_group": (dimensions.dim_code_group, dsql.DIM_CODE_GROUP_SQL),
    "dim_distribution_code": (dimensions.dim_distribution_code, dsql.DIM_DISTRIBUTION_CODE_SQL),
    "dim_process": (dimensions.dim_process, dsql.DIM_PROCESS_SQL),
    "dim_society": (dimensions.dim_society, dsql.DIM_SOCIETY_SQL),
    "dim_country": (dimensions.dim_country, dsql.DIM_COUNTRY_SQL),
    "dim_work": (loads.dim_work, dsql.DIM_WORK_SQL),
    "dim_production": (loads.dim_production, dsql.DIM_PRODUCTION_SQL),
    "dim_rights_holder": (loads.dim_rights_holder, dsql.DIM_RIGHTS_HOLDER_SQL),
    "dim_holder_name": (loads.dim_holder_name, dsql.DIM_HOLDER_NAME_SQL),
    "dim_role": (dimensions.dim_role, dsql.DIM_ROLE_SQL),
    "dim_right_type": (dimensions.dim_right_type, dsql.DIM_RIGHT_TYPE_SQL),
    "dim_commission_type": (dimensions.dim_commission_type, dsql.DIM_COMMISSION_TYPE_SQL),
    "dim_reserve_approval": (dimensions.dim_reserve_approval, dsql.DIM_RESERVE_APPROVAL_SQL),
    "dim_reserve_status": (dimensions.dim_reserve_status, dsql.DIM_RESERVE_STATUS_SQL),
    "member_identity": (members.member_identity, dsql.MEMBER_IDENTITY_SQL),
    "member_status_labels": (members.member_status_labels, dsql.MEMBER_STATUS_LABELS_SQL),
    "member_address": (members.member_address, dsql.MEMBER_ADDRESS_SQL),
    "stg_member": (members.stg_member, dsql.STG_MEMBER_SQL),
    "member_status_summary": (quality.member_status_summary, dsql.MEMBER_STATUS_SUMMARY_SQL),
    "holder_snapshot_changes": (reports.holder_snapshot_changes, dsql.HOLDER_SNAPSHOT_CHANGES_SQL),
    "payout_by_area_right": (reports.payout_by_area_right, rsql.PAYOUT_BY_AREA_RIGHT_SQL),
    "payout_by_holder": (reports.payout_by_holder, rsql.PAYOUT_BY_HOLDER_SQL),
    "payout_by_society": (reports.payout_by_society, rsql.PAYOUT_BY_SOCIETY_SQL),
    "payout_by_country": (reports.payout_by_country, rsql.PAYOUT_BY_COUNTRY_SQL),
    "top_works_per_year": (reports.top_works_per_year, rsql.TOP_WORKS_PER_YEAR_SQL),
    "holder_payouts_with_profile": (reports.holder_payouts_with_profile,
                                    rsql.HOLDER_PAYOUTS_WITH_PROFILE_SQL),
    "production_payouts": (reports.production_payouts, rsql.PRODUCTION_PAYOUTS_SQL),
    "reservation_by_approval": (reports.reservation_by_approval, rsql.RESERVATION_BY_APPROVAL_SQL),
    "unsettled_reservations": (reports.unsettled_reservations, rsql.UNSETTLED_RESERVATIONS_SQL),
    "analogy_payouts": (reports.analogy_payouts, rsql.ANALOGY_PAYOUTS_SQL),
    "usage_lag_years": (reports.usage_lag_years, rsql.USAGE_LAG_YEARS_SQL),
    "holder_year_over_year": (reports.holder_year_over_year, rsql.HOLDER_YEAR_OVER_YEAR_SQL),
    "distinct_works_per_year": (reports.distinct_works_per_year, rsql.DISTINCT_WORKS_PER_YEAR_SQL),
    "reservation_vs_payout_by_process": (reports.reservation_vs_payout_by_process,
                                         rsql.RESERVATION_VS_PAYOUT_BY_PROCESS_SQL),
    "commission_reconciliation": (reports.commission_reconciliation,
                                  rsql.COMMISSION_RECONCILIATION_SQL),
    "deduction_split_residual": (reports.deduction_split_residual,
                                 rsql.DEDUCTION_SPLIT_RESIDUAL_SQL),
    "deceased_holders_paid": (reports.deceased_holders_paid, rsql.DECEASED_HOLDERS_PAID_SQL),
    "payout_star_export": (reports.payout_star_export, rsql.PAYOUT_STAR_EXPORT_SQL),
    "current_legacy_work_refs": (legacy.current_legacy_work_refs,
                                 rsql.CURRENT_LEGACY_WORK_REFS_SQL),
    "current_legacy_holder_refs": (legacy.current_legacy_holder_refs,
                                   rsql.CURRENT_LEGACY_HOLDER_REFS_SQL),
    "load_legacy": (loads.load_legacy, rsql.LEGACY_FACT_SQL),
    "unresolved_legacy_lines": (legacy.unresolved_legacy_lines, rsql.UNRESOLVED_LEGACY_LINES_SQL),
    "legacy_vs_current_by_work": (legacy.legacy_vs_current_by_work,
                                  rsql.LEGACY_VS_CURRENT_BY_WORK_SQL),
    "union_payout_facts": (legacy.union_payout_facts, rsql.UNION_PAYOUT_FACTS_SQL),
    "share_overallocation": (quality.share_overallocation, rsql.SHARE_OVERALLOCATION_SQL),
    "duplicate_payout_lines": (quality.duplicate_payout_lines, rsql.DUPLICATE_PAYOUT_LINES_SQL),
    "dropped_payout_lines": (quality.dropped_payout_lines, rsql.DROPPED_PAYOUT_LINES_SQL),
    "check_unique_keys": (loads.check_unique_keys, rsql.CHECK_UNIQUE_KEYS_SQL),
    "stream_payout_totals": (payout_stream.stream_payout_totals, rsql.STREAM_PAYOUT_TOTALS_SQL),
    "analogy_chain_roots": (lineage.analogy_chain_roots, rsql.ANALOGY_CHAIN_ROOTS_SQL),
    "work_original_roots": (lineage.work_original_roots, rsql.WORK_ORIGINAL_ROOTS_SQL),
    "payout_by_code_group": (reports.payout_by_code_group, rsql.PAYOUT_BY_CODE_GROUP_SQL),
    "payout_by_distribution_code": (reports.payout_by_distribution_code,
                                    rsql.PAYOUT_BY_DISTRIBUTION_CODE_SQL),
    "payout_by_role": (reports.payout_by_role, rsql.PAYOUT_BY_ROLE_SQL),
    "holder_name_payouts": (reports.holder_name_payouts, rsql.HOLDER_NAME_PAYOUTS_SQL),
    "reservation_release_by_year": (reports.reservation_release_by_year,
                                    rsql.RESERVATION_RELEASE_BY_YEAR_SQL),
    "dim_distribution": (dimensions.dim_distribution, dsql.DIM_DISTRIBUTION_SQL),
    "dim_legacy_distribution": (dimensions.dim_legacy_distribution,
                                dsql.DIM_LEGACY_DISTRIBUTION_SQL),
    "dim_legacy_process": (dimensions.dim_legacy_process, dsql.DIM_LEGACY_PROCESS_SQL),
    "dim_mandate": (dimensions.dim_mandate, dsql.DIM_MANDATE_SQL),
    "load_staging": (loads.load_staging, loads_sql.LOAD_STAGING_SQL),
    "load_dimensions": (loads.load_dimensions, loads_sql.LOAD_DIMENSIONS_SQL),
    "load_year": (loads.load_year, loads_sql.LOAD_YEAR_SQL),
    "restart_year_load": (loads.restart_year_load, loads_sql.RESTART_YEAR_LOAD_SQL),
    "payout_by_commission_type": (reports.payout_by_commission_type,
                                  rsql.PAYOUT_BY_COMMISSION_TYPE_SQL),
    "holder_statements": (reports.holder_statements, rsql.HOLDER_STATEMENTS_SQL),
    "payout_by_gender_county": (reports.payout_by_gender_county, rsql.PAYOUT_BY_GENDER_COUNTY_SQL),
    "payout_by_distribution_event": (reports.payout_by_distribution_event,
                                     rsql.PAYOUT_BY_DISTRIBUTION_EVENT_SQL),
    "mart_tieout": (tieout.mart_tieout, rsql.MART_TIEOUT_SQL),
    "expected_releases": (reports.expected_releases, rsql.EXPECTED_RELEASES_SQL),
    "star_integrity": (integrity.star_integrity, rsql.STAR_INTEGRITY_SQL),
    "registration_history": (registrations.registration_history, rsql.REGISTRATION_HISTORY_SQL),
    "duplicate_works": (registrations.duplicate_works, rsql.DUPLICATE_WORKS_SQL),
    "payout_report_pack": (stored_reports.payout_report_pack, rsql.PAYOUT_REPORT_PACK_SQL),
    "refresh_mart": (loads.refresh_mart, loads_sql.REFRESH_MART_SQL),
    "write_date_skipping": (lambda *a: stored_reports.write_date_skipping(*a).drop("rows_read"),
                            rsql.RESERVATION_MONTHS_SQL),
    "stream_fact_payout": (payout_stream.stream_fact_payout, rsql.FP[1:-1]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, sf001), sf001, sql)
