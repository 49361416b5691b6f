"""DuckDB SQL stating what the load jobs report: rows per written table and year (tests only)."""

from __future__ import annotations

from royalty_mart.plans import dimensions_sql as D
from royalty_mart.plans import facts_sql as FS
from royalty_mart.plans import reports_sql as R
from royalty_mart.plans import staging_sql as S

YEAR_TABLES_SQL = {
    "stg_commission": S.STG_COMMISSION_SQL,
    "stg_deduction_shares": S.STG_DEDUCTION_SHARES_SQL,
    "stg_report_process": S.STG_REPORT_PROCESS_SQL,
    "stg_approved_process": S.STG_APPROVED_PROCESS_SQL,
    "stg_report_rows": S.STG_REPORT_ROWS_SQL,
    "stg_report_works": S.STG_REPORT_WORKS_SQL,
}
FACT_TABLES_SQL = {
    "fact_payout": FS.FACT_PAYOUT_SQL,
    "fact_reservation": FS.FACT_RESERVATION_SQL,
}
STAGING_WHOLE_SQL = {
    "stg_work_grading": S.STG_WORK_GRADING_SQL,
    "stg_member": D.STG_MEMBER_SQL,
}
DIMENSION_SQL = {
    "dim_area": D.DIM_AREA_SQL,
    "dim_code_group": D.DIM_CODE_GROUP_SQL,
    "dim_distribution_code": D.DIM_DISTRIBUTION_CODE_SQL,
    "dim_process": D.DIM_PROCESS_SQL,
    "dim_society": D.DIM_SOCIETY_SQL,
    "dim_country": D.DIM_COUNTRY_SQL,
    "dim_work": D.DIM_WORK_SQL,
    "dim_production": D.DIM_PRODUCTION_SQL,
    "dim_rights_holder": D.DIM_RIGHTS_HOLDER_SQL,
    "dim_holder_name": D.DIM_HOLDER_NAME_SQL,
    "dim_role": D.DIM_ROLE_SQL,
    "dim_right_type": D.DIM_RIGHT_TYPE_SQL,
    "dim_commission_type": D.DIM_COMMISSION_TYPE_SQL,
    "dim_reserve_approval": D.DIM_RESERVE_APPROVAL_SQL,
    "dim_reserve_status": D.DIM_RESERVE_STATUS_SQL,
}


def _per_year(tables: dict[str, str]) -> list[str]:
    return [f"""
SELECT '{name}' AS table_name, y.load_year, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT DISTINCT load_year FROM payout_lines WHERE load_year IS NOT NULL) y
LEFT JOIN (SELECT load_year, count(*) AS n FROM ({sql}) GROUP BY load_year) c
  ON c.load_year = y.load_year""" for name, sql in tables.items()]


def _whole(tables: dict[str, str]) -> list[str]:
    return [f"""
SELECT '{name}' AS table_name, CAST(NULL AS INTEGER) AS load_year,
       CAST(count(*) AS BIGINT) AS row_count FROM ({sql})""" for name, sql in tables.items()]


LOAD_STAGING_SQL = "\nUNION ALL\n".join(_per_year(YEAR_TABLES_SQL) + _whole(STAGING_WHOLE_SQL))
LOAD_DIMENSIONS_SQL = "\nUNION ALL\n".join(_whole(STAGING_WHOLE_SQL) + _whole(DIMENSION_SQL))
LOAD_YEAR_SQL = "\nUNION ALL\n".join(
    _per_year(YEAR_TABLES_SQL) + _whole(STAGING_WHOLE_SQL) + _whole(DIMENSION_SQL)
    + _per_year(FACT_TABLES_SQL))
RESTART_YEAR_LOAD_SQL = LOAD_YEAR_SQL

REFRESH_MART_SQL = "\nUNION ALL\n".join([LOAD_YEAR_SQL, *_whole({
    "load_legacy": R.LEGACY_FACT_SQL,
    "load_catalogue": "SELECT * FROM work_refs",
    "dim_distribution": D.DIM_DISTRIBUTION_SQL,
    "dim_legacy_distribution": D.DIM_LEGACY_DISTRIBUTION_SQL,
    "dim_legacy_process": D.DIM_LEGACY_PROCESS_SQL,
    "dim_mandate": D.DIM_MANDATE_SQL,
})])
