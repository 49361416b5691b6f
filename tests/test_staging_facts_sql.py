"""Staging tables and facts against independent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from royalty_mart.plans import facts_sql, loads, staging, staging_sql

CASES = [
    (staging.stg_commission, staging_sql.STG_COMMISSION_SQL),
    (staging.stg_deduction_shares, staging_sql.STG_DEDUCTION_SHARES_SQL),
    (staging.stg_report_process, staging_sql.STG_REPORT_PROCESS_SQL),
    (staging.stg_approved_process, staging_sql.STG_APPROVED_PROCESS_SQL),
    (staging.stg_report_rows, staging_sql.STG_REPORT_ROWS_SQL),
    (staging.stg_report_works, staging_sql.STG_REPORT_WORKS_SQL),
    (staging.stg_work_grading, staging_sql.STG_WORK_GRADING_SQL),
    (loads.fact_payout, facts_sql.FACT_PAYOUT_SQL),
    (loads.fact_reservation, facts_sql.FACT_RESERVATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    n = assert_matches_sql(query(spark, sf001), sf001, sql)
    assert n > 0
