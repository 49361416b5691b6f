"""DuckDB SQL stating what the payout and reservation facts hold (tests only)."""

from __future__ import annotations

from royalty_mart.plans.staging_sql import (
    REPORT_ROWS_USED_SQL,
    STG_APPROVED_PROCESS_SQL,
    STG_COMMISSION_SQL,
    STG_DEDUCTION_SHARES_SQL,
    STG_REPORT_PROCESS_SQL,
)

FACT_PAYOUT_SQL = f"""
WITH rp AS ({STG_REPORT_PROCESS_SQL}),
appr AS ({STG_APPROVED_PROCESS_SQL}),
comm AS ({STG_COMMISSION_SQL}),
ded AS ({STG_DEDUCTION_SHARES_SQL}),
rr AS ({REPORT_ROWS_USED_SQL}),
rw AS (
  SELECT load_year, processkey, reportkey, reportrowkey, w.workkey AS workkey,
         w.duration AS duration
  FROM (SELECT load_year, processkey, reportkey, reportrowkey, unnest(works) AS w FROM rr)
),
j AS (
  SELECT l.*, appr.dist_area_code, comm.commission_factor, comm.commission_percent,
         rr.countryofuse, rr.dateofuse, rw.duration, d.stip_share, d.mem_share, d.other_share,
         l.amount + l.deductamount AS net
  FROM payout_lines l
  JOIN appr ON appr.load_year = l.load_year AND appr.process_key = l.processkey
  JOIN comm ON comm.load_year = l.load_year AND comm.process_key = l.processkey
  JOIN rp ON rp.load_year = l.load_year AND rp.process_key = l.processkey
  JOIN rr ON rr.load_year = l.load_year AND rr.processkey = rp.report_process_key
         AND rr.reportkey = l.reportkey AND rr.reportrowkey = l.reportrowkey
  JOIN rw ON rw.load_year = l.load_year AND rw.processkey = rp.report_process_key
         AND rw.reportkey = l.reportkey AND rw.reportrowkey = l.reportrowkey
         AND rw.workkey = l.workkey
  LEFT JOIN ded d ON d.load_year = l.load_year AND d.process_key = l.processkey
         AND d.type_of_right = upper(rtrim(l.typeofright))
)
SELECT distributionkey AS dist_key, dist_area_code AS dist_area_code_key,
       distributioncodegroupcode AS dist_code_group_key, distributioncode AS dist_code_key,
       processkey AS process_key, reportkey AS report_key, reportrowkey AS report_row_key,
       iceworkkey AS ice_work_key, iceipbasekey AS ice_ip_base_key,
       iceipnamekey AS ice_ip_name_key, commisiontype AS commission_type_key,
       societycode AS society_code, usagereportsocietycode AS usage_report_society_code,
       helpsocietycode AS help_society_code,
       selectiontype || '-' || CAST(localprodkey AS VARCHAR) AS production_key,
       countryofuse AS country_of_use_code, caecode AS cae_code, typeofright AS type_of_right,
       workkey AS work_key, usagekey AS usage_key, car,
       CASE WHEN year(dateofuse) >= 1990 THEN CAST(dateofuse AS DATE) END AS date_of_use,
       currency AS currency_code, numberofuses AS number_of_uses_by_work,
       duration AS duration_sec_by_work, shareprc AS share_prc,
       CAST(CAST(round(commission_factor * net, 4) AS DECIMAL(18,4)) + net AS DECIMAL(18,4))
           AS amount_to_distribute,
       CAST(round(commission_factor * net, 4) AS DECIMAL(18,4)) AS commission_amount,
       commission_percent,
       CAST(net AS DECIMAL(18,4)) AS amount_after_commission,
       deductamount AS deduct_amount_tot,
       coalesce(CAST(round(deductamount * stip_share, 4) AS DECIMAL(18,4)), 0)
           AS deduct_amount_stip,
       coalesce(CAST(round(deductamount * mem_share, 4) AS DECIMAL(18,4)), 0)
           AS deduct_amount_mem,
       coalesce(CAST(round(deductamount * other_share, 4) AS DECIMAL(18,4)), 0)
           AS deduct_amount_other,
       amount AS amount_distributed,
       load_year
FROM j
"""

FACT_RESERVATION_SQL = f"""
WITH rp AS ({STG_REPORT_PROCESS_SQL}),
appr AS ({STG_APPROVED_PROCESS_SQL}),
comm AS ({STG_COMMISSION_SQL}),
rr AS ({REPORT_ROWS_USED_SQL}),
j AS (
  SELECT l.*, appr.dist_area_code, comm.commission_factor, comm.commission_percent,
         comm.commission_type, rr.countryofuse, rr.dateofuse
  FROM reserved_lines l
  JOIN appr ON appr.load_year = l.load_year AND appr.process_key = l.processkey
  JOIN comm ON comm.load_year = l.load_year AND comm.process_key = l.processkey
  JOIN rp ON rp.load_year = l.load_year AND rp.process_key = l.processkey
  JOIN rr ON rr.load_year = l.load_year AND rr.processkey = rp.report_process_key
         AND rr.reportkey = l.reportkey AND rr.reportrowkey = l.reportrowkey
  WHERE l.approvedfordistribution IN (0, 1, 2, 5, 6, 7, 8, 9)
)
SELECT distributionkey AS dist_key, dist_area_code AS dist_area_code_key,
       distributioncodegroupcode AS dist_code_group_key, distributioncode AS dist_code_key,
       processkey AS process_key, reportkey AS report_key, reportrowkey AS report_row_key,
       iceworkkey AS ice_work_key, commission_type AS commission_type_key,
       countryofuse AS country_of_use_code,
       approvedfordistribution AS approved_for_distribution, resstatus AS res_status,
       workkey AS work_key, usagekey AS usage_key,
       CASE WHEN year(dateofuse) >= 1990 THEN CAST(dateofuse AS DATE) END AS date_of_use,
       CASE WHEN settledtimestp <> TIMESTAMP '0001-01-01 00:00:00'
            THEN CAST(settledtimestp AS DATE) END AS settled_date,
       reservedshare AS reserved_share,
       CAST(CAST(round(commission_factor * reservedamount, 4) AS DECIMAL(18,4)) + reservedamount
            AS DECIMAL(18,4)) AS amount_to_distribute,
       CAST(round(commission_factor * reservedamount, 4) AS DECIMAL(18,4)) AS commission_amount,
       commission_percent,
       reservedamount AS reserved_amount,
       load_year
FROM j
"""
