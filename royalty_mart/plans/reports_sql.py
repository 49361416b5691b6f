"""DuckDB SQL stating what the reports, legacy ledger and quality checks hold (tests only)."""

from __future__ import annotations

from royalty_mart.plans.dimensions_sql import (
    DIM_CODE_GROUP_SQL,
    DIM_DISTRIBUTION_CODE_SQL,
    DIM_HOLDER_NAME_SQL,
    DIM_COMMISSION_TYPE_SQL,
    DIM_AREA_SQL,
    DIM_COUNTRY_SQL,
    DIM_RESERVE_APPROVAL_SQL,
    DIM_RESERVE_STATUS_SQL,
    DIM_RIGHT_TYPE_SQL,
    DIM_ROLE_SQL,
    DIM_DISTRIBUTION_SQL,
    DIM_PROCESS_SQL,
    DIM_PRODUCTION_SQL,
    DIM_RIGHTS_HOLDER_SQL,
    DIM_SOCIETY_SQL,
    DIM_WORK_SQL,
    STG_MEMBER_SQL,
    _name,
)
from royalty_mart.plans.facts_sql import FACT_PAYOUT_SQL, FACT_RESERVATION_SQL
from royalty_mart.plans.staging_sql import (
    REPORT_ROWS_USED_SQL,
    STG_APPROVED_PROCESS_SQL,
    STG_COMMISSION_SQL,
    STG_REPORT_PROCESS_SQL,
    STG_WORK_GRADING_SQL,
    money_units_sql,
    scaled_ratio_sql,
)

FP = f"({FACT_PAYOUT_SQL})"
FR = f"({FACT_RESERVATION_SQL})"


def _m(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(28,4))"


PAYOUT_BY_AREA_RIGHT_SQL = f"""
SELECT load_year, upper(rtrim(dist_area_code_key)) AS area,
       upper(rtrim(type_of_right)) AS type_of_right,
       {_m('sum(amount_to_distribute)')} AS gross, {_m('sum(commission_amount)')} AS commission,
       {_m('sum(deduct_amount_tot)')} AS deductions, {_m('sum(deduct_amount_stip)')} AS stip,
       {_m('sum(deduct_amount_mem)')} AS mem, {_m('sum(deduct_amount_other)')} AS other,
       {_m('sum(amount_distributed)')} AS paid, count(*) AS lines
FROM {FP} GROUP BY 1, 2, 3
"""

PAYOUT_BY_HOLDER_SQL = f"""
SELECT load_year, ice_ip_base_key, {_m('sum(amount_to_distribute)')} AS gross,
       {_m('sum(commission_amount)')} AS commission, {_m('sum(amount_distributed)')} AS paid,
       count(*) AS lines, count(DISTINCT ice_work_key) AS works
FROM {FP} GROUP BY 1, 2
"""

PAYOUT_BY_SOCIETY_SQL = f"""
WITH s AS (SELECT load_year, society_code, {_m('sum(amount_distributed)')} AS paid,
                  count(*) AS lines FROM {FP} GROUP BY 1, 2)
SELECT s.load_year, s.society_code, d.society_name, d.country_code, s.paid, s.lines
FROM s LEFT JOIN ({DIM_SOCIETY_SQL}) d ON d.society_code IS NOT DISTINCT FROM s.society_code
"""

PAYOUT_BY_COUNTRY_SQL = f"""
SELECT load_year, country_of_use_code, {_m('sum(amount_distributed)')} AS paid,
       CAST(sum(number_of_uses_by_work) AS BIGINT) AS uses, count(*) AS lines
FROM {FP} GROUP BY 1, 2
"""

TOP_WORKS_PER_YEAR_SQL = f"""
WITH p AS (SELECT load_year, ice_work_key, {_m('sum(amount_distributed)')} AS paid
           FROM {FP} WHERE ice_work_key IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.load_year, a.ice_work_key, a.paid,
             CAST(1 + (SELECT count(*) FROM p b WHERE b.load_year = a.load_year
                       AND b.paid > a.paid) AS INTEGER) AS rank
      FROM p a WHERE a.paid IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

HOLDER_PAYOUTS_WITH_PROFILE_SQL = f"""
WITH s AS (SELECT load_year, ice_ip_base_key, {_m('sum(amount_distributed)')} AS paid
           FROM {FP} WHERE ice_ip_base_key IS NOT NULL GROUP BY 1, 2)
SELECT s.load_year, s.ice_ip_base_key, d.ip_base_name, d.member_type, d.country_code, s.paid
FROM s LEFT JOIN ({DIM_RIGHTS_HOLDER_SQL}) d ON d.ip_base_key = s.ice_ip_base_key
"""

PRODUCTION_PAYOUTS_SQL = f"""
WITH s AS (SELECT production_key, {_m('sum(amount_distributed)')} AS paid, count(*) AS lines
           FROM {FP} GROUP BY 1)
SELECT s.production_key, d.production_name, s.paid, s.lines
FROM s LEFT JOIN ({DIM_PRODUCTION_SQL}) d ON d.production_key = s.production_key
"""

RESERVATION_BY_APPROVAL_SQL = f"""
SELECT load_year, approved_for_distribution, res_status, {_m('sum(reserved_amount)')} AS reserved,
       {_m('sum(amount_to_distribute)')} AS gross, count(*) AS lines,
       count(settled_date) AS settled_lines
FROM {FR} GROUP BY 1, 2, 3
"""

UNSETTLED_RESERVATIONS_SQL = f"""
SELECT load_year, process_key, {_m('sum(reserved_amount)')} AS reserved, count(*) AS lines,
       min(date_of_use) AS first_use
FROM {FR} WHERE settled_date IS NULL GROUP BY 1, 2
"""

ANALOGY_PAYOUTS_SQL = f"""
WITH s AS (SELECT load_year, process_key, {_m('sum(amount_distributed)')} AS paid,
                  count(*) AS lines FROM {FP} GROUP BY 1, 2),
t AS (SELECT DISTINCT load_year, process_key, report_process_key FROM ({STG_REPORT_PROCESS_SQL})
      WHERE report_process_key IS NOT NULL AND report_process_key <> process_key),
y AS (SELECT processkey, max(load_year) AS report_year FROM processes GROUP BY 1)
SELECT s.load_year, s.process_key, t.report_process_key, y.report_year, s.paid, s.lines
FROM s JOIN t ON t.load_year = s.load_year AND t.process_key = s.process_key
LEFT JOIN y ON y.processkey = t.report_process_key
"""

USAGE_LAG_YEARS_SQL = f"""
SELECT load_year, CAST(load_year - year(date_of_use) AS INTEGER) AS lag_years,
       {_m('sum(amount_distributed)')} AS paid, count(*) AS lines
FROM {FP} WHERE date_of_use IS NOT NULL GROUP BY 1, 2
"""

HOLDER_YEAR_OVER_YEAR_SQL = f"""
WITH s AS (SELECT ice_ip_base_key, load_year, {_m('sum(amount_distributed)')} AS paid
           FROM {FP} WHERE ice_ip_base_key IS NOT NULL GROUP BY 1, 2)
SELECT a.ice_ip_base_key, a.load_year, a.paid, b.paid AS paid_prev,
       {_m('a.paid - b.paid')} AS change
FROM s a LEFT JOIN s b ON b.ice_ip_base_key = a.ice_ip_base_key AND b.load_year = a.load_year - 1
"""

DISTINCT_WORKS_PER_YEAR_SQL = """
SELECT load_year, count(DISTINCT iceworkkey) AS works, count(DISTINCT iceipbasekey) AS holders,
       count(DISTINCT workkey) AS report_works, count(DISTINCT processkey) AS processes
FROM payout_lines GROUP BY 1
"""

RESERVATION_VS_PAYOUT_BY_PROCESS_SQL = f"""
WITH p AS (SELECT load_year, process_key, {_m('sum(amount_distributed)')} AS paid
           FROM {FP} GROUP BY 1, 2),
r AS (SELECT load_year, process_key, {_m('sum(reserved_amount)')} AS reserved
      FROM {FR} GROUP BY 1, 2)
SELECT coalesce(p.load_year, r.load_year) AS load_year,
       coalesce(p.process_key, r.process_key) AS process_key, p.paid, r.reserved
FROM p FULL OUTER JOIN r ON p.load_year = r.load_year AND p.process_key = r.process_key
"""

COMMISSION_RECONCILIATION_SQL = f"""
WITH s AS (SELECT load_year, process_key, {_m('sum(amount_to_distribute)')} AS gross,
                  {_m('sum(commission_amount)')} AS commission,
                  {_m('sum(amount_after_commission)')} AS net
           FROM {FP} WHERE amount_to_distribute IS NOT NULL GROUP BY 1, 2)
SELECT load_year, process_key, gross, commission, net, {_m('gross - commission - net')} AS diff,
       CASE WHEN net <> 0 THEN {scaled_ratio_sql(money_units_sql('commission'), money_units_sql('net'))}
       END AS effective_rate
FROM s
"""

DEDUCTION_SPLIT_RESIDUAL_SQL = f"""
WITH s AS (SELECT load_year, process_key, {_m('coalesce(sum(deduct_amount_tot), 0)')} AS deduct_total,
                  {_m('coalesce(sum(deduct_amount_stip + deduct_amount_mem + deduct_amount_other), 0)')}
                      AS split_total
           FROM {FP} GROUP BY 1, 2)
SELECT load_year, process_key, deduct_total, split_total,
       {_m('deduct_total - split_total')} AS residual
FROM s WHERE deduct_total - split_total <> 0
"""

DECEASED_HOLDERS_PAID_SQL = f"""
WITH d AS (SELECT ip_base_key, min(date_of_death) AS death_date
           FROM ({DIM_RIGHTS_HOLDER_SQL}) WHERE date_of_death IS NOT NULL GROUP BY 1)
SELECT f.load_year, f.ice_ip_base_key, {_m('sum(f.amount_distributed)')} AS paid,
       count(*) AS lines, min(d.death_date) AS death_date
FROM {FP} f JOIN d ON d.ip_base_key = f.ice_ip_base_key
WHERE f.date_of_use > d.death_date
GROUP BY 1, 2
"""

PAYOUT_STAR_EXPORT_SQL = f"""
SELECT f.load_year, f.process_key, f.ice_work_key, f.ice_ip_base_key, f.amount_distributed,
       p.phase, w.work_label, h.ip_base_label, h.member_type, s.society_name,
       c.country_name_en, pr.production_label
FROM {FP} f
LEFT JOIN ({DIM_PROCESS_SQL}) p ON p.process_key = f.process_key
LEFT JOIN ({DIM_WORK_SQL}) w ON w.ice_work_key = f.ice_work_key
LEFT JOIN ({DIM_RIGHTS_HOLDER_SQL}) h ON h.ip_base_key = f.ice_ip_base_key
LEFT JOIN ({DIM_SOCIETY_SQL}) s ON s.society_code = f.society_code
LEFT JOIN ({DIM_COUNTRY_SQL}) c ON c.country_code = f.country_of_use_code
LEFT JOIN ({DIM_PRODUCTION_SQL}) pr ON pr.production_key = f.production_key
"""

# ---------------------------------------------------------------------------- legacy ledger

CURRENT_LEGACY_WORK_REFS_SQL = """
SELECT w.* FROM work_refs w
WHERE NOT EXISTS (SELECT 1 FROM work_refs o WHERE o.reference = w.reference
                  AND o.refseqnbr > w.refseqnbr)
  AND w.reftype = 'NDREF'
"""

CURRENT_LEGACY_HOLDER_REFS_SQL = """
SELECT h.* FROM legacy_holder_refs h
WHERE NOT EXISTS (SELECT 1 FROM legacy_holder_refs o WHERE o.veikey = h.veikey
                  AND o.vetkey > h.vetkey)
"""

LEGACY_FACT_SQL = f"""
WITH w AS ({CURRENT_LEGACY_WORK_REFS_SQL}),
h AS ({CURRENT_LEGACY_HOLDER_REFS_SQL}),
n AS (SELECT DISTINCT x.iceipnamekey AS nk, iceipbasekey AS bk, x.ipinamenbr AS nr
      FROM (SELECT iceipbasekey, unnest(names) AS x FROM holder_versions)
      WHERE x.ipinamenbr > 0)
SELECT l.distributionkey AS dist_key, l.distributionareacode AS dist_area_code_key,
       CAST(NULL AS INTEGER) AS dist_code_group_key, l.distributioncode AS dist_code_key,
       l.processkey AS process_key, l.reportkey AS report_key, l.reportrowkey AS report_row_key,
       w.workkey AS ice_work_key, n.bk AS ice_ip_base_key, n.nk AS ice_ip_name_key,
       CAST(NULL AS SMALLINT) AS commission_type_key, l.societycode AS society_code,
       l.usagereportsocietycode AS usage_report_society_code,
       CAST(NULL AS VARCHAR) AS help_society_code, CAST(NULL AS VARCHAR) AS production_key,
       CAST(NULL AS VARCHAR) AS country_of_use_code, l.caecode AS cae_code,
       CAST(NULL AS VARCHAR) AS type_of_right, l.workkey AS work_key, l.usagekey AS usage_key,
       CAST(NULL AS INTEGER) AS car, CAST(NULL AS DATE) AS date_of_use,
       CAST(NULL AS VARCHAR) AS currency_code, l.numberofuses AS number_of_uses_by_work,
       l.workduration AS duration_sec_by_work, l.shareprc AS share_prc,
       CAST(NULL AS DECIMAL(18,4)) AS amount_to_distribute,
       CAST(NULL AS DECIMAL(18,4)) AS commission_amount,
       CAST(NULL AS DECIMAL(5,2)) AS commission_percent,
       CAST(NULL AS DECIMAL(18,4)) AS amount_after_commission,
       CAST(NULL AS DECIMAL(18,4)) AS deduct_amount_tot,
       CAST(NULL AS DECIMAL(18,4)) AS deduct_amount_stip,
       CAST(NULL AS DECIMAL(18,4)) AS deduct_amount_mem,
       CAST(NULL AS DECIMAL(18,4)) AS deduct_amount_other,
       l.amount AS amount_distributed, l.mandateid AS mandate_id
FROM legacy_lines l
LEFT JOIN w ON length(CAST(l.workkey AS VARCHAR)) <= 9
           AND w.reference = lpad(CAST(l.workkey AS VARCHAR), 9, '0')
LEFT JOIN h ON h.veikey = l.ipkey
LEFT JOIN n ON n.nr = h.vecaen
"""

UNRESOLVED_LEGACY_LINES_SQL = f"""
SELECT dist_key, count(*) AS lines, count(*) FILTER (WHERE ice_work_key IS NULL) AS work_unresolved,
       count(*) FILTER (WHERE ice_ip_base_key IS NULL) AS holder_unresolved,
       {_m('sum(amount_distributed)')} AS paid
FROM ({LEGACY_FACT_SQL}) GROUP BY 1
"""

LEGACY_VS_CURRENT_BY_WORK_SQL = f"""
WITH u AS (SELECT ice_work_key, amount_distributed, 'current' AS source FROM {FP}
           UNION ALL
           SELECT ice_work_key, amount_distributed, 'legacy' FROM ({LEGACY_FACT_SQL}))
SELECT ice_work_key,
       {_m("sum(amount_distributed) FILTER (WHERE source = 'current')")} AS current_paid,
       {_m("sum(amount_distributed) FILTER (WHERE source = 'legacy')")} AS legacy_paid
FROM u WHERE ice_work_key IS NOT NULL GROUP BY 1
"""

UNION_PAYOUT_FACTS_SQL = f"""
SELECT *, CAST(NULL AS BIGINT) AS mandate_id, 'current' AS source FROM {FP}
UNION ALL BY NAME
SELECT *, CAST(NULL AS INTEGER) AS load_year, 'legacy' AS source FROM ({LEGACY_FACT_SQL})
"""

# ---------------------------------------------------------------------------- quality

SHARE_OVERALLOCATION_SQL = """
SELECT load_year, processkey AS process_key, reportkey AS report_key,
       reportrowkey AS report_row_key, workkey AS work_key, typeofright AS type_of_right,
       CAST(sum(shareprc) AS DECIMAL(15,2)) AS total_share, count(*) AS lines
FROM payout_lines GROUP BY 1, 2, 3, 4, 5, 6
HAVING sum(shareprc) > 100
"""

DUPLICATE_PAYOUT_LINES_SQL = """
SELECT load_year, processkey AS process_key, reportkey AS report_key,
       reportrowkey AS report_row_key, workkey AS work_key, iceipbasekey AS ice_ip_base_key,
       amount, copies
FROM (SELECT *, count(*) AS copies FROM payout_lines GROUP BY ALL)
WHERE copies >= 2
"""

DROPPED_PAYOUT_LINES_SQL = f"""
WITH rp AS ({STG_REPORT_PROCESS_SQL}),
appr AS (SELECT DISTINCT load_year, process_key FROM ({STG_APPROVED_PROCESS_SQL})),
comm AS (SELECT DISTINCT load_year, process_key FROM ({STG_COMMISSION_SQL})),
rr AS ({REPORT_ROWS_USED_SQL}),
rows_by_p AS (SELECT DISTINCT rp.load_year, rp.process_key, rr.reportkey, rr.reportrowkey
              FROM rp JOIN rr ON rr.load_year = rp.load_year
                             AND rr.processkey = rp.report_process_key),
works_by_p AS (SELECT DISTINCT rp.load_year, rp.process_key, rr.reportkey, rr.reportrowkey,
                      w.workkey
               FROM rp JOIN (SELECT load_year, processkey, reportkey, reportrowkey,
                                    unnest(works) AS w FROM rr) rr
                 ON rr.load_year = rp.load_year AND rr.processkey = rp.report_process_key)
SELECT l.load_year, l.processkey AS process_key, l.reportkey AS report_key,
       l.reportrowkey AS report_row_key, l.workkey AS work_key, l.amount,
       CASE WHEN a.process_key IS NULL THEN 'no_approved_process'
            WHEN c.process_key IS NULL THEN 'no_commission'
            WHEN r.process_key IS NULL THEN 'no_report_row'
            WHEN w.process_key IS NULL THEN 'no_report_work' END AS reason
FROM payout_lines l
LEFT JOIN appr a ON a.load_year = l.load_year AND a.process_key = l.processkey
LEFT JOIN comm c ON c.load_year = l.load_year AND c.process_key = l.processkey
LEFT JOIN rows_by_p r ON r.load_year = l.load_year AND r.process_key = l.processkey
      AND r.reportkey = l.reportkey AND r.reportrowkey = l.reportrowkey
LEFT JOIN works_by_p w ON w.load_year = l.load_year AND w.process_key = l.processkey
      AND w.reportkey = l.reportkey AND w.reportrowkey = l.reportrowkey
      AND w.workkey = l.workkey
WHERE a.process_key IS NULL OR c.process_key IS NULL OR r.process_key IS NULL
   OR w.process_key IS NULL
"""

CHECK_UNIQUE_KEYS_SQL = f"""
SELECT 'stg_work_grading' AS table_name, ice_work_key AS key_value, count(*) AS row_count
FROM ({STG_WORK_GRADING_SQL}) GROUP BY ice_work_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_member', member_number, count(*)
FROM ({STG_MEMBER_SQL}) GROUP BY member_number HAVING count(*) > 1
"""

STREAM_PAYOUT_TOTALS_SQL = """
SELECT load_year, processkey AS process_key, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(28,4)) AS amount_sum
FROM payout_lines GROUP BY 1, 2
"""

ANALOGY_CHAIN_ROOTS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT processkey AS n FROM processes),
edges AS (SELECT DISTINCT processkey AS s, t
          FROM (SELECT processkey, unnest(selectedprocesskeys) AS t FROM processes)
          WHERE t IS NOT NULL AND t <> processkey),
walk(start, cur, hops) AS (
  SELECT n, n, 0 FROM nodes
  UNION
  SELECT w.start, e.t, w.hops + 1 FROM walk w JOIN edges e ON e.s = w.cur
  WHERE w.hops < (SELECT count(*) FROM nodes)
),
ends AS (SELECT start, cur, min(hops) AS hops FROM walk
         WHERE cur NOT IN (SELECT s FROM edges) GROUP BY start, cur)
SELECT n AS process_key, ends.cur AS end_process_key, CAST(ends.hops AS INTEGER) AS hops
FROM nodes LEFT JOIN ends ON ends.start = nodes.n
"""

WORK_ORIGINAL_ROOTS_SQL = """
WITH RECURSIVE
latest AS (SELECT iceworkkey, max(distributionkey) AS d FROM work_versions GROUP BY 1),
links AS (SELECT w.iceworkkey AS node, max(w.iceworkkeyorig) AS parent
          FROM work_versions w JOIN latest l
            ON l.iceworkkey = w.iceworkkey AND l.d = w.distributionkey
          GROUP BY 1),
walk(start, cur, depth) AS (
  SELECT node, node, 0 FROM links
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.node = w.cur
  WHERE l.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM links)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY 1),
marked AS (SELECT last.*, EXISTS (SELECT 1 FROM links l WHERE l.node = last.cur
                                  AND l.parent IS NOT NULL) AS cyc FROM last)
SELECT start AS ice_work_key, CASE WHEN cyc THEN NULL ELSE cur END AS root_work_key,
       CAST(CASE WHEN cyc THEN NULL ELSE depth END AS INTEGER) AS depth
FROM marked
"""

PAYOUT_BY_CODE_GROUP_SQL = f"""
WITH s AS (SELECT load_year, dist_code_group_key, {_m('sum(amount_to_distribute)')} AS gross,
                  {_m('sum(commission_amount)')} AS commission,
                  {_m('sum(amount_distributed)')} AS paid, count(*) AS lines
           FROM {FP} GROUP BY 1, 2)
SELECT s.load_year, s.dist_code_group_key, d.code_group_label, s.gross, s.commission, s.paid,
       s.lines
FROM s LEFT JOIN ({DIM_CODE_GROUP_SQL}) d ON d.dist_code_group_key = s.dist_code_group_key
"""

PAYOUT_BY_COMMISSION_TYPE_SQL = f"""
WITH s AS (SELECT load_year, commission_type_key, {_m('sum(amount_to_distribute)')} AS gross,
                  {_m('sum(commission_amount)')} AS commission, count(*) AS lines
           FROM {FP} GROUP BY 1, 2)
SELECT s.load_year, s.commission_type_key, d.commission_type_label, s.gross, s.commission,
       s.lines
FROM s LEFT JOIN (SELECT commission_type_key, min(commission_type_label) AS commission_type_label
                  FROM ({DIM_COMMISSION_TYPE_SQL}) GROUP BY 1) d
       ON d.commission_type_key = s.commission_type_key
"""

PAYOUT_BY_DISTRIBUTION_CODE_SQL = f"""
WITH s AS (SELECT load_year, dist_code_key, {_m('sum(amount_distributed)')} AS paid,
                  CAST(sum(number_of_uses_by_work) AS BIGINT) AS uses, count(*) AS lines
           FROM {FP} GROUP BY 1, 2)
SELECT s.load_year, s.dist_code_key, d.dist_code_label, s.paid, s.uses, s.lines
FROM s LEFT JOIN ({DIM_DISTRIBUTION_CODE_SQL}) d ON d.dist_code_key = s.dist_code_key
"""

PAYOUT_BY_ROLE_SQL = f"""
WITH s AS (SELECT load_year, upper(trim(cae_code)) AS role, {_m('sum(amount_distributed)')} AS paid,
                  count(*) AS lines
           FROM {FP} GROUP BY 1, 2)
SELECT load_year, role,
       coalesce(role IN ('A', 'AD', 'AR', 'C', 'CA', 'E', 'SA', 'SE', 'SR', 'TR'), false) AS in_role_list,
       paid, lines
FROM s
"""

HOLDER_NAME_PAYOUTS_SQL = f"""
WITH s AS (SELECT load_year, ice_ip_name_key, {_m('sum(amount_distributed)')} AS paid,
                  count(*) AS lines
           FROM {FP} WHERE ice_ip_name_key IS NOT NULL GROUP BY 1, 2)
SELECT s.load_year, s.ice_ip_name_key, d.ip_name_label, d.ip_base_key, s.paid, s.lines
FROM s LEFT JOIN ({DIM_HOLDER_NAME_SQL}) d ON d.ip_name_key = s.ice_ip_name_key
"""

RESERVATION_RELEASE_BY_YEAR_SQL = f"""
SELECT load_year, year(settled_date) AS settled_year, {_m('sum(reserved_amount)')} AS released,
       {_m('sum(amount_to_distribute)')} AS gross, count(*) AS lines
FROM {FR} WHERE settled_date IS NOT NULL GROUP BY 1, 2
"""

HOLDER_STATEMENTS_SQL = f"""
WITH s AS (
  SELECT dist_key, ice_ip_base_key, ice_work_key, upper(rtrim(type_of_right)) AS type_of_right,
         CAST(sum(number_of_uses_by_work) AS BIGINT) AS uses, {_m('sum(amount_to_distribute)')} AS gross,
         {_m('sum(commission_amount)')} AS commission, {_m('sum(deduct_amount_tot)')} AS deductions,
         {_m('sum(amount_distributed)')} AS paid, count(*) AS lines
  FROM {FP} WHERE ice_ip_base_key IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (
  SELECT iceworkkey, max(worktitle) AS work_title FROM work_versions w
  WHERE distributionkey = (SELECT max(distributionkey) FROM work_versions v WHERE v.iceworkkey = w.iceworkkey)
  GROUP BY 1)
SELECT dist_key, ice_ip_base_key, ice_work_key, type_of_right, work_title, uses, gross, commission, deductions,
       paid, lines, {_m('sum(paid) OVER (PARTITION BY dist_key, ice_ip_base_key)')} AS statement_paid
FROM s LEFT JOIN t ON t.iceworkkey = s.ice_work_key
"""

PAYOUT_BY_GENDER_COUNTY_SQL = f"""
WITH d AS (
  SELECT ip_base_key,
         CASE WHEN count(DISTINCT coalesce(gender, chr(1))) = 1 THEN min(gender) END AS gender,
         CASE WHEN count(DISTINCT coalesce(county, chr(1))) = 1 THEN min(county) END AS county
  FROM ({DIM_RIGHTS_HOLDER_SQL}) GROUP BY 1)
SELECT f.load_year, d.gender, d.county, count(DISTINCT f.ice_ip_base_key) AS holders,
       {_m('sum(f.amount_distributed)')} AS paid, count(*) AS lines
FROM {FP} f LEFT JOIN d ON d.ip_base_key = f.ice_ip_base_key GROUP BY 1, 2, 3
"""

PAYOUT_BY_DISTRIBUTION_EVENT_SQL = f"""
WITH f AS (
  SELECT dist_key, amount_to_distribute AS gross, commission_amount AS commission,
         amount_distributed AS paid, NULL AS reserved FROM {FP}
  UNION ALL
  SELECT dist_key, NULL, NULL, NULL, reserved_amount FROM {FR})
SELECT d.dist_event_key, d.dist_event_desc, d.dist_event_order_date, count(DISTINCT f.dist_key) AS distributions,
       {_m('sum(gross)')} AS gross, {_m('sum(commission)')} AS commission, {_m('sum(paid)')} AS paid,
       {_m('sum(reserved)')} AS reserved
FROM f LEFT JOIN ({DIM_DISTRIBUTION_SQL}) d ON d.dist_key = f.dist_key GROUP BY 1, 2, 3
"""


def _tieout(fact_name: str, year: str, lines: str, amount: str, fact: str, paid: str) -> str:
    """Totals of a fact whose rows carry the number of their source line (``line_id``)."""
    numbered = f"(SELECT *, row_number() OVER () AS line_id FROM {lines})"
    fact = fact.replace("SELECT distributionkey AS dist_key", "SELECT l_id, distributionkey AS dist_key")
    fact = fact.replace(f"FROM {lines} l", f"FROM (SELECT *, line_id AS l_id FROM {numbered}) l")
    return f"""
SELECT '{fact_name}' AS fact_name, i.load_year, i.lines_in, i.amount_in, i.lines_in - o.used AS lines_dropped,
       {_m('i.amount_in - o.used_amount')} AS amount_dropped, o.lines_multiplied, o.rows_out, o.amount_out,
       {_m('o.amount_out - o.used_amount')} AS amount_extra
FROM (SELECT {year} AS load_year, count(*) AS lines_in, {_m(f'coalesce(sum({amount}), 0)')} AS amount_in
      FROM {lines} GROUP BY 1) i
JOIN (SELECT load_year, count(*) AS used, {_m('coalesce(sum(amount), 0)')} AS used_amount,
             count(*) FILTER (n > 1) AS lines_multiplied, CAST(sum(n) AS BIGINT) AS rows_out,
             {_m('coalesce(sum(amount * n), 0)')} AS amount_out
      FROM (SELECT {year} AS load_year, l_id, count(*) AS n, max({paid}) AS amount FROM ({fact}) GROUP BY 1, 2)
      GROUP BY 1) o ON o.load_year IS NOT DISTINCT FROM i.load_year"""


MART_TIEOUT_SQL = "\nUNION ALL\n".join([
    _tieout("payout", "load_year", "payout_lines", "amount", FACT_PAYOUT_SQL, "amount_distributed"),
    _tieout("reservation", "load_year", "reserved_lines", "reservedamount", FACT_RESERVATION_SQL, "reserved_amount"),
    f"""
SELECT 'legacy', CAST(NULL AS INTEGER), i.n, i.amount, 0, {_m('0')}, m.n, o.n, o.amount, {_m('o.amount - i.amount')}
FROM (SELECT count(*) AS n, {_m('coalesce(sum(amount), 0)')} AS amount FROM legacy_lines) i,
     (SELECT count(*) AS n, {_m('coalesce(sum(amount_distributed), 0)')} AS amount FROM ({LEGACY_FACT_SQL})) o,
     (SELECT count(*) AS n FROM (
        SELECT l_id FROM ({LEGACY_FACT_SQL.replace('FROM legacy_lines l', 'FROM (SELECT *, row_number() OVER () AS l_id FROM legacy_lines) l')
                           .replace('SELECT l.distributionkey AS dist_key', 'SELECT l.l_id, l.distributionkey AS dist_key')})
        GROUP BY 1 HAVING count(*) > 1)) m""",
])

PAYOUT_REPORT_PACK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, {year} AS load_year, count(*) AS row_count, {_m('sum(paid)')} AS paid "
    f"FROM ({sql}) GROUP BY 2" for name, year, sql in [
        ("payout_by_area_right", "load_year", PAYOUT_BY_AREA_RIGHT_SQL),
        ("payout_by_holder", "load_year", PAYOUT_BY_HOLDER_SQL),
        ("payout_by_society", "load_year", PAYOUT_BY_SOCIETY_SQL),
        ("payout_by_country", "load_year", PAYOUT_BY_COUNTRY_SQL),
        ("payout_by_role", "load_year", PAYOUT_BY_ROLE_SQL),
        ("top_works_per_year", "load_year", TOP_WORKS_PER_YEAR_SQL),
        ("holder_payouts_with_profile", "load_year", HOLDER_PAYOUTS_WITH_PROFILE_SQL),
        ("holder_year_over_year", "load_year", HOLDER_YEAR_OVER_YEAR_SQL),
        ("usage_lag_years", "load_year", USAGE_LAG_YEARS_SQL),
        ("analogy_payouts", "load_year", ANALOGY_PAYOUTS_SQL),
        ("deceased_holders_paid", "load_year", DECEASED_HOLDERS_PAID_SQL),
        ("reservation_vs_payout_by_process", "load_year", RESERVATION_VS_PAYOUT_BY_PROCESS_SQL),
        ("production_payouts", "CAST(NULL AS INTEGER)", PRODUCTION_PAYOUTS_SQL),
    ])

RESERVATION_MONTHS_SQL = f"""
SELECT date_column, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS row_count,
       {_m('sum(reserved_amount)')} AS reserved, (SELECT count(*) FROM {FR}) AS total_rows
FROM (SELECT 'date_of_use' AS date_column, date_of_use AS day, reserved_amount FROM {FR}
      UNION ALL SELECT 'settled_date', settled_date, reserved_amount FROM {FR})
WHERE day IS NOT NULL GROUP BY 1, 2
"""

EXPECTED_RELEASES_SQL = f"""
WITH pool AS (SELECT ice_work_key, {_m('coalesce(sum(reserved_amount), 0)')} AS pool
              FROM {FR} WHERE settled_date IS NULL GROUP BY 1),
paid AS (SELECT ice_work_key AS work, ice_ip_base_key, {_m('sum(amount_distributed)')} AS paid
         FROM {FP} WHERE ice_work_key IS NOT NULL AND ice_ip_base_key IS NOT NULL
         GROUP BY 1, 2 HAVING sum(amount_distributed) > 0),
u AS (SELECT p.ice_work_key, p.pool, h.ice_ip_base_key, h.paid, CAST(p.pool * 10000 AS HUGEINT) AS pu,
             CAST(h.paid * 10000 AS HUGEINT) AS hu, CAST(sum(h.paid) OVER w * 10000 AS HUGEINT) AS tu,
             row_number() OVER (PARTITION BY p.ice_work_key ORDER BY h.paid DESC, h.ice_ip_base_key) AS place
      FROM pool p LEFT JOIN paid h ON h.work = p.ice_work_key WINDOW w AS (PARTITION BY p.ice_work_key)),
e AS (SELECT *, CASE WHEN pu < 0 THEN -1 ELSE 1 END * ((2 * abs(pu) * hu + tu) // (2 * tu)) AS eu FROM u)
SELECT ice_work_key, ice_ip_base_key, paid,
       CASE WHEN ice_ip_base_key IS NULL THEN pool
            ELSE {_m("CAST(eu + CASE WHEN place = 1 THEN pu - sum(eu) OVER (PARTITION BY ice_work_key) ELSE 0 END AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(4,4))")}
            END AS expected
FROM e
"""

_STAR_DIMENSIONS_SQL = {
    "dist_area_code_key": ("area_key", DIM_AREA_SQL), "dist_code_group_key": ("dist_code_group_key", DIM_CODE_GROUP_SQL),
    "dist_code_key": ("dist_code_key", DIM_DISTRIBUTION_CODE_SQL), "process_key": ("process_key", DIM_PROCESS_SQL),
    "ice_work_key": ("ice_work_key", DIM_WORK_SQL), "ice_ip_base_key": ("ip_base_key", DIM_RIGHTS_HOLDER_SQL),
    "ice_ip_name_key": ("ip_name_key", DIM_HOLDER_NAME_SQL),
    "commission_type_key": ("commission_type_key", DIM_COMMISSION_TYPE_SQL),
    "society_code": ("society_code", DIM_SOCIETY_SQL), "usage_report_society_code": ("society_code", DIM_SOCIETY_SQL),
    "help_society_code": ("society_code", DIM_SOCIETY_SQL), "production_key": ("production_key", DIM_PRODUCTION_SQL),
    "country_of_use_code": ("country_code", DIM_COUNTRY_SQL), "cae_code": ("cae_code", DIM_ROLE_SQL),
    "type_of_right": ("type_of_right", DIM_RIGHT_TYPE_SQL),
    "approved_for_distribution": ("approval_key", DIM_RESERVE_APPROVAL_SQL),
    "res_status": ("res_status_key", DIM_RESERVE_STATUS_SQL),
}


def _star(fact_name: str, fact: str, amount: str, columns: list[str]) -> list[str]:
    return [f"""
SELECT '{fact_name}' AS fact_name, f.load_year, '{c}' AS key_column, count(*) AS lines, count(*) FILTER (f.{c} IS NULL) AS null_keys,
       count(*) FILTER (f.{c} IS NOT NULL AND d.n IS NULL) AS orphans,
       count(DISTINCT f.{c}) FILTER (d.n IS NULL) AS orphan_keys,
       {_m(f'coalesce(sum(f.{amount}) FILTER (f.{c} IS NOT NULL AND d.n IS NULL), 0)')} AS orphan_amount,
       count(*) FILTER (d.n > 1) AS ambiguous
FROM {fact} f LEFT JOIN (SELECT {_STAR_DIMENSIONS_SQL[c][0]} AS k, count(*) AS n FROM ({_STAR_DIMENSIONS_SQL[c][1]}) GROUP BY 1) d
     ON d.k = f.{c}
GROUP BY f.load_year""" for c in columns]


_RESERVATION_ONLY = ["approved_for_distribution", "res_status"]
STAR_INTEGRITY_SQL = "\nUNION ALL\n".join(
    _star("payout", "fp", "amount_distributed", [c for c in _STAR_DIMENSIONS_SQL if c not in _RESERVATION_ONLY])
    + _star("reservation", "fr", "reserved_amount", [
        "dist_area_code_key", "dist_code_group_key", "dist_code_key", "process_key", "ice_work_key",
        "commission_type_key", "country_of_use_code", *_RESERVATION_ONLY]))
STAR_INTEGRITY_SQL = f"WITH fp AS MATERIALIZED {FP}, fr AS MATERIALIZED {FR} {STAR_INTEGRITY_SQL}"


def _periods(entity: str, key: str, name: str, versions: str, fact_key: str) -> str:
    return f"""
SELECT '{entity}' AS entity, p.k AS entity_key, p.name, p.from_dist, p.to_dist, count(f.dist_key) AS lines,
       {_m('sum(f.amount_distributed)')} AS paid
FROM (SELECT k, name, d AS from_dist, lead(d) OVER w AS to_dist, row_number() OVER w = 1 AS is_first
      FROM (SELECT *, lag(name) OVER v AS prev, row_number() OVER v AS place
            FROM (SELECT {key} AS k, distributionkey AS d, max({name}) AS name FROM {versions} GROUP BY 1, 2)
            WINDOW v AS (PARTITION BY k ORDER BY d))
      WHERE place = 1 OR name IS DISTINCT FROM prev WINDOW w AS (PARTITION BY k ORDER BY d)) p
LEFT JOIN {FP} f ON f.{fact_key} = p.k AND (p.is_first OR f.dist_key >= p.from_dist)
     AND (p.to_dist IS NULL OR f.dist_key < p.to_dist)
GROUP BY 2, 3, 4, 5"""


DUPLICATE_WORKS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT a.workkey AS a, b.workkey AS b FROM work_refs a JOIN work_refs b
  ON a.reftype = b.reftype AND a.reference = b.reference WHERE trim(a.reference) <> ''),
reach AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b),
g AS (SELECT a AS work, min(b) AS main, count(*) AS works FROM reach GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT ice_work_key, max(work_title) AS work_title FROM ({DIM_WORK_SQL}) GROUP BY 1),
p AS (SELECT ice_work_key, {_m('sum(amount_distributed)')} AS paid FROM {FP} GROUP BY 1)
SELECT g.work AS ice_work_key, g.main AS main_work_key, g.works, t.work_title, p.paid
FROM g LEFT JOIN t ON t.ice_work_key = g.work LEFT JOIN p ON p.ice_work_key = g.work
"""

REGISTRATION_HISTORY_SQL = "\nUNION ALL\n".join([
    _periods("work", "iceworkkey", "worktitle", "work_versions", "ice_work_key"),
    _periods("holder", "iceipbasekey", _name("ipbfirstname", "ipbname"), "holder_versions", "ice_ip_base_key")])
