"""DuckDB SQL stating what the staging tables hold, used to test the Spark plans.

The SQL runs over the input tables registered as views under their own
names. It is written independently of the Spark plans (joins and
aggregates, no windows). DuckDB divides decimals as doubles, so every ratio
is computed in scaled integers and rounded half away from zero explicitly.
"""

from __future__ import annotations


def scaled_ratio_sql(num: str, den: str, scale: int = 10) -> str:
    """SQL for ``num / den`` (both HUGEINT) rounded half away from zero, as DECIMAL(18,scale)."""
    q = f"(sign(({num}) * ({den})) * ((2 * abs({num}) * {10 ** scale} + abs({den})) // (2 * abs({den}))))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CAST({q} AS DECIMAL(27,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale}))"
            f" AS DECIMAL(18,{scale}))")


def money_units_sql(x: str) -> str:
    """A decimal(28,4) value as a HUGEINT count of 1/10000 units."""
    return f"CAST(CAST({x} AS DECIMAL(28,4)) * 10000 AS HUGEINT)"


STG_COMMISSION_SQL = f"""
WITH e AS (
  SELECT load_year, processkey, c.commissionpercent AS p, c.commtype AS t
  FROM (SELECT load_year, processkey, unnest(commissions) AS c FROM processes)
), f AS (
  SELECT load_year, processkey, p, t, CAST(p * 100 AS HUGEINT) AS pc FROM e
)
SELECT load_year, processkey AS process_key,
       max({scaled_ratio_sql('pc', '(10000 - pc)')}) AS commission_factor,
       max(p) AS commission_percent,
       max(t) AS commission_type
FROM f
GROUP BY load_year, processkey
"""

STG_DEDUCTION_SHARES_SQL = f"""
WITH d AS (
  SELECT load_year, processkey, upper(rtrim(typeofright)) AS tor, deducttype AS dt,
         deductamount AS a
  FROM deductions WHERE typeofright IS NOT NULL
), s AS (
  SELECT load_year, processkey, tor,
         CAST(coalesce(sum(a) FILTER (WHERE dt = 3), 0) AS DECIMAL(28,4)) AS stip,
         CAST(coalesce(sum(a) FILTER (WHERE dt = 4), 0) AS DECIMAL(28,4)) AS mem,
         CAST(coalesce(sum(a) FILTER (WHERE dt IS NOT NULL AND dt NOT IN (3, 4)), 0)
              AS DECIMAL(28,4)) AS other,
         CAST(sum(a) AS DECIMAL(28,4)) AS total
  FROM d GROUP BY load_year, processkey, tor
)
SELECT load_year, processkey AS process_key, tor AS type_of_right,
       stip AS deduct_stip, mem AS deduct_mem, other AS deduct_other, total AS deduct_total,
       {scaled_ratio_sql(money_units_sql('stip'), money_units_sql('total'))} AS stip_share,
       {scaled_ratio_sql(money_units_sql('mem'), money_units_sql('total'))} AS mem_share,
       {scaled_ratio_sql(money_units_sql('other'), money_units_sql('total'))} AS other_share
FROM s
WHERE total IS NOT NULL AND total <> 0
"""

STG_REPORT_PROCESS_SQL = """
SELECT load_year, processkey AS process_key,
       unnest(CASE WHEN len(selectedprocesskeys) > 0 THEN selectedprocesskeys
                   ELSE [processkey] END) AS report_process_key
FROM processes
"""

STG_APPROVED_PROCESS_SQL = """
SELECT load_year, processkey AS process_key, distributionareacode AS dist_area_code
FROM processes
WHERE upper(rtrim(distributionphase)) = 'D7' AND upper(rtrim(distributionstatus)) = '+'
"""

REPORT_ROWS_USED_SQL = f"""
SELECT u.y AS load_year, r.processkey, r.reportkey, r.reportrowkey, r.countryofuse,
       r.dateofuse, r.works
FROM report_rows r
JOIN (SELECT DISTINCT load_year AS y, report_process_key AS rp
      FROM ({STG_REPORT_PROCESS_SQL}) WHERE report_process_key IS NOT NULL) u
  ON r.processkey = u.rp
"""

STG_REPORT_ROWS_SQL = f"""
SELECT load_year, processkey AS process_key, reportkey AS report_key,
       reportrowkey AS report_row_key, countryofuse AS country_of_use, dateofuse AS date_of_use
FROM ({REPORT_ROWS_USED_SQL})
"""

STG_REPORT_WORKS_SQL = f"""
SELECT load_year, process_key, report_key, report_row_key,
       w.workkey AS work_key, w.duration AS duration
FROM (SELECT load_year, processkey AS process_key, reportkey AS report_key,
             reportrowkey AS report_row_key, unnest(works) AS w
      FROM ({REPORT_ROWS_USED_SQL}))
"""

STG_WORK_GRADING_SQL = """
WITH regs AS (
  SELECT iceworkkey, distributionkey, a.localattributetype AS t, a.localattributevalue AS v
  FROM (SELECT iceworkkey, distributionkey, unnest(attributes) AS a FROM work_versions)
), latest AS (
  SELECT iceworkkey, max(distributionkey) AS d FROM regs GROUP BY iceworkkey
), cls AS (
  SELECT iceworkkey, lower(rtrim(v)) AS c, min(v) AS sp
  FROM regs WHERE v IS NOT NULL GROUP BY iceworkkey, lower(rtrim(v))
), agg AS (
  SELECT iceworkkey, count(*) AS n, string_agg(sp, ';' ORDER BY sp) || ';' AS lst
  FROM cls GROUP BY iceworkkey
)
SELECT r.distributionkey AS dist_key, r.iceworkkey AS ice_work_key,
       CASE WHEN rtrim(r.v) IN ('b', 'c', 'd', 'e') THEN r.v ELSE 'a' END AS grade,
       coalesce(agg.n, 0) AS grade_count, agg.lst AS grade_list
FROM regs r
JOIN latest l ON r.iceworkkey = l.iceworkkey AND r.distributionkey = l.d
LEFT JOIN agg ON agg.iceworkkey = r.iceworkkey
WHERE r.t = 2
"""
