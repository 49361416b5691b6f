"""DuckDB SQL stating what the dimensions and the member profile hold (tests only).

Written with joins and aggregates over the input tables registered as views
under their own names; latest-version rules are joins back to maxima.
"""

from __future__ import annotations

from royalty_mart.plans.staging_sql import STG_WORK_GRADING_SQL


def _label(desc: str, key: str) -> str:
    return f"({desc} || ' (' || CAST({key} AS VARCHAR) || ')')"


def _name(first: str, last: str) -> str:
    return f"ltrim(ltrim(coalesce({first}, '')) || ' ' || ltrim({last}))"


DIM_AREA_SQL = f"""
SELECT code AS area_key, description AS area_desc, {_label('description', 'code')} AS area_label,
       coalesce(description2, 'Övriga') AS area_group
FROM code_lists WHERE listname = 'area'
"""

DIM_CODE_GROUP_SQL = f"""
SELECT distributioncodegroup AS dist_code_group_key,
       max(distributioncodegroupdescriptionswe) AS code_group_desc,
       max({_label('distributioncodegroupdescriptionswe', 'distributioncodegroup')})
           AS code_group_label
FROM processes GROUP BY distributioncodegroup
"""

DIM_DISTRIBUTION_CODE_SQL = f"""
SELECT code AS dist_code_key, max(description) AS dist_code_desc,
       max({_label('description', 'code')}) AS dist_code_label
FROM code_lists WHERE listname = 'distribution_code' GROUP BY code
"""

DIM_PROCESS_SQL = """
SELECT processkey AS process_key, distributionkey AS dist_key,
       distributionareacode AS dist_area_code_key, distributioncodegroup AS dist_code_group_key,
       distributioncodegroupdescriptionswe AS dist_code_group_desc,
       distributioncodegroupfromdate AS from_date, distributioncodegrouptodate AS to_date,
       distributionphase AS phase, distributionstatus AS status, distcomment AS comment
FROM processes
"""

DIM_SOCIETY_SQL = """
WITH codes AS (
  SELECT DISTINCT c AS society_code FROM (
    SELECT societycode AS c FROM payout_lines
    UNION ALL SELECT usagereportsocietycode FROM payout_lines
    UNION ALL SELECT helpsocietycode FROM payout_lines)
), known AS (
  SELECT s.code AS s_code, s.description AS s_name, s.parentcode AS s_country,
         c.description AS sv, c.description2 AS en
  FROM code_lists s JOIN code_lists c ON c.listname = 'country' AND c.code = s.parentcode
  WHERE s.listname = 'society'
)
SELECT society_code,
       CASE WHEN s_code IS NOT NULL THEN s_name ELSE society_code || ' - Okänt sällskap' END
           AS society_name,
       CASE WHEN s_code IS NOT NULL THEN s_country ELSE '--' END AS country_code,
       sv AS country_name_sv, en AS country_name_en
FROM codes LEFT JOIN known ON codes.society_code = known.s_code
"""

DIM_COUNTRY_SQL = """
WITH v AS (SELECT DISTINCT countryofuse FROM report_rows)
SELECT coalesce(c.code, '') AS country_code,
       coalesce(c.description, 'Okänt land') AS country_name_sv,
       coalesce(c.description2, 'Okänt land') AS country_name_en
FROM v LEFT JOIN code_lists c ON c.listname = 'country' AND c.code = v.countryofuse
"""

DIM_WORK_SQL = f"""
WITH latest AS (
  SELECT iceworkkey, max(distributionkey) AS d FROM work_versions GROUP BY iceworkkey
), per_work AS (
  SELECT w.iceworkkey, l.d, max(w.worktitle) AS work_title,
         CASE WHEN max(w.workduration) = '' THEN 0 ELSE
             CAST(substr(max(w.workduration), 1, 2) AS INTEGER) * 3600
             + CAST(substr(max(w.workduration), 4, 2) AS INTEGER) * 60
             + CAST(substr(max(w.workduration), 7, 2) AS INTEGER) END AS duration_sec,
         max(w.iceworkkeyorig) AS orig
  FROM work_versions w JOIN latest l ON w.iceworkkey = l.iceworkkey AND w.distributionkey = l.d
  GROUP BY w.iceworkkey, l.d
), originals AS (
  SELECT iceworkkey, distributionkey, max(worktitleoriginal) AS orig_title
  FROM work_versions GROUP BY iceworkkey, distributionkey
), g AS ({STG_WORK_GRADING_SQL})
SELECT p.iceworkkey AS ice_work_key, p.d AS dist_key, p.work_title,
       {_label('p.work_title', 'p.iceworkkey')} AS work_label, p.duration_sec,
       p.orig AS ice_work_key_orig, o.orig_title, {_label('o.orig_title', 'p.orig')} AS orig_label,
       coalesce(g.grade, 'a') AS grade, coalesce(g.grade_count, 1) AS grade_count,
       coalesce(g.grade_list, '') AS grade_list
FROM per_work p
LEFT JOIN originals o ON o.iceworkkey = p.orig AND o.distributionkey = p.d
LEFT JOIN g ON g.ice_work_key = p.iceworkkey
"""

DIM_PRODUCTION_SQL = f"""
WITH latest AS (
  SELECT selecttype, localprodkey, reportkey, reportrowkey, max(processkey) AS mp
  FROM report_rows GROUP BY selecttype, localprodkey, reportkey, reportrowkey
), kept AS (
  SELECT r.* FROM report_rows r JOIN latest l
    ON r.selecttype IS NOT DISTINCT FROM l.selecttype
   AND r.localprodkey IS NOT DISTINCT FROM l.localprodkey
   AND r.reportkey IS NOT DISTINCT FROM l.reportkey
   AND r.reportrowkey IS NOT DISTINCT FROM l.reportrowkey
   AND r.processkey = l.mp
), keyed AS (
  SELECT selecttype || '-' || CAST(localprodkey AS VARCHAR) AS k, productionname,
         totalmusicduration FROM kept
)
SELECT k AS production_key, max(productionname) AS production_name,
       max({_label('productionname', 'k')}) AS production_label,
       max(totalmusicduration) AS music_duration_sec
FROM keyed GROUP BY k
UNION ALL
SELECT DISTINCT selectiontype || '-0', 'Ingen produktion', 'Ingen produktion', 0
FROM payout_lines WHERE localprodkey = 0
"""

MEMBER_IDENTITY_SQL = """
SELECT mdmdnr AS member_number,
       CASE mdmdty WHEN '01' THEN '1 - Upphovsperson' WHEN '02' THEN '2 - Förlag'
                   WHEN '03' THEN '3 - Fysisk person' WHEN '04' THEN '4 - Juridisk person'
                   WHEN '07' THEN '7 - Direktlicensgivare' END AS member_type,
       CASE WHEN mdnamn IS NULL THEN NULL
            WHEN mdfnmn IS NULL THEN mdnamn
            WHEN mdmdty IN ('02', '04', '07') AND mdfnmn = mdnamn THEN mdnamn
            ELSE mdnamn || ', ' || mdfnmn END AS member_name,
       CASE WHEN mdmdty IN ('01', '03') AND mdopnr <> 0
            THEN strptime(substr(CAST(mdopnr AS VARCHAR), 1, 8), '%Y%m%d')::DATE END
           AS birth_date,
       CASE WHEN mdmdty IN ('01', '03') THEN mdmedb END AS registration_country,
       CASE WHEN mdmdty IN ('02', '04', '07') AND mdopnr IS NOT NULL THEN
            CASE WHEN mdopnr <= 9999999999
                 THEN substr(CAST(mdopnr AS VARCHAR), 1, 6) || '-' || substr(CAST(mdopnr AS VARCHAR), 7, 4)
                 ELSE substr(CAST(mdopnr AS VARCHAR), 1, 8) || '-' || substr(CAST(mdopnr AS VARCHAR), 9, 4)
            END END AS org_number
FROM members WHERE mdmdty IN ('01', '02', '03', '04', '07')
"""


def _decode(col: str, labels: dict[int, str], unknown: str) -> str:
    n = f"(CASE WHEN trim({col}) = '' THEN 0 ELSE CAST(trim({col}) AS BIGINT) END)"
    whens = " ".join(f"WHEN {n} = {k} THEN '{k} - {v}'" for k, v in labels.items())
    return f"(CASE WHEN {col} IS NULL THEN NULL {whens} ELSE '{unknown} (' || {col} || ')' END)"


MEMBER_STATUS_LABELS_SQL = f"""
SELECT m.mdmdnr AS member_number,
       {_decode('m.mdmdst', {0: 'Registrerad', 1: 'Ansluten', 9: 'Inaktiv'}, 'Okänd status')}
           AS status,
       {_decode('m.mdstav', {0: 'Ej påbörjat avslut', 1: 'Påbörjat avslut', 2: 'Ärende skapat', 3: 'Slutfört'}, 'Okänt värde')}
           AS closure,
       {_decode('m.mdknkd', {0: 'Okänd', 1: 'Kvinna', 2: 'Man'}, 'Okänt värde')} AS gender,
       {_decode('m.mdsbyt', {0: 'Nej', 1: 'Ja'}, 'Okänt värde')} AS changed_society,
       {_decode('m.mdstop', {0: 'Nej', 1: 'Ja'}, 'Okänt värde')} AS payout_stopped,
       CASE WHEN m.mdaudt = 0 THEN 'Ej avliden/upphört' ELSE 'Avliden/upphört' END AS deceased,
       m.mdsokd || ' - ' || r.description AS status_reason
FROM members m
LEFT JOIN code_lists r ON r.listname = 'status_reason' AND r.parentcode = m.mdmdst
                      AND r.code = m.mdsokd
WHERE m.mdmdty IN ('01', '02', '03', '04', '07')
"""

MEMBER_ADDRESS_SQL = """
WITH m AS (
  SELECT mdmdnr,
         list_filter(addresses, lambda a: a.adadtp = '01' AND a.auland IS NULL) AS dom,
         list_filter(addresses, lambda a: a.adadtp = '01' AND a.auland IS NOT NULL) AS fgn
  FROM members WHERE mdmdty IN ('01', '02', '03', '04', '07')
), d AS (
  SELECT mdmdnr, fgn, unnest(CASE WHEN len(dom) = 0 THEN [NULL] ELSE dom END) AS d FROM m
), f AS (
  SELECT mdmdnr, d, unnest(CASE WHEN len(fgn) = 0 THEN [NULL] ELSE fgn END) AS f FROM d
), a AS (
  SELECT mdmdnr AS member_number,
         CASE WHEN trim(d.asort) <> '' THEN 'SE' ELSE f.auland END AS country_code,
         d.asort AS town, d.asponr AS postcode
  FROM f
)
SELECT a.member_number, a.country_code, a.town, a.postcode, p.description AS municipality,
       p.description2 AS county
FROM a LEFT JOIN code_lists p ON p.listname = 'postcode' AND p.code = a.postcode
"""

STG_MEMBER_SQL = f"""
SELECT i.member_number, i.member_type, i.member_name, i.birth_date, i.registration_country,
       i.org_number, m.crtdte AS created_date, m.mdafdt AS affiliated_from,
       m.mdatdt AS affiliated_to, l.deceased, m.mdaudt AS deceased_date, l.status,
       m.mdstdt AS status_date, l.status_reason, m.mdsodt AS status_reason_date, l.closure,
       l.gender, m.mdspkd AS language_code, l.changed_society, l.payout_stopped,
       a.country_code, a.town, a.postcode, a.municipality, a.county
FROM ({MEMBER_IDENTITY_SQL}) i
JOIN ({MEMBER_STATUS_LABELS_SQL}) l ON l.member_number = i.member_number
JOIN ({MEMBER_ADDRESS_SQL}) a ON a.member_number = i.member_number
JOIN members m ON m.mdmdnr = i.member_number
"""

DIM_RIGHTS_HOLDER_SQL = f"""
WITH latest AS (
  SELECT iceipbasekey, max(distributionkey) AS d FROM holder_versions GROUP BY iceipbasekey
), h AS (
  SELECT v.* FROM holder_versions v
  JOIN latest l ON v.iceipbasekey = l.iceipbasekey AND v.distributionkey = l.d
), named AS (
  SELECT iceipbasekey, {_name('ipbfirstname', 'ipbname')} AS nm,
         CASE WHEN CAST(dateofdeath AS DATE) <> DATE '1899-12-30'
              THEN CAST(dateofdeath AS DATE) END AS date_of_death,
         CASE WHEN trim(localsocietyaffnbr) = '' THEN 0
              ELSE CAST(trim(localsocietyaffnbr) AS BIGINT) END AS aff
  FROM h
)
SELECT n.iceipbasekey AS ip_base_key, n.nm AS ip_base_name,
       {_label('n.nm', 'n.iceipbasekey')} AS ip_base_label, n.date_of_death, s.*
FROM named n LEFT JOIN ({STG_MEMBER_SQL}) s ON s.member_number = n.aff
"""

DIM_HOLDER_NAME_SQL = f"""
WITH regs AS (
  SELECT iceipbasekey, distributionkey, n.iceipnamekey AS nk, n.ipifirstname AS f, n.ipiname AS l
  FROM (SELECT iceipbasekey, distributionkey, unnest(names) AS n FROM holder_versions)
), latest AS (
  SELECT nk, max(distributionkey) AS d FROM regs WHERE nk IS NOT NULL GROUP BY nk
), kept AS (
  SELECT r.* FROM regs r JOIN latest l ON r.nk = l.nk AND r.distributionkey = l.d
)
SELECT k.nk AS ip_name_key, {_name('k.f', 'k.l')} AS ip_name,
       {_label(_name('k.f', 'k.l'), 'k.nk')} AS ip_name_label,
       k.iceipbasekey AS ip_base_key,
       {_label(_name('h.ipbfirstname', 'h.ipbname'), 'h.iceipbasekey')} AS ip_base_label
FROM kept k JOIN holder_versions h
  ON h.iceipbasekey = k.iceipbasekey AND h.distributionkey = k.distributionkey
"""

DIM_ROLE_SQL = """
SELECT * FROM (VALUES ('A'), ('AD'), ('AR'), ('C'), ('CA'), ('E'), ('SA'), ('SE'), ('SR'), ('TR'))
  t(cae_code)
"""

DIM_RIGHT_TYPE_SQL = """
SELECT * FROM (VALUES ('PR'), ('MR')) t(type_of_right)
"""

DIM_COMMISSION_TYPE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT CAST(trim(code) AS SMALLINT) AS commission_type_key, description AS commission_type,
         {_label('description', 'CAST(trim(code) AS SMALLINT)')} AS commission_type_label
  FROM code_lists WHERE listname = 'deduction_type' AND upper(rtrim(parentcode)) = 'C'
  UNION ALL
  SELECT CAST(0 AS SMALLINT), 'Inget kommissionsavdrag', 'Inget kommissionsavdrag')
"""

DIM_RESERVE_APPROVAL_SQL = f"""
SELECT CAST(trim(code) AS SMALLINT) AS approval_key, description AS approval_desc,
       {_label('description', 'CAST(trim(code) AS SMALLINT)')} AS approval_label
FROM code_lists
WHERE listname = 'approval' AND CAST(trim(code) AS SMALLINT) IN (1, 2, 5, 6, 7, 8, 9)
"""

DIM_RESERVE_STATUS_SQL = f"""
SELECT CAST(trim(code) AS SMALLINT) AS res_status_key, description AS res_status_desc,
       {_label('description', 'CAST(trim(code) AS SMALLINT)')} AS res_status_label
FROM code_lists WHERE listname = 'reserve_status'
"""

MEMBER_STATUS_SUMMARY_SQL = f"""
SELECT member_type, status, country_code, count(*) AS members
FROM ({STG_MEMBER_SQL}) GROUP BY member_type, status, country_code
"""

HOLDER_SNAPSHOT_CHANGES_SQL = f"""
WITH named AS (
  SELECT iceipbasekey, distributionkey, {_name('ipbfirstname', 'ipbname')} AS nm
  FROM holder_versions
), span AS (
  SELECT iceipbasekey, count(DISTINCT nm) AS names, min(distributionkey) AS first_dist,
         max(distributionkey) AS last_dist
  FROM named GROUP BY iceipbasekey
), latest AS (
  SELECT n.iceipbasekey, count(DISTINCT n.nm) AS latest_names
  FROM named n JOIN span s ON s.iceipbasekey = n.iceipbasekey AND n.distributionkey = s.last_dist
  GROUP BY n.iceipbasekey
)
SELECT s.iceipbasekey AS ice_ip_base_key, s.names, s.first_dist, s.last_dist, l.latest_names
FROM span s JOIN latest l ON l.iceipbasekey = s.iceipbasekey
WHERE s.names >= 2
"""

DIM_DISTRIBUTION_SQL = """
WITH d AS (
    SELECT distributionkey AS k, description AS t, CAST(distributiondate AS DATE) AS day, *
    FROM distributions WHERE partner = 0 AND distributiondate IS NOT NULL
    UNION ALL
    SELECT 1000000 + distributionkey, 'NCB - ' || description, CAST(distributiondate AS DATE), *
    FROM distributions WHERE partner = 1 AND rtrim(status) = '+' AND rtrim(stage) IN ('11', '08')
), e AS (
    SELECT *, coalesce(disteventkey, -1) AS ek, coalesce(disteventdesc, 'Ej kopplade avräkningar') AS et,
           coalesce(disteventorderdate, DATE '2200-01-01') AS ed FROM d
), a AS (
    SELECT *, make_date(year(ed), (quarter(ed) - 1) * 3 + 1, day(ed)) AS anchor FROM e
)
SELECT k AS dist_key, t AS dist_desc, t || ' (' || k || ')' AS dist_label,
       t || ' -- ' || coalesce(CAST(day AS VARCHAR), '<Saknar datum>') || ' (' || k || ')' AS dist_date_label,
       day AS dist_date, ek AS dist_event_key, et AS dist_event_desc, ed AS dist_event_order_date,
       CASE WHEN lower(et[:9]) = 'avräkning' AND day < anchor THEN anchor ELSE day END AS dist_date_aligned
FROM a
"""

DIM_LEGACY_DISTRIBUTION_SQL = """
WITH l AS (SELECT distributionkey AS k,
                  string_agg(DISTINCT distributionareacode, ',' ORDER BY distributionareacode) AS area_codes,
                  count(DISTINCT processkey) AS process_count, count(*) AS line_count
           FROM legacy_lines GROUP BY 1),
r AS (SELECT distributionkey AS k, distributioncodegroupdescriptionswe AS t,
             CAST(strptime(CAST(distributiondate AS VARCHAR), '%Y%m%d') AS DATE) AS day
      FROM legacy_distributions)
SELECT l.k AS dist_key, t AS dist_desc, t || ' (' || l.k || ')' AS dist_label, day AS dist_date,
       t || ' -- ' || coalesce(CAST(day AS VARCHAR), '<Saknar datum>') || ' (' || l.k || ')' AS dist_date_label,
       area_codes, process_count, line_count
FROM l LEFT JOIN r ON l.k = r.k
"""

DIM_LEGACY_PROCESS_SQL = """
WITH l AS (SELECT processkey AS k, max(distributionkey) AS dist_key, max(distributionareacode) AS area
           FROM legacy_lines GROUP BY 1)
SELECT l.k AS process_key, l.dist_key, area AS dist_area_code_key,
       distributioncodegroupdescriptionswe AS dist_code_group_desc,
       distributioncodegroupfromdate AS from_date, distributioncodegrouptodate AS to_date,
       distributionphase AS phase, distributionstatus AS status
FROM l LEFT JOIN legacy_processes p ON p.processkey = l.k
"""

DIM_MANDATE_SQL = """
SELECT l.mandateid AS mandate_id, mandatename AS mandate_name, mandaterights AS mandate_rights,
       typeofrule AS type_of_rule, ruleprio AS rule_prio, allwriters AS all_writers,
       inclwriter AS incl_writer
FROM (SELECT DISTINCT mandateid FROM legacy_lines WHERE mandateid IS NOT NULL) l
LEFT JOIN mandates m ON m.mandateid = l.mandateid
"""
