"""Grading, dimension, member and legacy rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import money, payout_line, report_row, table
from royalty_mart.functions import (
    birth_date_from_id,
    display_name,
    duration_seconds,
    org_number,
)
from royalty_mart.operators import drop_superseded, latest_snapshot
from royalty_mart.plans import dimensions as D
from royalty_mart.plans.facts import counted
from royalty_mart.plans.legacy import build_current_legacy_work_refs, build_legacy_fact
from royalty_mart.plans.members import build_member_identity, build_member_status_labels
from royalty_mart.plans.staging import build_stg_work_grading


def work(key, dist, attrs, title="T", orig=None, duration="00:01:00", orig_title=None):
    return {"iceworkkey": key, "distributionkey": dist, "worktitle": title,
            "workduration": duration, "iceworkkeyorig": orig, "worktitleoriginal": orig_title,
            "attributes": [{"localattributetype": t, "localattributevalue": v} for t, v in attrs]}


def test_grading_latest_distribution_and_value_list(spark):
    wv = table(spark, "work_versions", [work(1, 1, [(2, "c"), (1, "x")]), work(1, 2, [(2, "B")])])
    (r,) = build_stg_work_grading(wv).collect()
    assert (r.dist_key, r.grade, r.grade_count, r.grade_list) == (2, "a", 3, "B;c;x;")


def test_grading_lost_when_latest_distribution_has_no_type_two(spark):
    wv = table(spark, "work_versions", [work(1, 1, [(2, "c")]), work(1, 2, [(1, "x")])])
    assert build_stg_work_grading(wv).count() == 0
    (d,) = D.build_dim_work(wv).collect()
    assert (d.grade, d.grade_count, d.grade_list) == ("a", 1, "")


def test_grade_is_case_sensitive_and_keeps_trailing_blank(spark):
    wv = table(spark, "work_versions", [work(1, 1, [(2, "d ")]), work(2, 1, [(2, "D")])])
    got = {r.ice_work_key: (r.grade, r.grade_count) for r in build_stg_work_grading(wv).collect()}
    assert got == {1: ("d ", 1), 2: ("a", 1)}


def test_dim_work_takes_original_from_same_distribution(spark):
    wv = table(spark, "work_versions", [
        work(1, 5, [], title="Zeta", orig=2, duration="01:02:03"),
        work(1, 5, [], title="Alpha", orig=2, duration=""),
        work(2, 5, [], title="Orig", orig_title="Urtitel"),
        work(2, 6, [], title="Orig", orig_title="Senare")])
    rows = {r.ice_work_key: r for r in D.build_dim_work(wv).collect()}
    w = rows[1]
    assert (w.work_title, w.work_label, w.duration_sec) == ("Zeta", "Zeta (1)", 3723)
    assert (w.orig_title, w.orig_label) == ("Urtitel", "Urtitel (2)")
    assert rows[2].dist_key == 6


def test_society_with_unknown_country_loses_its_name(spark):
    lines = table(spark, "payout_lines", [
        dict(payout_line(1, 2017), societycode="123", usagereportsocietycode="079",
             helpsocietycode=None)])
    codes = table(spark, "code_lists", [
        {"listname": "society", "code": "123", "parentcode": "XX", "description": "ABC"},
        {"listname": "society", "code": "079", "parentcode": "SE", "description": "VALS"},
        {"listname": "country", "code": "SE", "description": "Sverige", "description2": "Sweden"}])
    got = {r.society_code: tuple(r)[1:] for r in D.build_dim_society(lines, codes).collect()}
    assert got["123"] == ("123 - Okänt sällskap", "--", None, None)
    assert got["079"] == ("VALS", "SE", "Sverige", "Sweden")
    assert got[None] == (None, "--", None, None)


def test_unknown_countries_each_add_a_default_row(spark):
    rows = table(spark, "report_rows", [report_row(1, 2017, country="XX"),
                                        report_row(1, 2017, country="se", row=2),
                                        report_row(1, 2017, country="SE", row=3)])
    codes = table(spark, "code_lists", [
        {"listname": "country", "code": "SE", "description": "Sverige", "description2": "Sweden"}])
    got = sorted(tuple(r) for r in D.build_dim_country(rows, codes).collect())
    assert got == [("", "Okänt land", "Okänt land"), ("", "Okänt land", "Okänt land"),
                   ("SE", "Sverige", "Sweden")]


def test_production_uses_latest_process_per_report_row(spark):
    rows = table(spark, "report_rows", [
        report_row(1, 2016, prod=77, name="Zebra", row=1),
        report_row(2, 2017, prod=77, name="Alpha", row=2),
        report_row(1, 2016, prod=77, name="Old", row=2)])
    lines = table(spark, "payout_lines", [payout_line(1, 2017)])
    got = {r.production_key: r for r in D.build_dim_production(rows, lines).collect()}
    assert got["TV-77"].production_name == "Zebra"
    assert got["TV-0"].production_name == "Ingen produktion"


def test_display_names_trim_leading_blanks(spark):
    df = spark.createDataFrame([(None, "  Berg"), (" Kim", "Berg"), ("Kim", None)],
                               "f string, l string")
    got = [r[0] for r in df.select(display_name("f", "l")).collect()]
    assert got == ["Berg", "Kim Berg", None]


def test_identity_number_helpers(spark):
    # identity and organisation numbers made up for the test
    df = spark.createDataFrame([(198001020000,), (0,)], "n bigint")
    assert [r[0] for r in df.select(birth_date_from_id("n")).collect()] == [dt.date(1980, 1, 2),
                                                                           None]
    df = spark.createDataFrame([(1234567890,), (123456789012,), (0,)], "n bigint")
    assert [r[0] for r in df.select(org_number("n")).collect()] == [
        "123456-7890", "12345678-9012", "0-"]
    df = spark.createDataFrame([("01:02:03",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(duration_seconds("s")).collect()] == [3723, 0, None]


# Member names, identity and organisation numbers below are made up for the test.
def member(nr, mtype, **kw):
    base = {"mdmdnr": nr, "mdmdty": mtype, "mdnamn": "Berg", "mdfnmn": "Kim", "mdopnr": 0,
            "mdaudt": 0, "mdmdst": "1", "addresses": []}
    base.update(kw)
    return base


def test_member_identity_and_labels(spark):
    members = table(spark, "members", [
        member(1, "01", mdopnr=198001020000, mdmedb="SE"),
        member(2, "02", mdnamn="Bolaget", mdfnmn="Bolaget", mdopnr=5561234567),
        member(3, "05"),
        member(4, "03", mdaudt=20100101, mdmdst=" ", mdknkd="2", mdstop="7"),
        member(5, "04", mdaudt=None, mdmdst="5")])
    ident = {r.member_number: r for r in build_member_identity(members).collect()}
    assert set(ident) == {1, 2, 4, 5}
    assert ident[1].member_type == "1 - Upphovsperson"
    assert ident[1].member_name == "Berg, Kim" and ident[1].birth_date == dt.date(1980, 1, 2)
    assert ident[2].member_name == "Bolaget" and ident[2].org_number == "556123-4567"
    assert ident[2].birth_date is None
    codes = table(spark, "code_lists", [
        {"listname": "status_reason", "code": "01", "parentcode": "1", "description": "Flytt"}])
    labels = {r.member_number: r for r in build_member_status_labels(members, codes).collect()}
    assert labels[1].deceased == "Ej avliden/upphört" and labels[1].status == "1 - Ansluten"
    assert labels[4].deceased == "Avliden/upphört" and labels[4].status == "0 - Registrerad"
    assert labels[4].gender == "2 - Man" and labels[4].payout_stopped == "Okänt värde (7)"
    assert labels[5].deceased == "Avliden/upphört" and labels[5].status == "Okänd status (5)"


def test_superseded_and_latest_snapshot_treat_nulls_oppositely(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, None), (None, 1)], "k int, v int")
    kept = sorted((tuple(r) for r in drop_superseded(df, ["k"], "v").collect()), key=str)
    assert kept == sorted([(1, 2), (1, 2), (1, None), (None, 1)], key=str)
    latest = sorted(tuple(r) for r in latest_snapshot(df, ["k"], "v").collect())
    assert latest == [(1, 2), (1, 2)]


def test_newer_reference_of_other_type_hides_legacy_work(spark):
    refs = table(spark, "work_refs", [
        {"workkey": 900, "reference": "000000042", "reftype": "NDREF", "refseqnbr": 1},
        {"workkey": 901, "reference": "000000042", "reftype": "OTHER", "refseqnbr": 2},
        {"workkey": 902, "reference": "000000043", "reftype": "NDREF", "refseqnbr": 1}])
    assert [r.workkey for r in build_current_legacy_work_refs(refs).collect()] == [902]
    lines = table(spark, "legacy_lines", [
        {"distributionkey": 501, "processkey": 1, "reportkey": 1, "reportrowkey": 1,
         "workkey": k, "amount": money(5), "ipkey": 7} for k in (42, 43, 1234567890)])
    holders = table(spark, "legacy_holder_refs", [
        {"veikey": 7, "vetkey": 1, "vecaen": 11}, {"veikey": 7, "vetkey": 2, "vecaen": 22}])
    hv = table(spark, "holder_versions", [
        {"iceipbasekey": 300, "distributionkey": 1101,
         "names": [{"iceipnamekey": 3000, "ipinamenbr": 22}, {"iceipnamekey": 3001, "ipinamenbr": 0}]}])
    fact = build_legacy_fact(lines, refs, holders, hv)
    got = {r.work_key: (r.ice_work_key, r.ice_ip_base_key, r.ice_ip_name_key)
           for r in fact.collect()}
    assert got == {42: (None, 300, 3000), 43: (902, 300, 3000), 1234567890: (None, 300, 3000)}
    assert "mandate_id" in fact.columns and "load_year" not in fact.columns


def test_fixed_dimensions(spark):
    assert [r.cae_code for r in D.build_dim_role(spark).collect()] == [
        "A", "AD", "AR", "C", "CA", "E", "SA", "SE", "SR", "TR"]
    assert [r.type_of_right for r in D.build_dim_right_type(spark).collect()] == ["PR", "MR"]


def test_reserve_approval_keeps_one_two_and_five_to_nine(spark):
    codes = table(spark, "code_lists", [
        {"listname": "approval", "code": str(c), "description": f"d{c}"} for c in range(0, 10)])
    keys = sorted(r.approval_key for r in D.build_dim_reserve_approval(codes).collect())
    assert keys == [1, 2, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("value", ["12:3x:00"])
def test_bad_duration_fails(spark, value):
    wv = table(spark, "work_versions", [work(1, 1, [], duration=value)])
    with pytest.raises(Exception):
        D.build_dim_work(wv).collect()
    assert wv.where(F.col("workduration") == value).count() == 1


def test_distribution_calendar_routes_second_source_and_aligns_dates(spark):
    import datetime as dt
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    dists = df([(7, "Avr 7", dt.datetime(2017, 3, 1)), (8, "Avr 8", dt.datetime(2017, 5, 1)),
                (9, "Avr 9", None), (10, "Avr 10", dt.datetime(2017, 1, 2))],
               "distributionkey bigint, description string, distributiondate timestamp_ntz")
    runs = df([(100005, "Run", dt.datetime(2017, 2, 1), "+", "11"),
               (100006, "Rejected", dt.datetime(2017, 2, 1), "-", "11")],
              "anatnr bigint, anatxt string, chgdte timestamp_ntz, anjbss string, anjbst string")
    dist_events = df([(7, 1), (8, 1)], "distributionkey bigint, disteventkey int")
    run_events = df([(5, 2)], "distatnr bigint, disteventkey int")
    events = df([(1, "Avräkning 2", dt.date(2017, 6, 15)), (2, "Other", dt.date(2017, 6, 15))],
                "disteventkey int, disteventdesc string, disteventorderdate date")
    got = {r.dist_key: r for r in D.build_distribution_calendar(
        dists, runs, dist_events, run_events, events).collect()}
    assert set(got) == {7, 8, 10, 1100005}
    assert got[7].dist_date_aligned == dt.date(2017, 4, 15)
    assert got[8].dist_date_aligned == dt.date(2017, 5, 1)
    assert got[1100005].dist_event_key == 2 and got[1100005].dist_desc == "NCB - Run"
    assert got[1100005].dist_date_aligned == dt.date(2017, 2, 1)
    assert (got[10].dist_event_key, got[10].dist_event_desc) == (-1, "Ej kopplade avräkningar")
    assert got[7].dist_date_label == "Avr 7 -- 2017-03-01 (7)"
    bad = df([(1, "Avräkning 2", dt.date(2017, 5, 31))],
             "disteventkey int, disteventdesc string, disteventorderdate date")
    with pytest.raises((PySparkException, CapturedException)):
        D.build_distribution_calendar(dists, runs, dist_events, run_events, bad).collect()


def test_payout_by_role_joins_spellings_and_marks_unlisted_roles(spark):
    from royalty_mart.plans.reports import build_payout_by_role
    # Made-up roles: padded, in lower case, unknown, blank and missing.
    fact = spark.createDataFrame(
        [(2017, r, 1) for r in ("CA", " ca", "ca ", "XX", "  ", None)],
        "load_year int, cae_code string, amount_distributed int").withColumn(
        "amount_distributed", F.col("amount_distributed").cast("decimal(18,4)"))
    got = {r.role: (r.in_role_list, int(r.paid), r.lines)
           for r in build_payout_by_role(counted(fact), D.build_dim_role(spark)).collect()}
    assert got == {"CA": (True, 3, 3), "XX": (False, 1, 1), "": (False, 1, 1), None: (False, 1, 1)}
