"""Money and join rules of the payout and reservation facts on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from builders import deduction, money, payout_line, process, report_row, table
from royalty_mart.plans.facts import build_fact_payout, build_fact_reservation
from royalty_mart.plans.staging import build_stg_commission, build_stg_deduction_shares


def base_inputs(spark, *, processes=None, deductions=None, lines=None):
    procs = processes if processes is not None else [
        process(1, 2017, analogies=[7]), process(7, 2016, commissions=((30, 2),))]
    deds = deductions if deductions is not None else [
        deduction(1, 2017, 3, 50), deduction(1, 2017, 4, 25), deduction(1, 2017, 9, 25)]
    rows = [report_row(7, 2016)]
    lines = lines if lines is not None else [payout_line(1, 2017)]
    return (table(spark, "payout_lines", lines), table(spark, "processes", procs),
            table(spark, "deductions", deds), table(spark, "report_rows", rows))


def fact_rows(spark, **kw):
    lines, procs, deds, rows = base_inputs(spark, **kw)
    return build_fact_payout(lines, procs, deds, rows).collect()


def test_base_case_rebuilds_gross_commission_and_splits(spark):
    (r,) = fact_rows(spark)
    assert r.amount_after_commission == money(80)
    assert r.commission_amount == money(20)
    assert r.amount_to_distribute == money(100)
    assert (r.deduct_amount_stip, r.deduct_amount_mem, r.deduct_amount_other) == (
        money(4), money(2), money(2))
    assert r.date_of_use == dt.date(2016, 5, 1)
    assert r.commission_percent == Decimal("20.00")
    assert r.load_year == 2017 and r.production_key == "TV-0"


def test_commission_maxima_are_independent(spark):
    procs = table(spark, "processes", [process(1, 2017, commissions=((20, 1), (10, 5)))])
    (r,) = build_stg_commission(procs).collect()
    assert r.commission_percent == Decimal("20.00") and r.commission_type == 5
    assert r.commission_factor == Decimal("0.2500000000")


def test_null_deduction_type_counts_in_total_only(spark):
    deds = [deduction(1, 2017, 3, 50), deduction(1, 2017, 4, 25), deduction(1, 2017, 9, 25),
            deduction(1, 2017, None, 100)]
    (s,) = build_stg_deduction_shares(table(spark, "deductions", deds)).collect()
    assert (s.stip_share, s.mem_share, s.other_share) == (
        Decimal("0.2500000000"), Decimal("0.1250000000"), Decimal("0.1250000000"))
    (r,) = fact_rows(spark, deductions=deds)
    assert (r.deduct_amount_stip, r.deduct_amount_mem, r.deduct_amount_other) == (
        money(2), money(1), money(1))


def test_cancelling_deductions_give_no_share_row_and_zero_splits(spark):
    deds = [deduction(1, 2017, 3, 5), deduction(1, 2017, 3, -5)]
    assert build_stg_deduction_shares(table(spark, "deductions", deds)).count() == 0
    (r,) = fact_rows(spark, deductions=deds)
    assert (r.deduct_amount_stip, r.deduct_amount_mem, r.deduct_amount_other) == (
        money(0), money(0), money(0))
    assert r.deduct_amount_tot == money(8)


def test_unapproved_process_drops_line_and_repeated_analogy_multiplies(spark):
    assert fact_rows(spark, processes=[process(1, 2017, status="-", analogies=[7]),
                                       process(7, 2016)]) == []
    doubled = fact_rows(spark, processes=[process(1, 2017, analogies=[7, 7]), process(7, 2016)])
    assert len(doubled) == 2


def test_phase_and_status_ignore_case_and_trailing_blanks(spark):
    rows = fact_rows(spark, processes=[process(1, 2017, phase="d7 ", analogies=[7]),
                                       process(7, 2016)])
    assert len(rows) == 1
    assert fact_rows(spark, processes=[process(1, 2017, phase=" D7", analogies=[7]),
                                       process(7, 2016)]) == []


def test_full_commission_fails(spark):
    procs = table(spark, "processes", [process(1, 2017, commissions=((100, 1),))])
    with pytest.raises(ArithmeticException):
        build_stg_commission(procs).collect()


def test_null_amount_propagates_but_splits_default_to_zero(spark):
    (r,) = fact_rows(spark, lines=[payout_line(1, 2017, amount=None)])
    assert r.amount_to_distribute is None and r.commission_amount is None
    assert r.deduct_amount_stip == money(4)


def test_commission_rounds_half_up(spark):
    # 12.5 % gives factor 0.1428571429; net 0.35 -> 0.0500000000150 -> 0.0500
    procs = [process(1, 2017, commissions=((12.5, 1),), analogies=[7]), process(7, 2016)]
    (r,) = fact_rows(spark, processes=procs, lines=[payout_line(1, 2017, amount=0.3, deduct=0.05)])
    assert r.commission_amount == money("0.0500")
    assert r.amount_to_distribute == r.commission_amount + r.amount_after_commission
    # 20 % gives factor 0.25; net 0.0002 -> 0.00005, which rounds up, not to even
    (r,) = fact_rows(spark, lines=[payout_line(1, 2017, amount=0.0001, deduct=0.0001)])
    assert r.commission_amount == money("0.0001")


def test_reservation_admits_approval_zero_and_nulls_sentinel_dates(spark):
    procs = table(spark, "processes", [process(1, 2017, analogies=[7]), process(7, 2016)])
    rows = table(spark, "report_rows", [report_row(7, 2016, used=dt.datetime(1989, 3, 1))])
    base = {"distributionkey": 1101, "processkey": 1, "reportkey": 1, "reportrowkey": 1,
            "workkey": 500, "reservedamount": money(40), "load_year": 2017}
    res = table(spark, "reserved_lines", [
        dict(base, approvedfordistribution=0, settledtimestp=dt.datetime(1, 1, 1)),
        dict(base, approvedfordistribution=1, settledtimestp=dt.datetime(1, 1, 1, 12)),
        dict(base, approvedfordistribution=3, settledtimestp=None)])
    out = build_fact_reservation(res, procs, rows).orderBy("approved_for_distribution").collect()
    assert [r.approved_for_distribution for r in out] == [0, 1]
    assert out[0].commission_amount == money(10) and out[0].amount_to_distribute == money(50)
    assert out[0].date_of_use is None and out[0].settled_date is None
    assert out[1].settled_date == dt.date(1, 1, 1)


def test_report_rows_come_from_every_year(spark):
    lines, procs, deds, rows = base_inputs(spark)
    fact = build_fact_payout(lines, procs, deds, rows, year=2017)
    assert fact.count() == 1
    assert build_fact_payout(lines, procs, deds, rows, year=2016).count() == 0
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan
    assert fact.where(F.col("date_of_use").isNull()).count() == 0


def test_report_row_copies_multiply_like_the_staging_joins(spark):
    lines, procs, deds, _ = base_inputs(spark)
    # two identical copies of one report row listing the line's work twice:
    # 2 report-row rows x (2 copies x 2 entries) report-work rows
    rows = table(spark, "report_rows", [report_row(7, 2016, works=((500, 120), (500, 60)))] * 2)
    assert build_fact_payout(lines, procs, deds, rows).count() == 2 * 2 * 2
