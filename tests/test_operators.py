"""Small relational operators on hand-built rows."""

from __future__ import annotations

import pytest
from conftest import rows_of
from royalty_mart.plans import reports
from royalty_mart.sources.tables import Inputs


def test_store_round_trips(spark, scratch_dir):
    import os

    from royalty_mart.sources.store import (
        append_rows,
        check_unique,
        read_table,
        read_year,
        replace_table,
        replace_year,
        replace_years,
    )
    df = spark.createDataFrame([(2016, 2, "b"), (2017, 1, "a"), (2017, 3, "c")],
                               "load_year int, k int, v string")
    whole = os.path.join(scratch_dir, "whole")
    replace_table(df, whole, ["k"])
    append_rows(df.where("k = 1"), whole, ["k"])
    assert sorted(tuple(r) for r in read_table(spark, whole).collect()) == [
        (2016, 2, "b"), (2017, 1, "a"), (2017, 1, "a"), (2017, 3, "c")]
    assert [tuple(r) for r in check_unique(read_table(spark, whole), ["k"]).collect()] == [(1, 2)]
    yearly = os.path.join(scratch_dir, "yearly")
    assert replace_years(df, yearly, [2016, 2017], ["k"]) == {2016: 1, 2017: 2}
    replace_year(df.where("k = 3"), yearly, 2017, ["k"])
    assert [tuple(r) for r in read_year(spark, yearly, 2017).select("load_year", "k").collect()] \
        == [(2017, 3)]
    assert sorted(r.k for r in read_table(spark, yearly).collect()) == [2, 3]


def test_star_export_is_the_same_however_lines_are_dealt(spark, sf0001):
    from royalty_mart.plans import dimensions as D
    from royalty_mart.plans.facts import counted_payout_from
    i = Inputs(spark, sf0001)
    dims = (D.build_dim_process(i.processes), D.checked_dim_work(i), D.checked_dim_rights_holder(i),
            D.build_dim_society(i.payout_lines, i.code_lists), D.build_dim_country(i.report_rows, i.code_lists),
            D.build_dim_production(i.report_rows, i.payout_lines))
    found = [rows_of(reports.build_payout_star_export(counted_payout_from(i), i.payout_lines, *dims, most=most))
             for most in (100, 10**9)]
    assert found[0] and found[0] == found[1]
