"""Facts and checks on randomly generated odd inputs, against the DuckDB SQL.

All rows are made up for the test: repeated rows, repeated analogies,
lower-case and blank-padded codes, NULL amounts and keys, negative
corrections and report rows shared between years.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from builders import table
from conftest import assert_matches_sql
from royalty_mart.plans import facts, facts_sql, loads, quality, reports_sql, staging, staging_sql
from royalty_mart.schemas import INPUT_SCHEMAS


def _money(rng, low=-20, high=200):
    if rng.random() < 0.1:
        return None
    return Decimal(rng.randint(low * 10000, high * 10000)) / Decimal(10000)


def random_inputs(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    years = [2016, 2017]
    procs, rows, lines, reserved, deds = [], [], [], [], []
    keys = list(range(1, 13))
    year_of = {p: rng.choice(years) for p in keys}
    for p in keys:
        y = year_of[p]
        comms = [{"commissionpercent": Decimal(rng.choice([0, 10, 12.5, 20, 33.33])).quantize(
            Decimal("0.01")), "commtype": rng.choice([1, 2, None])}
            for _ in range(rng.choice([0, 1, 1, 2, 2]))]
        other = rng.choice(keys)
        analogies = rng.choice([None, None, None, None, [], [other], [other], [other] * 2,
                                [other, None]])
        row = {"processkey": p, "distributionkey": 1100 + p, "load_year": y,
               "distributionareacode": rng.choice(["TV", "ra", "LI ", None]),
               "distributionphase": rng.choice(["D7"] * 4 + ["d7", "D7 ", " D7", None, "D5"]),
               "distributionstatus": rng.choice(["+"] * 5 + ["+ ", "-", None]),
               "commissions": comms if rng.random() < 0.9 else None,
               "selectedprocesskeys": analogies}
        procs.append(row)
        if rng.random() < 0.2:
            procs.append(dict(row))
        for r in range(1, 4):
            works = [{"workkey": rng.randint(1, 3), "duration": rng.choice([30, 60, None])}
                     for _ in range(rng.choice([0, 1, 2, 3, 3]))]
            rr = {"processkey": p, "reportkey": 1, "reportrowkey": r,
                  "countryofuse": rng.choice(["SE", "se", "XX", None]),
                  "dateofuse": rng.choice([dt.datetime(2015, 3, 1), dt.datetime(1900, 1, 1), None]),
                  "selecttype": "TV", "distributionkey": 1100 + p, "localprodkey": 0,
                  "works": works if rng.random() < 0.9 else None,
                  "load_year": rng.choice(years)}
            rows.extend([rr] * rng.choice([1, 1, 2]))
        for _ in range(rng.choice([0, 2, 4])):
            deds.append({"processkey": p, "load_year": y,
                         "typeofright": rng.choice(["PR", "pr", "MR ", None]),
                         "deducttype": rng.choice([3, 4, 9, None]),
                         "deductamount": _money(rng)})
    for _ in range(120):
        p = rng.choice(keys * 9 + [99])
        line = {"distributionkey": 1100 + p, "processkey": p, "reportkey": 1,
                "reportrowkey": rng.choice([1, 2, 3] * 6 + [4]),
                "workkey": rng.choice([1, 2, 3] * 6 + [4]),
                "iceworkkey": rng.randint(1, 5), "iceipbasekey": rng.randint(1, 5),
                "typeofright": rng.choice(["PR", "pr", "MR ", None]),
                "selectiontype": "TV", "localprodkey": rng.choice([0, 7, None]),
                "amount": _money(rng), "deductamount": _money(rng, -5, 20),
                "load_year": year_of.get(p, 2017) if rng.random() < 0.85 else rng.choice(years)}
        lines.extend([line] * rng.choice([1, 1, 1, 2]))
        reserved.append({"distributionkey": 1100 + p, "processkey": p, "reportkey": 1,
                         "reportrowkey": line["reportrowkey"], "workkey": line["workkey"],
                         "approvedfordistribution": rng.randint(0, 9),
                         "settledtimestp": rng.choice([dt.datetime(1, 1, 1),
                                                       dt.datetime(1, 1, 1, 12),
                                                       dt.datetime(2018, 5, 1), None]),
                         "reservedamount": _money(rng), "load_year": line["load_year"]})
    return {"processes": procs, "report_rows": rows, "payout_lines": lines,
            "reserved_lines": reserved, "deductions": deds}


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_root(spark, request, tmp_path_factory):
    root = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    tables = random_inputs(request.param)
    for name in INPUT_SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("query,sql", [
    (loads.fact_payout, facts_sql.FACT_PAYOUT_SQL),
    (loads.fact_reservation, facts_sql.FACT_RESERVATION_SQL),
    (staging.stg_deduction_shares, staging_sql.STG_DEDUCTION_SHARES_SQL),
    (staging.stg_commission, staging_sql.STG_COMMISSION_SQL),
    (staging.stg_report_works, staging_sql.STG_REPORT_WORKS_SQL),
], ids=["fact_payout", "fact_reservation", "stg_deduction_shares", "stg_commission",
        "stg_report_works"])
def test_random_inputs_match_sql(spark, random_root, query, sql):
    n = assert_matches_sql(query(spark, random_root), random_root, sql)
    assert n > 0


def test_random_dropped_lines_match_sql(spark, random_root):
    from royalty_mart.sources.tables import Inputs
    i = Inputs(spark, random_root)
    dropped = quality.build_dropped_payout_lines(
        i.payout_lines, facts.staging_plans(i.processes, i.deductions, i.report_rows))
    assert_matches_sql(dropped, random_root, reports_sql.DROPPED_PAYOUT_LINES_SQL)
