"""Small hand-built input tables for rule tests.

Rows are dicts; missing columns are NULL. Every value here is made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from royalty_mart.schemas import input_schema


def table(spark, name: str, rows: list[dict]):
    schema = input_schema(name)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def pct(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def process(key, year, *, phase="D7", status="+", area="TV", commissions=((20, 1),),
            analogies=None, dist=1101):
    return {
        "processkey": key, "distributionkey": dist, "distributionareacode": area,
        "distributioncodegroup": 10, "distributionphase": phase, "distributionstatus": status,
        "commissions": [None if c is None else {"commissionpercent": pct(c[0]), "commtype": c[1]}
                        for c in commissions] if commissions is not None else None,
        "selectedprocesskeys": list(analogies) if analogies is not None else None,
        "load_year": year,
    }


def report_row(process_key, year, *, report=1, row=1, works=((500, 120),), country="SE",
               used=dt.datetime(2016, 5, 1), selecttype="TV", prod=0, name="Prod",
               duration=100):
    return {
        "processkey": process_key, "reportkey": report, "reportrowkey": row,
        "countryofuse": country, "dateofuse": used, "selecttype": selecttype,
        "distributionkey": 1101, "localprodkey": prod, "productionname": name,
        "totalmusicduration": duration,
        "works": [{"workkey": w, "duration": d} for w, d in works] if works is not None else None,
        "load_year": year,
    }


def payout_line(process_key, year, *, amount=72, deduct=8, right="PR", report=1, row=1,
                work=500, holder=9, iceworkkey=42):
    return {
        "distributionkey": 1101, "processkey": process_key, "reportkey": report,
        "reportrowkey": row, "workkey": work, "iceworkkey": iceworkkey, "iceipbasekey": holder,
        "typeofright": right, "selectiontype": "TV", "localprodkey": 0,
        "amount": None if amount is None else money(amount),
        "deductamount": None if deduct is None else money(deduct),
        "shareprc": pct(50), "load_year": year,
    }


def deduction(process_key, year, dtype, amount, right="PR"):
    return {"processkey": process_key, "typeofright": right, "deducttype": dtype,
            "deductamount": money(amount), "load_year": year}
