"""Exact decimal arithmetic for commissions, deductions and shares.

Nothing is computed in floating point. Ratios are rounded half up to 10
places and money to 4 places; commission is rounded first and gross is
commission + net, so gross = commission + net holds exactly on every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from royalty_mart.functions.text import _c
from royalty_mart.schemas import MONEY, RATIO


def round_half_up(x: Column, scale: int, to_type) -> Column:
    """``x`` rounded half up (away from zero) to ``scale`` places, cast to ``to_type``."""
    return F.round(x, scale).cast(to_type)


def commission_factor(percent: Column | str) -> Column:
    """Gross-up factor ``p / (100 - p)`` rounded half up to 10 places.

    The divisor is widened first so that Spark keeps more than 10 decimals
    before the final rounding. ``p = 100`` divides by zero and fails the
    query under ANSI mode, as a full commission is a data error.
    """
    p = _c(percent).cast("decimal(7,2)")
    divisor = (F.lit(100).cast("decimal(7,2)") - p).cast("decimal(20,2)")
    return round_half_up(p / divisor, 10, RATIO)


def share_of(part: Column | str, total: Column | str) -> Column:
    """``part / total`` rounded half up to 10 places."""
    return round_half_up(_c(part) / _c(total), 10, RATIO)


def commission_on(net: Column | str, factor: Column | str) -> Column:
    """Commission recovered from a net amount: ``factor x net``, rounded to money."""
    return round_half_up(_c(factor) * _c(net), 4, MONEY)


def gross_from(net: Column | str, commission: Column | str) -> Column:
    """Gross amount: commission plus net."""
    return (_c(commission) + _c(net)).cast(MONEY)


def allocate(amount: Column | str, share: Column | str) -> Column:
    """Part of ``amount`` by ``share``, rounded to money; 0 when either is missing."""
    return F.coalesce(round_half_up(_c(amount) * _c(share), 4, MONEY),
                      F.lit(0).cast(MONEY))


def bucket_sum(amount: Column | str, cond: Column) -> Column:
    """Sum of ``amount`` over rows meeting ``cond``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(cond, _c(amount))), F.lit(0).cast("decimal(28,4)"))
