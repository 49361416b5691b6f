"""Date columns: placeholders, numeric dates, identity numbers, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from royalty_mart.functions.text import _c

# Placeholder values the source systems use instead of NULL.
NOT_SETTLED = "0001-01-01 00:00:00"             # reservation never settled
NO_DEATH_DATE = "1899-12-30"                    # holder without a death date
FIRST_REAL_USE_YEAR = 1990                      # earlier dates of use are placeholders


def date_of_use(ts: Column | str) -> Column:
    """Date of a use; dates before 1990 are placeholders and become NULL."""
    d = F.to_date(_c(ts))
    return F.when(F.year(d) >= FIRST_REAL_USE_YEAR, d)


def settled_date(ts: Column | str) -> Column:
    """Date of a settlement; exactly ``0001-01-01 00:00:00`` means not settled."""
    t = _c(ts)
    return F.when(t != F.lit(NOT_SETTLED).cast("timestamp_ntz"), F.to_date(t))


def death_date(ts: Column | str) -> Column:
    """Date of death; the 1899-12-30 placeholder becomes NULL."""
    d = F.to_date(_c(ts))
    return F.when(d != F.lit(NO_DEATH_DATE).cast("date"), d)


def date_from_number(n: Column | str) -> Column:
    """``yyyyMMdd`` number to date; an invalid date makes the query fail."""
    return F.to_date(_c(n).cast("string"), "yyyyMMdd")


def birth_date_from_id(id_number: Column | str) -> Column:
    """Birth date from the first eight digits of a personal identity number.

    0 and NULL give NULL.
    """
    i = _c(id_number)
    return F.when(i != 0, F.to_date(F.substring(i.cast("string"), 1, 8), "yyyyMMdd"))


def org_number(id_number: Column | str) -> Column:
    """Organisation number printed ``NNNNNN-NNNN`` (10 digits) or ``NNNNNNNN-NNNN``.

    Digits are those of the number without leading zeros; missing digits are
    empty, so 0 prints as ``0-``.
    """
    i = _c(id_number)
    s = i.cast("string")
    short = F.concat(F.substring(s, 1, 6), F.lit("-"), F.substring(s, 7, 4))
    long = F.concat(F.substring(s, 1, 8), F.lit("-"), F.substring(s, 9, 4))
    return F.when(i.isNull(), F.lit(None).cast("string")).when(
        i <= F.lit(9999999999), short).otherwise(long)


def duration_seconds(hms: Column | str) -> Column:
    """``HH:MM:SS`` text to seconds, read by position; ``''`` is 0.

    Anything but digits at those positions makes the query fail.
    """
    s = _c(hms)

    def part(at: int) -> Column:
        two = F.substring(s, at, 2)
        wrong = F.raise_error(F.concat(F.lit("not a duration: "), s)).cast("int")
        return F.when(two.rlike("^[0-9]{2}$") | two.isNull(), two.cast("int")).otherwise(wrong)

    return F.when(s == "", F.lit(0)).otherwise(
        part(1) * 3600 + part(4) * 60 + part(7))


def is_valid_yyyymmdd(n: Column | str) -> Column:
    """True when the number is a real calendar date written ``yyyyMMdd``."""
    return F.try_to_date(F.lpad(_c(n).cast("string"), 8, "0"), "yyyyMMdd").isNotNull() & (
        F.length(_c(n).cast("string")) == 8)


def quarter_align(d: Column | str, event_date: Column | str, applies: Column) -> Column:
    """Raise a date to the event's anchor in the first month of the event's quarter.

    The anchor keeps the event's day of month (an event on 15 June anchors at
    15 April); only rows where ``applies`` hold are raised, and only when
    they fall before the anchor. A NULL date stays NULL. An anchor that does
    not exist (31 May -> 31 April) fails the query under ANSI mode.
    """
    ev = _c(event_date)
    anchor = F.make_date(F.year(ev), (F.quarter(ev) - 1) * 3 + 1, F.dayofmonth(ev))
    day = _c(d)
    return F.when(applies & (day < anchor), anchor).otherwise(day)
