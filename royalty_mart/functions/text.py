"""Text columns: labels, display names, codes and keys.

All of these are plain Column expressions, so they run inside whole-stage
codegen. String ``+`` semantics are kept: a NULL part makes the whole NULL,
which is why ``concat`` is used and never ``concat_ws`` (which skips NULLs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_label(desc: Column | str, key: Column | str) -> Column:
    """``desc (key)``; NULL when either part is NULL."""
    return F.concat(_c(desc), F.lit(" ("), _c(key).cast("string"), F.lit(")"))


def composite_key(system: Column | str, number: Column | str) -> Column:
    """``system-number`` key, NULL when either part is NULL."""
    return F.concat(_c(system), F.lit("-"), _c(number).cast("string"))


def norm_code(c: Column | str) -> Column:
    """A code compared as the source system does: trailing blanks dropped, upper case."""
    return F.upper(F.rtrim(_c(c)))


def display_name(first: Column | str, last: Column | str) -> Column:
    """``first last`` with leading blanks removed from each part and the whole.

    A missing first name is read as empty; a missing last name gives NULL.
    """
    return F.ltrim(F.concat(F.ltrim(F.coalesce(_c(first), F.lit(""))), F.lit(" "),
                            F.ltrim(_c(last))))


def register_name(last: Column | str, first: Column | str, is_organisation: Column) -> Column:
    """``last, first`` as the member register prints it.

    The first part is left off when it is NULL or, for organisations, equal
    to the last part. A NULL last part gives NULL.
    """
    last_c, first_c = _c(last), _c(first)
    drop_first = first_c.isNull() | (is_organisation & (first_c == last_c))
    return F.when(last_c.isNull(), F.lit(None).cast("string")).when(
        drop_first, last_c).otherwise(F.concat(last_c, F.lit(", "), first_c))


def zero_pad(n: Column | str, width: int = 9) -> Column:
    """Number as text left-padded with zeros to ``width``.

    Values that need more than ``width`` digits give NULL instead of being
    truncated, so they can never match a padded reference by accident.
    """
    s = _c(n).cast("string")
    return F.when(F.length(s) <= width, F.lpad(s, width, "0"))


def whole_number_text(c: Column | str) -> Column:
    """Text read as a whole number: surrounding blanks ignored, blank is 0.

    Anything else that is not a number makes the query fail (ANSI cast).
    """
    t = F.trim(_c(c))
    return F.when(t == "", F.lit(0).cast("bigint")).otherwise(t.cast("bigint"))


def is_digits(c: Column | str) -> Column:
    """True when the text is non-empty and made only of ASCII digits."""
    return _c(c).rlike("^[0-9]+$")
