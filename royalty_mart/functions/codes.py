"""Decoding member-register codes into printed labels.

Codes are text in the register but compare as whole numbers: surrounding
blanks are ignored, a blank code counts as 0, NULL stays NULL, and text that
is not a number fails the load. A known code prints as ``n - label``; an
unknown one prints a fallback that quotes the code as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from royalty_mart.functions.text import _c, whole_number_text

# Member types kept in the profile, with their labels (code as stored).
MEMBER_TYPES = {
    "01": "Upphovsperson",
    "02": "Förlag",
    "03": "Fysisk person",
    "04": "Juridisk person",
    "07": "Direktlicensgivare",
}
PERSON_TYPES = ("01", "03")
ORGANISATION_TYPES = ("02", "04", "07")

# Member status, closure, gender and yes/no labels by whole-number code.
STATUS_LABELS = {0: "Registrerad", 1: "Ansluten", 9: "Inaktiv"}
CLOSURE_LABELS = {0: "Ej påbörjat avslut", 1: "Påbörjat avslut", 2: "Ärende skapat",
                  3: "Slutfört"}
GENDER_LABELS = {0: "Okänd", 1: "Kvinna", 2: "Man"}
YES_NO_LABELS = {0: "Nej", 1: "Ja"}

UNKNOWN_STATUS = "Okänd status"
UNKNOWN_VALUE = "Okänt värde"
NOT_DECEASED = "Ej avliden/upphört"
DECEASED = "Avliden/upphört"


def decode_number_code(code: Column | str, labels: dict[int, str], unknown: str) -> Column:
    """``n - label`` for a known code, ``unknown (code)`` otherwise, NULL for NULL."""
    raw = _c(code)
    n = whole_number_text(raw)
    expr = None
    for value, label in labels.items():
        text = F.lit(f"{value} - {label}")
        expr = F.when(n == value, text) if expr is None else expr.when(n == value, text)
    fallback = F.concat(F.lit(f"{unknown} ("), raw, F.lit(")"))
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def member_type_label(mdmdty: Column | str) -> Column:
    """``1 - Upphovsperson`` etc.; NULL for types outside the profile."""
    t = _c(mdmdty)
    expr = None
    for code, label in MEMBER_TYPES.items():
        text = F.lit(f"{int(code)} - {label}")
        expr = F.when(t == code, text) if expr is None else expr.when(t == code, text)
    return expr


def deceased_label(end_date: Column | str) -> Column:
    """Only an end date of 0 means alive or active; NULL reads as deceased."""
    return F.when(_c(end_date) == 0, F.lit(NOT_DECEASED)).otherwise(F.lit(DECEASED))
