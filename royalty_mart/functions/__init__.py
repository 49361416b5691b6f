"""Column -> Column helpers used by the table builds."""

from royalty_mart.functions.text import (
    composite_key,
    concat_label,
    display_name,
    norm_code,
    register_name,
    whole_number_text,
    zero_pad,
)
from royalty_mart.functions.dates import (
    birth_date_from_id,
    date_from_number,
    date_of_use,
    death_date,
    duration_seconds,
    org_number,
    settled_date,
)
from royalty_mart.functions.money import (
    allocate,
    commission_factor,
    commission_on,
    gross_from,
    round_half_up,
    share_of,
)
from royalty_mart.functions.codes import decode_number_code, deceased_label, member_type_label

__all__ = [
    "composite_key", "concat_label", "display_name", "norm_code", "register_name",
    "whole_number_text", "zero_pad", "birth_date_from_id", "date_from_number",
    "date_of_use", "death_date", "duration_seconds", "org_number", "settled_date",
    "allocate", "commission_factor", "commission_on", "gross_from", "round_half_up",
    "share_of", "decode_number_code", "deceased_label", "member_type_label",
]
