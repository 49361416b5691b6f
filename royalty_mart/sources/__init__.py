"""Reading the mart's inputs and writing its tables."""

from royalty_mart.sources.tables import Inputs, read_input, scan_year
from royalty_mart.sources.store import (
    UniqueKeyViolation,
    append_rows,
    check_unique,
    replace_table,
    replace_year,
    write_clustered,
)

__all__ = [
    "Inputs",
    "read_input",
    "scan_year",
    "UniqueKeyViolation",
    "append_rows",
    "check_unique",
    "replace_table",
    "replace_year",
    "write_clustered",
]
