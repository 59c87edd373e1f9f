"""Column expressions shared by the catalogue jobs. All are native Spark expressions (no Python UDFs)."""

from filmlake.functions.text import (
    WHITESPACE,
    first_json_string,
    first_token,
    safe_int,
    split_list,
    strip_ws,
)
from filmlake.functions.dates import MONTHS, assemble_date, month_number

__all__ = [
    "WHITESPACE",
    "MONTHS",
    "assemble_date",
    "first_json_string",
    "first_token",
    "month_number",
    "safe_int",
    "split_list",
    "strip_ws",
]
