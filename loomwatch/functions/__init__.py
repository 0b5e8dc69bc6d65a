"""Column expressions used throughout the jobs; all run inside the JVM."""

from loomwatch.functions.dates import (
    days_between,
    day_label,
    parse_day,
    parse_register_date,
    to_ntz,
)
from loomwatch.functions.text import (
    blank_to_null,
    csv_fields,
    is_blank,
    strip_spaces,
    title_case,
)

__all__ = [
    "blank_to_null",
    "csv_fields",
    "day_label",
    "days_between",
    "is_blank",
    "parse_day",
    "parse_register_date",
    "strip_spaces",
    "title_case",
    "to_ntz",
]
