"""Column expressions shared by the parsers and jobs. All run inside the JVM."""

from tidemark.functions.fields import (
    field,
    int_text,
    split_fields,
    strict_int,
    strict_long,
    trim_spaces,
)
from tidemark.functions.slots import bitmap_slot
from tidemark.functions.timefmt import parse_utc, seconds_ts, utc_text

__all__ = [
    "bitmap_slot",
    "field",
    "int_text",
    "parse_utc",
    "seconds_ts",
    "split_fields",
    "strict_int",
    "strict_long",
    "trim_spaces",
    "utc_text",
]
