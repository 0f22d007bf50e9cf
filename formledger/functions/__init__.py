"""Column expressions for cleaning raw filing text; all run inside Spark's codegen."""

from formledger.functions.dates import filing_date_text, parse_sec_date
from formledger.functions.numbers import finite_or_null, parse_number, sanitize_long
from formledger.functions.text import (
    blank_to_null,
    clean_text,
    digits_to_long,
    normalize_flag,
    strip_ws,
    upper_trim,
)

__all__ = [
    "blank_to_null",
    "clean_text",
    "digits_to_long",
    "filing_date_text",
    "finite_or_null",
    "normalize_flag",
    "parse_number",
    "parse_sec_date",
    "sanitize_long",
    "strip_ws",
    "upper_trim",
]
