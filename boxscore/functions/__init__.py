"""Column-level helpers (built-in Spark expressions only)."""

from boxscore.functions.columns import (
    DECIMAL_TEXT,
    date_to_key,
    full_name,
    is_one,
    key_to_date,
    nan_to_null,
    text_to_int_or_zero,
    text_to_number,
)

__all__ = [
    "DECIMAL_TEXT",
    "date_to_key",
    "full_name",
    "is_one",
    "key_to_date",
    "nan_to_null",
    "text_to_int_or_zero",
    "text_to_number",
]
