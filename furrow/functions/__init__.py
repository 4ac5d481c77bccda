"""Column expressions: everything here is a built-in Spark expression, evaluated in codegen."""

from furrow.functions.numbers import (
    is_unreadable_number,
    to_float32,
    to_float32_thousands,
    to_int32,
)
from furrow.functions.records import content_digest, is_placeholder, short_digest
from furrow.functions.text import commodity_key, flag_code, is_blank, strip_blanks

__all__ = [
    "commodity_key",
    "content_digest",
    "flag_code",
    "is_blank",
    "is_placeholder",
    "is_unreadable_number",
    "short_digest",
    "strip_blanks",
    "to_float32",
    "to_float32_thousands",
    "to_int32",
]
