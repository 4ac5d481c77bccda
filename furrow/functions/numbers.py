"""Reading measures and integers from text.

The service sends every value as text. These expressions read it the same way on every Spark
version and whatever `spark.sql.ansi.enabled` says: a text that is not a number becomes NULL
instead of failing the job, and forms Java would accept but the feed does not mean
('1d', '0x10', '1_000') are rejected by a pattern before any cast runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.text import _col, strip_blanks

# Decimal number: sign, digits with optional fraction ('3.' too) or a bare fraction, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity in any case, signed or not.
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"
# Number with thousands separators: 1 to 3 digits, then groups of a comma and 3 digits.
THOUSANDS_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
# Integer text; the fraction after the point is dropped.
INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def to_float32(c: str | Column, thousands: bool = False) -> Column:
    """Measure text as the nearest 32-bit float, or NULL.

    Accepts surrounding ASCII blanks, a sign, digits with an optional fraction, an exponent and
    Infinity/inf. NaN, empty text, thousands commas, full-width digits and other text give NULL.
    With `thousands=True`, '1,234,567' reads as 1234567 (commas only in groups of three).
    """
    text = strip_blanks(c)
    number = F.when(
        text.rlike(DECIMAL_PATTERN) | text.rlike(INFINITY_PATTERN),
        text.try_cast("float"),
    )
    if thousands:
        number = number.when(
            text.rlike(THOUSANDS_PATTERN),
            F.regexp_replace(text, ",", "").try_cast("float"),
        )
    return number


def to_float32_thousands(c: str | Column) -> Column:
    """`to_float32` that also reads thousands separators."""
    return to_float32(c, thousands=True)


def to_int32(c: str | Column) -> Column:
    """Integer text as a 32-bit integer, fraction dropped ('2020.7' gives 2020, '00501' gives 501).

    Other text, or a number outside the 32-bit range, gives NULL.
    """
    digits = F.regexp_extract(strip_blanks(c), INTEGER_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def is_unreadable_number(c: str | Column, reader=to_float32) -> Column:
    """True when the text carries something (non-blank, not NaN) that `reader` cannot read."""
    col = _col(c)
    text = strip_blanks(col)
    return (
        col.isNotNull()
        & (text != F.lit(""))
        & (F.lower(text) != F.lit("nan"))
        & reader(col).isNull()
    )


def plain_decimal(c: str | Column) -> Column:
    """A number's text without an exponent: '1.5E7' gives '15000000', '-1.0E-7' gives '-0.0000001'.

    Text of any other form stays as it is.
    """
    text = _col(c)
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5))
    digits = F.concat(first, F.when(rest == "0", "").otherwise(rest))
    shift = exponent.try_cast("int")
    # Zeros on both sides, so that the point can go between any two digits.
    whole = F.rpad(digits, F.greatest(F.length(digits), shift + 1), "0")
    number = (
        F.when(shift < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits))
        .when(F.length(whole) == shift + 1, whole)
        .otherwise(F.concat(F.substr(whole, F.lit(1), shift + 1), F.lit("."), F.substr(whole, shift + 2)))
    )
    return F.when(shift.isNull(), text).otherwise(F.concat(sign, number))
