"""Text expressions: commodity keys, blank stripping and flag codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.profile import KEY_STRIP_CHARS

# ASCII whitespace removed around numbers before they are read.
ASCII_BLANKS = " \t\n\r\f\v"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def commodity_key(name: str | Column) -> Column:
    """The staging partition of a commodity: its name without spaces, commas, '&', '(' and ')'.

    Case, hyphens and every other character are kept, so 'HAY & HAYLAGE' gives 'HAYHAYLAGE'
    and 'PEAS, DRY' and 'PEAS (DRY)' share the key 'PEASDRY'.
    """
    return F.translate(_col(name), KEY_STRIP_CHARS, "")


def strip_blanks(c: str | Column) -> Column:
    """The text without leading and trailing ASCII whitespace."""
    return F.btrim(_col(c), F.lit(ASCII_BLANKS))


def is_blank(c: str | Column) -> Column:
    """True for non-NULL text that is empty or only spaces; NULL stays NULL-safe false."""
    col = _col(c)
    return col.isNotNull() & (F.btrim(col, F.lit(" ")) == F.lit(""))


def flag_code(c: str | Column) -> Column:
    """The code in a flagged measure: text after the first '(' up to the next ')' or the end,
    without surrounding blanks ('   (D)' gives 'D', '5 (est)' gives 'est', '(D' gives 'D').
    NULL when the text holds no '('.
    """
    col = _col(c)
    return F.when(
        F.instr(col, "(") > 0,
        strip_blanks(F.regexp_extract(col, r"\(([^)]*)", 1)),
    )
