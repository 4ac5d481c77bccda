"""Whole-record expressions: placeholder test and content digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.schema import OBSERVATION_FIELDS


def is_placeholder(fields: Sequence[str] = OBSERVATION_FIELDS) -> Column:
    """True when every observation field is NULL: the empty row that opens a staging collection."""
    return F.coalesce(*[F.col(f) for f in fields]).isNull()


def content_digest(columns: Sequence[str]) -> Column:
    """SHA-256 (hex) of the columns' values; NULL and empty text give different digests.

    The values are encoded as a JSON array, which keeps NULL apart from '' and cannot be
    confused by separators inside the text.
    """
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)


def short_digest(*parts: Column) -> Column:
    """24 lower-case hex digits derived from the parts (the first 96 bits of their SHA-256)."""
    return F.substring(F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256), 1, 24)
