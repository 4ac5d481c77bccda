"""Rows invented for tests, and their comparison in any order."""

from collections import Counter

from furrow.schema import LANDING_COLUMNS, LANDING_SCHEMA


def landing(spark, rows):
    """Landing rows with the given fields and NULL elsewhere."""
    return spark.createDataFrame([tuple(r.get(c) for c in LANDING_COLUMNS) for r in rows], LANDING_SCHEMA)


def same(got, want):
    assert Counter(map(str, map(tuple, got.collect()))) == Counter(map(str, want))
