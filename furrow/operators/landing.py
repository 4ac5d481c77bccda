"""Checks and merges of landing snapshots, keyed by `id`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import commodity_key
from furrow.functions.records import content_digest
from furrow.operators.joins import with_membership
from furrow.profile import DEFAULT_PROFILE, FeedProfile
from furrow.schema import LANDING_COLUMNS

# The rules a published landing table must meet, in report order.
CHECKS = (
    "id_null", "id_repeated", "not_national", "before_2015",
    "excluded_commodity", "value_nan", "cv_negative",
)


# Old rows that one task sorts in a merge; with 40 columns, some 700 bytes each.
MERGE_ROWS = 250_000


class LandingIntegrityError(RuntimeError):
    """A landing table breaks at least one of the load's guarantees."""


def integrity_report(
    landing: DataFrame,
    exclusions: DataFrame | Sequence[str],
    profile: FeedProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """One row per check with the number of landing rows breaking it (all checks listed).

    Six checks are one pass of conditional counts; the repeated-id check counts ids, then
    sums the counts of ids seen more than once.
    """
    flagged = with_membership(landing, commodity_key("commodity_desc"), exclusions, "_excluded", "commodity_key")
    row_checks = flagged.agg(
        F.count(F.when(F.col("id").isNull(), True)).alias("id_null"),
        F.count(
            F.when(F.col("state_alpha").isNull() | (F.col("state_alpha") != profile.state), True)
        ).alias("not_national"),
        F.count(
            F.when(F.col("year").isNull() | (F.col("year") < profile.start_year), True)
        ).alias("before_2015"),
        F.count(F.when(F.col("_excluded"), True)).alias("excluded_commodity"),
        F.count(F.when(F.isnan("value"), True)).alias("value_nan"),
        F.count(F.when(F.col("cv_percentage") < 0, True)).alias("cv_negative"),
    )
    repeated = (
        landing.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_violations"))
        .select(F.lit("id_repeated").alias("check"), "n_violations")
    )
    per_row = row_checks.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_violations"))
                    for c in CHECKS
                    if c != "id_repeated"
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    return per_row.unionByName(repeated)


def assert_integrity(report: DataFrame) -> DataFrame:
    """Raise `LandingIntegrityError` when any check counts a violation; return the report."""
    bad = report.where(F.col("n_violations") > 0).collect()  # at most len(CHECKS) rows
    if bad:
        summary = ", ".join(f"{r['check']}={r['n_violations']}" for r in bad)
        raise LandingIntegrityError(f"landing table breaks its guarantees: {summary}")
    return report


def _row_digest(df: DataFrame) -> DataFrame:
    """(id, digest of the other 39 columns): NULL equals NULL, floats compared as 32-bit values."""
    others = [c for c in LANDING_COLUMNS if c != "id"]
    return df.select("id", content_digest(others).alias("_digest"))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id in either snapshot: 'added', 'removed', 'changed' or 'unchanged'.

    Each side is reduced to (id, content digest) before the join, so the shuffle moves two
    short strings per row instead of 40 columns.
    """
    o = _row_digest(old).select(F.col("id").alias("_oid"), F.col("_digest").alias("_od"))
    n = _row_digest(new).select(F.col("id").alias("_nid"), F.col("_digest").alias("_nd"))
    j = o.join(n, F.col("_oid") == F.col("_nid"), "full_outer")
    change = (
        F.when(F.col("_oid").isNull(), "added")
        .when(F.col("_nid").isNull(), "removed")
        .when(F.col("_od") == F.col("_nd"), "unchanged")
        .otherwise("changed")
    )
    return j.select(F.coalesce("_nid", "_oid").alias("id"), change.alias("change"))


def upsert_by_id(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every new row, plus every old row whose id has no new row; rows are never mixed.

    Idempotent: merging the same new rows into the result again gives the same table. A table too large
    for the session's number of shuffle partitions is merged in more, so that a task's share stays the same.
    """
    new_ids = new.select(F.col("id").alias("_new_id"))
    n_parts = -(-old.count() // MERGE_ROWS)
    if n_parts > int(old.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        old, new_ids = old.repartition(n_parts, "id"), new_ids.repartition(n_parts, "_new_id")
    kept_old = old.join(new_ids, F.col("id") == F.col("_new_id"), "left_anti")
    return new.select(*LANDING_COLUMNS).unionByName(kept_old.select(*LANDING_COLUMNS))


def replace_slices(old: DataFrame, new: DataFrame, fetched: DataFrame) -> DataFrame:
    """Every new row, plus every old row that neither belongs to a slice of `fetched`
    (commodity_desc, year) nor shares its id with a new row.

    A fetched slice without new rows loses its old ones. Old rows without a commodity or year belong
    to no slice. Idempotent, as `upsert_by_id` is.
    """
    slices = fetched.select(F.col("commodity_desc").alias("_of_commodity"), F.col("year").alias("_of_year"))
    same_slice = (F.col("commodity_desc") == F.col("_of_commodity")) & (F.col("year") == F.col("_of_year"))
    return upsert_by_id(old.join(slices, same_slice, "left_anti"), new)
