"""Coverage per commodity and year, kept up to date from what a new snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("commodity_desc", "year")
# The stored table is finer than the coverage: with rows per statistic it can tell when the last row
# of a statistic has gone.
STORED = (*PAIR, "short_desc")


def stored_coverage(landing: DataFrame) -> DataFrame:
    """Rows and rows with a value per commodity, year and statistic: the table to keep."""
    return landing.groupBy(*STORED).agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_with_value"))


def coverage_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a new snapshot adds to and takes from the stored table, one row per side of a changed row.

    `sign` is 1 for the new side and -1 for the old one; `moved` is true unless the row stays within its
    commodity and year. Rows that count alike in both snapshots are left out. `id` must be unique.
    """
    def side(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.struct(*STORED, F.col("value").isNotNull().alias("has_value")).alias("row"))

    both = side(old).withColumnRenamed("row", "old").join(side(new).withColumnRenamed("row", "new"), "id", "full_outer")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    stays = F.col("old").isNotNull() & F.col("new").isNotNull()
    for c in PAIR:
        stays &= F.col("old")[c].eqNullSafe(F.col("new")[c])
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    return changed.select((~stays).alias("moved"), F.explode(sides).alias("s")).select("moved", "s.sign", "s.row.*").where("has_value is not null")


def update_coverage(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table after `changes`; statistics without rows left are gone."""
    deltas = changes.select(*STORED, F.col("sign").alias("n_rows"), F.when(F.col("has_value"), F.col("sign")).otherwise(0).alias("n_with_value"))
    summed = stored.unionByName(deltas).groupBy(*STORED).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_with_value").alias("n_with_value"))
    return summed.where("n_rows > 0")


def coverage_report(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Coverage of each commodity and year before and after an update, with the rows it gained and lost."""
    now = after.select(*PAIR, "n_rows", "n_with_value", F.col("short_desc").isNotNull().cast("int").alias("n_series"))
    then = before.select(*PAIR, F.col("n_rows").alias("n_rows_before"))
    moved = changes.where("moved").select(*PAIR, (F.col("sign") > 0).cast("int").alias("n_added"), (F.col("sign") < 0).cast("int").alias("n_removed"))
    everything = now.unionByName(then, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
    columns = ("n_rows", "n_with_value", "n_series", "n_rows_before", "n_added", "n_removed")
    return everything.groupBy(*PAIR).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])
