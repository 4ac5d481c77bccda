"""Published totals against the sum of their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.records import content_digest

# What names a figure: rows that agree in all of these are revisions of one figure.
FIGURE = (
    "short_desc", "source_desc", "prodn_practice_desc", "util_practice_desc", "reference_period_desc",
    "year", "agg_level_desc", "location_desc", "domain_desc", "domaincat_desc",
)
# Units whose figures can be added up; yields, prices and percentages can't.
ADDITIVE_UNITS = ("ACRES", "BU", "CWT", "HEAD", "OPERATIONS", "$")
AREA, DOMAIN = ("agg_level_desc", "location_desc"), ("domain_desc", "domaincat_desc")


def latest_figures(rows: DataFrame) -> DataFrame:
    """The latest revision (by load_time, then id) of each figure with a finite value in an additive
    unit, with its `id` and `value`."""
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    counted = rows.where(finite & F.col("year").isNotNull() & F.col("unit_desc").isin(*ADDITIVE_UNITS))
    last = F.max(F.struct(F.col("load_time").isNotNull(), "load_time", "id", "value")).alias("_last")
    return counted.groupBy(*FIGURE).agg(last).select(*FIGURE, "_last.id", "_last.value")


def _role(plays: Column, across: tuple[str, str], part_of: Column) -> Column:
    """A figure's place in a breakdown: the digest shared by a total and its parts, and the breakdown
    that it is a part of (NULL for the total)."""
    shared = content_digest([c for c in FIGURE if c not in across])
    return F.when(plays, F.struct(F.lit(across[0]).alias("across"), shared.alias("shared"), part_of.alias("breakdown")))


def totals_against_parts(rows: DataFrame) -> DataFrame:
    """Per total and breakdown with at least one part: the parts' number, sum and share of the total.

    A national figure is broken down by state (breakdown 'STATE'), and a figure over all domains by
    each other domain, such as farm size, whose name is the breakdown. Parts are added up before
    they meet their total, so a total with very many parts costs one row.
    """
    level, domain, total = F.col("agg_level_desc"), F.col("domain_desc"), F.lit(None).cast("string")
    roles = F.array_compact(F.array(
        _role(level == "NATIONAL", AREA, total), _role(level == "STATE", AREA, F.lit("STATE")),
        _role(domain == "TOTAL", DOMAIN, total), _role(domain != "TOTAL", DOMAIN, domain),
    ))
    placed = latest_figures(rows).select("id", "value", F.explode(roles).alias("_role")).select("id", "value", "_role.*")
    parts = placed.where("breakdown is not null").groupBy("across", "shared", "breakdown").agg(
        F.count(F.lit(1)).alias("n_parts"), F.sum(F.col("value").cast("double")).alias("parts_sum")
    )
    compared = placed.where("breakdown is null").drop("breakdown").join(parts, ["across", "shared"])
    share = F.when(F.col("value") != 0, F.col("parts_sum") / F.col("value").cast("double"))
    return compared.select("id", "breakdown", "value", "n_parts", "parts_sum", share.alias("parts_share"))
