"""Checks around a load: slice counts before it, completeness and rejects after it, and the shape of
what it staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.profile import DEFAULT_PROFILE, FeedProfile
from furrow.sources.responses import element_count, if_ok

SLICE = ("commodity_desc", "year", "state_alpha")
TO_FETCH, OVERSIZE, UNCOUNTED = "fetch", "oversize", "uncounted"

# Panel columns: statistic and unit of the measure that each holds.
PANEL_MEASURES = {
    "area_planted": ("AREA PLANTED", "ACRES"),
    "area_harvested": ("AREA HARVESTED", "ACRES"),
    "production_bu": ("PRODUCTION", "BU"),
    "production_cwt": ("PRODUCTION", "CWT"),
    "production_usd": ("PRODUCTION", "$"),
    "yield_bu": ("YIELD", "BU / ACRE"),
    "yield_tons": ("YIELD", "TONS / ACRE"),
}
# What an annual survey total carries in its other fields.
ANNUAL_TOTAL = {
    "source_desc": "SURVEY",
    "reference_period_desc": "YEAR",
    "domain_desc": "TOTAL",
    "class_desc": "ALL CLASSES",
    "prodn_practice_desc": "ALL PRODUCTION PRACTICES",
    "util_practice_desc": "ALL UTILIZATION PRACTICES",
}


def counted_rows(status: str = "status", body: str = "body") -> Column:
    """The count in a reply of the count endpoint; NULL unless it is a JSON integer under 200."""
    reply = F.try_parse_json(F.col(body))
    is_integer = F.schema_of_variant(F.try_variant_get(reply, "$.count", "variant")) == "BIGINT"
    return F.when((F.col(status) == 200) & is_integer, F.try_variant_get(reply, "$.count", "bigint"))


def precheck(grid: DataFrame, counts: DataFrame, profile: FeedProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every slice of `grid` with its latest count and whether to fetch it."""
    usable = counts.where(F.col("state_alpha") == profile.state).withColumn("_n", counted_rows()).where("_n is not null")
    latest = usable.groupBy("commodity_desc", "year").agg(F.max(F.struct("counted_at", "count_id", "_n"))["_n"].alias("n_rows"))
    decision = F.when(F.col("n_rows").isNull(), UNCOUNTED).when(F.col("n_rows") >= profile.max_rows, OVERSIZE).otherwise(TO_FETCH)
    return grid.join(latest, ["commodity_desc", "year"], "left").select("commodity_desc", "year", "n_rows", decision.alias("decision"))


def completeness(responses: DataFrame, counts: DataFrame) -> DataFrame:
    """Per slice, the records its accepted response holds against the last count before it.

    Bodies are measured where they are read; only their sizes are shuffled.
    """
    sized = responses.select(*SLICE, "response_id", "fetched_at", if_ok(element_count()).cast("long").alias("n_received")).where("n_received is not null")
    accepted = sized.groupBy(*SLICE).agg(F.max(F.struct("fetched_at", "response_id", "n_received")).alias("r")).select(*SLICE, "r.*")
    counted = counts.withColumn("_n", counted_rows()).where("_n is not null").select(*SLICE, "counted_at", "count_id", "_n")
    before = (
        accepted.select(*SLICE, "fetched_at").join(counted, list(SLICE)).where(F.col("counted_at") <= F.col("fetched_at"))
        .groupBy(*SLICE).agg(F.max(F.struct("counted_at", "count_id", "_n"))["_n"].alias("n_counted"))
    )
    return accepted.join(before, list(SLICE), "left").select(*SLICE, "response_id", "n_counted", "n_received", (F.col("n_counted") - F.col("n_received")).alias("n_missing"))


def rejection_history(reports: DataFrame) -> DataFrame:
    """Every rejection of every slice, numbered load by load. Of a load that reported twice, only
    the later report counts."""
    last = reports.groupBy("load_id").agg(F.max("reported_at").alias("reported_at"))
    lines = reports.join(last, ["load_id", "reported_at"]).select("commodity_desc", "year", "load_id", "reported_at", "reason").distinct()
    in_order = Window.partitionBy("commodity_desc", "year").orderBy("reported_at", "load_id")
    return lines.withColumn("rejection_no", F.dense_rank().over(in_order).cast("int"))


def staging_skew(staged: DataFrame) -> DataFrame:
    """Rows and share of all rows, per commodity key and per slice of it."""
    slices = staged.groupBy("commodity_key", *SLICE).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = slices.groupBy("commodity_key").agg(F.sum("n_rows").alias("n_rows"))
    levels = keys.withColumn("level", F.lit("key")).unionByName(slices.withColumn("level", F.lit("slice")), allowMissingColumns=True)
    total = staged.agg(F.count(F.lit(1))).scalar()
    return levels.select("level", "commodity_key", *SLICE, "n_rows", (F.col("n_rows") / total).alias("share"))


def annual_measures(landing: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The annual survey totals with a value, and which of them each panel column takes."""
    wanted = F.col("value").isNotNull() & F.col("commodity_desc").isNotNull() & F.col("year").isNotNull()
    for field, value in ANNUAL_TOTAL.items():
        wanted &= F.col(field) == value
    is_measure = {name: (F.col("statisticcat_desc") == s) & (F.col("unit_desc") == u) for name, (s, u) in PANEL_MEASURES.items()}
    return landing.where(wanted), is_measure


def annual_panel(landing: DataFrame) -> DataFrame:
    """Area, production and yield of each commodity and year side by side, from annual survey totals;
    of repeated measures the one loaded last."""
    totals, is_measure = annual_measures(landing)
    latest = F.struct("load_time", "id", "value")
    columns = [F.max(F.when(hit, latest))["value"].alias(name) for name, hit in is_measure.items()]
    return totals.groupBy("commodity_desc", "year").agg(*columns).where(F.coalesce(*PANEL_MEASURES).isNotNull())
