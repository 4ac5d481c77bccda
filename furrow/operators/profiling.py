"""Profiles of the staging table: value lists, missing values, codes, duplicates, partitions.

All of these are single-pass aggregations with map-side partial aggregation, so a hot commodity
or a common value only adds to a partial count in each task and is never gathered in one place.
Per-field profiles aggregate all fields in one pass and unpivot the one-row result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import commodity_key, flag_code, is_blank, is_placeholder
from furrow.functions.records import content_digest
from furrow.operators.cleaning import MEASURE_FIELDS, listed_exclusions
from furrow.operators.joins import with_membership
from furrow.schema import DOC_ID, OBSERVATION_FIELDS, PARTITION_KEY


def check_field(field: str) -> str:
    """`field` if it is one of the 39 observation fields; ValueError otherwise."""
    if field not in OBSERVATION_FIELDS:
        raise ValueError(f"unknown field {field!r}; expected one of the 39 observation fields")
    return field


def _unpivot(one_row: DataFrame, per_field: dict[str, list[str]], names: list[str]) -> DataFrame:
    """Turn a one-row frame of per-field columns into one row per field."""
    structs = [
        F.struct(F.lit(field).alias("field"), *[F.col(c).alias(n) for c, n in zip(cols, names)])
        for field, cols in per_field.items()
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("_f")).select("_f.*")


def distinct_values(staged: DataFrame, field: str = "commodity_desc") -> DataFrame:
    """Each distinct non-NULL value of one observation field with its row count."""
    check_field(field)
    return (
        staged.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def approx_distinct_values(staged: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct non-NULL values of every observation field.

    The fields are unpivoted to (field, value) pairs inside each task and one HyperLogLog
    sketch (Apache DataSketches, 2^`lg_config_k` buckets, about 1.6% error at 12) is kept per
    field. The sketch stores exact hashes until it holds a few hundred values, so small domains
    are counted exactly. Sketches merge across tasks, so a common value or a hot field costs
    nothing extra. Each value gets a one-character prefix because the sketch ignores empty
    text, which is a value here.
    """
    pairs = staged.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in OBSERVATION_FIELDS])
        ).alias("_p")
    ).select("_p.field", F.concat(F.lit("v"), F.col("_p.value")).alias("value"))
    # One pair without a value per field, so that an empty table has all fields too.
    every_field = staged.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OBSERVATION_FIELDS))).alias("field"), F.lit(None).cast("string").alias("value"))
    return pairs.unionByName(every_field).groupBy("field").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k)).cast("long").alias("approx_distinct")
    )


def frequent_field_values(staged: DataFrame, min_share: float = 0.01, tracked: int = 4096) -> DataFrame:
    """The frequent values of every observation field, over non-placeholder rows: `field`, `value`
    and `approx_rows`.

    One frequent-items sketch per field counts in every task and merges; it holds at most a few times
    `tracked` values, whatever the number of rows or of distinct values. With the defaults a count is off
    by less than 0.1% of the rows. Listed are values with an estimate of three quarters of `min_share`
    or more: every value that `min_share` of the rows hold, and none that fewer than half as many hold.
    Empty text is a value, NULL is not.
    """
    pairs = staged.where(~is_placeholder()).select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in OBSERVATION_FIELDS])).alias("_p")
    ).select("_p.*")
    # So many values at most can reach the estimate.
    top = F.expr(f"approx_top_k(value, {int(2 / min_share)}, {tracked})")
    found = pairs.groupBy("field").agg(F.count(F.lit(1)).alias("_n"), top.alias("_top"))
    return (
        found.select("field", "_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.item").isNotNull() & (F.col("_t.count") >= F.col("_n") * (0.75 * min_share)))
        .select("field", F.col("_t.item").alias("value"), F.col("_t.count").alias("approx_rows"))
    )


def field_null_profile(staged: DataFrame) -> DataFrame:
    """Per observation field, over non-placeholder rows: rows, NULLs and blank texts."""
    rows = staged.where(~is_placeholder())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(OBSERVATION_FIELDS):
        aggs.append(F.count(F.when(F.col(f).isNull(), True)).alias(f"_n{i}"))
        aggs.append(F.count(F.when(is_blank(f), True)).alias(f"_b{i}"))
    one = rows.agg(*aggs)
    per_field = {f: ["_rows", f"_n{i}", f"_b{i}"] for i, f in enumerate(OBSERVATION_FIELDS)}
    out = _unpivot(one, per_field, ["n_rows", "n_null", "n_blank"])
    return out.select(
        "field",
        F.col("n_rows").cast("long"),
        F.col("n_null").cast("long"),
        F.col("n_blank").cast("long"),
    )


def flag_code_counts(staged: DataFrame) -> DataFrame:
    """Counts of parenthesised codes in the two measures, per commodity name and measure."""
    pairs = staged.select(
        "commodity_desc",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("text")) for m in MEASURE_FIELDS]
            )
        ).alias("m"),
    ).select("commodity_desc", "m.measure", "m.text")
    return (
        pairs.where(F.col("text").contains("("))
        .groupBy("commodity_desc", "measure", flag_code("text").alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def list_partitions(staged: DataFrame) -> DataFrame:
    """Each commodity key present in staging with its record and placeholder counts."""
    ph = is_placeholder()
    return staged.groupBy(PARTITION_KEY).agg(
        F.count(F.when(~ph, True)).alias("n_rows"),
        F.count(F.when(ph, True)).alias("n_placeholders"),
    )


def exclusion_impact(staged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per excluded key: how often it is listed, and the staged rows and names it removes."""
    listed = exclusions.groupBy("commodity_key").agg(F.count(F.lit(1)).cast("int").alias("list_entries"))
    # Distinct names per key in two partial-aggregated steps instead of one COUNT(DISTINCT).
    hit = (
        staged.where(~is_placeholder())
        .join(listed.select(F.col("commodity_key").alias("_listed")), F.col(PARTITION_KEY) == F.col("_listed"), "left_semi")
        .groupBy(PARTITION_KEY, "commodity_desc")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col(PARTITION_KEY).alias("_key"))
        .agg(F.sum("_n").alias("n_rows"), F.count("commodity_desc").alias("n_names"))
    )
    return (
        listed.join(hit, listed["commodity_key"] == hit["_key"], "left")
        .select(
            "commodity_key",
            "list_entries",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"),
        )
    )


def duplicate_record_groups(staged: DataFrame) -> DataFrame:
    """Groups of two or more non-placeholder rows equal in all 39 fields and the key.

    Rows are grouped on a SHA-256 digest of their content, so the shuffle carries a 64-character
    digest per row instead of 40 text columns.
    """
    content = [*OBSERVATION_FIELDS, PARTITION_KEY]
    return (
        staged.where(~is_placeholder())
        .select(DOC_ID, "commodity_desc", content_digest(content).alias("_digest"))
        .groupBy("_digest")
        .agg(
            F.min(DOC_ID).alias("first_id"),
            F.first("commodity_desc").alias("commodity_desc"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_id", "commodity_desc", "n_rows")
    )


def commodity_key_map(names: Sequence[DataFrame], exclusions: DataFrame | Sequence[str] | None) -> DataFrame:
    """Every distinct commodity name with its key, whether the key is excluded, and how many
    names share that key. `names` are frames with a `commodity_desc` column."""
    distinct = None
    for df in names:
        part = df.where(F.col("commodity_desc").isNotNull()).select("commodity_desc").distinct()
        distinct = part if distinct is None else distinct.unionByName(part)
    mapped = distinct.distinct().select("commodity_desc", commodity_key("commodity_desc").alias("commodity_key"))
    mapped = with_membership(mapped, F.col("commodity_key"), listed_exclusions(exclusions), "excluded", "commodity_key")
    sharing = mapped.groupBy(F.col("commodity_key").alias("_key")).agg(
        F.count(F.lit(1)).cast("int").alias("names_sharing_key")
    )
    return mapped.join(sharing, mapped["commodity_key"] == sharing["_key"], "inner").select(
        "commodity_desc",
        "commodity_key",
        "excluded",
        "names_sharing_key",
    )


def commodity_year_coverage(landing: DataFrame) -> DataFrame:
    """Per commodity name and year: rows, rows with a value and distinct statistics."""
    per_series = landing.groupBy("commodity_desc", "year", "short_desc").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_values")
    )
    return per_series.groupBy("commodity_desc", "year").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_values").cast("long").alias("n_with_value"),
        F.count("short_desc").cast("long").alias("n_series"),
    )


def select_slice(staged: DataFrame, terms: Sequence[tuple[str, str]] | dict[str, str]) -> DataFrame:
    """Rows whose fields equal every term value exactly, like one request to the service.

    Terms are (field, value) pairs; a field named twice keeps its last value. Values are
    compared as given, so '&' or ',' in a name match literally.
    """
    pairs = terms.items() if isinstance(terms, dict) else terms
    wanted: dict[str, str] = {}
    for field, value in pairs:
        wanted[check_field(field)] = value
    cond = F.lit(True)
    for field, value in wanted.items():
        cond = cond & (F.col(field) == F.lit(value))
    return staged.where(cond)


def drop_oversize_slices(staged: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Every row of slices with fewer than `max_rows` rows; no row of larger slices.

    A slice is the rows equal in commodity_desc, year and state_alpha as text. The row counts
    are a partial aggregate; the oversize slices, at most rows/max_rows of them, are removed
    with an anti join, so no slice is ever gathered in one task.
    """
    key = ["commodity_desc", "year", "state_alpha"]
    big = (
        staged.where(F.col("commodity_desc").isNotNull() & F.col("year").isNotNull() & F.col("state_alpha").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= max_rows)
        .select(*[F.col(k).alias(f"_big_{k}") for k in key])
    )
    cond = None
    for k in key:
        term = F.col(k) == F.col(f"_big_{k}")
        cond = term if cond is None else cond & term
    return staged.join(big, cond, "left_anti")
