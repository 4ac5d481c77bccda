"""From staged text records to typed landing rows.

The cleaning rules, in the order a row meets them:

1. a placeholder (all 39 observation fields NULL) is dropped;
2. a row whose `commodity_key` is NULL or on the exclusion list is dropped (exact match);
3. a row whose `value_text` or `cv_percent_text` is NULL or contains '(' (a suppression or
   quality code such as '(D)' or '(H)') is dropped; empty text passes;
4. the measures become 32-bit floats and `year` and `zip_5` 32-bit integers; text that is not a
   number becomes NULL and the row stays;
5. `doc_id` becomes `id`, and the columns are published lower case in the landing order.

The whole clean is one narrow stage over the scan:
no shuffle (the exclusion list is joined, and broadcast while it is small), filters pushed to
Parquet, only the needed columns read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import (
    is_placeholder,
    is_unreadable_number,
    to_float32,
    to_int32,
)
from furrow.operators.joins import keep_not_in, with_membership
from furrow.profile import DEFAULT_PROFILE, FeedProfile
from furrow.schema import DOC_ID, LANDING_COLUMNS, PARTITION_KEY

# Landing columns computed from a staged column rather than copied.
_MEASURES = {"value": "value_text", "cv_percentage": "cv_percent_text"}
_INTEGERS = ("year", "zip_5")
MEASURE_FIELDS = ("value_text", "cv_percent_text")
# Measure columns of a staged row and the readers that type them.
NUMERIC_FIELDS = {"value_text": to_float32, "cv_percent_text": to_float32, "year": to_int32, "zip_5": to_int32}

# Fates of a staged row, in the order the rules are applied.
FATES = (
    "placeholder", "excluded", "not_national", "before_2015",
    "null_value", "null_cv", "flagged_value", "flagged_cv", "kept",
)


def listed_exclusions(exclusions: DataFrame | Sequence[str] | None) -> DataFrame | Sequence[str]:
    """The exclusion list as given, or the profile's."""
    return DEFAULT_PROFILE.excluded_keys if exclusions is None else exclusions


def drop_placeholders(staged: DataFrame) -> DataFrame:
    """Rows that carry at least one observation field."""
    return staged.where(~is_placeholder())


def drop_excluded(staged: DataFrame, exclusions: DataFrame | Sequence[str] | None) -> DataFrame:
    """Rows whose commodity key is set and not excluded."""
    return keep_not_in(staged, PARTITION_KEY, listed_exclusions(exclusions), "commodity_key")


def measured() -> Column:
    """Both measures present and free of '(' codes."""
    cond = None
    for c in MEASURE_FIELDS:
        term = F.col(c).isNotNull() & ~F.col(c).contains("(")
        cond = term if cond is None else cond & term
    return cond


def drop_flagged(staged: DataFrame) -> DataFrame:
    """Rows whose measures are both present and carry no '(' code."""
    return staged.where(measured())


def typed_landing(staged: DataFrame, thousands: bool = False) -> DataFrame:
    """Project staged text rows to the 40 typed landing columns."""
    cols = []
    for name in LANDING_COLUMNS:
        if name == "id":
            cols.append(F.col(DOC_ID).alias("id"))
        elif name in _MEASURES:
            cols.append(to_float32(_MEASURES[name], thousands=thousands).alias(name))
        elif name in _INTEGERS:
            cols.append(to_int32(name).alias(name))
        else:
            cols.append(F.col(name))
    return staged.select(*cols)


def clean_staged(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
    thousands: bool = False,
) -> DataFrame:
    """Typed landing rows of every usable staged record; repeated content stays."""
    kept = drop_flagged(drop_excluded(drop_placeholders(staged), exclusions))
    return typed_landing(kept, thousands=thousands)


def national_filter(profile: FeedProfile = DEFAULT_PROFILE) -> Column:
    """Staged rows of the profile's state from its start year on (year read as an integer)."""
    return (F.col("state_alpha") == F.lit(profile.state)) & (
        to_int32("year") >= F.lit(profile.start_year)
    )


def national_since(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
    profile: FeedProfile = DEFAULT_PROFILE,
    thousands: bool = False,
) -> DataFrame:
    """The cleaned rows restricted to one state (national by default) and recent years."""
    kept = drop_flagged(drop_excluded(drop_placeholders(staged), exclusions))
    return typed_landing(kept.where(national_filter(profile)), thousands=thousands)


def fate(excluded: Column, profile: FeedProfile = DEFAULT_PROFILE) -> Column:
    """The first rule that removes a staged row from the national output, or 'kept'. `excluded`
    says whether the row's key is on the exclusion list."""
    year = to_int32("year")
    return (
        F.when(is_placeholder(), "placeholder")
        .when(F.col(PARTITION_KEY).isNull() | excluded, "excluded")
        .when(
            F.col("state_alpha").isNull() | (F.col("state_alpha") != F.lit(profile.state)),
            "not_national",
        )
        .when(year.isNull() | (year < F.lit(profile.start_year)), "before_2015")
        .when(F.col("value_text").isNull(), "null_value")
        .when(F.col("cv_percent_text").isNull(), "null_cv")
        .when(F.col("value_text").contains("("), "flagged_value")
        .when(F.col("cv_percent_text").contains("("), "flagged_cv")
        .otherwise("kept")
    )


def row_fate(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
    profile: FeedProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """`doc_id` and the fate of every staged row."""
    flagged = with_membership(staged, F.col(PARTITION_KEY), listed_exclusions(exclusions), "_excluded", "commodity_key")
    return flagged.select(DOC_ID, fate(F.col("_excluded"), profile).alias("fate"))


def cleaning_funnel(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
    profile: FeedProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Row counts per commodity key and fate: the control totals of one run."""
    flagged = with_membership(staged, F.col(PARTITION_KEY), listed_exclusions(exclusions), "_excluded", "commodity_key")
    return (
        flagged.select(PARTITION_KEY, fate(F.col("_excluded"), profile).alias("fate"))
        .groupBy(PARTITION_KEY, "fate")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unreadable_row() -> Column:
    """A measure, year or zip code holds text that its reader cannot turn into a number."""
    cond = None
    for c, reader in NUMERIC_FIELDS.items():
        term = is_unreadable_number(c, reader)
        cond = term if cond is None else cond | term
    return cond


def quarantine_partitions(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean every commodity except those holding a row the typed conversion cannot read.

    Returns (cleaned rows of the other commodities, report of the left-out ones with their
    surviving and invalid row counts). The report is an aggregate with one row per affected
    key; it is applied to the rows as an anti join, never by grouping the rows themselves.
    """
    kept = drop_flagged(drop_excluded(drop_placeholders(staged), exclusions))
    report = (
        kept.groupBy(PARTITION_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(unreadable_row(), True)).alias("n_invalid"),
        )
        .where(F.col("n_invalid") > 0)
    )
    bad_keys = report.select(F.col(PARTITION_KEY).alias("_bad_key"))
    good = kept.join(bad_keys, F.col(PARTITION_KEY) == F.col("_bad_key"), "left_anti")
    return typed_landing(good), report


def unparseable_measures(
    staged: DataFrame,
    exclusions: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Measure texts on kept rows that carry something but land as NULL."""
    kept = drop_flagged(drop_excluded(drop_placeholders(staged), exclusions))
    pairs = kept.select(
        DOC_ID,
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw")) for m in MEASURE_FIELDS]
            )
        ).alias("m"),
    ).select(DOC_ID, "m.measure", "m.raw")
    return pairs.where(is_unreadable_number("raw", to_float32))
