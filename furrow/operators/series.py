"""Analytics over the published landing table: series, revisions and year-over-year change.

A series is one statistic of one commodity at one place (`SERIES_KEY`); a series-year adds the
year. Each load may publish a new revision of a series-year, told apart by `load_time` (text
whose order is time order; NULL counts lowest) and then by `id`.

The per-series-year choices are aggregations (`max` over a struct that sorts by load time, then
id), so they pre-aggregate in every task. Windows run only over those aggregates, where a
series has one row per year, or through `rank_within`, which splits large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.ranking import SortKey, rank_within
from furrow.schema import SERIES_KEY, SERIES_YEAR_KEY


def _latest_revision(cond: Column | None = None, *payload: Column) -> Column:
    """The struct (has load_time, load_time, id, *payload) of the latest revision."""
    s = F.struct(F.col("load_time").isNotNull(), F.col("load_time"), F.col("id"), *payload)
    return F.max(s if cond is None else F.when(cond, s))


def latest_revision_per_series(landing: DataFrame) -> DataFrame:
    """Per series-year: the latest revision's id, value and load_time, and the revision count."""
    agg = landing.groupBy(*SERIES_YEAR_KEY).agg(
        _latest_revision(None, F.col("value").alias("value")).alias("_latest"),
        F.count(F.lit(1)).alias("n_revisions"),
    )
    return agg.select(
        *SERIES_YEAR_KEY,
        F.col("_latest.id").alias("id"),
        F.col("_latest.value").alias("value"),
        F.col("_latest.load_time").alias("load_time"),
        "n_revisions",
    )


def revision_history(landing: DataFrame) -> DataFrame:
    """Every landing row with its revision number in its series-year (by load_time, NULL
    first, then id), the preceding revision's value and the change from it."""
    ranked = rank_within(
        landing.select(*SERIES_YEAR_KEY, "id", "load_time", "value"),
        group=list(SERIES_YEAR_KEY),
        keys=[SortKey(F.col("load_time"), nulls_first=True), SortKey(F.col("id"), nulls_first=True)],
        previous=["value"],
        rank_col="revision",
        prefix="prior_",
    )
    return ranked.select(
        "id",
        F.col("revision").cast("int").alias("revision"),
        F.col("prior_value").alias("prior_value"),
        (F.col("value").cast("double") - F.col("prior_value").cast("double")).alias("change"),
    )


def value_history(landing: DataFrame) -> DataFrame:
    """From when to when each value of a series-year held, and how many loads left it unchanged.

    Rows without a load_time are left out; of a load's rows for one series-year the greatest id counts.
    A period ends where the next begins, and the last one is open. Rows are first reduced to one per
    series-year and load, so a window holds no more rows than there were loads.
    """
    loads = landing.where(F.col("load_time").isNotNull()).groupBy(*SERIES_YEAR_KEY, "load_time").agg(F.max(F.struct("id", "value"))["value"].alias("value"))
    in_order = Window.partitionBy(*SERIES_YEAR_KEY).orderBy("load_time")
    placed = loads.select(
        "*", F.row_number().over(in_order).alias("_no"), F.lag("value").over(in_order).alias("_before"),
        F.count(F.lit(1)).over(Window.partitionBy(*SERIES_YEAR_KEY)).alias("_all"),
    )
    opening = placed.where((F.col("_no") == 1) | ~F.col("value").eqNullSafe(F.col("_before")))
    following = F.coalesce(F.lead("_no").over(in_order), F.col("_all") + 1)
    return opening.select(
        *SERIES_YEAR_KEY, "value", F.col("load_time").alias("valid_from"),
        F.lead("load_time").over(in_order).alias("valid_to"), (following - F.col("_no")).cast("long").alias("n_loads"),
    )


def year_over_year_change(landing: DataFrame) -> DataFrame:
    """Per series and year Y whose series also has Y-1: the latest revision's value in both
    years (rows with a value only), the change and the percentage change."""
    per_year = (
        landing.where(F.col("value").isNotNull() & F.col("year").isNotNull())
        .groupBy(*SERIES_YEAR_KEY)
        .agg(_latest_revision(None, F.col("value").alias("value"))["value"].alias("value"))
    )
    # The window runs over one row per series and year, never over the revisions.
    w = Window.partitionBy(*SERIES_KEY).orderBy("year")
    with_prior = per_year.select(
        "*", F.lag(F.struct("year", "value")).over(w).alias("_prior")
    ).where(F.col("_prior.year") == F.col("year") - 1)
    value = F.col("value").cast("double")
    prior = F.col("_prior.value").cast("double")
    change = value - prior
    return with_prior.select(
        *SERIES_YEAR_KEY,
        "value",
        F.col("_prior.value").alias("prior_value"),
        change.alias("change"),
        F.when(prior != 0, F.lit(100.0) * change / prior).alias("pct_change"),
    )


def yearly_values(landing: DataFrame) -> DataFrame:
    """The latest finite value of every series-year."""
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    known = landing.where(finite & F.col("year").isNotNull())
    return known.groupBy(*SERIES_YEAR_KEY).agg(_latest_revision(None, F.col("value").alias("value"))["value"].alias("value"))


def suspicious_jumps(landing: DataFrame, times_spread: float = 5.0, min_changes: int = 3) -> DataFrame:
    """Changes of a series from one known year to the next that are far from its usual ones.

    Usual is the median change; the spread is the median distance from it. Unlike mean and standard
    deviation, neither is moved by the errors looked for. A series has one row per year here, so the
    windows stay small.
    """
    series = Window.partitionBy(*SERIES_KEY)
    prior = F.lag(F.struct("year", "value")).over(series.orderBy("year"))
    changes = yearly_values(landing).withColumn("_prior", prior).where("_prior is not null").withColumn(
        "change", F.col("value").cast("double") - F.col("_prior.value").cast("double")
    )
    usual = changes.withColumn("median_change", F.median("change").over(series)).withColumn("_n", F.count(F.lit(1)).over(series))
    distance = F.abs(F.col("change") - F.col("median_change"))
    spread = usual.withColumn("_distance", distance).withColumn("spread", F.median("_distance").over(series))
    return spread.where((F.col("_n") >= min_changes) & (F.col("_distance") > times_spread * F.col("spread"))).select(
        *SERIES_YEAR_KEY, "value", F.col("_prior.year").alias("prior_year"), F.col("_prior.value").alias("prior_value"), "change", "median_change", "spread"
    )


def gap_filled_series(landing: DataFrame, max_missing: int = 10) -> DataFrame:
    """Every known year of every series, and the years missing between two known ones on the straight
    line between them (`filled`). Gaps of more than `max_missing` years stay open."""
    following = F.lead(F.struct("year", "value")).over(Window.partitionBy(*SERIES_KEY).orderBy("year"))
    known = yearly_values(landing).withColumn("_next", following)
    gap, value = F.col("_next.year") - F.col("year"), F.col("value").cast("double")
    to_fill = F.when(gap <= max_missing + 1, gap - 1).otherwise(0)
    steps = known.withColumn("_step", F.explode(F.sequence(F.lit(0), F.coalesce(to_fill, F.lit(0)))))
    on_line = value + (F.col("_next.value").cast("double") - value) * F.col("_step") / gap
    return steps.select(
        *SERIES_KEY, (F.col("year") + F.col("_step")).alias("year"),
        F.when(F.col("_step") == 0, value).otherwise(on_line).alias("value"), (F.col("_step") > 0).alias("filled"),
    )


def series_catalog(landing: DataFrame) -> DataFrame:
    """Per series: first and last year, distinct years, rows and rows with a value."""
    per_year = landing.groupBy(*SERIES_YEAR_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("value").alias("_values")
    )
    return per_year.groupBy(*SERIES_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("year").cast("long").alias("n_years"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_values").cast("long").alias("n_with_value"),
    )


def approx_value_quantiles(landing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per statistic (`short_desc`) with values: the exact value count and approximate median
    and 90th percentile, each an actual value of the group.

    Greenwald-Khanna sketches with relative rank error 1/`accuracy`; sketches merge across
    tasks, so a statistic with a large share of the rows costs a sketch, not a sort.
    """
    return (
        landing.where(F.col("value").isNotNull())
        .groupBy("short_desc")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "short_desc",
            "n_values",
            F.col("_q")[0].cast("float").alias("p50"),
            F.col("_q")[1].cast("float").alias("p90"),
        )
    )


# What a reference period is called for the final figure of a year, and how forecasts of it are.
FINAL_PERIOD, FORECAST_START, FORECAST_END = "YEAR", "YEAR - ", " FORECAST"


def forecast_accuracy(landing: DataFrame) -> DataFrame:
    """How far forecasts were from the final annual figure: `short_desc`, `forecast` (its reference
    period), `n_figures`, `mean_pct_error` and `mean_abs_pct_error`.

    Both sides are the latest revision with a finite value. Figures without a final value, or with a
    final value of 0, have no relative error and are left out, as are rows without a year.
    """
    period, value = F.col("reference_period_desc"), F.col("value").cast("double")
    is_forecast = period.startswith(FORECAST_START) & period.endswith(FORECAST_END)
    figure = [c for c in SERIES_YEAR_KEY if c != "reference_period_desc"]
    usable = landing.where(F.col("year").isNotNull() & (F.abs(value) < float("inf")) & ((period == FINAL_PERIOD) | is_forecast))
    latest = usable.groupBy(*figure, "reference_period_desc").agg(_latest_revision(None, value.alias("value"))["value"].alias("value"))
    # A figure has one row per period here, so its forecasts are a handful.
    figures = latest.groupBy(*figure).agg(
        F.max(F.when(period == FINAL_PERIOD, F.col("value"))).alias("final"),
        F.collect_list(F.when(period != FINAL_PERIOD, F.struct(period.alias("forecast"), "value"))).alias("_forecasts"),
    )
    error = 100 * (F.col("_f.value") - F.col("final")) / F.col("final")
    return (
        figures.where("final <> 0").select("short_desc", "final", F.explode("_forecasts").alias("_f"))
        .select("short_desc", "_f.forecast", error.alias("error"))
        .groupBy("short_desc", "forecast")
        .agg(F.count(F.lit(1)).alias("n_figures"), F.avg("error").alias("mean_pct_error"), F.avg(F.abs("error")).alias("mean_abs_pct_error"))
    )
