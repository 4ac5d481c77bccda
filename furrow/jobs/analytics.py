"""Read-only jobs over the feed's tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds one `<name>.parquet` per table: `staged_observations`, `feed_responses`,
`landing_observations`, `param_domains` and `commodity_exclusions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import asof, cleaning, dependencies, ids, landing, loads, names, outages, profiling, series, slices, totals
from furrow.profile import DEFAULT_PROFILE
from furrow.schema import STAGED_COLUMNS
from furrow.sources import responses as resp
from furrow.sources.tables import FeedTables

DEFAULT_SLICE_TERMS = (("state_alpha", "US"), ("commodity_desc", "CORN"), ("year", "2020"))


# Staging: cleaning and its control totals


def clean_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landing rows of every usable staged record."""
    t = FeedTables(spark, tables_dir)
    return cleaning.clean_staged(t.staged(), t.exclusions())


def clean_with_thousands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As `clean_staged`, but measures written with thousands separators are read."""
    t = FeedTables(spark, tables_dir)
    return cleaning.clean_staged(t.staged(), t.exclusions(), thousands=True)


def national_since_2015(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable national observations from 2015 on, typed: the snapshot a load publishes."""
    t = FeedTables(spark, tables_dir)
    return cleaning.national_since(t.staged(), t.exclusions(), DEFAULT_PROFILE)


def row_fate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with the first rule that removes it from the national output."""
    t = FeedTables(spark, tables_dir)
    return cleaning.row_fate(t.staged(), t.exclusions(), DEFAULT_PROFILE)


def cleaning_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per commodity key and fate: the run's control totals."""
    t = FeedTables(spark, tables_dir)
    return cleaning.cleaning_funnel(t.staged(), t.exclusions(), DEFAULT_PROFILE)


def unparseable_measure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure texts on kept rows that land as NULL although they carry something."""
    t = FeedTables(spark, tables_dir)
    return cleaning.unparseable_measures(t.staged(), t.exclusions())


def commodity_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commodity and year of the national snapshot: rows, values and statistics."""
    t = FeedTables(spark, tables_dir)
    national = cleaning.national_since(t.staged(), t.exclusions(), DEFAULT_PROFILE)
    return profiling.commodity_year_coverage(national).select(
        "commodity_desc", "year", "n_rows", "n_with_value", "n_series"
    )


# Staging: profiles


def distinct_values(spark: SparkSession, tables_dir: str, field: str = "commodity_desc") -> DataFrame:
    """Distinct values of one observation field with row counts."""
    return profiling.distinct_values(FeedTables(spark, tables_dir).staged(), field)


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every observation field, from mergeable sketches."""
    return profiling.approx_distinct_values(FeedTables(spark, tables_dir).staged())


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and blank values of every observation field."""
    return profiling.field_null_profile(FeedTables(spark, tables_dir).staged())


def flag_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppression and quality codes per commodity name and measure."""
    return profiling.flag_code_counts(FeedTables(spark, tables_dir).staged()).select(
        "commodity_desc", "measure", "code", "n_rows"
    )


def exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows and names each excluded key removes."""
    t = FeedTables(spark, tables_dir)
    return profiling.exclusion_impact(t.staged(), t.exclusions())


def duplicate_record_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records repeated exactly under different ids."""
    return profiling.duplicate_record_groups(FeedTables(spark, tables_dir).staged())


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity partitions in staging with record and placeholder counts."""
    return profiling.list_partitions(FeedTables(spark, tables_dir).staged())


def commodity_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw commodity names from staging and responses with their keys and collisions."""
    t = FeedTables(spark, tables_dir)
    return profiling.commodity_key_map([t.staged(), t.responses()], t.exclusions())


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable content-derived ids for every staged record."""
    return ids.assign_row_ids(FeedTables(spark, tables_dir).staged())


def select_slice(
    spark: SparkSession, tables_dir: str, terms=DEFAULT_SLICE_TERMS
) -> DataFrame:
    """Staged records matching field = value terms (national corn of 2020 by default)."""
    return profiling.select_slice(FeedTables(spark, tables_dir).staged(), terms).select(*STAGED_COLUMNS)


def drop_oversize_slices(spark: SparkSession, tables_dir: str, max_rows: int = DEFAULT_PROFILE.max_rows) -> DataFrame:
    """Staged rows of slices below the size limit."""
    return profiling.drop_oversize_slices(FeedTables(spark, tables_dir).staged(), max_rows).select(*STAGED_COLUMNS)


# Saved responses


def unnest_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every decodable successful response."""
    return resp.unnest_envelope(FeedTables(spark, tables_dir).responses(with_row_ref=True))


def latest_response_per_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response a load should use for each slice, with its record count."""
    return slices.accepted_responses(FeedTables(spark, tables_dir).responses())


def slice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count of each slice's accepted response."""
    return slices.slice_counts(FeedTables(spark, tables_dir).responses())


def slice_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National slices from 2015 on that ingestion rejects, with reasons."""
    return slices.slice_rejects(FeedTables(spark, tables_dir).responses(), DEFAULT_PROFILE)


def fetch_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts per slice: retries, throttling, errors, timeouts and outcome."""
    return slices.fetch_retry_summary(FeedTables(spark, tables_dir).responses())


def service_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the service failed every request, and when it recovered."""
    return outages.service_outages(FeedTables(spark, tables_dir).responses())


def record_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known members missing from records and unknown members present in them."""
    return slices.record_schema_drift(FeedTables(spark, tables_dir).responses(with_row_ref=True)).select(
        "field", "kind", "n_records"
    )


def field_domains_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field and value listed in the saved field-domain responses."""
    return slices.domain_values(FeedTables(spark, tables_dir).domains())


def slice_grid(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_PROFILE.start_year) -> DataFrame:
    """The fetch plan: every known commodity with every known year from the start year."""
    return slices.slice_grid(FeedTables(spark, tables_dir).domains(), start_year)


def pending_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned national slices still lacking a usable response."""
    t = FeedTables(spark, tables_dir)
    grid = slices.slice_grid(t.domains(), DEFAULT_PROFILE.start_year)
    return slices.pending_slices(grid, t.responses(), DEFAULT_PROFILE)


# Published landing table


def latest_revision_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of every series-year."""
    return series.latest_revision_per_series(FeedTables(spark, tables_dir).landing())


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of every series-year with the previous value and the change."""
    return series.revision_history(FeedTables(spark, tables_dir).landing())


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each series from one year to the next."""
    return series.year_over_year_change(FeedTables(spark, tables_dir).landing())


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published series with their years, rows and values."""
    return series.series_catalog(FeedTables(spark, tables_dir).landing())


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of values per statistic."""
    return series.approx_value_quantiles(FeedTables(spark, tables_dir).landing())


def landing_integrity_checks(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Violations of the landing table's guarantees, per check.

    With `fail=True` the job raises `LandingIntegrityError` when any count is above zero,
    which is how a load gates its publication.
    """
    t = FeedTables(spark, tables_dir)
    report = landing.integrity_report(t.landing(), t.exclusions(), DEFAULT_PROFILE)
    return landing.assert_integrity(report) if fail else report


def landing_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new national snapshot against the published table, by id."""
    t = FeedTables(spark, tables_dir)
    new = cleaning.national_since(t.staged(), t.exclusions(), DEFAULT_PROFILE)
    return landing.snapshot_diff(t.landing(), new)



# Around a load: counts before it, completeness and rejects after it


def slice_size_precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which planned slices to fetch, judged by their counts before any record is requested."""
    t = FeedTables(spark, tables_dir)
    return loads.precheck(slices.slice_grid(t.domains(), DEFAULT_PROFILE.start_year), t.counts())


def slice_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices whose response holds fewer (or more) records than were counted before it."""
    t = FeedTables(spark, tables_dir)
    return loads.completeness(t.responses(), t.counts())


def rejected_slice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which loads each slice was rejected, and why."""
    return loads.rejection_history(FeedTables(spark, tables_dir).reject_reports())


def staging_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the staged rows per commodity key and slice, to spot hot keys before a load."""
    return loads.staging_skew(FeedTables(spark, tables_dir).staged())


def annual_commodity_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, production and yield per commodity and year, as one analysis table."""
    return loads.annual_panel(FeedTables(spark, tables_dir).landing())


def point_in_time_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published price with the figures known before it, as training rows without hindsight."""
    return asof.point_in_time_panel(FeedTables(spark, tables_dir).landing())


def published_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each published value held."""
    return series.value_history(FeedTables(spark, tables_dir).landing())


def totals_against_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged totals against the sum of their parts, by state and by domain."""
    t = FeedTables(spark, tables_dir)
    return totals.totals_against_parts(cleaning.clean_staged(t.staged(), t.exclusions(), thousands=True))


def suspicious_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of published series that are far outside the series' own spread."""
    return series.suspicious_jumps(FeedTables(spark, tables_dir).landing())


def gap_filled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published series with a value for each year between known ones."""
    return series.gap_filled_series(FeedTables(spark, tables_dir).landing())


def similar_commodity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity names that are probably misspellings of each other, split over two keys."""
    t = FeedTables(spark, tables_dir)
    return names.similar_names([t.staged(), t.responses()], t.staged())


def field_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staged fields determine others, as a basis for keys, lookup tables and data checks."""
    return dependencies.field_dependencies(FeedTables(spark, tables_dir).staged())


def frequent_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent values of all staged fields: defaults, hot values and skew."""
    return profiling.frequent_field_values(FeedTables(spark, tables_dir).staged())


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each forecast of a season was from the final annual figure."""
    return series.forecast_accuracy(FeedTables(spark, tables_dir).landing())
