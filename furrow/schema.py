"""Column layouts of the three table shapes the pipeline moves data through.

* A **record** is one observation as the statistics service sends it: 39 members, every one text
  (`Value` and `CV (%)` are the measure and its coefficient of variation).
* A **staged** row is a record copied into the staging table: the same 39 fields under
  column-safe names, a `doc_id` and the partition column `commodity_key`.
* A **landing** row is the typed, published form: 40 lower-case columns in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Member names of one record in a response body, in staging column order.
RECORD_MEMBERS: tuple[str, ...] = (
    "Value", "CV (%)", "source_desc", "sector_desc", "group_desc", "commodity_desc",
    "class_desc", "prodn_practice_desc", "util_practice_desc", "statisticcat_desc", "unit_desc",
    "short_desc", "domain_desc", "domaincat_desc", "agg_level_desc", "location_desc",
    "country_code", "country_name", "state_alpha", "state_ansi", "state_fips_code", "state_name",
    "asd_code", "asd_desc", "county_ansi", "county_code", "county_name", "congr_district_code",
    "region_desc", "watershed_code", "watershed_desc", "zip_5", "year", "freq_desc",
    "begin_code", "end_code", "reference_period_desc", "week_ending", "load_time",
)

# Staging column for each record member; only the two measures are renamed.
MEMBER_TO_FIELD: dict[str, str] = {m: m for m in RECORD_MEMBERS} | {
    "Value": "value_text",
    "CV (%)": "cv_percent_text",
}

# The 39 observation fields as staged, in table order.
OBSERVATION_FIELDS: tuple[str, ...] = tuple(MEMBER_TO_FIELD[m] for m in RECORD_MEMBERS)

DOC_ID = "doc_id"
PARTITION_KEY = "commodity_key"
STAGED_COLUMNS: tuple[str, ...] = (DOC_ID, *OBSERVATION_FIELDS, PARTITION_KEY)

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STAGED_COLUMNS]
)

RECORD_SCHEMA = T.StructType(
    [T.StructField(m, T.StringType(), True) for m in RECORD_MEMBERS]
)

# Landing table: 40 nullable columns, lower case, in publication order.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in (
            ("county_name", T.StringType()), ("watershed_desc", T.StringType()),
            ("statisticcat_desc", T.StringType()), ("group_desc", T.StringType()),
            ("value", T.FloatType()), ("freq_desc", T.StringType()),
            ("zip_5", T.IntegerType()), ("short_desc", T.StringType()),
            ("state_name", T.StringType()), ("state_fips_code", T.StringType()),
            ("commodity_desc", T.StringType()), ("load_time", T.StringType()),
            ("agg_level_desc", T.StringType()), ("week_ending", T.StringType()),
            ("domaincat_desc", T.StringType()), ("begin_code", T.StringType()),
            ("state_alpha", T.StringType()), ("location_desc", T.StringType()),
            ("congr_district_code", T.StringType()), ("state_ansi", T.StringType()),
            ("country_name", T.StringType()), ("asd_code", T.StringType()),
            ("domain_desc", T.StringType()), ("end_code", T.StringType()),
            ("prodn_practice_desc", T.StringType()), ("id", T.StringType()),
            ("reference_period_desc", T.StringType()), ("asd_desc", T.StringType()),
            ("watershed_code", T.StringType()), ("cv_percentage", T.FloatType()),
            ("county_code", T.StringType()), ("region_desc", T.StringType()),
            ("util_practice_desc", T.StringType()), ("county_ansi", T.StringType()),
            ("year", T.IntegerType()), ("unit_desc", T.StringType()),
            ("class_desc", T.StringType()), ("sector_desc", T.StringType()),
            ("source_desc", T.StringType()), ("country_code", T.StringType()),
        )
    ]
)
LANDING_COLUMNS: tuple[str, ...] = tuple(f.name for f in LANDING_SCHEMA.fields)

# Saved responses of the statistics service, one row per fetch attempt.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("commodity_desc", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("state_alpha", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Field value lists as the service lists them: {"<field>": ["value", ...]}.
DOMAIN_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

EXCLUSION_SCHEMA = T.StructType(
    [
        T.StructField("commodity_key", T.StringType(), True),
        T.StructField("list_position", T.IntegerType(), True),
    ]
)

# A series is one statistic of one commodity at one place; a series-year adds the year.
SERIES_KEY: tuple[str, ...] = (
    "short_desc", "domaincat_desc", "location_desc", "prodn_practice_desc",
    "util_practice_desc", "source_desc", "reference_period_desc",
)
SERIES_YEAR_KEY: tuple[str, ...] = (*SERIES_KEY, "year")

# A slice is what one request to the service returns.
SLICE_KEY: tuple[str, ...] = ("commodity_desc", "year", "state_alpha")
