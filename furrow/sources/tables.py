"""Readers for the pipeline's tables, always with an explicit schema.

Nothing is inferred: a column that is NULL throughout a file, or a file written by another tool,
still reads with the types below, so every later step sees the same plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schema import (
    DOMAIN_SCHEMA,
    EXCLUSION_SCHEMA,
    LANDING_SCHEMA,
    RESPONSE_SCHEMA,
    STAGED_SCHEMA,
)

# Physical identity of a scanned row: its file and its position in that file.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` in a folder holding one `<name>.parquet` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged raw observations: `doc_id`, the 39 text fields and `commodity_key`.

    Works for a single file and for a table partitioned by `commodity_key` alike; the key is
    read as text either way.
    """
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def read_responses(spark: SparkSession, path: str, with_row_ref: bool = False) -> DataFrame:
    """Saved responses, one row per fetch attempt.

    With `with_row_ref`, each row also carries its file and row position, which lets copies of a
    row be told apart without comparing (or shuffling) their bodies.
    """
    df = spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    if with_row_ref:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A published landing table with its fixed 40-column schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_domains(spark: SparkSession, path: str) -> DataFrame:
    """Saved field-domain responses: `field`, JSON `body`, `fetched_at`."""
    return spark.read.schema(DOMAIN_SCHEMA).parquet(path)


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """Excluded commodity keys with their list positions."""
    return spark.read.schema(EXCLUSION_SCHEMA).parquet(path)


COUNT_SCHEMA = "count_id long, commodity_desc string, year int, state_alpha string, attempt int, status int, body string, counted_at timestamp"
REJECT_SCHEMA = "load_id long, reported_at timestamp, commodity_desc string, year int, reason string, n_attempts long, last_status int"


class FeedTables:
    """The feed's tables in one folder (`<name>.parquet` each), read with fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def staged(self) -> DataFrame:
        return read_staged(self.spark, self.path("staged_observations"))

    def responses(self, with_row_ref: bool = False) -> DataFrame:
        return read_responses(self.spark, self.path("feed_responses"), with_row_ref)

    def landing(self) -> DataFrame:
        return read_landing(self.spark, self.path("landing_observations"))

    def domains(self) -> DataFrame:
        return read_domains(self.spark, self.path("param_domains"))

    def exclusions(self) -> DataFrame:
        return read_exclusions(self.spark, self.path("commodity_exclusions"))

    def counts(self) -> DataFrame:
        """Saved replies of the count endpoint, one row per attempt."""
        return self.spark.read.schema(COUNT_SCHEMA).parquet(self.path("count_responses"))

    def reject_reports(self) -> DataFrame:
        """Rejected slices of successive loads."""
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.path("reject_reports"))
