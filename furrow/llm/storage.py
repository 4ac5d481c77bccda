"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from furrow.session import run_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared folder and read back.

    This cuts the lineage: later stages reread the files instead of recomputing, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
