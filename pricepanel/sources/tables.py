"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (lazy; columns are pruned by the plan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_rows")


def source_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_registry")
