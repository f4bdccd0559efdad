"""Read landed tables by name from a data folder, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainkeep.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table (``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The same table landed as JSON lines instead of Parquet.

    Times are ISO-8601 wall-clock text; land them with all six fractional
    digits (Spark's JSON writer keeps only three unless told otherwise).
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).json(path)
