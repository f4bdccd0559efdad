"""Streaming readers of landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainkeep.schemas import TABLE_SCHEMAS
from chainkeep.session import path_exists


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one landed table, be it a single Parquet file or a folder of part files."""
    path = f"{data_dir}/{name}.parquet"
    if path_exists(spark, path, folder=True):
        return read_landed_stream(spark, path, name, glob="*.parquet")
    return read_landed_stream(spark, data_dir, name, glob=f"{name}.parquet")


def read_landed_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    ``glob`` picks the files of that table when several tables share one
    folder (default ``<name>*.parquet``).
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("pathGlobFilter", glob or f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
