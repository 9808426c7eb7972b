"""Streaming reads of the point-of-sale feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import SCHEMAS


def feed_path(path: str) -> str:
    """A path the file stream source accepts.

    A feed is normally a folder that new files land in.  A single Parquet
    file is turned into a one-file glob, because the file source needs a
    folder or a pattern.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed(spark: SparkSession, path: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one feed with the table's declared schema, in file arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(path))
