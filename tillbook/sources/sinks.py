"""Writing new versions of tables.

Parquet files are never edited in place: every change produces a new table
folder.  ``write_table`` replaces the folder's contents (so a rerun replaces
rather than appends) and returns a DataFrame that reads the written files,
which also cuts the lineage of whatever produced them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a scan of what was written.

    With ``partition_by`` (for example a fact table's business_date) the
    table is laid out in one folder per value, so later reads of a date range
    skip the other folders.  The scan returned keeps ``df``'s column order.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
