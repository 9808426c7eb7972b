"""Reading the corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import new_run_dir

# A task holds several Arrow batches outside the JVM heap, where executors have little room.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of the session's Python functions to BATCH_BYTES, unless their size is set."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(BATCH_BYTES))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    The plan starts anew from files that survive the loss of an executor, and
    Spark knows their size when it chooses joins.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
