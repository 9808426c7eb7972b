"""An update log written per micro-batch, and its current view.

In update mode a streaming aggregation emits, each micro-batch, the new value
of every key that changed.  ``UpdateLog`` writes those rows to
``{path}/batches/batch_id=N``, replacing that folder if the batch is replayed
after a failure, so the log is exactly-once together with the query
checkpoint.  Every ``snapshot_every`` batches it also writes the current view
as ``{path}/snapshots/upto=N``; ``current`` reads the newest snapshot plus the
batches after it (found by partition pruning), so reads do not grow with the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillbook.functions import top1


class UpdateLog:
    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/batch_id={batch_id}")
        if self.snapshot_every and batch_id and batch_id % self.snapshot_every == 0:
            # built from earlier snapshots only: a replayed batch may find its own
            # snapshot from the failed attempt
            view = _view(batch.sparkSession, self.path, self.keys, upto=batch_id,
                         snapshot_before=batch_id)
            view.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
                .parquet(f"{self.path}/snapshots/upto={batch_id}")


def _latest_snapshot(spark: SparkSession, path: str,
                     before: int | None) -> tuple[int, DataFrame | None]:
    try:
        snaps = spark.read.parquet(f"{path}/snapshots")
    except AnalysisException:
        return -1, None
    if before is not None:
        snaps = snaps.where(F.col("upto") < before)
    last = snaps.agg(F.max("upto")).first()[0]
    if last is None:
        return -1, None
    return last, snaps.where(F.col("upto") == last).drop("upto")


def _view(spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None,
          snapshot_before: int | None = None) -> DataFrame:
    last, snap = _latest_snapshot(spark, path, snapshot_before)
    batches = spark.read.parquet(f"{path}/batches").where(F.col("batch_id") > last)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    rows = batches if snap is None else snap.unionByName(batches)
    return top1(rows, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in an update log."""
    return _view(spark, path.rstrip("/"), keys)
