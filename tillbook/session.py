"""Session settings and shared folders.

Business dates, weeks and hours are defined in UTC, so every job pins the
session time zone to UTC before it builds a plan.  Intermediate tables and
job outputs go to the shared folder named by ``spark.checkpoint.dir``; on a
cluster that setting must point at storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and hours are UTC by definition)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when that is unset, a folder in the
    session's warehouse (``spark.sql.warehouse.dir``) is used and registered.
    Both settings name storage that every executor reaches.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tillbook/{job}/{uuid.uuid4().hex}"
