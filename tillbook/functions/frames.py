"""DataFrame idioms: dropping repeated deliveries and top-1 per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.  Rows sharing a key are identical copies of one delivery."""
    return df.dropDuplicates(list(keys))


def _group_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop copies by grouping on the keys and every string column.

    Copies agree on every column, so grouping on the string columns too
    gives the same rows while keeping the aggregation hash-based (``first``
    over strings would force a sort-based one).  Callers select the columns
    they need first, so nothing extra is scanned.
    """
    strings = [f.name for f in df.schema.fields
               if f.name not in keys and isinstance(f.dataType, StringType)]
    group = [*keys, *strings]
    rest = [F.first(c).alias(c) for c in df.columns if c not in group]
    grouped = df.groupBy(*group)
    out = grouped.agg(*rest) if rest else grouped.count().drop("count")
    return out.select(*df.columns)


def tickets_once(tickets: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Ticket headers with repeated deliveries dropped (hash-partitioned by order_id).

    With ``cols``, only order_id and those columns are kept, and text columns
    among them are grouped on rather than picked.
    """
    if cols is None:
        return tickets.dropDuplicates(["order_id"])
    picked = tickets.select("order_id", *[c for c in cols if c != "order_id"])
    return _group_once(picked.repartition("order_id"), ["order_id"])


def lines_once(lines: DataFrame) -> DataFrame:
    """Ticket lines with repeated deliveries dropped.

    Copies share their line id and therefore their order id.  Shuffling by
    order_id and dropping repeats of (order_id, id) inside that partitioning
    removes the copies with one exchange, and leaves the lines clustered by
    order_id, so a later join to tickets or aggregation by ticket needs no
    second shuffle of the largest table.  The item id is grouped on rather
    than picked with ``first`` (copies agree on it), which keeps the
    aggregation hash-based instead of sort-based.
    """
    keys = ["order_id", "id", "item_id"]
    firsts = {c: F.first(c).alias(c) for c in lines.columns if c not in keys}
    merged = lines.repartition("order_id").groupBy(*keys).agg(*firsts.values()) \
        if firsts else lines.repartition("order_id").groupBy(*keys).count().drop("count")
    return merged.select(*lines.columns)


def events_once(log: DataFrame) -> DataFrame:
    """Register events with repeated deliveries dropped."""
    return log.dropDuplicates(["activity_id"])


def edits_once(edits: DataFrame) -> DataFrame:
    """Cart edits with repeated deliveries dropped (hash-partitioned by cart_id)."""
    return _group_once(edits.repartition("cart_id"), ["cart_id", "seq"])


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``.

    Planned by Spark as a window group limit, so each partition keeps only
    its current best row per group before the final pick.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
