"""Streaming operators.

Feeds deliver some rows twice and some up to 72 hours late.  Every operator
sets an event-time watermark of the promised lateness plus a margin, drops
repeated deliveries inside it (so the dedup state is bounded), and keeps its
aggregation state per event-time window so that closed windows are evicted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import tickets_once
from tillbook.operators.inventory import (
    bill_of_materials, clear_on_menu, crossing_hours, crossing_rows, deactivate_items, watched_units,
)
from tillbook.operators.posting import post_orders
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.sinks import write_table

# Promised lateness of the feeds (72 hours) plus one hour of margin.
LATENESS = "73 hours"


def register_events_once(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Register events with repeated deliveries dropped, within the lateness bound."""
    return (events.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["activity_id"]))


def hourly_register_updates(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Running SALE count, amount and tax per (business date, event hour window).

    Grouped by the one-hour event-time window (with the business date, since
    after-midnight events belong to the previous date), so the state of a
    window is dropped once the watermark passes it.
    """
    return (register_events_once(events, lateness)
            .where(F.col("activity_type") == "SALE")
            .groupBy("business_date", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count("*").alias("sales_count"), F.sum("amount").alias("sales_total"),
                 F.sum("tax_amount").alias("tax_total")))


def x_report_from_windows(windows: DataFrame) -> DataFrame:
    """Fold current window totals into the hourly X report (date, hour of day)."""
    return (windows.groupBy("business_date", F.hour(F.col("w.start")).alias("hr"))
            .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                 F.coalesce(F.sum("sales_total"), F.lit(0)).cast("decimal(22,2)").alias("sales_total"),
                 F.coalesce(F.sum("tax_total"), F.lit(0)).cast("decimal(22,2)").alias("tax_total")))


def hourly_ticket_updates(tickets: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Running ticket count and recorded sales per calendar-hour window."""
    return (tickets.withWatermark("order_ts", lateness)
            .dropDuplicatesWithinWatermark(["order_id"])
            .groupBy(F.window("order_ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("order_count"), F.sum("total_price").alias("total_sales")))


def sales_history_from_windows(windows: DataFrame) -> DataFrame:
    return windows.select(F.col("w.start").alias("hour_bucket"),
                          F.col("order_count").cast("bigint").alias("order_count"),
                          F.col("total_sales").cast("decimal(22,2)").alias("total_sales"))


# --------------------------------------------------------------------------
# Stock alerts and delisting

_ARRIVED = "order_id string, id string, item_id string, quantity int, order_ts timestamp, batch_id long"
_LINES = """order_id string, id string, item_id string, quantity int, since timestamp, order_ts timestamp,
    uses array<struct<inventory_id: string, quantity_used: int>>, month date, batch_id long"""


def tickets_and_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Both feeds as one stream; only the rows of tickets have ``order_ts``."""
    return tickets.select("order_id", "order_ts").unionByName(
        lines.where(F.col("item_id").isNotNull()).select("order_id", "id", "item_id", "quantity"), allowMissingColumns=True) \
        .select("order_id", "id", "item_id", "quantity", "order_ts")


class StockWatch:
    """``foreachBatch`` handler that keeps alerts, menu and stock metadata current with the lines sold.

    It takes the stream of ``tickets_and_lines``.  Batch N stores each line once, in
    the batch that has both it and its ticket, with what it uses of each watched unit
    and laid out by month; lines without a ticket have no month and wait for the next
    batch.  Their sums per unit and hour are stored too.  The sums of all batches give
    the hour in which a unit reaches its minimum, and only the lines of such hours are
    looked at again, so the alerts are exact in whatever order sales arrive.  A replayed
    batch overwrites its own folders.  The tables after batch N are
    ``{root}/{alerts, menu, stock_info}/batch_id=N``.

    A line waits for its ticket for ``retention`` in the time of the sales; a ticket
    takes lines however late they come.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], root: str, retention: dt.timedelta):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.retention = retention

    def _sold(self, batch: DataFrame, batch_id: int, units: DataFrame) -> None:
        """Store the lines whose ticket is known by now, and those that still wait."""
        write_table(batch, f"{self.root}/arrived/batch_id={batch_id}")
        arrived = self.spark.read.schema(_ARRIVED).parquet(f"{self.root}/arrived").where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        newest = arrived.agg(F.max("order_ts")).first()[0]
        since = F.lit(newest).cast("timestamp")
        limit = F.lit(newest and newest - self.retention).cast("timestamp")
        tickets = arrived.where(F.col("order_ts").isNotNull())
        lines = arrived.where(new & F.col("order_ts").isNull()).select("order_id", "id", "item_id", "quantity", since.alias("since"))
        if batch_id:
            before = self.spark.read.schema(_LINES).parquet(f"{self.root}/lines")
            lines = lines.unionByName(before.where((F.col("batch_id") == batch_id - 1) & F.col("month").isNull())
                                      .select("order_id", "id", "item_id", "quantity", F.coalesce("since", since).alias("since")))
        lines = lines.repartition("order_id").groupBy("order_id", "id", "item_id") \
            .agg(F.first("quantity").alias("quantity"), F.min("since").alias("since"))
        bill = bill_of_materials(self.tables["recipes"], self.tables["menu_links"]) \
            .join(units.select("inventory_id"), "inventory_id", "left_semi") \
            .groupBy("item_id").agg(F.collect_list(F.struct("inventory_id", "per_sale")).alias("bill"))
        uses = F.transform("bill", lambda b: F.struct(
            b.inventory_id.alias("inventory_id"),
            F.greatest(F.lit(1), F.col("quantity") * F.greatest(F.lit(1), b.per_sale)).cast("int").alias("quantity_used")))
        rows = (lines.join(tickets_once(tickets, ["order_ts"]), "order_id", "left")
                .where(F.col("order_ts").isNotNull() | F.col("since").isNull() | (F.col("since") >= limit))
                .join(bill, "item_id")
                .select("order_id", "id", "item_id", "quantity", "since", "order_ts", uses.alias("uses"),
                        F.trunc("order_ts", "month").alias("month")))
        if batch_id:
            known = before.where((F.col("batch_id") < batch_id) & F.col("month").isNotNull())
            rows = rows.join(known.select("order_id", "id"), ["order_id", "id"], "left_anti")
        write_table(rows.hint("rebalance", "month"), f"{self.root}/lines/batch_id={batch_id}", partition_by=["month"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        units = watched_units(t["stock_units"], t["stock_info"])
        self._sold(batch, batch_id, units)
        lines = self.spark.read.schema(_LINES).parquet(f"{self.root}/lines").where(F.col("month").isNotNull())
        usage = lines.select("order_id", F.col("id").alias("line_id"), F.col("order_ts").alias("usage_time"), "month", "batch_id",
                             F.date_trunc("hour", "order_ts").alias("hour"), F.inline("uses"))
        write_table(usage.where(F.col("batch_id") == batch_id).groupBy("inventory_id", "hour")
                    .agg(F.sum("quantity_used").alias("h_used")), f"{self.root}/hourly/batch_id={batch_id}")
        so_far = F.col("batch_id") <= batch_id
        hourly = self.spark.read.schema("inventory_id string, hour timestamp, h_used long, batch_id long") \
            .parquet(f"{self.root}/hourly").where(so_far).groupBy("inventory_id", "hour").agg(F.sum("h_used").alias("h_used"))
        hours = write_table(crossing_hours(hourly, units), f"{self.root}/hours/batch_id={batch_id}")
        months = hours.select(F.trunc("hour", "month").alias("month")).distinct()
        rows = usage.where(so_far).join(months, "month", "left_semi")
        alerts = write_table(crossing_rows(rows, hours, t["menu_links"]), f"{self.root}/alerts/batch_id={batch_id}")
        write_table(deactivate_items(t["menu"], alerts), f"{self.root}/menu/batch_id={batch_id}")
        write_table(clear_on_menu(t["stock_info"], alerts), f"{self.root}/stock_info/batch_id={batch_id}")

    def latest(self, spark: SparkSession, table: str) -> DataFrame:
        """``table`` after the newest batch."""
        versions = spark.read.parquet(f"{self.root}/{table}")
        return versions.where(F.col("batch_id") == versions.agg(F.max("batch_id")).scalar()).drop("batch_id")


# --------------------------------------------------------------------------
# Continuous posting


class StreamPoster:
    """``foreachBatch`` handler that posts each micro-batch of tickets.

    Headers, lines, events and usage only grow, so batch N adds its own rows
    under ``{root}/{table}/batch_id=N``; the full table is what ``initial``
    holds plus all batches.  Stock and master data are small and change in
    place: they are written whole under ``{root}/batch_id=N``, and batch N
    starts from those of the newest committed batch before it (or from
    ``initial``).  A replayed batch overwrites its own folders, so replays
    never post twice.  Commits are recorded in ``{root}/commits``.

    The lines are read from the folder ``lines`` in every batch.  A ticket that has none
    there yet waits, with a later batch, until its lines arrive or ``LATENESS`` has
    passed in the time of the tickets; only then does it count as having none.
    """

    APPENDED = ("tickets", "ticket_lines", "register_log", "usage", "header_details", "outcome")
    REPLACED = ("stock_units", "menu", "stock_info", "staff", "patrons")

    def __init__(self, spark: SparkSession, initial: dict[str, DataFrame], lines: str,
                 root: str, as_of: dt.date):
        self.spark = spark
        self.initial = initial
        self.lines = lines
        self.root = root.rstrip("/")
        self.as_of = as_of

    def _last_commit(self, batch_id: int) -> int | None:
        """The newest batch committed before ``batch_id``."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/commits")
            return commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit yet

    def waiting(self) -> DataFrame:
        """Tickets that still wait for their lines after the newest batch."""
        newest = self.spark.read.parquet(f"{self.root}/commits").agg(F.max("batch_id")).first()[0]
        return self.spark.read.parquet(f"{self.root}/batch_id={newest}/waiting").withColumn("batch_id", F.lit(newest))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        base = f"{self.root}/batch_id={batch_id}"
        incoming = write_table(batch, f"{base}/incoming") \
            .join(self.initial["tickets"].select("order_id"), "order_id", "left_anti")
        tables = dict(self.initial)
        # known tickets are taken out of the batch here, so posting needs no earlier rows
        for name in ("tickets", "ticket_lines", "register_log"):
            tables[name] = self.initial[name].limit(0)
        done = self._last_commit(batch_id)
        if done is not None:
            for name in self.REPLACED:
                tables[name] = self.spark.read.parquet(f"{self.root}/batch_id={done}/{name}")
            # each ticket has one outcome
            judged = self.spark.read.parquet(f"{self.root}/outcome").where(F.col("batch_id") < batch_id)
            incoming = incoming.unionByName(self.spark.read.parquet(f"{self.root}/batch_id={done}/waiting")) \
                .join(judged.select("order_id"), "order_id", "left_anti")
        lines = self.spark.read.schema(SCHEMAS["ticket_lines"]).parquet(self.lines) \
            .join(incoming.select("order_id").distinct(), "order_id", "left_semi")
        lines = write_table(lines, f"{base}/lines")
        newest = incoming.agg(F.max("order_ts")).scalar()
        waiting = write_table(incoming.join(lines.select("order_id"), "order_id", "left_anti")
                              .where(F.col("order_ts") > newest - F.expr(f"INTERVAL {LATENESS}")), f"{base}/waiting")
        incoming = incoming.join(waiting.select("order_id"), "order_id", "left_anti")
        res = post_orders(tables, incoming, lines, f"{base}/work", self.as_of)
        for name in self.REPLACED:
            write_table(res[name], f"{base}/{name}")
        for name in self.APPENDED:
            write_table(res[name], f"{self.root}/{name}/batch_id={batch_id}")
        self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")) \
            .write.mode("overwrite").parquet(f"{self.root}/commits/batch={batch_id}")
