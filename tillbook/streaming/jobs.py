"""Runnable streaming jobs.

Each job streams a whole feed to the end (``availableNow``), keeping its
progress in a checkpoint under the output folder, and returns the sink's
final contents.  Run again with the same ``out_dir`` it resumes from the
checkpoint: nothing is counted or posted twice.  ``feeds`` can point a
table at another folder of files (a landing folder of a live feed), and
``max_files_per_trigger`` caps how many files one micro-batch takes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import new_run_dir, use_utc
from tillbook.sources import Tables
from tillbook.sources.tables import table_path
from tillbook.sources.schemas import SCHEMAS
from tillbook.streaming import live
from tillbook.streaming.feeds import read_feed
from tillbook.streaming.sinks import UpdateLog, current

POSTING_AS_OF = dt.date(2024, 4, 1)
# Far beyond the promised lateness, so that a feed can also be replayed in large parts.
RETENTION = dt.timedelta(days=120)


def _feed(spark, data_dir, table, feeds, max_files):
    path = (feeds or {}).get(table, f"{data_dir.rstrip('/')}/{table}.parquet")
    return read_feed(spark, path, table, max_files)


def _run(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a query to the end of its input.

    Streams get no adaptive coalescing, so the number of state partitions is
    set when the query first starts (the checkpoint keeps it afterwards): by
    default one per core of the cluster rather than the batch shuffle setting.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    q.awaitTermination()


def stream_register_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           feeds: dict[str, str] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the register feed as a table with one row per distinct event."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_register_ingest")
    events = _feed(spark, data_dir, "register_log", feeds, max_files_per_trigger)
    _run(live.register_events_once(events).writeStream.format("parquet")
         .option("path", f"{out}/table").outputMode("append"), f"{out}/checkpoint")
    return spark.read.schema(SCHEMAS["register_log"]).parquet(f"{out}/table")


def stream_x_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    feeds: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep hourly register totals current; returns the hourly X report at the end."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_x_report")
    events = _feed(spark, data_dir, "register_log", feeds, max_files_per_trigger)
    _run(live.hourly_register_updates(events).writeStream.outputMode("update")
         .foreachBatch(UpdateLog(f"{out}/updates", ["business_date", "w"])), f"{out}/checkpoint")
    windows = current(spark, f"{out}/updates", ["business_date", "w"])
    return live.x_report_from_windows(windows).orderBy("business_date", "hr")


def stream_sales_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         feeds: dict[str, str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Live ticket count and sales per calendar hour; returns the final per-hour table."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_sales_history")
    tickets = _feed(spark, data_dir, "tickets", feeds, max_files_per_trigger)
    _run(live.hourly_ticket_updates(tickets).writeStream.outputMode("update")
         .foreachBatch(UpdateLog(f"{out}/updates", ["w"])), f"{out}/checkpoint")
    windows = current(spark, f"{out}/updates", ["w"])
    return live.sales_history_from_windows(windows).orderBy("hour_bucket")


def _watch_stock(spark: SparkSession, data_dir: str, out: str, feeds: dict[str, str] | None,
                 max_files: int | None, retention: dt.timedelta) -> live.StockWatch:
    """Match lines with their tickets and keep alerts, menu and stock metadata current."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    names = ("menu", "menu_links", "recipes", "stock_units", "stock_info")
    watch = live.StockWatch(spark, {name: t[name] for name in names}, f"{out}/stock", retention)
    arriving = live.tickets_and_lines(_feed(spark, data_dir, "tickets", feeds, max_files),
                                      _feed(spark, data_dir, "ticket_lines", feeds, max_files))
    _run(arriving.writeStream.foreachBatch(watch), f"{out}/checkpoint")
    return watch


def stream_stock_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        feeds: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None,
                        retention: dt.timedelta = RETENTION) -> DataFrame:
    """Alert once per on-menu unit when arriving sales first leave it at or below its minimum.

    Tickets and lines are both streamed.  ``retention`` is how long, in the time of
    the sales, a line waits for its ticket.
    """
    out = out_dir or new_run_dir(spark, "stream_stock_alerts")
    return _watch_stock(spark, data_dir, out, feeds, max_files_per_trigger, retention).latest(spark, "alerts")


def stream_delist_items(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        feeds: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None,
                        retention: dt.timedelta = RETENTION) -> DataFrame:
    """Take items off the menu while sales arrive; returns what each stored table lists at the end.

    The menu and the stock metadata after each micro-batch are under
    ``{out_dir}/stock``; their other columns stay as they are.
    """
    out = out_dir or new_run_dir(spark, "stream_delist_items")
    watch = _watch_stock(spark, data_dir, out, feeds, max_files_per_trigger, retention)
    return watch.latest(spark, "menu").select(
        F.lit("menu").alias("table_name"), F.col("item_id").alias("key"), F.col("is_active").alias("listed")).unionByName(
        watch.latest(spark, "stock_info").select(
            F.lit("stock_info").alias("table_name"), F.col("inventory_id").alias("key"), F.col("is_on_menu").alias("listed")))


def stream_post_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       feeds: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Post arriving tickets continuously against the stock left by earlier ones.

    Returns the outcome (order_id, status, batch_id) of every ticket seen; it is WAITING
    while a recent ticket has no lines yet.  Posted
    rows are added under ``{out_dir}/posted/{table}``; stock and master data after
    each micro-batch are under ``{out_dir}/posted/batch_id=N``.
    """
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "stream_post_orders")
    t = Tables(spark, data_dir)
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("tickets", "ticket_lines")}
    initial = {**empty, "menu": t.menu, "menu_links": t.menu_links, "recipes": t.recipes,
               "stock_units": t.stock_units, "stock_info": t.stock_info, "staff": t.staff,
               "patrons": t.patrons, "register_log": t.register_log}
    lines = (feeds or {}).get("ticket_lines", table_path(data_dir, "ticket_lines"))
    poster = live.StreamPoster(spark, initial, lines, f"{out}/posted", POSTING_AS_OF)
    tickets = _feed(spark, data_dir, "tickets", feeds, max_files_per_trigger)
    _run(tickets.writeStream.foreachBatch(poster), f"{out}/checkpoint")
    waiting = poster.waiting().select("order_id", F.lit("WAITING").alias("status"), "batch_id").distinct()
    return spark.read.parquet(f"{out}/posted/outcome").select("order_id", "status", "batch_id").unionByName(waiting)
