"""Streams equal their batch forms across several micro-batches and a restart.

Each feed is split, in stored (arrival) order, into files landing in a fresh
folder: half of them before a first run, the rest before a second run that
resumes from the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillbook.plans import analytics, inventory, register
from tillbook.streaming import jobs, live
from tillbook.streaming.feeds import read_feed

PARTS = 6


def _land(data_dir: str, table: str, landing: str, first: int, last: int) -> None:
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    step = -(-t.num_rows // PARTS)
    for i in range(first, last):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _two_runs(spark, data_dir, table, job):
    landing = tempfile.mkdtemp(prefix=f"feed-{table}-")
    out = tempfile.mkdtemp(prefix=f"sink-{table}-")
    feeds = {table: landing}
    _land(data_dir, table, landing, 0, PARTS // 2)
    job(spark, data_dir, out_dir=out, feeds=feeds, max_files_per_trigger=1)
    _land(data_dir, table, landing, PARTS // 2, PARTS)
    return job(spark, data_dir, out_dir=out, feeds=feeds, max_files_per_trigger=1)


def test_register_ingest_lands_each_event_once(spark, sf001):
    got = _two_runs(spark, sf001, "register_log", jobs.stream_register_ingest)
    con = duck(sf001)
    assert_same(got, con, "SELECT DISTINCT * FROM register_log")


def test_x_report_stream_equals_batch(spark, sf001):
    got = _two_runs(spark, sf001, "register_log", jobs.stream_x_report)
    assert_same(got, duck(sf001), register.X_REPORT_HOURLY_SQL)


def test_sales_history_stream_equals_batch(spark, sf001):
    got = _two_runs(spark, sf001, "tickets", jobs.stream_sales_history)
    assert_same(got, duck(sf001), analytics.SALES_HISTORY_SQL)


LISTED_SQL = f"""
WITH hits AS ({inventory.AUTO_DELIST_SQL.strip().rstrip(";")})
SELECT 'menu' AS table_name, item_id AS key, is_active AND item_id NOT IN (
    SELECT item_id FROM hits WHERE item_id IS NOT NULL) AS listed FROM menu
UNION ALL SELECT 'stock_info', inventory_id, CASE WHEN inventory_id IN (
    SELECT inventory_id FROM hits) THEN FALSE ELSE is_on_menu END FROM stock_info
"""


def test_stock_streams_equal_batch_when_lines_come_first(spark, sf0001):
    """Half of the lines land before any ticket, and the run stops and resumes in between."""
    feeds = {t: tempfile.mkdtemp(prefix=f"feed-{t}-") for t in ("tickets", "ticket_lines")}
    out = tempfile.mkdtemp(prefix="sink-stock-")

    def run(job=jobs.stream_stock_alerts):
        return job(spark, sf0001, out_dir=out, feeds=feeds, max_files_per_trigger=2)
    _land(sf0001, "ticket_lines", feeds["ticket_lines"], 0, PARTS // 2)
    assert run().count() == 0
    _land(sf0001, "tickets", feeds["tickets"], 0, PARTS // 2)
    early = {r.inventory_id for r in run().collect()}
    _land(sf0001, "tickets", feeds["tickets"], PARTS // 2, PARTS)
    _land(sf0001, "ticket_lines", feeds["ticket_lines"], PARTS // 2, PARTS)
    con = duck(sf0001)
    assert_same(run(), con, inventory.AUTO_DELIST_SQL)
    assert early
    # the same run's tables, read without further input
    assert_same(run(jobs.stream_delist_items), con, LISTED_SQL)


def test_stock_alerts_do_not_depend_on_the_order_of_arrival(spark, sf0001):
    """The newest tickets land first, months before the oldest, and every line lands twice."""
    feeds = {t: tempfile.mkdtemp(prefix=f"feed-{t}-") for t in ("tickets", "ticket_lines")}
    tickets = pq.read_table(os.path.join(sf0001, "tickets.parquet")).sort_by([("order_ts", "descending")])
    half = tickets.num_rows // 2
    for i in range(2):
        for table, rows in (("tickets", tickets.slice(i * half, half + i)),
                            ("ticket_lines", pq.read_table(os.path.join(sf0001, "ticket_lines.parquet")))):
            path = os.path.join(feeds[table], f"part-{i}.parquet")
            pq.write_table(rows, path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    arriving = live.tickets_and_lines(*[read_feed(spark, feeds[t], t) for t in ("tickets", "ticket_lines")])
    # orders are matched by joins of stored tables, not one at a time in Python
    assert "Python" not in arriving._jdf.queryExecution().toString()
    got = jobs.stream_stock_alerts(spark, sf0001, feeds=feeds, max_files_per_trigger=1)
    assert_same(got, duck(sf0001), inventory.AUTO_DELIST_SQL)


def test_stock_alerts_when_all_tickets_come_before_their_lines(spark, sf0001):
    feeds = {t: tempfile.mkdtemp(prefix=f"feed-{t}-") for t in ("tickets", "ticket_lines")}
    out = tempfile.mkdtemp(prefix="sink-stock-")
    _land(sf0001, "tickets", feeds["tickets"], 0, PARTS)
    assert jobs.stream_stock_alerts(spark, sf0001, out_dir=out, feeds=feeds).count() == 0
    _land(sf0001, "ticket_lines", feeds["ticket_lines"], 0, PARTS)
    assert_same(jobs.stream_stock_alerts(spark, sf0001, out_dir=out, feeds=feeds), duck(sf0001), inventory.AUTO_DELIST_SQL)


def test_stream_posting_posts_each_ticket_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="sink-post-")
    landing = tempfile.mkdtemp(prefix="feed-post-")
    _land(sf0001, "tickets", landing, 0, 3)
    jobs.stream_post_orders(spark, sf0001, out_dir=out, feeds={"tickets": landing},
                            max_files_per_trigger=1)
    _land(sf0001, "tickets", landing, 3, PARTS)
    outcome = jobs.stream_post_orders(spark, sf0001, out_dir=out, feeds={"tickets": landing},
                                      max_files_per_trigger=1)
    assert outcome.select("batch_id").distinct().count() == PARTS
    posted = outcome.where(F.col("status") == "POSTED")
    assert posted.count() == posted.select("order_id").distinct().count() > 0
    tickets = spark.read.parquet(f"{out}/posted/tickets")
    assert tickets.count() == tickets.select("order_id").distinct().count() == posted.count()
    # a batch holds its own tickets only
    assert tickets.join(posted, ["order_id", "batch_id"], "left_anti").count() == 0


def test_streams_on_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    assert_same(jobs.stream_x_report(spark, odd_dir), con, register.X_REPORT_HOURLY_SQL)
    assert_same(jobs.stream_sales_history(spark, odd_dir), con, analytics.SALES_HISTORY_SQL)
    assert_same(jobs.stream_stock_alerts(spark, odd_dir), con, inventory.AUTO_DELIST_SQL)
    assert_same(jobs.stream_delist_items(spark, odd_dir), con, LISTED_SQL)
    assert_same(jobs.stream_register_ingest(spark, odd_dir), con,
                "SELECT DISTINCT * FROM register_log")


def test_update_log_snapshots_keep_the_newest_rows(spark):
    from tillbook.streaming.sinks import UpdateLog, current
    path = tempfile.mkdtemp(prefix="updates-")
    log = UpdateLog(path, ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 3)], [("a", 5)]]
    for i, rows in enumerate(batches):
        log(spark.createDataFrame(rows, "k string, v int"), i)
    got = {r.k: r.v for r in current(spark, path, ["k"]).collect()}
    assert got == {"a": 5, "b": 3, "c": 1}
    snaps = spark.read.parquet(f"{path}/snapshots")
    assert sorted(r.upto for r in snaps.select("upto").distinct().collect()) == [2, 4]
    # replaying a batch replaces it
    log(spark.createDataFrame([("a", 7)], "k string, v int"), 4)
    assert {r.k: r.v for r in current(spark, path, ["k"]).collect()}["a"] == 7


def test_stream_posting_keeps_the_whole_usage_log(spark, sf0001):
    out = tempfile.mkdtemp(prefix="sink-post-usage-")
    landing = tempfile.mkdtemp(prefix="feed-post-usage-")
    _land(sf0001, "tickets", landing, 0, PARTS)
    outcome = jobs.stream_post_orders(spark, sf0001, out_dir=out, feeds={"tickets": landing},
                                      max_files_per_trigger=2)
    usage = spark.read.parquet(f"{out}/posted/usage")
    posted = outcome.where(F.col("status") == "POSTED").select("order_id")
    assert usage.select("order_id").distinct().count() <= posted.count()
    assert usage.join(posted, "order_id", "left_anti").count() == 0
    first = outcome.where((F.col("batch_id") == 0) & (F.col("status") == "POSTED")).select("order_id")
    assert usage.join(first, "order_id", "left_semi").count() > 0


def test_tickets_wait_for_their_lines(spark, sf0001):
    """Lines that land a batch after their ticket still post it, once."""
    feeds = {t: tempfile.mkdtemp(prefix=f"feed-late-{t}-") for t in ("tickets", "ticket_lines")}
    out = tempfile.mkdtemp(prefix="sink-late-")

    def run() -> dict[str, str]:
        rows = jobs.stream_post_orders(spark, sf0001, out_dir=out, feeds=feeds).collect()
        assert len({r.order_id for r in rows}) == len(rows)
        return {r.order_id: r.status for r in rows}
    tickets = pq.read_table(os.path.join(sf0001, "tickets.parquet"))
    pq.write_table(tickets.slice(0, 40), os.path.join(feeds["tickets"], "a.parquet"))
    lines = pq.read_table(os.path.join(sf0001, "ticket_lines.parquet"))
    pq.write_table(lines.slice(0, 0), os.path.join(feeds["ticket_lines"], "a.parquet"))
    first = run()
    late = {o for o, status in first.items() if status == "WAITING"}
    assert late and set(first.values()) <= {"WAITING", "NO_LINES"}
    pq.write_table(lines, os.path.join(feeds["ticket_lines"], "b.parquet"))
    pq.write_table(tickets.slice(40, 1), os.path.join(feeds["tickets"], "b.parquet"))
    second = run()
    assert {o for o in late if second[o] == "POSTED"}
    assert all(second[o] == status for o, status in first.items() if o not in late)
