"""Jobs for stock listings, consumption, restocking and automatic delisting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import inventory
from tillbook.plans.analytics import HISTORY_END, HISTORY_START, open_tables
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_table
from tillbook.sources.versions import TableSet

MENU_AVAILABILITY_SQL = """
SELECT m.item_id, m.name, m.category, m.price, m.is_active,
       COALESCE(s.quantity <= COALESCE(i.min_quantity, 0), FALSE) AS out_of_stock
FROM menu m LEFT JOIN menu_links l ON l.item_id = m.item_id
LEFT JOIN stock_units s ON s.inventory_id = l.inventory_id
LEFT JOIN stock_info i ON i.inventory_id = l.inventory_id
WHERE m.is_active ORDER BY m.name, m.item_id
"""


def menu_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.menu_availability(t.menu, t.menu_links, t.stock_units, t.stock_info)


INVENTORY_LISTING_SQL = """
SELECT inventory_id, name, unit, quantity, min_quantity, is_on_menu, base_price FROM (
  SELECT s.inventory_id,
         COALESCE(i.display_name, m.name, 'Inventory Item') AS name,
         COALESCE(i.unit, m.category, '') AS unit, s.quantity,
         COALESCE(i.min_quantity, 0) AS min_quantity, COALESCE(i.is_on_menu, FALSE) AS is_on_menu,
         COALESCE(i.base_price, 0.00)::DECIMAL(10,2) AS base_price,
         row_number() OVER (PARTITION BY s.inventory_id
                            ORDER BY COALESCE(i.display_name, m.name, 'Inventory Item'),
                                     COALESCE(i.unit, m.category, '')) AS rn
  FROM stock_units s LEFT JOIN stock_info i USING (inventory_id)
  LEFT JOIN menu_links l USING (inventory_id) LEFT JOIN menu m ON m.item_id = l.item_id)
WHERE rn = 1
"""


def inventory_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.inventory_listing(t.stock_units, t.stock_info, t.menu_links, t.menu)


_USAGE = """(
  WITH t AS (SELECT DISTINCT ON (order_id) order_id, order_ts FROM tickets),
  l AS (SELECT DISTINCT ON (id) * FROM ticket_lines WHERE item_id IS NOT NULL),
  bom AS (SELECT menu_item_id AS item_id, inventory_id, quantity_used AS per_sale FROM recipes
          UNION ALL
          SELECT item_id, inventory_id, 1 FROM menu_links
          WHERE item_id NOT IN (SELECT menu_item_id FROM recipes))
  SELECT l.id AS line_id, l.order_id, l.item_id AS menu_item_id, b.inventory_id,
         timezone('UTC', t.order_ts) AS usage_time, CAST(timezone('UTC', t.order_ts) AS DATE) AS business_date,
         CAST(greatest(1, l.quantity * greatest(1, b.per_sale)) AS INTEGER) AS quantity_used
  FROM l JOIN t USING (order_id) JOIN bom b ON b.item_id = l.item_id)"""

EXPLODE_USAGE_SQL = f"SELECT * FROM {_USAGE}"


def explode_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.explode_usage(t.tickets, t.ticket_lines, t.recipes, t.menu_links)


_USAGE_BY_NAME = f"""(
  SELECT COALESCE(i.display_name, 'Inventory Item') AS item_name,
         CAST(SUM(u.quantity_used) AS BIGINT) AS used_total
  FROM {_USAGE} u LEFT JOIN stock_info i USING (inventory_id)
  WHERE u.business_date BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'
  GROUP BY 1)"""

INVENTORY_USAGE_SQL = f"SELECT * FROM {_USAGE_BY_NAME} ORDER BY used_total DESC, item_name"


def _usage_by_name(spark: SparkSession, data_dir: str, start=HISTORY_START, end=HISTORY_END):
    t = open_tables(spark, data_dir)
    if start is None or end is None:
        usage = inventory.usage_totals(t.tickets.limit(0), t.ticket_lines, t.recipes,
                                       t.menu_links)
    else:
        usage = inventory.usage_totals(inventory.tickets_between(t.tickets, start, end),
                                       t.ticket_lines, t.recipes, t.menu_links)
    return inventory.inventory_usage(usage, t.stock_info)


def inventory_usage(spark: SparkSession, data_dir: str, usage_log: str | None = None) -> DataFrame:
    """Usage per display name, from the stored log in the folder ``usage_log`` if given."""
    if usage_log is None:
        return _usage_by_name(spark, data_dir)
    t = open_tables(spark, data_dir)
    logged = TableSet(spark, usage_log).read("usage").where(F.col("business_date").between(HISTORY_START, HISTORY_END))
    return inventory.inventory_usage(logged, t.stock_info)


def inventory_usage_log(spark: SparkSession, data_dir: str, usage_log: str | None = None,
                        since: dt.date | None = None) -> DataFrame:
    """Append the usage of new sales to the stored log and return the whole log.

    Next to the usage, the log keeps a ledger of all lines handled, so running again
    adds nothing and a later recipe brings no usage for old sales.  Both are laid out
    by date and grow in one commit.  With ``since``, only sales from that date on are
    looked at, and only that part of the ledger is read.
    """
    t = open_tables(spark, data_dir)
    log = TableSet(spark, usage_log or new_run_dir(spark, "inventory_usage_log"))
    tickets, handled = t.tickets, spark.createDataFrame([], "business_date date, line_id string")
    if log.names():
        handled = log.read("handled")
    if since is not None:
        tickets = inventory.tickets_between(tickets, since, dt.date.max - dt.timedelta(days=1))
        handled = handled.where(F.col("business_date") >= F.lit(since))
    sales = write_table(inventory.new_sales(handled, tickets, t.ticket_lines), new_run_dir(spark, "new_sales"))
    by_date = ["business_date"]
    log.commit(appended={"usage": inventory.usage_with_ids(sales, t.recipes, t.menu_links),
                         "handled": sales.select("business_date", "line_id")},
               partition_by={"usage": by_date, "handled": by_date})
    return log.read("usage")


INVENTORY_USAGE_CHART_SQL = f"""
WITH u AS {_USAGE_BY_NAME}
SELECT item_name, used_total,
       least(1.0, used_total::DOUBLE / greatest(1.0, (SELECT max(used_total) FROM u)::DOUBLE)) AS share,
       repeat('#', CAST(least(40, greatest(1, used_total)) AS INTEGER)) AS bar
FROM u ORDER BY used_total DESC, item_name
"""


def inventory_usage_chart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The usage chart.  The per-name totals (one row per display name) are
    written once, so the largest total and the rows come from one computation."""
    out = out_dir or new_run_dir(spark, "inventory_usage_chart")
    by_name = write_table(_usage_by_name(spark, data_dir), f"{out}/usage_by_name")
    return inventory.inventory_usage_chart(by_name)


RESTOCK_REPORT_SQL = """
SELECT i.display_name AS item_name, s.quantity, i.min_quantity AS min_qty, i.unit
FROM stock_units s JOIN stock_info i USING (inventory_id)
WHERE i.min_quantity IS NOT NULL AND s.quantity < i.min_quantity
ORDER BY i.min_quantity - s.quantity DESC, item_name ASC NULLS LAST
"""


def restock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.restock_report(t.stock_units, t.stock_info)


_DEPLETED = f"""(
  SELECT s.inventory_id,
         CAST(CASE WHEN u.used IS NULL THEN s.quantity ELSE greatest(s.quantity - u.used, 0) END
              AS INTEGER) AS quantity,
         s.last_restocked, s.last_quantity
  FROM stock_units s
  LEFT JOIN (SELECT inventory_id, SUM(quantity_used) AS used FROM {_USAGE} GROUP BY 1) u
  USING (inventory_id))"""

DEPLETE_STOCK_SQL = f"SELECT * FROM {_DEPLETED}"


def _usage_totals(t):
    return inventory.usage_totals(t.tickets, t.ticket_lines, t.recipes, t.menu_links)


def deplete_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.deplete_stock(t.stock_units, _usage_totals(t))


RESTOCK_AFTER_SALES_SQL = f"""
SELECT d.inventory_id, i.display_name AS item_name, d.quantity, i.min_quantity AS min_qty,
       CAST(i.min_quantity - d.quantity AS INTEGER) AS shortfall
FROM {_DEPLETED} d JOIN stock_info i USING (inventory_id)
WHERE i.min_quantity IS NOT NULL AND d.quantity < i.min_quantity
"""


def restock_after_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.restock_after_sales(t.stock_units, t.stock_info, _usage_totals(t))


STOCK_VIEW_SQL = "SELECT inventory_id, quantity, last_restocked, last_quantity FROM stock_units"


def stock_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.stock_view(spark, t.stock_units)


STOCK_CHECK_SQL = """
WITH t AS (SELECT DISTINCT order_id FROM tickets),
l AS (SELECT DISTINCT ON (id) * FROM ticket_lines WHERE order_id IN (SELECT order_id FROM t)),
chk AS (SELECT l.order_id,
               l.item_id IS NULL OR COALESCE(s.quantity >= l.quantity, FALSE) AS ok
        FROM l LEFT JOIN menu_links k ON k.item_id = l.item_id
        LEFT JOIN stock_units s ON s.inventory_id = k.inventory_id)
SELECT order_id, bool_and(ok) AS available FROM chk GROUP BY order_id
"""


def stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return inventory.stock_check(t.tickets, t.ticket_lines, t.menu_links, t.stock_units)


AUTO_DELIST_SQL = f"""
WITH units AS (
  SELECT i.inventory_id, COALESCE(i.min_quantity, 0) AS min_q, s.quantity AS stored
  FROM stock_info i JOIN stock_units s USING (inventory_id) WHERE i.is_on_menu),
walk AS (
  SELECT u.inventory_id, u.order_id, u.usage_time, n.stored, n.min_q,
         SUM(u.quantity_used) OVER (PARTITION BY u.inventory_id
             ORDER BY u.usage_time, u.order_id, u.line_id, u.quantity_used
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM {_USAGE} u JOIN units n USING (inventory_id)),
hit AS (
  SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY cum) AS rn FROM walk
  WHERE greatest(0, stored - cum) <= min_q)
SELECT h.inventory_id, h.order_id, h.usage_time,
       CAST(greatest(0, h.stored - h.cum) AS INTEGER) AS remaining,
       (SELECT min(item_id) FROM menu_links k WHERE k.inventory_id = h.inventory_id) AS item_id
FROM hit h WHERE rn = 1
"""


def auto_delist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find each on-menu unit's first sale at or below its minimum; write the delisted tables.

    The crossings are written once to the output folder and read back, so the
    menu and metadata updates and the returned result reuse one computation.
    """
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "auto_delist")
    usage = inventory.explode_usage(t.tickets, t.ticket_lines, t.recipes, t.menu_links)
    hits = inventory.first_crossings(usage, t.stock_units, t.stock_info, t.menu_links)
    hits = write_table(hits, f"{out}/crossings")
    write_table(inventory.deactivate_items(t.menu, hits), f"{out}/menu")
    write_table(inventory.clear_on_menu(t.stock_info, hits), f"{out}/stock_info")
    return hits


STOCK_COUNT_VARIANCE_SQL = f"""
WITH c AS (SELECT inventory_id, CAST(timezone('UTC', counted_at) AS DATE) AS counted_on,
                  arg_max(quantity, (counted_at, count_id)) AS counted
           FROM stock_counts WHERE inventory_id IS NOT NULL AND counted_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, lag(counted_on) OVER w AS previous_on, lag(counted) OVER w AS before
      FROM c WINDOW w AS (PARTITION BY inventory_id ORDER BY counted_on)),
f AS (SELECT inventory_id, purchase_date AS day, quantity AS purchased, 0 AS used
      FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases)
      UNION ALL SELECT inventory_id, business_date, 0, quantity_used FROM {_USAGE}),
t AS (SELECT s.inventory_id, counted_on, previous_on, before, counted, CAST(COALESCE(SUM(purchased), 0) AS BIGINT) AS purchased,
             CAST(COALESCE(SUM(used), 0) AS BIGINT) AS used
      FROM s LEFT JOIN f ON f.inventory_id = s.inventory_id AND f.day > previous_on AND f.day <= counted_on
      WHERE previous_on IS NOT NULL GROUP BY ALL)
SELECT inventory_id, counted_on, previous_on, purchased, used, before + purchased - used AS expected, counted,
       before + purchased - used - counted AS missing FROM t
"""


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physical count with the stock it should find, to see waste, theft and wrong recipes."""
    t = open_tables(spark, data_dir)
    usage = inventory.explode_usage(t.tickets, t.ticket_lines, t.recipes, t.menu_links)
    return inventory.count_variance(t.stock_counts, t.purchases, usage)
