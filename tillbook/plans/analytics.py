"""Jobs for the sales analytics and product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import day_range
from tillbook.operators import products, sales
from tillbook.session import use_utc
from tillbook.sources import Tables

# Default report window of the date-list reports: the whole trading history.
HISTORY_START = "2023-01-02"
HISTORY_END = "2024-03-31"
# Default range of the sales report: the third quarter of 2023.
REPORT_START = "2023-07-01"
REPORT_END = "2023-09-30"


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The source tables of a data folder, with the session pinned to UTC."""
    use_utc(spark)
    return Tables(spark, data_dir)


TOTAL_SALES_SQL = """
SELECT CAST(SUM(total_price) AS DECIMAL(22,2)) AS total_sales
FROM (SELECT DISTINCT ON (order_id) * FROM tickets)
"""


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.total_sales(open_tables(spark, data_dir).tickets)


TOTAL_NUM_ORDERS_SQL = """
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_num_orders FROM tickets
"""


def total_num_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.total_num_orders(open_tables(spark, data_dir).tickets)


DISTINCT_WEEKS_SQL = """
SELECT CAST(COUNT(DISTINCT date_trunc('week', timezone('UTC', order_ts))) AS BIGINT) AS distinct_weeks
FROM tickets
"""


def distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_weeks(open_tables(spark, data_dir).tickets)


_TICKETS_ONCE = "(SELECT DISTINCT ON (order_id) *, timezone('UTC', order_ts) AS ts FROM tickets)"

WEEKLY_SALES_SQL = f"""
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS order_count
FROM {_TICKETS_ONCE} GROUP BY 1 ORDER BY 1
"""


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_sales(open_tables(spark, data_dir).tickets)


WEEKLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start,
       CAST(SUM(total_price) AS DECIMAL(22,2)) AS week_sales
FROM {_TICKETS_ONCE} GROUP BY 1 ORDER BY 1
"""


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_revenue(open_tables(spark, data_dir).tickets)


SALES_HISTORY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_bucket, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(total_price) AS DECIMAL(22,2)) AS total_sales
FROM {_TICKETS_ONCE} GROUP BY 1 ORDER BY 1
"""


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_history(open_tables(spark, data_dir).tickets)


AVERAGE_TOTAL_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_price) AS DOUBLE) / COUNT(total_price) AS avg_ticket,
       CAST(SUM(total_price) AS DECIMAL(22,2)) AS sales
FROM {_TICKETS_ONCE} GROUP BY 1 ORDER BY 1
"""


def average_total_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.average_total_month(open_tables(spark, data_dir).tickets)


_DAILY = f"""(SELECT CAST(ts AS DATE) AS day, CAST(SUM(total_price) AS DECIMAL(22,2)) AS total_sales
             FROM {_TICKETS_ONCE} GROUP BY 1)"""

PEAK_SALES_DAY_SQL = f"""
SELECT day, total_sales FROM {_DAILY} ORDER BY total_sales DESC NULLS FIRST, day LIMIT 10
"""


def peak_sales_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_sales_day(open_tables(spark, data_dir).tickets, 10)


LOWEST_TEN_DAYS_SQL = f"""
SELECT day, total_sales FROM {_DAILY} ORDER BY total_sales ASC NULLS LAST, day LIMIT 10
"""


def lowest_ten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.lowest_ten_days(open_tables(spark, data_dir).tickets, 10)


PEAK_HOURS_PER_DAY_SQL = f"""
SELECT day, busiest_hour, order_count FROM (
  SELECT day, busiest_hour, order_count,
         row_number() OVER (PARTITION BY day ORDER BY order_count DESC, busiest_hour) AS rn
  FROM (SELECT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS busiest_hour,
               CAST(COUNT(*) AS BIGINT) AS order_count
        FROM {_TICKETS_ONCE} GROUP BY 1, 2))
WHERE rn = 1 ORDER BY day
"""


def peak_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_hours_per_day(open_tables(spark, data_dir).tickets)


ORDERS_BY_PAYMENT_SQL = f"""
WITH h AS (
  SELECT order_id, total_price,
         CAST(('0x' || substr(md5(order_id), 1, 8)) AS BIGINT) AS u
  FROM {_TICKETS_ONCE}),
s AS (SELECT *, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS v FROM h)
SELECT CASE WHEN v % 3 = 0 THEN 'Card' WHEN v % 3 = 1 THEN 'Cash' ELSE 'Mobile' END AS payment_method,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_price) AS DECIMAL(22,2)) AS sales
FROM s GROUP BY 1 ORDER BY sales DESC
"""


def orders_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_payment(open_tables(spark, data_dir).tickets)


_CALENDAR = f"""(SELECT CAST(d AS DATE) AS business_date
                 FROM range(DATE '{HISTORY_START}', DATE '{HISTORY_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))"""

DAILY_ORDER_COUNT_SQL = f"""
SELECT c.business_date, CAST(COALESCE(n.cnt, 0) AS BIGINT) AS cnt
FROM {_CALENDAR} c
LEFT JOIN (SELECT CAST(ts AS DATE) AS business_date, COUNT(*) AS cnt FROM {_TICKETS_ONCE} GROUP BY 1) n
USING (business_date) ORDER BY 1
"""


def daily_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return sales.daily_order_count(t.tickets, day_range(spark, HISTORY_START, HISTORY_END))


_LINES_ONCE = "(SELECT DISTINCT ON (id) * FROM ticket_lines)"

DAILY_LINE_SALES_SQL = f"""
SELECT c.business_date, CAST(COALESCE(s.total, 0) AS DECIMAL(22,2)) AS total
FROM {_CALENDAR} c
LEFT JOIN (SELECT CAST(t.ts AS DATE) AS business_date, SUM(l.quantity * l.unit_price) AS total
           FROM {_LINES_ONCE} l JOIN {_TICKETS_ONCE} t USING (order_id) GROUP BY 1) s
USING (business_date) ORDER BY 1
"""


def daily_line_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return sales.daily_line_sales(t.tickets, t.ticket_lines,
                                  day_range(spark, HISTORY_START, HISTORY_END))


REGISTER_DAILY_RECONCILIATION_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (activity_id) * FROM register_log),
t AS {_TICKETS_ONCE},
reg AS (SELECT e.business_date, SUM(e.amount) AS register_sales,
               COUNT(*) FILTER (WHERE t.order_id IS NULL) AS sales_without_ticket
        FROM ev e LEFT JOIN t ON e.order_id = t.order_id
        WHERE e.activity_type = 'SALE' GROUP BY 1),
tic AS (SELECT CAST(ts AS DATE) AS business_date, SUM(total_price) AS ticket_sales FROM t GROUP BY 1)
SELECT business_date,
       CAST(COALESCE(register_sales, 0) AS DECIMAL(22,2)) AS register_sales,
       CAST(COALESCE(ticket_sales, 0) AS DECIMAL(22,2)) AS ticket_sales,
       CAST(COALESCE(register_sales, 0) - COALESCE(ticket_sales, 0) AS DECIMAL(23,2)) AS gap,
       CAST(COALESCE(sales_without_ticket, 0) AS BIGINT) AS sales_without_ticket
FROM reg FULL OUTER JOIN tic USING (business_date) ORDER BY 1
"""


def register_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return sales.register_daily_reconciliation(t.register_log, t.tickets)


_NAMED_LINES = f"(SELECT l.*, m.name, m.category FROM {_LINES_ONCE} l JOIN menu m ON l.item_id = m.item_id)"

TOP_ITEMS_BY_QUANTITY_SQL = f"""
SELECT name, CAST(SUM(quantity) AS BIGINT) AS total_qty_sold FROM {_NAMED_LINES}
GROUP BY name ORDER BY total_qty_sold DESC, name LIMIT 10
"""


def top_items_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.top_items_by_quantity(t.ticket_lines, t.menu, 10)


MOST_USED_ITEMS_SQL = f"""
SELECT name, CAST(SUM(quantity) AS BIGINT) AS total_used FROM {_NAMED_LINES}
GROUP BY name ORDER BY total_used DESC, name LIMIT 25
"""


def most_used_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.most_used_items(t.ticket_lines, t.menu, 25)


TOP_ITEMS_BY_REVENUE_SQL = f"""
SELECT name, CAST(SUM(quantity * unit_price) AS DECIMAL(22,2)) AS revenue FROM {_NAMED_LINES}
GROUP BY name ORDER BY revenue DESC NULLS FIRST, name LIMIT 10
"""


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.top_items_by_revenue(t.ticket_lines, t.menu, 10)


SELLER_PER_CATEGORY_SQL = f"""
SELECT category, name AS top_item, qty_sold FROM (
  SELECT category, name, qty_sold,
         row_number() OVER (PARTITION BY category ORDER BY qty_sold DESC, name) AS rn
  FROM (SELECT category, name, CAST(SUM(quantity) AS BIGINT) AS qty_sold
        FROM {_NAMED_LINES} GROUP BY 1, 2))
WHERE rn = 1 ORDER BY category
"""


def seller_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.seller_per_category(t.ticket_lines, t.menu)


BEST_OF_WORST_SQL = f"""
WITH t AS {_TICKETS_ONCE},
daily AS (SELECT CAST(ts AS DATE) AS day, CAST(SUM(total_price) AS DECIMAL(22,2)) AS day_sales
          FROM t GROUP BY 1),
worst AS (SELECT week_start, day AS lowest_sales_day, day_sales AS lowest_day_sales FROM (
            SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start,
                   row_number() OVER (PARTITION BY date_trunc('week', day)
                                      ORDER BY day_sales ASC NULLS LAST, day) AS rn
            FROM daily) WHERE rn = 1),
sold AS (SELECT CAST(t.ts AS DATE) AS day, n.name, CAST(SUM(n.quantity) AS BIGINT) AS qty
         FROM {_NAMED_LINES} n JOIN t USING (order_id)
         WHERE CAST(t.ts AS DATE) IN (SELECT lowest_sales_day FROM worst)
         GROUP BY 1, 2),
best AS (SELECT day, name, qty FROM (
           SELECT *, row_number() OVER (PARTITION BY day ORDER BY qty DESC, name) AS rn FROM sold)
         WHERE rn = 1)
SELECT w.week_start, w.lowest_sales_day, w.lowest_day_sales,
       b.name AS top_seller_item, b.qty AS top_seller_qty
FROM worst w LEFT JOIN best b ON b.day = w.lowest_sales_day ORDER BY 1
"""


def best_of_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.best_of_worst(t.tickets, t.ticket_lines, t.menu)


SALES_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT order_id FROM {_TICKETS_ONCE}
           WHERE CAST(ts AS DATE) BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}')
SELECT name, CAST(SUM(quantity) AS BIGINT) AS qty,
       CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(22,2)) AS revenue
FROM {_NAMED_LINES} n JOIN t USING (order_id)
GROUP BY name ORDER BY revenue DESC, qty DESC, name
"""


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.sales_report(t.tickets, t.ticket_lines, t.menu, REPORT_START, REPORT_END)


MENU_ITEM_INV_SQL = """
SELECT m.name AS menu_item, s.quantity AS inventory_quantity
FROM menu_links l JOIN menu m ON l.item_id = m.item_id
JOIN stock_units s ON l.inventory_id = s.inventory_id
ORDER BY 1, 2
"""


def menu_item_inv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.menu_item_inv(t.menu, t.menu_links, t.stock_units)


INV_COST_SUMMARY_SQL = """
SELECT m.name AS item_name, s.quantity,
       CASE WHEN s.quantity < 200 THEN 'LOW' WHEN s.quantity < 800 THEN 'MEDIUM' ELSE 'OK' END
         AS stock_status
FROM menu_links l JOIN menu m ON l.item_id = m.item_id
JOIN stock_units s ON l.inventory_id = s.inventory_id
ORDER BY s.quantity, item_name LIMIT 15
"""


def inv_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return products.inv_cost_summary(t.stock_units, t.menu_links, t.menu, 15)
