"""Jobs for register reports, the end-of-day close and its undo."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import day_range
from tillbook.operators import register
from tillbook.plans.analytics import HISTORY_END, HISTORY_START, open_tables
from tillbook.session import new_run_dir
from tillbook.sources.versions import TableSet

# Register events run one day past the ticket history (late closes).
REGISTER_END = "2024-04-01"
# Time at which the close job runs: the morning after the last register day.
CLOSE_AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)

_EVENTS_ONCE = "(SELECT DISTINCT ON (activity_id) * FROM register_log)"

X_REPORT_HOURLY_SQL = f"""
SELECT business_date, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hr,
       CAST(COUNT(*) AS BIGINT) AS sales_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22,2)) AS sales_total,
       CAST(COALESCE(SUM(tax_amount), 0) AS DECIMAL(22,2)) AS tax_total
FROM {_EVENTS_ONCE} WHERE activity_type = 'SALE' GROUP BY 1, 2 ORDER BY 1, 2
"""


def x_report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.x_report_hourly(open_tables(spark, data_dir).register_log)


_X_TOTALS = f"""(
  SELECT c.business_date,
         CAST(COALESCE(s.sales_count, 0) AS BIGINT) AS sales_count,
         CAST(COALESCE(s.sales_total, 0) AS DECIMAL(22,2)) AS sales_total,
         CAST(COALESCE(s.tax_total, 0) AS DECIMAL(22,2)) AS tax_total,
         CAST(COALESCE(s.cash_total, 0) AS DECIMAL(22,2)) AS cash_total,
         CAST(COALESCE(s.non_cash_total, 0) AS DECIMAL(22,2)) AS non_cash_total,
         CAST(COALESCE(s.item_count, 0) AS BIGINT) AS item_count
  FROM (SELECT CAST(d AS DATE) AS business_date
        FROM range(DATE '{HISTORY_START}', DATE '{REGISTER_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)) c
  LEFT JOIN (
    SELECT business_date, COUNT(*) AS sales_count, SUM(amount) AS sales_total,
           SUM(tax_amount) AS tax_total,
           SUM(amount) FILTER (WHERE lower(payment_method) = 'cash') AS cash_total,
           SUM(amount) FILTER (WHERE lower(payment_method) <> 'cash') AS non_cash_total,
           SUM(item_count) AS item_count
    FROM {_EVENTS_ONCE} WHERE activity_type = 'SALE' GROUP BY 1) s USING (business_date))"""

X_REPORT_TOTALS_SQL = f"SELECT * FROM {_X_TOTALS} ORDER BY 1"


def _register_dates(spark):
    return day_range(spark, HISTORY_START, REGISTER_END)


def x_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return register.x_report_totals(t.register_log, _register_dates(spark))


Z_REPORT_SQL = f"""
SELECT business_date AS report_date, sales_count, sales_total, tax_total, cash_total,
       non_cash_total, item_count,
       'Z REPORT' || chr(10) || 'Business date: ' || strftime(business_date, '%Y-%m-%d') || chr(10) || chr(10)
       || 'Sales count: ' || sales_count || chr(10) || 'Items sold: ' || item_count || chr(10)
       || 'Gross sales: $' || CAST(sales_total AS VARCHAR) || chr(10)
       || 'Tax information: $' || CAST(tax_total AS VARCHAR) || chr(10)
       || 'Cash total: $' || CAST(cash_total AS VARCHAR) || chr(10)
       || 'Other payment methods: $' || CAST(non_cash_total AS VARCHAR) || chr(10)
       || 'Discounts: $0.00' || chr(10) || 'Voids: 0' || chr(10) || 'Service charges: $0.00' || chr(10)
       || 'Employee signatures: ' || repeat('_', 26) || chr(10) AS report_text
FROM {_X_TOTALS} ORDER BY 1
"""


def z_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return register.z_report(t.register_log, _register_dates(spark))


Z_REPORT_LOOKUP_SQL = f"""
WITH c AS (SELECT CAST(d AS DATE) AS report_date
           FROM range(DATE '{HISTORY_START}', DATE '{HISTORY_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d))
SELECT c.report_date,
       CASE WHEN z.report_date IS NULL THEN 'not_generated'
            WHEN z.report_text IS NULL OR trim(z.report_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank'
            ELSE 'stored' END AS status,
       CASE WHEN z.report_date IS NULL THEN 'Z REPORT' || chr(10) || 'Business date: ' || strftime(c.report_date, '%Y-%m-%d') || chr(10) || chr(10) || 'No Z-report has been generated for today yet.' || chr(10)
            WHEN z.report_text IS NULL OR trim(z.report_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'Z REPORT' || chr(10) || 'Business date: ' || strftime(c.report_date, '%Y-%m-%d') || chr(10) || chr(10) || '(Report exists but is empty.)' || chr(10)
            ELSE z.report_text END AS report_text
FROM c LEFT JOIN day_closes z USING (report_date) ORDER BY 1
"""


def z_report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return register.z_report_lookup(t.day_closes, day_range(spark, HISTORY_START, HISTORY_END))


SALES_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ON (order_id) * FROM tickets),
s AS (SELECT order_id, COALESCE(SUM(quantity * unit_price), 0) AS subtotal, SUM(quantity) AS n
      FROM (SELECT DISTINCT ON (id) * FROM ticket_lines) GROUP BY 1)
SELECT t.order_id, CAST(timezone('UTC', t.order_ts) AS DATE) AS business_date,
       timezone('UTC', t.order_ts) AS event_time, 'SALE' AS activity_type, CAST(COALESCE(t.total_price, 0) AS DECIMAL(12,2)) AS amount,
       CAST(greatest(COALESCE(t.total_price, 0) - COALESCE(s.subtotal, 0), 0) AS DECIMAL(12,2)) AS tax_amount,
       COALESCE(t.payment_method, 'Cash') AS payment_method,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS item_count
FROM t LEFT JOIN s USING (order_id)
"""


def sales_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return register.sales_activity(t.tickets, t.ticket_lines)


CLOSE_DAYS_SQL = f"""
WITH fresh AS (SELECT DISTINCT business_date FROM register_log
               WHERE business_date NOT IN (SELECT report_date FROM day_closes)),
z AS ({Z_REPORT_SQL.replace("ORDER BY 1", "")})
SELECT z.*, CAST(n.cleared AS BIGINT) AS cleared_events
FROM z JOIN (SELECT business_date, COUNT(*) AS cleared FROM {_EVENTS_ONCE} GROUP BY 1) n
  ON n.business_date = z.report_date
WHERE z.report_date IN (SELECT business_date FROM fresh)
"""


def close_days(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               as_of: dt.datetime = CLOSE_AS_OF) -> DataFrame:
    """Close every open register date; the new day_closes and register_log appear together in ``out_dir``."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "close_days")
    dates = t.register_log.select("business_date").distinct()
    result = register.close_days(t.register_log, t.day_closes, dates, as_of)
    tables = TableSet(spark, out)
    tables.commit({name: result[name] for name in ("closed", "day_closes", "register_log")})
    return tables.read("closed")


REOPEN_DAYS_SQL = """
WITH t AS (SELECT DISTINCT ON (order_id) * FROM tickets
           WHERE CAST(timezone('UTC', order_ts) AS DATE) IN (SELECT report_date FROM day_closes)),
s AS (SELECT order_id, COALESCE(SUM(quantity * unit_price), 0) AS subtotal, SUM(quantity) AS n
      FROM (SELECT DISTINCT ON (id) * FROM ticket_lines) GROUP BY 1)
SELECT t.order_id, CAST(timezone('UTC', t.order_ts) AS DATE) AS business_date,
       timezone('UTC', t.order_ts) AS event_time, CAST(COALESCE(t.total_price, 0) AS DECIMAL(12,2)) AS amount,
       CAST(greatest(COALESCE(t.total_price, 0) - COALESCE(s.subtotal, 0), 0) AS DECIMAL(12,2)) AS tax_amount,
       'Cash' AS payment_method, CAST(COALESCE(s.n, 0) AS BIGINT) AS item_count
FROM t LEFT JOIN s USING (order_id)
"""


def reopen_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reopen every closed date; the new day_closes and register_log appear together in ``out_dir``."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "reopen_days")
    dates = t.day_closes.select(F.col("report_date").alias("business_date")).distinct()
    result = register.reopen_days(t.day_closes, t.register_log, t.tickets, t.ticket_lines, dates)
    tables = TableSet(spark, out)
    tables.commit({name: result[name] for name in ("rebuilt", "day_closes", "register_log")})
    return tables.read("rebuilt")


STAFF_REGISTER_REVIEW_SQL = f"""
WITH l AS (SELECT order_id, SUM(quantity * unit_price) AS subtotal
           FROM (SELECT DISTINCT ON (id) * FROM ticket_lines) GROUP BY 1),
e AS (SELECT order_id, SUM(amount) FILTER (WHERE activity_type = 'RETURN') AS returned,
             SUM(amount) FILTER (WHERE activity_type = 'VOID') AS voided FROM {_EVENTS_ONCE} GROUP BY 1),
t AS (SELECT COALESCE(s.employee_id, 'UNASSIGNED') AS employee_id, t.order_id, t.total_price
      FROM (SELECT DISTINCT ON (order_id) * FROM tickets) t LEFT JOIN staff s USING (employee_id)),
who AS (SELECT employee_id, name FROM staff
        UNION ALL SELECT DISTINCT employee_id, NULL FROM t WHERE employee_id = 'UNASSIGNED')
SELECT who.employee_id, who.name, CAST(COUNT(t.order_id) AS BIGINT) AS tickets,
       CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(22,2)) AS sales,
       CAST(COALESCE(SUM(returned), 0) AS DECIMAL(22,2)) AS returned,
       CAST(COALESCE(SUM(voided), 0) AS DECIMAL(22,2)) AS voided,
       CAST(COUNT(*) FILTER (WHERE total_price < COALESCE(subtotal, 0)) AS BIGINT) AS undercharged
FROM who LEFT JOIN t USING (employee_id) LEFT JOIN l USING (order_id) LEFT JOIN e USING (order_id)
GROUP BY 1, 2
"""


def staff_register_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales beside returns, voids and undercharged tickets per employee, to find till mistakes."""
    t = open_tables(spark, data_dir)
    return register.staff_review(t.staff, t.tickets, t.ticket_lines, t.register_log)
