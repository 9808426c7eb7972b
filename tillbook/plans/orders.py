"""Jobs for the order pipeline: carts, baskets, pricing, validation and loyalty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers, orders
from tillbook.plans.analytics import open_tables
from tillbook.session import new_run_dir
from tillbook.sources.sinks import write_table

# Date new default parties would start on, when a table is empty.
DEFAULTS_AS_OF = dt.date(2024, 4, 1)
# Sales target of the rescaling job.
SALES_TARGET = "1250000.00"


def replay_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.replay_carts(open_tables(spark, data_dir).cart_edits)


_LINES_ONCE = "(SELECT DISTINCT ON (id) * FROM ticket_lines)"

CONSOLIDATE_BASKETS_SQL = f"""
SELECT order_id, item_id, CAST(SUM(quantity) AS BIGINT) AS quantity,
       arg_min_null(unit_price, (line_no, id)) AS unit_price, CAST(COUNT(*) AS BIGINT) AS line_count
FROM {_LINES_ONCE} WHERE item_id IS NOT NULL GROUP BY 1, 2
"""


def consolidate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.consolidate_baskets(open_tables(spark, data_dir).ticket_lines).drop("first_id", "first_line_no")


PRICE_ORDERS_SQL = f"""
WITH s AS (SELECT order_id, CAST(COALESCE(SUM(quantity * unit_price), 0) AS DECIMAL(22,2)) AS subtotal,
                  CAST(SUM(quantity) AS BIGINT) AS item_count
           FROM {_LINES_ONCE} GROUP BY 1)
SELECT order_id, subtotal, CAST(ROUND(subtotal * 0.08, 2) AS DECIMAL(22,2)) AS tax_tip,
       CAST(subtotal + ROUND(subtotal * 0.08, 2) AS DECIMAL(23,2)) AS total, item_count
FROM s
"""


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.price_orders(open_tables(spark, data_dir).ticket_lines, "0.08", "0")


ORDER_ITEM_MAP_SQL = f"""
WITH p AS (SELECT order_id, item_id, SUM(quantity) AS qty, SUM(quantity * unit_price) AS v
           FROM {_LINES_ONCE} GROUP BY 1, 2)
SELECT order_id,
       COALESCE(map_from_entries(list((item_id, CAST(qty AS INTEGER)) ORDER BY item_id)
                FILTER (WHERE item_id IS NOT NULL)), MAP {{}})::MAP(VARCHAR, INTEGER) AS item_quantity,
       CAST(COALESCE(SUM(v), 0) AS DECIMAL(22,2)) AS total_price
FROM p GROUP BY 1
"""


def order_item_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_item_map(open_tables(spark, data_dir).ticket_lines)


VALIDATE_ORDERS_SQL = """
SELECT order_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM ticket_lines) THEN 'NO_LINES'
            WHEN total_price IS NULL OR total_price <= 0 THEN 'BAD_TOTAL' ELSE 'OK' END AS status
FROM (SELECT DISTINCT ON (order_id) * FROM tickets)
"""


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return orders.validate_orders(t.tickets, t.ticket_lines)


ASSIGN_DEFAULT_PARTIES_SQL = """
SELECT order_id,
       COALESCE(employee_id, (SELECT employee_id FROM staff ORDER BY start_date, employee_id LIMIT 1))
         AS employee_id,
       COALESCE(customer_id, (SELECT min(customer_id) FROM patrons)) AS customer_id
FROM (SELECT DISTINCT ON (order_id) * FROM tickets)
"""


def assign_default_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return orders.assign_default_parties(t.tickets, t.staff, t.patrons, DEFAULTS_AS_OF)["tickets"]


CUSTOMER_LOYALTY_SQL = """
WITH t AS (SELECT DISTINCT ON (order_id) * FROM tickets)
SELECT p.customer_id, CAST(COALESCE(floor(SUM(t.total_price)), 0) AS BIGINT) AS points,
       COALESCE(list(t.order_id ORDER BY t.order_ts, t.order_id) FILTER (WHERE t.order_id IS NOT NULL),
                []::VARCHAR[]) AS purchase_history
FROM patrons p LEFT JOIN t ON t.customer_id = p.customer_id GROUP BY 1
"""


def customer_loyalty(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute points and histories; write the patrons table with them."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "customer_loyalty")
    loyalty = write_table(orders.customer_loyalty(t.patrons, t.tickets), f"{out}/loyalty")
    write_table(orders.apply_loyalty(t.patrons, loyalty), f"{out}/patrons")
    return loyalty


RESCALE_TO_TARGET_SQL = f"""
WITH t AS (SELECT DISTINCT ON (order_id) * FROM tickets),
f AS (SELECT CASE WHEN SUM(total_price) IS NULL OR SUM(total_price) = 0 THEN 1.0
                  ELSE least(1.25, greatest(0.75, ROUND({SALES_TARGET} / SUM(total_price), 8))) END AS f
      FROM t)
SELECT order_id, CAST(f.f AS DECIMAL(10,8)) AS factor,
       CAST(CASE WHEN abs(f.f - 1) > 0.02 THEN ROUND(total_price * CAST(f.f AS DECIMAL(10,8)), 2)
                 ELSE total_price END AS DECIMAL(12,2)) AS total_price
FROM t, f
"""


def rescale_to_target(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rescale totals and prices toward the sales target; write both tables."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "rescale_to_target")
    result = orders.rescale_to_target(t.tickets, t.ticket_lines, SALES_TARGET)
    write_table(result["tickets"], f"{out}/tickets")
    write_table(result["ticket_lines"], f"{out}/ticket_lines")
    return write_table(result["result"], f"{out}/result")


CONSOLIDATED_LINE_LOAD_SQL = f"""
WITH l AS (SELECT * FROM {_LINES_ONCE}
           WHERE item_id IN (SELECT item_id FROM menu)
             AND order_id IN (SELECT order_id FROM tickets)
             AND quantity > 0 AND unit_price IS NOT NULL AND unit_price >= 0)
SELECT min(id) AS id, order_id, item_id, CAST(SUM(quantity) AS BIGINT) AS quantity,
       arg_min(unit_price, (line_no, id)) AS unit_price
FROM l GROUP BY order_id, item_id
"""


def consolidated_line_load(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Clean and merge the raw line feed; write the clean table and the quarantined lines."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "consolidated_line_load")
    result = orders.consolidated_line_load(t.ticket_lines, t.tickets, t.menu)
    write_table(result["quarantine"], f"{out}/quarantine")
    return write_table(result["lines"], f"{out}/ticket_lines")


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT order_id, item_id FROM ({CONSOLIDATED_LINE_LOAD_SQL})),
n AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY 1)
SELECT x.item_id AS item_a, y.item_id AS item_b, CAST(COUNT(*) AS BIGINT) AS baskets_both,
       any_value(a.n) AS baskets_a, any_value(c.n) AS baskets_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (any_value(a.n)::DOUBLE * any_value(c.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
JOIN n a ON a.item_id = x.item_id JOIN n c ON c.item_id = y.item_id GROUP BY 1, 2
"""


def items_bought_together(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of menu items on one ticket, for combos and suggestions at the till."""
    return customers.bought_together(consolidated_line_load(spark, data_dir, out_dir).select("order_id", "item_id"))


MERGE_PATRON_ACCOUNTS_SQL = r"""
WITH p AS (SELECT *, NULLIF(lower(regexp_replace(email, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS person
           FROM patrons),
k AS (SELECT *, CASE WHEN person IS NULL THEN customer_id
                     ELSE min(customer_id) OVER (PARTITION BY person) END AS kept_id FROM p),
t AS (SELECT customer_id, COUNT(*) AS n, SUM(total_price) AS spent
      FROM (SELECT DISTINCT ON (order_id) * FROM tickets) GROUP BY 1)
SELECT kept_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS accounts, arg_min(phone_number, k.customer_id) AS phone_number,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS tickets, CAST(COALESCE(floor(SUM(spent)), 0) AS BIGINT) AS points
FROM k LEFT JOIN t ON t.customer_id = k.customer_id GROUP BY 1
"""


def merge_patron_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of one email; write the patrons, tickets and map from old to kept ids."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "merge_patron_accounts")
    kept = write_table(customers.kept_accounts(t.patrons), f"{out}/account_map")
    merged = write_table(customers.merge_accounts(t.patrons, t.tickets, kept), f"{out}/merged")
    write_table(customers.merged_patrons(t.patrons, merged), f"{out}/patrons")
    write_table(customers.move_tickets(t.tickets, kept), f"{out}/tickets")
    return merged


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month
           FROM tickets WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
c AS (SELECT cohort_month, COUNT(*) AS customers FROM f GROUP BY 1),
a AS (SELECT cohort_month, datediff('month', cohort_month, month) AS n, COUNT(*) AS active
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT c.cohort_month, CAST(g.n AS INTEGER) AS months_after, c.customers, COALESCE(a.active, 0) AS active
FROM c JOIN range(0, 1200) g(n) ON g.n <= datediff('month', c.cohort_month, (SELECT max(month) FROM m))
LEFT JOIN a ON a.cohort_month = c.cohort_month AND a.n = g.n
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back in the months after their first purchase."""
    return customers.retention(open_tables(spark, data_dir).tickets)
