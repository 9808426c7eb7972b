"""Jobs for loading, conforming, profiling and auditing the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import loading, quality
from tillbook.plans.analytics import open_tables
from tillbook.session import new_run_dir
from tillbook.sources.schemas import TABLE_NAMES

LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in TABLE_NAMES)


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, schema-checked read of all twelve tables; one row count per table."""
    return loading.row_counts(open_tables(spark, data_dir).all())


CONFORM_TABLE_SQL = """
SELECT order_id, employee_id, customer_id, timezone('UTC', order_ts) AS order_ts,
       CAST(timezone('UTC', order_ts) AS DATE) AS business_date,
       CAST(COALESCE(total_price, 0) AS DECIMAL(12,2)) AS total_price,
       COALESCE(payment_method, 'Cash') AS payment_method,
       MAP {}::MAP(VARCHAR, INTEGER) AS item_quantity, 0 AS item_count
FROM tickets
"""


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.conform_tickets(open_tables(spark, data_dir).tickets)


def _rule_sql():
    parts = []
    for r in quality.ROW_RULES:
        table, rest = r.name.split(".", 1)
        key = {"menu": "item_id", "stock_units": "inventory_id", "stock_info": "inventory_id",
               "recipes": "menu_item_id", "patrons": "customer_id", "tickets": "order_id",
               "ticket_lines": "id"}[table]
        cond = (f"{rest[:-len(' not null')]} IS NULL" if rest.endswith(" not null")
                else f"NOT ({rest})")
        parts.append(f"SELECT DISTINCT '{table}' AS table_name, '{r.name}' AS rule, "
                     f"CAST({key} AS VARCHAR) AS key FROM {table} WHERE {cond}")
    return " UNION ALL ".join(parts)


CHECK_VIOLATIONS_SQL = _rule_sql()


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_violations(open_tables(spark, data_dir))


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{t}.{','.join(c)}' AS rule, "
    f"concat_ws('|', {', '.join(c)}) AS key, CAST(COUNT(*) AS BIGINT) AS n FROM {t} "
    f"WHERE {' AND '.join(x + ' IS NOT NULL' for x in c)} "
    f"GROUP BY {', '.join(c)} HAVING COUNT(*) > 1"
    for t, c in quality.KEY_RULES)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(open_tables(spark, data_dir))


_FIRST = {"menu_links": "id", "tickets": "order_id", "ticket_lines": "id",
          "stock_info": "inventory_id", "recipes": "menu_item_id"}

ORPHAN_ROWS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{fk.table}' AS table_name, '{fk.name}' AS rule, "
    f"CAST({_FIRST[fk.table]} AS VARCHAR) AS key FROM {fk.table} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
    for fk in quality.FOREIGN_KEYS)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_rows(open_tables(spark, data_dir))


AUDIT_INTEGRITY_SQL = f"""
SELECT 'check' AS kind, *, CAST(NULL AS BIGINT) AS n FROM ({CHECK_VIOLATIONS_SQL})
UNION ALL SELECT 'key' AS kind, * FROM ({KEY_VIOLATIONS_SQL})
UNION ALL SELECT 'orphan' AS kind, *, CAST(NULL AS BIGINT) AS n FROM ({ORPHAN_ROWS_SQL})
"""


def audit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_integrity(open_tables(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT min(CAST(timezone('UTC', order_ts) AS DATE)) AS first_date,
       max(CAST(timezone('UTC', order_ts) AS DATE)) AS last_date,
       CAST(date_diff('day', CAST(date_trunc('week', min(timezone('UTC', order_ts))) AS DATE),
                      CAST(date_trunc('week', max(timezone('UTC', order_ts))) AS DATE)) / 7 + 1 AS BIGINT)
         AS weeks,
       (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) FROM patrons) AS customers,
       (SELECT CAST(COUNT(DISTINCT employee_id) AS BIGINT) FROM staff) AS employees,
       (SELECT CAST(COUNT(DISTINCT item_id) AS BIGINT) FROM menu) AS items,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       (SELECT CAST(COUNT(DISTINCT id) AS BIGINT) FROM ticket_lines) AS lines,
       (SELECT CAST(SUM(total_price) AS DECIMAL(22,2)) FROM (SELECT DISTINCT ON (order_id) * FROM tickets))
         AS total_sales
FROM tickets
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return loading.dataset_summary(t.tickets, t.ticket_lines, t.patrons, t.staff, t.menu)


def ingest_pos_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest all twelve feeds into clean tables; returns per-table row accounting."""
    t = open_tables(spark, data_dir)
    return loading.ingest(t.all(), target or new_run_dir(spark, "ingest_pos_tables"))


def bulk_load(spark: SparkSession, data_dir: str, target: str | None = None,
              truncate_first: bool = True) -> DataFrame:
    """Load all twelve tables into target folders, parents first."""
    t = open_tables(spark, data_dir)
    return loading.bulk_load(t.all(), target or new_run_dir(spark, "bulk_load"), truncate_first)
