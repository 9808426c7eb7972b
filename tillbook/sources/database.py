"""Reading the store's tables from, and writing them to, a PostgreSQL database over JDBC.

The point-of-sale database keeps the tables under their own names (quoted
mixed-case core tables and ``pos_`` extension tables) and calls the ticket
time ``date``.  ``read_database`` maps them onto this package's table names
and declared schemas; large tables are read in parallel, one JDBC query per
time range (tickets and register events) or per hash bucket of the id
(ticket lines), so no single executor pulls a whole fact table.  The JDBC
driver jar must be on the Spark classpath.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.schemas import PARENTS_FIRST, SCHEMAS

# Our table name -> (database table, select list producing our column names).
DATABASE_TABLES: dict[str, tuple[str, str]] = {
    "patrons": ('"Customer"', "customer_id::text, name, phone_number, email, points, "
                              "purchase_history::text[]"),
    "staff": ('"Employee"', "employee_id::text, name, start_date, work_history::text"),
    "menu": ('"Item"', "item_id::text, name, category, price, is_active, milk, ice, sugar, toppings"),
    "stock_units": ('"Inventory_Quantity"', "inventory_id::text, quantity, last_restocked, last_quantity"),
    "menu_links": ('"Item_Inventory"', "id::text, inventory_id::text, item_id::text"),
    "tickets": ('"Order"', "order_id::text, employee_id::text, customer_id::text, date AS order_ts, "
                           "total_price, payment_method"),
    "ticket_lines": ('"Order_Item"', "id::text, order_id::text, 1 AS line_no, item_id::text, quantity, "
                                     "unit_price"),
    "stock_info": ("pos_inventory_meta", "inventory_id::text, display_name, unit, min_quantity, "
                                         "is_on_menu, base_price"),
    "recipes": ("pos_menu_inventory", "menu_item_id::text, inventory_id::text, quantity_used"),
    "register_log": ("pos_sales_activity", "activity_id::text, business_date, event_time, activity_type, "
                                           "order_id::text, amount, tax_amount, payment_method, item_count"),
    "day_closes": ("pos_z_report", "report_date, generated_at, report_text"),
}

# Column holding each big table's time, for range-split reads.
TIME_COLUMNS = {"tickets": "date", "register_log": "event_time"}


def time_range_predicates(column: str, start: dt.date, end: dt.date, parts: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``parts`` ranges over [start, end).

    The first and last ranges are open-ended and a last clause takes nulls,
    so together they cover every row exactly once.
    """
    days = max(1, (end - start).days)
    cuts = [start + dt.timedelta(days=days * i // parts) for i in range(1, parts)]
    bounds = [None, *cuts, None]
    preds = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        conds = []
        if lo is not None:
            conds.append(f"{column} >= '{lo.isoformat()}'")
        if hi is not None:
            conds.append(f"{column} < '{hi.isoformat()}'")
        preds.append(" AND ".join(conds) if conds else "TRUE")
    preds.append(f"{column} IS NULL")
    return preds


def hash_predicates(column: str, parts: int) -> list[str]:
    """WHERE clauses that split rows into ``parts`` buckets of a hash of ``column``."""
    return [f"abs(hashtext({column}::text)::bigint) % {parts} = {i}" for i in range(parts)]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a read table to its declared schema, in declared column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_database(spark: SparkSession, url: str, properties: Mapping[str, str],
                  history: tuple[dt.date, dt.date] | None = None,
                  parts: int = 64) -> dict[str, DataFrame]:
    """Read every table from the database, typed as declared.

    With ``history`` (first and last+1 date of the trading history) tickets
    and register events are read as ``parts`` time ranges; ticket lines are
    always read as ``parts`` hash buckets.
    """
    props = dict(properties)
    out = {}
    for name, (table, columns) in DATABASE_TABLES.items():
        query = f"(SELECT {columns} FROM {table}) AS src"
        if name in TIME_COLUMNS and history:
            preds = time_range_predicates(TIME_COLUMNS[name], history[0], history[1], parts)
            df = spark.read.jdbc(url, f"{table}", predicates=preds, properties=props) \
                .selectExpr(*_select_list(columns))
        elif name == "ticket_lines":
            df = spark.read.jdbc(url, table, predicates=hash_predicates("id", parts),
                                 properties=props).selectExpr(*_select_list(columns))
        else:
            df = spark.read.jdbc(url, query, properties=props)
        out[name] = conform(df, name)
    return out


def _select_list(columns: str) -> list[str]:
    """The select list in Spark SQL form (PostgreSQL casts dropped; conform() casts)."""
    items = []
    for c in columns.split(","):
        c = c.strip().replace("::text[]", "").replace("::text", "")
        items.append(c.replace("date AS order_ts", "`date` AS order_ts"))
    return items


def write_database(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                   mode: str = "append", batchsize: int = 5000) -> None:
    """Write tables to the database, parents before children, in JDBC batches."""
    props = {**properties, "batchsize": str(batchsize)}
    for name in PARENTS_FIRST:
        if name not in tables or name not in DATABASE_TABLES:
            continue
        df = tables[name]
        if name == "tickets":
            df = df.withColumnRenamed("order_ts", "date")
        if name == "ticket_lines":
            df = df.drop("line_no")
        df.write.jdbc(url, DATABASE_TABLES[name][0], mode=mode, properties=props)
