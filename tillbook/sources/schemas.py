"""Declared schemas of the point-of-sale and stock-room tables.

Ids are lower-case hyphenated UUID text, money is decimal with two places,
times are UTC instants and business dates are dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, FloatType, IntegerType,
    LongType, ShortType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)
SUM_MONEY = DecimalType(22, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


MENU = _struct(
    ("item_id", StringType()), ("name", StringType()), ("category", StringType()),
    ("price", MONEY), ("is_active", BooleanType()), ("milk", StringType()),
    ("ice", ShortType()), ("sugar", FloatType()), ("toppings", ArrayType(StringType())),
)
STOCK_UNITS = _struct(
    ("inventory_id", StringType()), ("quantity", IntegerType()),
    ("last_restocked", DateType()), ("last_quantity", DateType()),
)
STOCK_INFO = _struct(
    ("inventory_id", StringType()), ("display_name", StringType()), ("unit", StringType()),
    ("min_quantity", IntegerType()), ("is_on_menu", BooleanType()), ("base_price", MONEY),
)
MENU_LINKS = _struct(
    ("id", StringType()), ("inventory_id", StringType()), ("item_id", StringType()),
)
RECIPES = _struct(
    ("menu_item_id", StringType()), ("inventory_id", StringType()),
    ("quantity_used", IntegerType()),
)
STAFF = _struct(
    ("employee_id", StringType()), ("name", StringType()), ("start_date", DateType()),
    ("work_history", StringType()),
)
DAY_CLOSES = _struct(
    ("report_date", DateType()), ("generated_at", TimestampType()), ("report_text", StringType()),
)
PATRONS = _struct(
    ("customer_id", StringType()), ("name", StringType()), ("phone_number", StringType()),
    ("email", StringType()), ("points", IntegerType()),
    ("purchase_history", ArrayType(StringType())),
)
TICKETS = _struct(
    ("order_id", StringType()), ("employee_id", StringType()), ("customer_id", StringType()),
    ("order_ts", TimestampType()), ("total_price", TOTAL), ("payment_method", StringType()),
)
TICKET_LINES = _struct(
    ("id", StringType()), ("order_id", StringType()), ("line_no", IntegerType()),
    ("item_id", StringType()), ("quantity", IntegerType()), ("unit_price", MONEY),
)
REGISTER_LOG = _struct(
    ("activity_id", StringType()), ("business_date", DateType()),
    ("event_time", TimestampType()), ("activity_type", StringType()),
    ("order_id", StringType()), ("amount", TOTAL), ("tax_amount", TOTAL),
    ("payment_method", StringType()), ("item_count", IntegerType()),
)
CART_EDITS = _struct(
    ("cart_id", StringType()), ("seq", LongType()), ("edit_time", TimestampType()),
    ("item_id", StringType()), ("action", StringType()), ("quantity_text", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "menu": MENU,
    "stock_units": STOCK_UNITS,
    "stock_info": STOCK_INFO,
    "menu_links": MENU_LINKS,
    "recipes": RECIPES,
    "staff": STAFF,
    "day_closes": DAY_CLOSES,
    "patrons": PATRONS,
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "register_log": REGISTER_LOG,
    "cart_edits": CART_EDITS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Stock-room records, which stand beside the point-of-sale tables.
SCHEMAS["purchases"] = _struct(
    ("purchase_id", StringType()), ("inventory_id", StringType()), ("purchase_date", DateType()),
    ("quantity", IntegerType()), ("unit_cost", MONEY),
)
SCHEMAS["stock_counts"] = _struct(
    ("count_id", StringType()), ("inventory_id", StringType()), ("counted_at", TimestampType()),
    ("quantity", IntegerType()),
)

# Load order for writers: a table comes after every table it refers to.
PARENTS_FIRST: tuple[str, ...] = (
    "staff", "patrons", "menu", "stock_units",
    "stock_info", "menu_links", "recipes", "tickets",
    "ticket_lines", "register_log", "day_closes", "cart_edits",
)

# Columns whose values identify a row; repeated deliveries share them.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "menu": ("item_id",),
    "stock_units": ("inventory_id",),
    "stock_info": ("inventory_id",),
    "menu_links": ("id",),
    "staff": ("employee_id",),
    "day_closes": ("report_date",),
    "patrons": ("customer_id",),
    "tickets": ("order_id",),
    "ticket_lines": ("id",),
    "register_log": ("activity_id",),
    "cart_edits": ("cart_id", "seq"),
}
