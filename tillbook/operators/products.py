"""Product rankings: best sellers by units and revenue, per category and per week.

Rankings group by the menu name exactly as stored, so different items that
share a name merge.  Lines join the menu by item id; lines with a null or
unknown item id drop out.  The menu is master data: Spark broadcasts it when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import lines_once, tickets_once, top1, utc_date, week_start

SUM_MONEY = "decimal(22,2)"


def _named_lines(lines: DataFrame, menu: DataFrame) -> DataFrame:
    items = menu.select("item_id", "name", "category")
    return (lines_once(lines).where(F.col("item_id").isNotNull())
            .select("order_id", "item_id", "quantity", "unit_price")
            .join(items, "item_id"))


def units_by_name(lines: DataFrame, menu: DataFrame, measure: str = "total_qty_sold") -> DataFrame:
    """Units sold per menu name (zero and negative quantities included)."""
    return (_named_lines(lines, menu).groupBy("name")
            .agg(F.sum("quantity").cast("bigint").alias(measure)))


def top_items_by_quantity(lines: DataFrame, menu: DataFrame, n: int = 10,
                          measure: str = "total_qty_sold") -> DataFrame:
    """The ``n`` names with the most units sold, ties by name (binary order)."""
    return (units_by_name(lines, menu, measure)
            .orderBy(F.col(measure).desc(), F.col("name").asc())
            .limit(n))


def most_used_items(lines: DataFrame, menu: DataFrame, n: int = 25) -> DataFrame:
    """The longer best-seller list: same rule as ``top_items_by_quantity``."""
    return top_items_by_quantity(lines, menu, n, measure="total_used")


def top_items_by_revenue(lines: DataFrame, menu: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with the most line revenue (quantity times price at sale).

    A name whose every line lacks a price has a null revenue, which ranks
    above every number.
    """
    return (_named_lines(lines, menu).groupBy("name")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(SUM_MONEY).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("name").asc())
            .limit(n))


def seller_per_category(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """The best-selling name by units in each category; ties go to the smaller name."""
    per_name = (_named_lines(lines, menu).groupBy("category", "name")
                .agg(F.sum("quantity").cast("bigint").alias("qty_sold")))
    return (top1(per_name, ["category"], [F.col("qty_sold").desc(), F.col("name").asc()])
            .select("category", F.col("name").alias("top_item"), "qty_sold")
            .orderBy("category"))


def best_of_worst(tickets: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Each week's lowest-sales day and that day's best seller by units.

    Daily sales are recorded ticket totals per UTC day.  Per Monday-based
    week the lowest day wins (null sums rank last, ties go to the earlier
    day).  Only the lines of those few days (one per week) are joined to
    the menu; the seller is null when the day has no line on the menu.
    """
    t = tickets_once(tickets).select("order_id", utc_date("order_ts").alias("day"), "total_price")
    daily = (t.groupBy("day").agg(F.sum("total_price").cast(SUM_MONEY).alias("day_sales"))
             .withColumn("week_start", week_start("day")))
    worst = (top1(daily, ["week_start"], [F.col("day_sales").asc_nulls_last(), F.col("day").asc()])
             .select("week_start", F.col("day").alias("lowest_sales_day"),
                     F.col("day_sales").alias("lowest_day_sales")))
    # one row per week: small, and joined on the day to cut the ticket side first
    worst_tickets = t.join(worst.select(F.col("lowest_sales_day").alias("day"), "week_start"),
                           "day", "left_semi")
    day_of_ticket = worst_tickets.select("order_id", "day")
    sold = (_named_lines(lines, menu).join(day_of_ticket, "order_id")
            .groupBy("day", "name").agg(F.sum("quantity").cast("bigint").alias("qty")))
    best = (top1(sold, ["day"], [F.col("qty").desc(), F.col("name").asc()])
            .select(F.col("day").alias("lowest_sales_day"),
                    F.col("name").alias("top_seller_item"), F.col("qty").alias("top_seller_qty")))
    return (worst.join(best, "lowest_sales_day", "left")
            .select("week_start", "lowest_sales_day", "lowest_day_sales",
                    "top_seller_item", "top_seller_qty")
            .orderBy("week_start"))


def sales_report(tickets: DataFrame, lines: DataFrame, menu: DataFrame,
                 start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Units and pre-tax line revenue per name for tickets dated start..end (UTC, inclusive).

    The range is applied to the raw instant (``start`` midnight up to the
    midnight after ``end``), so the Parquet scan receives it as a pushed
    filter and skips row groups outside the range.
    """
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    lo = dt.datetime(s.year, s.month, s.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(e.year, e.month, e.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    t = (tickets.where((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi)))
         .select("order_id").distinct())
    return (_named_lines(lines, menu).join(t, "order_id")
            .groupBy("name")
            .agg(F.sum("quantity").cast("bigint").alias("qty"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0))
                 .cast(SUM_MONEY).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("qty").desc(), F.col("name").asc()))


def menu_item_inv(menu: DataFrame, links: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock on hand for every linked menu item, active or not, by name."""
    return (links.join(menu.select("item_id", "name"), "item_id")
            .join(stock.select("inventory_id", "quantity"), "inventory_id")
            .select(F.col("name").alias("menu_item"),
                    F.col("quantity").alias("inventory_quantity"))
            .orderBy("menu_item", "inventory_quantity"))


def inv_cost_summary(stock: DataFrame, links: DataFrame, menu: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` lowest-stock linked items, banded LOW (< 200), MEDIUM (< 800) or OK."""
    q = F.col("quantity")
    return (links.join(menu.select("item_id", "name"), "item_id")
            .join(stock.select("inventory_id", "quantity"), "inventory_id")
            .select(F.col("name").alias("item_name"), q,
                    F.when(q < 200, "LOW").when(q < 800, "MEDIUM").otherwise("OK")
                    .alias("stock_status"))
            .orderBy(q.asc(), F.col("item_name").asc())
            .limit(n))
