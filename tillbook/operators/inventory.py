"""Stock, bill of materials and consumption.

Sold lines turn into stock consumption through the recipe table (a
many-to-many bill of materials); items without any recipe row fall back to
their item-to-stock links at one unit per sale.  The master-data tables
(recipes, links, stock units, stock metadata) are small and fixed: Spark
broadcasts them by their measured size, while ticket lines and usage rows
are shuffled by their keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import lines_once, tickets_once, top1, utc_date, uuid_from

DEFAULT_NAME = "Inventory Item"


# --------------------------------------------------------------------------
# Listings


def menu_availability(menu: DataFrame, links: DataFrame, stock: DataFrame,
                      info: DataFrame) -> DataFrame:
    """Active menu items with an out-of-stock flag, by name.

    Out of stock when the linked unit's quantity exists and is at or below
    its minimum (a missing minimum counts as 0).  Unlinked items and links to
    missing units are available.  An item with two links gives two rows.
    """
    unit = (links.select("item_id", "inventory_id")
            .join(stock.select("inventory_id", "quantity"), "inventory_id", "left")
            .join(info.select("inventory_id", "min_quantity"), "inventory_id", "left"))
    q = F.col("quantity")
    flag = F.coalesce(q <= F.coalesce(F.col("min_quantity"), F.lit(0)), F.lit(False))
    return (menu.where(F.col("is_active"))
            .join(unit, "item_id", "left")
            .select("item_id", "name", "category", "price", "is_active",
                    flag.alias("out_of_stock"))
            .orderBy("name", "item_id"))


def inventory_listing(stock: DataFrame, info: DataFrame, links: DataFrame,
                      menu: DataFrame) -> DataFrame:
    """One row per stock unit with display fields filled from metadata or the linked item.

    name: display name, else item name, else 'Inventory Item'; unit: metadata
    unit, else item category, else ''; minimum 0, on-menu false and base
    price 0.00 when missing.  Among several candidate rows of a unit the
    smallest name wins.
    """
    cand = (stock.select("inventory_id", "quantity")
            .join(info.select("inventory_id", "display_name", F.col("unit").alias("info_unit"),
                              "min_quantity", "is_on_menu", "base_price"), "inventory_id", "left")
            .join(links.select("inventory_id", "item_id"), "inventory_id", "left")
            .join(menu.select("item_id", F.col("name").alias("item_name"), "category"),
                  "item_id", "left")
            .select(
                "inventory_id",
                F.coalesce("display_name", "item_name", F.lit(DEFAULT_NAME)).alias("name"),
                F.coalesce("info_unit", "category", F.lit("")).alias("unit"),
                "quantity",
                F.coalesce("min_quantity", F.lit(0)).alias("min_quantity"),
                F.coalesce("is_on_menu", F.lit(False)).alias("is_on_menu"),
                F.coalesce("base_price", F.lit(0).cast("decimal(10,2)")).alias("base_price")))
    return top1(cand, ["inventory_id"], [F.col("name"), F.col("unit")])


def stock_view(spark, stock: DataFrame, view_name: str = "inventory_quantity") -> DataFrame:
    """Stock units unchanged, registered for SQL users as ``inventory_quantity``."""
    out = stock.select("inventory_id", "quantity", "last_restocked", "last_quantity")
    out.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def restock_report(stock: DataFrame, info: DataFrame) -> DataFrame:
    """Units strictly below their minimum, largest shortfall first, then by name (nulls last)."""
    return _below_minimum(stock, info).select(
        "item_name", "quantity", "min_qty", "unit"
    ).orderBy(F.col("shortfall").desc(), F.col("item_name").asc_nulls_last())


def _below_minimum(stock: DataFrame, info: DataFrame) -> DataFrame:
    return (stock.select("inventory_id", "quantity")
            .join(info.where(F.col("min_quantity").isNotNull())
                  .select("inventory_id", F.col("display_name").alias("item_name"),
                          F.col("min_quantity").alias("min_qty"), "unit"), "inventory_id")
            .where(F.col("quantity") < F.col("min_qty"))
            .withColumn("shortfall", F.col("min_qty") - F.col("quantity")))


# --------------------------------------------------------------------------
# Consumption


def bill_of_materials(recipes: DataFrame, links: DataFrame) -> DataFrame:
    """(item_id, inventory_id, per_sale) for every sellable item.

    Items with recipe rows use all of them (repeated pairs stay repeated);
    only items with no recipe row use each of their links at one unit per sale.
    """
    rec = recipes.select(F.col("menu_item_id").alias("item_id"), "inventory_id",
                         F.col("quantity_used").alias("per_sale"))
    fallback = (links.select("item_id", "inventory_id")
                .join(rec.select("item_id").distinct(), "item_id", "left_anti")
                .withColumn("per_sale", F.lit(1)))
    return rec.unionByName(fallback)


def explode_usage(tickets: DataFrame, lines: DataFrame, recipes: DataFrame,
                  links: DataFrame) -> DataFrame:
    """Stock consumption rows of every sold line, as ``usage_of`` gives them."""
    return usage_of(tickets, lines, bill_of_materials(recipes, links))


def usage_of(tickets: DataFrame, lines: DataFrame, bill: DataFrame) -> DataFrame:
    """Stock consumption rows of every sold line.

    quantity_used = max(1, quantity * max(1, per_sale)).  Lines with a null
    item id, or whose ticket is unknown, drop out.  ``tickets`` may be any
    subset of tickets (for example one date range): only their lines are used.
    """
    t = tickets_once(tickets).select("order_id", "order_ts")
    sold = (lines_once(lines).where(F.col("item_id").isNotNull())
            .select(F.col("id").alias("line_id"), "order_id", "item_id", "quantity")
            .join(t, "order_id"))
    return (sold.join(bill, "item_id")
            .select("line_id", "order_id", F.col("item_id").alias("menu_item_id"),
                    "inventory_id", F.col("order_ts").alias("usage_time"),
                    utc_date("order_ts").alias("business_date"),
                    _quantity_used().alias("quantity_used")))


def _quantity_used() -> Column:
    """What one line takes of a unit in its item's bill of materials."""
    return F.greatest(F.lit(1), F.col("quantity") * F.greatest(F.lit(1), F.col("per_sale"))).cast("int")


def usage_totals(tickets: DataFrame, lines: DataFrame, recipes: DataFrame,
                 links: DataFrame) -> DataFrame:
    """Consumption (inventory_id, quantity_used) for jobs that only sum it per unit.

    A line's usage depends on its item and quantity alone, so lines are counted
    by those first and recipes expand the few counts instead of every line.
    """
    sold = (lines_once(lines).where(F.col("item_id").isNotNull())
            .join(tickets.select("order_id"), "order_id", "left_semi")
            .groupBy("item_id", "quantity").agg(F.count("*").alias("n_lines")))
    return sold.join(bill_of_materials(recipes, links), "item_id").select(
        "inventory_id", (F.col("n_lines") * _quantity_used()).alias("quantity_used"))


def new_sales(handled: DataFrame, tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (line_id, business_date, order_id, item_id, quantity, order_ts) that the ledger ``handled`` doesn't hold.

    The ledger is laid out by date and has (business_date, line_id) of every line
    looked at before, with usage or without.
    """
    sold = lines_once(lines.select("id", "order_id", "item_id", "quantity")).join(
        tickets_once(tickets, ["order_ts"]), "order_id")
    return (sold.withColumnRenamed("id", "line_id").withColumn("business_date", utc_date("order_ts"))
            .join(handled, ["business_date", "line_id"], "left_anti"))


def usage_with_ids(sales: DataFrame, recipes: DataFrame, links: DataFrame) -> DataFrame:
    """The usage rows of ``new_sales``, each with an id.

    Rows of the bill that repeat a unit are numbered, so that each of them has
    its own id on every run.
    """
    same = Window.partitionBy("item_id", "inventory_id").orderBy("per_sale")
    bill = bill_of_materials(recipes, links).withColumn("bill_row", F.row_number().over(same))
    return sales.join(bill, "item_id").select(
        uuid_from("line_id", "inventory_id", "bill_row").alias("usage_id"), F.col("order_ts").alias("usage_time"),
        "business_date", "order_id", F.col("item_id").alias("menu_item_id"), "inventory_id",
        _quantity_used().alias("quantity_used"))


def tickets_between(tickets: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Tickets whose UTC date lies in start..end, as a range on the raw instant (pushed to the scan)."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    lo = dt.datetime(s.year, s.month, s.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(e.year, e.month, e.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return tickets.where((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi)))


def inventory_usage(usage: DataFrame, info: DataFrame) -> DataFrame:
    """Consumption per display name, largest first, then by name.

    Units without metadata or with a null display name pool under
    'Inventory Item'.  ``usage`` is already restricted to the date range.
    """
    names = info.select("inventory_id", "display_name")
    return (usage.groupBy("inventory_id").agg(F.sum("quantity_used").alias("used"))
            .join(names, "inventory_id", "left")
            .groupBy(F.coalesce("display_name", F.lit(DEFAULT_NAME)).alias("item_name"))
            .agg(F.sum("used").cast("bigint").alias("used_total"))
            .orderBy(F.col("used_total").desc(), F.col("item_name").asc()))


def inventory_usage_chart(usage_by_name: DataFrame) -> DataFrame:
    """Adds a proportional share of the largest total and a clamped '#' bar.

    share = min(1, used / max(1, largest)); the bar holds min(40, max(1, used))
    marks, so it is clamped rather than proportional.  The largest total is a
    scalar subquery over the (small) per-name result.
    """
    largest = usage_by_name.agg(F.max("used_total").alias("m")).scalar()
    used = F.col("used_total")
    share = F.least(F.lit(1.0), used.cast("double") / F.greatest(F.lit(1.0), largest.cast("double")))
    bar = F.repeat(F.lit("#"), F.least(F.lit(40), F.greatest(F.lit(1), used)).cast("int"))
    return (usage_by_name.select("item_name", "used_total", share.alias("share"), bar.alias("bar"))
            .orderBy(F.col("used_total").desc(), F.col("item_name").asc()))


def deplete_stock(stock: DataFrame, usage: DataFrame) -> DataFrame:
    """Stock after subtracting all usage, stopping at zero.

    Usage is summed per unit first (map-side partial sums absorb the shared
    ingredients that appear in most recipes).  Units without usage keep their
    stored quantity, even a negative one; usage of unknown units is ignored.
    """
    used = usage.groupBy("inventory_id").agg(F.sum("quantity_used").alias("_used"))
    q = F.when(F.col("_used").isNull(), F.col("quantity")).otherwise(
        F.greatest(F.col("quantity") - F.col("_used"), F.lit(0)))
    return (stock.join(used, "inventory_id", "left")
            .select("inventory_id", q.cast("int").alias("quantity"), "last_restocked",
                    "last_quantity"))


def restock_after_sales(stock: DataFrame, info: DataFrame, usage: DataFrame) -> DataFrame:
    """Units below their minimum once all usage has been taken out of stock."""
    return (_below_minimum(deplete_stock(stock, usage), info)
            .select("inventory_id", "item_name", "quantity", "min_qty",
                    F.col("shortfall").cast("int").alias("shortfall"))
            .orderBy(F.col("shortfall").desc(), F.col("item_name").asc_nulls_last(),
                     "inventory_id"))


def stock_check(tickets: DataFrame, lines: DataFrame, links: DataFrame,
                stock: DataFrame, recipes: DataFrame | None = None,
                use_recipe: bool = False) -> DataFrame:
    """Per ticket with lines: does the stored stock cover every line through its links?

    Each line is checked alone: every unit linked to its item must exist and
    hold at least the line's quantity, and the item needs at least one link.
    Lines with a null item id are skipped; recipes, minimums and the active
    flag are ignored.  With ``use_recipe`` each line is instead checked
    against its recipe demand (as in ``explode_usage``): every unit it
    consumes must exist and hold that many units.
    """
    on_hand = stock.select("inventory_id", F.col("quantity").alias("on_hand"))
    t = tickets_once(tickets).select("order_id")
    ln = lines_once(lines).select("order_id", "item_id", "quantity").join(t, "order_id", "left_semi")
    if use_recipe:
        bom = bill_of_materials(recipes, links).join(on_hand, "inventory_id", "left")
        demand = F.greatest(F.lit(1), F.col("quantity") * F.greatest(F.lit(1), F.col("per_sale")))
        ok = (F.col("item_id").isNull()
              | F.coalesce(F.col("on_hand") >= demand, F.lit(False)))
        return (ln.join(bom, "item_id", "left")
                .groupBy("order_id").agg(F.bool_and(ok).alias("available")))
    linked = links.select("item_id", "inventory_id").join(on_hand, "inventory_id", "left")
    ok = (F.col("item_id").isNull()
          | F.coalesce(F.col("on_hand") >= F.col("quantity"), F.lit(False)))
    return (ln.join(linked, "item_id", "left")
            .groupBy("order_id").agg(F.bool_and(ok).alias("available")))


# --------------------------------------------------------------------------
# First crossing of the minimum


def first_crossings(usage: DataFrame, stock: DataFrame, info: DataFrame,
                    links: DataFrame) -> DataFrame:
    """Per on-menu unit, the first usage row that leaves it at or below its minimum.

    Rows are walked in (usage_time, order_id, line_id) order and
    remaining = max(0, stored - running usage).  Usage is at least one unit per
    row, so the running sum only grows and the search is for the first row
    whose running sum reaches ``stored - minimum``.

    The search is distributed in two levels so that a unit used by almost
    every sale (a shared cup) never puts all its rows into one window: usage
    is summed per (unit, hour) with map-side partial sums, a running sum over
    those hourly totals finds the hour of the crossing, and only that hour's
    rows of each unit are ordered to find the exact row.
    """
    units = watched_units(stock, info)
    u = (usage.select("inventory_id", "order_id", "line_id", "usage_time", "quantity_used")
         .join(units.select("inventory_id"), "inventory_id", "left_semi")
         .withColumn("hour", F.date_trunc("hour", "usage_time")))
    hourly = u.groupBy("inventory_id", "hour").agg(F.sum("quantity_used").alias("h_used"))
    return crossing_rows(u, crossing_hours(hourly, units), links)


def watched_units(stock: DataFrame, info: DataFrame) -> DataFrame:
    """On-menu units with their ``stored`` quantity and ``need``, the usage that takes them to their minimum."""
    return (info.where(F.col("is_on_menu"))
            .select("inventory_id", F.coalesce("min_quantity", F.lit(0)).alias("min_q"))
            .join(stock.select("inventory_id", F.col("quantity").alias("stored")), "inventory_id")
            .where(F.col("min_q") >= 0)
            .select("inventory_id", "stored", (F.col("stored").cast("bigint") - F.col("min_q")).alias("need")))


def crossing_hours(hourly: DataFrame, units: DataFrame) -> DataFrame:
    """The hour in which each unit's usage reaches its need, from sums ``h_used`` per unit and hour."""
    w_h = (Window.partitionBy("inventory_id").orderBy("hour")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = (hourly.join(units, "inventory_id")
               .withColumn("cum_end", F.sum("h_used").over(w_h))
               .where(F.col("cum_end") >= F.col("need")))
    return (top1(reached, ["inventory_id"], [F.col("hour")])
            .select("inventory_id", "hour", "need", "stored",
                    (F.col("cum_end") - F.col("h_used")).alias("cum_before")))


def crossing_rows(usage: DataFrame, hours: DataFrame, links: DataFrame) -> DataFrame:
    """The usage row of each unit that reaches its need, found among the rows of its crossing hour."""
    w_r = (Window.partitionBy("inventory_id")
           .orderBy("usage_time", "order_id", "line_id", "quantity_used")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (usage.join(hours, ["inventory_id", "hour"])
            .withColumn("cum", F.col("cum_before") + F.sum("quantity_used").over(w_r))
            .where(F.col("cum") >= F.col("need")))
    first = top1(rows, ["inventory_id"],
                 [F.col("usage_time"), F.col("order_id"), F.col("line_id"), F.col("quantity_used")])
    item = links.groupBy("inventory_id").agg(F.min("item_id").alias("item_id"))
    return (first.join(item, "inventory_id", "left")
            .select("inventory_id", "order_id", "usage_time",
                    F.greatest(F.col("stored") - F.col("cum"), F.lit(0)).cast("int").alias("remaining"),
                    "item_id"))


def deactivate_items(menu: DataFrame, item_ids: DataFrame) -> DataFrame:
    """The menu with the given items inactive; other rows unchanged."""
    hit = item_ids.where(F.col("item_id").isNotNull()).select("item_id").distinct() \
        .withColumn("_hit", F.lit(True))
    return (menu.join(hit, "item_id", "left")
            .withColumn("is_active", F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("is_active")))
            .select(*menu.columns))


def clear_on_menu(info: DataFrame, inventory_ids: DataFrame) -> DataFrame:
    """Stock metadata with ``is_on_menu`` false for the given units."""
    hit = inventory_ids.select("inventory_id").distinct().withColumn("_hit", F.lit(True))
    return (info.join(hit, "inventory_id", "left")
            .withColumn("is_on_menu", F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("is_on_menu")))
            .select(*info.columns))


# --------------------------------------------------------------------------
# Physical counts
# --------------------------------------------------------------------------

def count_variance(counts: DataFrame, purchases: DataFrame, usage: DataFrame) -> DataFrame:
    """What each physical count lacks of the stock that purchases and sales leave since the one before.

    A count holds for the end of its UTC date; the latest of a date stands.  Purchases
    and usage are summed per unit and date first, so even the busiest unit has one
    row per day when running totals are taken.
    """
    day = utc_date("counted_at")
    standing = (counts.where("inventory_id IS NOT NULL AND counted_at IS NOT NULL").groupBy("inventory_id", day.alias("day"))
                .agg(F.max(F.struct("counted_at", "count_id", "quantity")).alias("count")))
    bought = (purchases.dropDuplicates(["purchase_id"]).groupBy("inventory_id", F.col("purchase_date").alias("day"))
              .agg(F.sum("quantity").alias("purchased")))
    used = usage.groupBy("inventory_id", F.col("business_date").alias("day")).agg(F.sum("quantity_used").alias("used"))
    days = (standing.unionByName(bought, allowMissingColumns=True).unionByName(used, allowMissingColumns=True)
            .groupBy("inventory_id", "day").agg(F.max("count").alias("count"), F.sum("purchased").alias("purchased"),
                                                F.sum("used").alias("used")))
    unit = Window.partitionBy("inventory_id").orderBy("day")
    so_far = days.select("inventory_id", "day", "count", *[
        F.coalesce(F.sum(c).over(unit), F.lit(0)).alias(c) for c in ("purchased", "used")]).where("count IS NOT NULL")
    since = so_far.select(
        "inventory_id", F.col("day").alias("counted_on"), F.lag("day").over(unit).alias("previous_on"),
        *[(F.col(c) - F.lag(c).over(unit)).alias(c) for c in ("purchased", "used")],
        F.lag("count.quantity").over(unit).alias("before"), F.col("count.quantity").alias("counted")).where("previous_on IS NOT NULL")
    expected = F.col("before") + F.col("purchased") - F.col("used")
    return since.select("inventory_id", "counted_on", "previous_on", "purchased", "used", expected.alias("expected"),
                        "counted", (expected - F.col("counted")).alias("missing"))
