"""Master-data change sets: menu items, stock units, recipes, staff and patrons.

A till edits one row per click; here each change is a table of requests
merged into an immutable dimension, producing new versions of the affected
tables.  When a batch changes one key twice the highest ``seq`` wins, and
changes to unknown keys do nothing.  Deletes follow the schema's foreign-key
rules: rows that something still refers to are refused (restrict), and
dependent rows go with their parent (cascade).  Changes that would break a rule
of the schema are left out and returned as ``rejected`` (key, reason); a refused
change doesn't hide an earlier one of the same key.

New ids are UUID-shaped digests of the natural key of the request, so a
rerun or a retried task produces the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import is_blank_text, java_trim, top1, uuid_from
from tillbook.operators.constraints import mark_faults, mark_taken, split
from tillbook.operators.inventory import clear_on_menu, deactivate_items, inventory_listing

# Customisation of a newly added menu item.
DEFAULT_MILK = "whole"
DEFAULT_ICE = 1
DEFAULT_SUGAR = 1.0
# Category of a seasonal item given a blank category.
SEASONAL = "Seasonal"


def _latest(changes: DataFrame, key: str) -> DataFrame:
    return top1(changes, [key], [F.col("seq").desc()])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------
# Staff


def employee_roster(staff: DataFrame) -> DataFrame:
    """Staff with role and active flag read from the JSON work history, by name.

    role is the decoded string value of key ``role`` (null when missing or
    when the document is not valid JSON); active accepts JSON true/false or
    the strings 'true'/'false' in any case, and is true otherwise.
    """
    doc = F.from_json("work_history", "role string, active string")
    flag = F.lower(doc["active"])
    active = F.when(flag == "false", F.lit(False)).otherwise(F.lit(True))
    return (staff.select("employee_id", "name", doc["role"].alias("role"), active.alias("active"))
            .orderBy("name", "employee_id"))


def work_history(role: Column, active: Column) -> Column:
    """The JSON document {"role":R,"active":A}; a null role is written as ""."""
    return F.to_json(F.struct(F.coalesce(role, F.lit("")).alias("role"),
                              active.cast("boolean").alias("active")))


def add_employees(staff: DataFrame, new: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Append employees (seq, name, role, active) starting on ``as_of``."""
    new, rejected = split(mark_faults(new, "staff", ["name"]), "seq")
    rows = new.select(
        uuid_from(F.lit("employee"), F.col("seq"), F.col("name")).alias("employee_id"),
        "name", F.lit(as_of).cast("date").alias("start_date"),
        work_history(F.col("role"), F.col("active")).alias("work_history"))
    return {"added": rows, "staff": staff.unionByName(rows), "rejected": rejected}


def update_employees(staff: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Overwrite name and the whole work-history document by id; highest seq wins.

    A null name in a change keeps the stored name; the document is replaced
    as a whole, so keys other than role and active are dropped.
    """
    named = changes.join(staff.select("employee_id", F.col("name").alias("_stored")), "employee_id")
    kept, rejected = split(mark_faults(named.withColumn("name", F.coalesce("name", "_stored")), "staff", ["name"]),
                           "employee_id")
    c = _latest(kept, "employee_id").select(
        "employee_id", F.col("name").alias("_name"),
        work_history(F.col("role"), F.col("active")).alias("_doc"), F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    merged = (staff.join(c, "employee_id", "left")
              .select("employee_id", F.when(hit, F.col("_name")).otherwise(F.col("name")).alias("name"),
                      "start_date",
                      F.when(hit, F.col("_doc")).otherwise(F.col("work_history")).alias("work_history")))
    return {"staff": merged, "rejected": rejected}


# --------------------------------------------------------------------------
# Menu items


def item_rows(new: DataFrame) -> DataFrame:
    """Menu rows of new items (item_id, name, category, price): active, with the default customisation."""
    return new.select(
        "item_id", "name", "category", F.col("price").cast("decimal(10,2)").alias("price"),
        F.lit(True).alias("is_active"), F.lit(DEFAULT_MILK).alias("milk"),
        F.lit(DEFAULT_ICE).cast("smallint").alias("ice"),
        F.lit(DEFAULT_SUGAR).cast("float").alias("sugar"),
        F.array().cast("array<string>").alias("toppings"))


def add_items(menu: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
    """Append items (item_id, name, category, price) with ``item_rows``.

    An id that the menu has already is refused; of new items with equal ids the
    first by name, category and price is taken.
    """
    marked = mark_faults(new, "menu", ["item_id", "name", "category", "price"])
    marked = mark_taken(marked, "menu", menu, "item_id", [F.col(c) for c in ("name", "category", "price")])
    kept, rejected = split(marked, "item_id")
    return {"menu": menu.unionByName(item_rows(kept)), "rejected": rejected}


def update_items(menu: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Merge (seq, item_id, name, category, price, is_active) into the menu by id."""
    kept, rejected = split(mark_faults(changes, "menu", ["name", "category", "price", "is_active"]), "item_id")
    c = _latest(kept, "item_id").select(
        "item_id", *[F.col(x).alias(f"_{x}") for x in ("name", "category", "price", "is_active")],
        F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    j = menu.join(c, "item_id", "left")
    merged = j.select(*[
        F.when(hit, F.col(f"_{x}")).otherwise(F.col(x)).cast(menu.schema[x].dataType).alias(x)
        if x in ("name", "category", "price", "is_active") else F.col(x)
        for x in menu.columns])
    return {"menu": merged, "rejected": rejected}


def delete_items(menu: DataFrame, lines: DataFrame, links: DataFrame, recipes: DataFrame,
                 ids: DataFrame) -> dict[str, DataFrame]:
    """Delete items unless ever sold; deleted items take their links and recipe rows along.

    Returns ``outcome`` (item_id, 'deleted' or 'refused') for each requested
    item that exists, plus the new ``menu``, ``menu_links`` and ``recipes``.
    The ticket lines are scanned once and only their item ids that are
    among the (small) requested set are kept.
    """
    req = ids.select("item_id").distinct().join(menu.select("item_id"), "item_id", "left_semi")
    sold = lines.select("item_id").join(req, "item_id", "left_semi").distinct() \
        .withColumn("_sold", F.lit(True))
    outcome = (req.join(sold, "item_id", "left")
               .select("item_id", F.when(F.col("_sold").isNotNull(), "refused")
                       .otherwise("deleted").alias("outcome")))
    gone = outcome.where(F.col("outcome") == "deleted").select("item_id")
    return {
        "outcome": outcome,
        "menu": menu.join(gone, "item_id", "left_anti"),
        "menu_links": links.join(gone, "item_id", "left_anti"),
        "recipes": recipes.join(gone.withColumnRenamed("item_id", "menu_item_id"),
                                "menu_item_id", "left_anti"),
    }


# --------------------------------------------------------------------------
# Stock units


def new_stock_rows(units: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """stock_units and stock_info rows for new units.

    ``units`` carries inventory_id, display_name, unit, quantity, min_quantity.
    """
    stock = units.select("inventory_id", F.col("quantity").cast("int").alias("quantity"),
                         F.lit(as_of).cast("date").alias("last_restocked"),
                         F.lit(as_of).cast("date").alias("last_quantity"))
    info = units.select("inventory_id", "display_name",
                        F.coalesce("unit", F.lit("")).alias("unit"),
                        F.col("min_quantity").cast("int").alias("min_quantity"),
                        F.lit(False).alias("is_on_menu"),
                        F.lit(0).cast("decimal(10,2)").alias("base_price"))
    return stock, info


def add_stock(stock: DataFrame, info: DataFrame, new: DataFrame,
              as_of: dt.date) -> dict[str, DataFrame]:
    """Append units (seq, display_name, unit, quantity, min_quantity) with their metadata.

    Both dates are ``as_of``; a null unit becomes ''.  Names are not checked
    against existing units.
    """
    marked = mark_faults(mark_faults(new, "stock_units", ["quantity"]), "stock_info", ["display_name", "min_quantity"])
    kept, rejected = split(marked, "seq")
    units = kept.withColumn("inventory_id", uuid_from(F.lit("stock"), F.col("seq"),
                                                      F.col("display_name")))
    s, i = new_stock_rows(units, as_of)
    added = s.join(i, "inventory_id").select(
        "inventory_id", "display_name", "unit", "quantity", "min_quantity", "is_on_menu",
        "base_price", "last_restocked", "last_quantity")
    return {"added": added, "stock_units": stock.unionByName(s), "stock_info": info.unionByName(i),
            "rejected": rejected}


def update_stock(stock: DataFrame, info: DataFrame, counts: DataFrame,
                 as_of: dt.date) -> dict[str, DataFrame]:
    """Set absolute counts and upsert metadata; the highest seq per unit wins.

    ``counts``: seq, inventory_id, quantity, name, unit, min_quantity.  The
    count sets quantity and last_quantity = as_of (last_restocked stays).  A
    change with a name upserts the unit's metadata (name, unit, minimum),
    keeping the stored on-menu flag and base price (nulls included), or false
    and 0.00 for a unit without metadata.  Counts for unknown units do nothing.
    """
    # a count without a name leaves the metadata alone, so its minimum is not judged
    judged = counts.withColumn("min_quantity", F.when(F.col("name").isNotNull(), F.col("min_quantity")))
    marked = mark_faults(mark_faults(judged, "stock_units", ["quantity"]), "stock_info", ["min_quantity"])
    kept, rejected = split(marked, "inventory_id")
    c = (_latest(kept, "inventory_id")
         .join(stock.select("inventory_id"), "inventory_id", "left_semi"))
    cs = c.select("inventory_id", F.col("quantity").alias("_q"), F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    new_stock = (stock.join(cs, "inventory_id", "left")
                 .select("inventory_id",
                         F.when(hit, F.col("_q")).otherwise(F.col("quantity")).cast("int")
                         .alias("quantity"),
                         "last_restocked",
                         F.when(hit, F.lit(as_of).cast("date")).otherwise(F.col("last_quantity"))
                         .alias("last_quantity")))
    meta = c.where(F.col("name").isNotNull()).select(
        "inventory_id", F.col("name").alias("_n"), F.col("unit").alias("_u"),
        F.col("min_quantity").alias("_m"), F.lit(True).alias("_new"))
    merged = info.withColumn("_had", F.lit(True)).join(meta, "inventory_id", "full")
    up = F.col("_new").isNotNull()
    fresh = up & F.col("_had").isNull()
    new_info = merged.select(
        "inventory_id",
        F.when(up, F.col("_n")).otherwise(F.col("display_name")).alias("display_name"),
        F.when(up, F.col("_u")).otherwise(F.col("unit")).alias("unit"),
        F.when(up, F.col("_m")).otherwise(F.col("min_quantity")).cast("int").alias("min_quantity"),
        F.when(fresh, F.lit(False)).otherwise(F.col("is_on_menu")).alias("is_on_menu"),
        F.when(fresh, F.lit(0).cast("decimal(10,2)")).otherwise(F.col("base_price"))
        .cast("decimal(10,2)").alias("base_price"))
    counted = (c.select("inventory_id").join(new_stock, "inventory_id")
               .join(new_info, "inventory_id", "left"))
    return {"counted": counted, "stock_units": new_stock, "stock_info": new_info, "rejected": rejected}


def delete_stock(stock: DataFrame, links: DataFrame, info: DataFrame, recipes: DataFrame,
                 ids: DataFrame, usage: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete units with their links, metadata, recipe rows and usage history; items stay.

    Returns the new tables and ``removed``: table_name, rows_removed (raw rows).
    """
    gone = ids.select("inventory_id").distinct()
    tables = {"stock_units": stock, "menu_links": links, "stock_info": info, "recipes": recipes}
    if usage is not None:
        tables["usage"] = usage
    out: dict[str, DataFrame] = {}
    counts = []
    for name, df in tables.items():
        out[name] = df.join(gone, "inventory_id", "left_anti")
        counts.append(df.join(gone, "inventory_id", "left_semi")
                      .agg(F.lit(name).alias("table_name"),
                           F.count("*").cast("bigint").alias("rows_removed")))
    out["removed"] = _union_all(counts)
    return out


def resolve_ingredients(info: DataFrame, names: DataFrame) -> DataFrame:
    """Map names (seq, name) to stock units ignoring case.

    A name matches a unit when lower(display_name) = lower(name) exactly, the
    smallest inventory id winning among several.  Unmatched names are grouped
    by lower(name); each group gets one new unit id, named by the spelling
    with the lowest seq (then the smallest spelling).  Returns name, seq, inventory_id, created,
    display_name (the new unit's name for created rows).
    """
    known = (info.where(F.col("display_name").isNotNull())
             .groupBy(F.lower("display_name").alias("_lc"))
             .agg(F.min("inventory_id").alias("_match")))
    n = names.withColumn("_lc", F.lower("name")).join(known, "_lc", "left")
    fresh = (n.where(F.col("_match").isNull()).groupBy("_lc")
             .agg(F.min_by("name", F.struct("seq", "name")).alias("_first")))
    return (n.join(fresh, "_lc", "left")
            .select("name", "seq",
                    F.coalesce("_match", uuid_from(F.lit("ingredient"), F.col("_lc")))
                    .alias("inventory_id"),
                    F.col("_match").isNull().alias("created"),
                    F.col("_first").alias("display_name")))


def create_units(resolved: DataFrame, as_of: dt.date, quantity: int = 25, min_quantity: int = 8,
                 unit: str = "units") -> tuple[DataFrame, DataFrame]:
    """stock_units and stock_info rows for the units created by ``resolve_ingredients``."""
    units = (resolved.where("created").select("inventory_id", "display_name").distinct()
             .select("inventory_id", "display_name", F.lit(unit).alias("unit"),
                     F.lit(quantity).alias("quantity"), F.lit(min_quantity).alias("min_quantity")))
    return new_stock_rows(units, as_of)


def add_seasonal_items(menu: DataFrame, info: DataFrame, specs: DataFrame, as_of: dt.date,
                       start_quantity: int = 25, min_quantity: int = 8) -> dict[str, DataFrame]:
    """Create active seasonal items and their recipes from comma-separated ingredient lists.

    ``specs``: seq, name, category, price, ingredients, quantity_used.  Names
    and tokens are trimmed of characters U+0000-U+0020.  A blank name is
    refused; a blank category becomes 'Seasonal'.  Blank tokens are skipped,
    every other token resolves like ``resolve_ingredients`` (new units get
    unit 'units'), and repeated units of one item collapse.
    """
    s = specs.select("seq", java_trim("name").alias("item_name"),
                     F.when(is_blank_text(java_trim("category")), F.lit(SEASONAL))
                     .otherwise(java_trim("category")).alias("category"),
                     F.col("price").cast("decimal(10,2)").alias("price"), "ingredients",
                     F.coalesce("quantity_used", F.lit(1)).alias("quantity_used"))
    s = s.withColumn("ok", F.length("item_name") > 0) \
        .withColumn("item_id", uuid_from(F.lit("seasonal"), F.col("seq"), F.col("item_name")))
    tokens = (s.where("ok")
              .select("seq", "item_id", "quantity_used",
                      F.posexplode(F.split(F.coalesce("ingredients", F.lit("")), ",", -1))
                      .alias("pos", "raw"))
              .select("seq", "item_id", "quantity_used", "pos", java_trim("raw").alias("token"))
              .where(F.length("token") > 0))
    # a name's seq for "first spelling wins": spec order, then position in the list
    names = tokens.select(F.col("token").alias("name"),
                          F.struct("seq", "pos").alias("seq")).distinct()
    resolved = resolve_ingredients(info, names)
    new_stock, new_info = create_units(resolved, as_of, start_quantity, min_quantity)
    per_token = tokens.join(resolved.select(F.col("name").alias("token"), "inventory_id",
                                            "created").distinct(), "token")
    recipe_rows = (per_token.select(F.col("item_id").alias("menu_item_id"), "inventory_id",
                                    F.col("quantity_used").cast("int").alias("quantity_used"))
                   .dropDuplicates(["menu_item_id", "inventory_id"]))
    counts = (per_token.groupBy("seq")
              .agg(F.count_distinct("inventory_id").cast("int").alias("recipe_units"),
                   F.count_distinct(F.when(F.col("created"), F.col("inventory_id")))
                   .cast("int").alias("new_units")))
    outcome = (s.join(counts, "seq", "left")
               .select(F.col("seq").cast("bigint").alias("seq"),
                       F.when(F.col("ok"), "added").otherwise("refused").alias("outcome"),
                       "item_name", "category",
                       F.coalesce("recipe_units", F.lit(0)).alias("recipe_units"),
                       F.coalesce("new_units", F.lit(0)).alias("new_units")))
    items = item_rows(s.where("ok").select(
        "item_id", F.col("item_name").alias("name"), "category", "price"))
    return {"outcome": outcome, "new_items": items, "menu": menu.unionByName(items),
            "recipes_added": recipe_rows, "stock_added": new_stock, "info_added": new_info}


def list_on_menu(menu: DataFrame, links: DataFrame, recipes: DataFrame, stock: DataFrame,
                 info: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Put stock units (seq, inventory_id, price) on the menu.

    A unit linked to an existing item reactivates and reprices the linked
    item with the smallest id.  Otherwise a new active item is created, named
    and categorised by the unit's listing name and unit, with a link and a
    one-unit recipe.  Units with metadata get is_on_menu true and the price
    as base price.
    """
    kept, rejected = split(mark_faults(requests, "menu", ["price"]), "inventory_id")
    req = (_latest(kept, "inventory_id")
           .join(stock.select("inventory_id"), "inventory_id", "left_semi")
           .select("inventory_id", "seq", F.col("price").cast("decimal(10,2)").alias("new_price")))
    linked = (links.select("inventory_id", "item_id")
              .join(menu.select("item_id"), "item_id", "left_semi")
              .groupBy("inventory_id").agg(F.min("item_id").alias("linked_item")))
    listing = inventory_listing(stock, info, links, menu).select(
        "inventory_id", F.col("name").alias("list_name"), F.col("unit").alias("list_unit"))
    r = (req.join(linked, "inventory_id", "left").join(listing, "inventory_id", "left")
         .withColumn("created", F.col("linked_item").isNull())
         .withColumn("item_id", F.coalesce("linked_item",
                                           uuid_from(F.lit("listed"), F.col("inventory_id")))))
    # several requested units may link to one item: the latest request sets its price
    reprice = (top1(r.where(~F.col("created")), ["item_id"], [F.col("seq").desc()])
               .select("item_id", "new_price", F.lit(True).alias("_hit")))
    hit = F.col("_hit").isNotNull()
    repriced = (menu.join(reprice, "item_id", "left")
                .select(*[F.when(hit, F.col("new_price")).otherwise(F.col("price")).alias("price")
                          if c == "price" else
                          (F.when(hit, F.lit(True)).otherwise(F.col("is_active")).alias("is_active")
                           if c == "is_active" else F.col(c)) for c in menu.columns]))
    fresh = r.where("created")
    new_items = item_rows(fresh.select(
        "item_id", F.col("list_name").alias("name"), F.col("list_unit").alias("category"),
        F.col("new_price").alias("price")))
    new_links = fresh.select(uuid_from(F.lit("link"), F.col("inventory_id")).alias("id"),
                             "inventory_id", "item_id")
    new_recipes = fresh.select(F.col("item_id").alias("menu_item_id"), "inventory_id",
                               F.lit(1).alias("quantity_used"))
    flags = req.select("inventory_id", "new_price", F.lit(True).alias("_on"))
    new_info = (info.join(flags, "inventory_id", "left")
                .select(*[F.when(F.col("_on").isNotNull(), F.lit(True)).otherwise(F.col(c))
                          .alias(c) if c == "is_on_menu" else
                          (F.when(F.col("_on").isNotNull(), F.col("new_price")).otherwise(F.col(c))
                           .alias(c) if c == "base_price" else F.col(c)) for c in info.columns]))
    new_menu = repriced.unionByName(new_items)
    outcome = (r.select("inventory_id", "created", "item_id")
               .join(new_menu.select("item_id", F.col("name").alias("item_name"), "category",
                                     "price", "is_active"), "item_id")
               .drop("item_id"))
    return {"outcome": outcome, "menu": new_menu, "menu_links": links.unionByName(new_links),
            "recipes": recipes.unionByName(new_recipes), "stock_info": new_info, "rejected": rejected}


def delist_from_menu(menu: DataFrame, links: DataFrame, info: DataFrame,
                     ids: DataFrame) -> dict[str, DataFrame]:
    """Take units off the menu: deactivate the linked item with the smallest id, clear is_on_menu."""
    req = ids.select("inventory_id").distinct()
    linked = (links.select("inventory_id", "item_id")
              .join(menu.select("item_id"), "item_id", "left_semi")
              .join(req, "inventory_id", "left_semi")
              .groupBy("inventory_id").agg(F.min("item_id").alias("item_id")))
    outcome = (req.join(linked, "inventory_id", "left")
               .select("inventory_id", "item_id",
                       F.when(F.col("item_id").isNotNull(), F.lit(False))
                       .cast("boolean").alias("item_active")))
    return {"outcome": outcome, "menu": deactivate_items(menu, linked),
            "stock_info": clear_on_menu(info, req)}


# --------------------------------------------------------------------------
# Parties and orders


def delete_parties(patrons: DataFrame, staff: DataFrame, tickets: DataFrame,
                   customer_ids: DataFrame, employee_ids: DataFrame) -> dict[str, DataFrame]:
    """Delete customers or employees unless a ticket names them.

    The (large) ticket table is scanned once per party type, keeping only
    the ids among the requested ones.
    """
    def decide(party: str, key: str, req: DataFrame, table: DataFrame):
        req = req.select(key).distinct().join(table.select(key), key, "left_semi")
        named = (tickets.select(key).join(req, key, "left_semi").distinct()
                 .withColumn("_named", F.lit(True)))
        out = (req.join(named, key, "left")
               .select(F.lit(party).alias("party"), F.col(key).alias("id"),
                       F.when(F.col("_named").isNotNull(), "refused").otherwise("deleted")
                       .alias("outcome")))
        gone = out.where(F.col("outcome") == "deleted").select(F.col("id").alias(key))
        return out, table.join(gone, key, "left_anti")

    c_out, new_patrons = decide("customer", "customer_id", customer_ids, patrons)
    e_out, new_staff = decide("employee", "employee_id", employee_ids, staff)
    return {"outcome": c_out.unionByName(e_out), "patrons": new_patrons, "staff": new_staff}


def delete_orders(tickets: DataFrame, lines: DataFrame, ids: DataFrame) -> dict[str, DataFrame]:
    """Delete tickets with their lines; register events and usage stay.

    Returns the new tables and ``removed``: table_name, distinct_removed (keys),
    rows_removed (raw rows, repeats included).
    """
    gone = ids.select("order_id").distinct()
    t_gone = tickets.join(gone, "order_id", "left_semi")
    l_gone = lines.join(gone, "order_id", "left_semi")
    removed = (t_gone.agg(F.lit("tickets").alias("table_name"),
                          F.count_distinct("order_id").cast("bigint").alias("distinct_removed"),
                          F.count("*").cast("bigint").alias("rows_removed"))
               .unionByName(l_gone.agg(F.lit("ticket_lines").alias("table_name"),
                                       F.count_distinct("id").cast("bigint").alias("distinct_removed"),
                                       F.count("*").cast("bigint").alias("rows_removed"))))
    return {"removed": removed, "tickets": tickets.join(gone, "order_id", "left_anti"),
            "ticket_lines": lines.join(gone, "order_id", "left_anti")}

