"""Loading: conforming raw rows, ingesting feeds, bulk loads and a dataset profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tillbook.functions import tickets_once, utc_date, week_start
from tillbook.sources.schemas import PARENTS_FIRST, SCHEMAS
from tillbook.sources.sinks import write_table
from tillbook.operators.quality import flag_rows


# Column defaults of the declared schema: used where a stored value is null
# and for declared columns a source lacks.
DEFAULTS: dict[str, dict[str, object]] = {
    "patrons": {"points": 0, "purchase_history": []},
    "staff": {"work_history": "{}"},
    "menu": {"is_active": True, "toppings": []},
    "tickets": {"total_price": 0, "payment_method": "Cash"},
    "stock_info": {"unit": "", "min_quantity": 0, "is_on_menu": False, "base_price": 0},
    "recipes": {"quantity_used": 1},
    "register_log": {"amount": 0, "tax_amount": 0, "payment_method": "Cash", "item_count": 0},
}


def _default(value: object, data_type) -> Column:
    if isinstance(value, list):
        return F.array(*[F.lit(v) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def conform_table(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """A table in its declared layout: declared columns cast to their types,
    nulls replaced by the column defaults, and absent columns filled with the
    default (or null).  Other source columns are dropped unless named in ``keep``.
    """
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        have = field.name in df.columns
        value = F.col(field.name).cast(field.dataType) if have else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            value = F.coalesce(value, _default(defaults[field.name], field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols, *keep)


def conform_tickets(tickets: DataFrame) -> DataFrame:
    """Raw tickets in the declared header layout, one row per input row.

    Adds the UTC business date, reads a null total as 0.00 and a null payment
    method as 'Cash' (other text unchanged), and fills the item map and item
    count the header carries.  A source may carry ``item_quantity`` either as
    an item-to-quantity map or as a plain count of items; both are accepted.
    """
    empty = F.create_map().cast("map<string,int>")
    kind = tickets.schema["item_quantity"].dataType if "item_quantity" in tickets.columns else None
    if isinstance(kind, MapType):
        src = tickets.withColumn("_iq", F.col("item_quantity").cast("map<string,int>"))
        items = F.coalesce(F.col("_iq"), empty)
        count = F.aggregate(F.map_values(items), F.lit(0), lambda a, x: a + x)
    elif kind is not None:
        src = tickets.withColumn("_iq", F.col("item_quantity").cast("int"))
        items, count = empty, F.coalesce(F.col("_iq"), F.lit(0))
    else:
        src = tickets.withColumn("_iq", F.lit(None))
        items, count = empty, F.lit(0)
    return conform_table(src, "tickets", keep=("_iq",)).select(
        "order_id", "employee_id", "customer_id", "order_ts",
        utc_date("order_ts").alias("business_date"), "total_price", "payment_method",
        items.alias("item_quantity"), count.cast("int").alias("item_count"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count (raw rows, repeats included) for each table, one scan each."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count("*").cast("bigint").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bulk_load(tables: Mapping[str, DataFrame], target: str, truncate_first: bool = True,
              order: tuple[str, ...] = PARENTS_FIRST,
              partition_by: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Write every table to ``{target}/{name}``, parents before children.

    With ``truncate_first`` each target holds exactly the input afterwards;
    otherwise rows are appended.  Returns table_name and rows_written (the
    raw input rows, counted from the Parquet footers where possible).
    ``partition_by`` names, per table, columns to lay the target out by.
    """
    spark = next(iter(tables.values())).sparkSession
    mode = "overwrite" if truncate_first else "append"
    counts = []
    for name in order:
        if name not in tables:
            continue
        df = tables[name]
        writer = df.write.mode(mode)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{target}/{name}")
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def ingest(tables: Mapping[str, DataFrame], target: str,
           order: tuple[str, ...] = PARENTS_FIRST,
           partition_by: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Nightly ingest of the raw feeds into clean tables under ``target``.

    Per table: drop identical repeated rows, flag distinct rows that break a
    row rule or name a missing parent, write the flagged rows once to a
    staging folder (cutting the lineage), then write the clean rows to
    ``{target}/{name}`` and every (row, rule) of the quarantined ones to
    ``{target}/quarantine/{name}``.  Targets are replaced, so a rerun on the
    same input writes the same tables.  ``partition_by`` names, per table,
    columns to lay the clean table out by (e.g. register_log by business_date).
    """
    spark = next(iter(tables.values())).sparkSession
    stats = []
    for name in order:
        raw = tables[name]
        staged = write_table(flag_rows(tables, name), f"{target}/_staging/{name}")
        clean = staged.where(F.size("_rules") == 0).drop("_rules")
        write_table(clean, f"{target}/{name}", partition_by=(partition_by or {}).get(name))
        quarantine = staged.where(F.size("_rules") > 0).select(
            *raw.columns, F.lit(name).alias("table_name"), F.explode("_rules").alias("rule"),
            F.col(raw.columns[0]).cast("string").alias("key"))
        write_table(quarantine, f"{target}/quarantine/{name}")
        s = staged.agg(F.count("*").alias("d"), F.count(F.when(F.size("_rules") > 0, 1)).alias("q"))
        stats.append(s.select(F.lit(name).alias("table_name"), "d", "q"))
    read = row_counts(tables)
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return (read.join(out, "table_name")
            .select("table_name", F.col("row_count").alias("rows_read"),
                    F.col("d").cast("bigint").alias("rows_distinct"),
                    F.col("q").cast("bigint").alias("rows_quarantined"),
                    (F.col("d") - F.col("q")).cast("bigint").alias("rows_written")))


def dataset_summary(tickets: DataFrame, lines: DataFrame, patrons: DataFrame,
                    staff: DataFrame, menu: DataFrame) -> DataFrame:
    """One-row profile: date range, weeks spanned, entity counts and total sales.

    The ticket figures come from one pass over the de-duplicated tickets; the
    other tables' counts join that row as scalar subqueries.
    """
    t = tickets_once(tickets).agg(
        F.min(utc_date("order_ts")).alias("first_date"),
        F.max(utc_date("order_ts")).alias("last_date"),
        F.count("*").cast("bigint").alias("orders"),
        F.sum("total_price").cast("decimal(22,2)").alias("total_sales"))
    weeks = (F.datediff(week_start("last_date"), week_start("first_date")) / 7 + 1).cast("bigint")

    def distinct(df: DataFrame, c: str):
        return df.agg(F.count_distinct(c)).scalar().cast("bigint")

    return t.select(
        "first_date", "last_date", weeks.alias("weeks"),
        distinct(patrons, "customer_id").alias("customers"),
        distinct(staff, "employee_id").alias("employees"),
        distinct(menu, "item_id").alias("items"),
        "orders",
        distinct(lines, "id").alias("lines"),
        "total_sales")
