"""Integrity rules of the point-of-sale schema, checked on immutable tables.

Parquet enforces no constraint, so the NOT NULL and CHECK rules, the primary
and unique keys and the foreign keys of the source schema are stated here as
data and checked by scans and joins:

* ``check_violations``  one pass per table, every rule evaluated per row
* ``key_violations``    a grouped count per key rule
* ``orphan_rows``       a left-anti join per foreign key
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    table: str
    column: str
    name: str
    broken: Callable[[], Column]  # true when the row breaks the rule; null passes


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_key: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


def _not_null(table: str, column: str) -> RowRule:
    return RowRule(table, column, f"{table}.{column} not null", lambda: F.col(column).isNull())


def _check(table: str, text: str, ok: Callable[[], Column]) -> RowRule:
    """A CHECK rule whose text starts with the column that it restricts."""
    return RowRule(table, text.split()[0], f"{table}.{text}", lambda: ~ok())


# NOT NULL rules of the nullable-in-practice columns, then the CHECK rules.
ROW_RULES: tuple[RowRule, ...] = (
    _not_null("tickets", "employee_id"),
    _not_null("tickets", "customer_id"),
    _not_null("tickets", "total_price"),
    _not_null("ticket_lines", "item_id"),
    _not_null("ticket_lines", "unit_price"),
    _not_null("stock_info", "display_name"),
    _check("menu", "price >= 0", lambda: F.col("price") >= 0),
    _check("menu", "ice in (0,1,2)", lambda: F.col("ice").isin(0, 1, 2)),
    _check("menu", "sugar between 0 and 1", lambda: F.col("sugar").between(0, 1)),
    _check("stock_units", "quantity >= 0", lambda: F.col("quantity") >= 0),
    _check("stock_info", "min_quantity >= 0", lambda: F.col("min_quantity") >= 0),
    _check("recipes", "quantity_used > 0", lambda: F.col("quantity_used") > 0),
    _check("patrons", "points >= 0", lambda: F.col("points") >= 0),
    _check("tickets", "total_price >= 0", lambda: F.col("total_price") >= 0),
    _check("ticket_lines", "quantity > 0", lambda: F.col("quantity") > 0),
    _check("ticket_lines", "unit_price >= 0", lambda: F.col("unit_price") >= 0),
)

# Primary and unique keys, including the one-to-one item-to-stock link.
KEY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("tickets", ("order_id",)),
    ("ticket_lines", ("id",)),
    ("ticket_lines", ("order_id", "item_id")),
    ("register_log", ("activity_id",)),
    ("menu_links", ("item_id",)),
    ("menu_links", ("inventory_id",)),
    ("menu_links", ("inventory_id", "item_id")),
    ("recipes", ("menu_item_id", "inventory_id")),
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("menu_links", "inventory_id", "stock_units", "inventory_id"),
    ForeignKey("menu_links", "item_id", "menu", "item_id"),
    ForeignKey("tickets", "employee_id", "staff", "employee_id"),
    ForeignKey("tickets", "customer_id", "patrons", "customer_id"),
    ForeignKey("ticket_lines", "order_id", "tickets", "order_id"),
    ForeignKey("ticket_lines", "item_id", "menu", "item_id"),
    ForeignKey("stock_info", "inventory_id", "stock_units", "inventory_id"),
    ForeignKey("recipes", "menu_item_id", "menu", "item_id"),
    ForeignKey("recipes", "inventory_id", "stock_units", "inventory_id"),
)


def first_column(df: DataFrame) -> str:
    return df.columns[0]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def broken_rules(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> Column:
    """Array of the names of the row rules that a row of ``table`` breaks, in ``columns`` if given."""
    rules = [r for r in ROW_RULES if r.table == table and (columns is None or r.column in columns)]
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]))


def check_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, key) for every row breaking a NOT NULL or CHECK rule, once each."""
    parts = []
    for table in dict.fromkeys(r.table for r in ROW_RULES):
        df = tables[table]
        parts.append(df.select(
            F.lit(table).alias("table_name"),
            F.explode(broken_rules(df, table)).alias("rule"),
            F.col(first_column(df)).cast("string").alias("key")))
    return _union(parts).distinct()


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, key, n) for every key value held by more than one raw row.

    Rows with a null key part are skipped; key parts are joined by '|'.
    """
    parts = []
    for table, cols in KEY_RULES:
        df = tables[table]
        nonnull = df.where(F.lit(True) if not cols else
                           _all([F.col(c).isNotNull() for c in cols]))
        parts.append(
            nonnull.groupBy(*cols).agg(F.count("*").cast("bigint").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(f"{table}.{','.join(cols)}").alias("rule"),
                    F.concat_ws("|", *cols).alias("key"), "n"))
    return _union(parts)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def with_parent_flags(df: DataFrame, tables: Mapping[str, DataFrame], table: str,
                      columns: Sequence[str] | None = None) -> tuple[DataFrame, Column]:
    """``df`` joined once to the key set of each parent of ``table``, and an array
    of the names of the foreign keys a row breaks (a null foreign key breaks none).
    With ``columns``, only foreign keys among these are looked at.

    Each parent contributes its distinct keys, so the left joins never repeat
    a child row, and one pass over the child checks all of its foreign keys.
    """
    flags = []
    for i, fk in enumerate(f for f in FOREIGN_KEYS if f.table == table and (columns is None or f.column in columns)):
        parent = (tables[fk.parent].select(F.col(fk.parent_key).alias(f"_pk{i}")).distinct()
                  .withColumn(f"_hit{i}", F.lit(True)))
        df = df.join(parent, F.col(fk.column) == F.col(f"_pk{i}"), "left").drop(f"_pk{i}")
        flags.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_hit{i}").isNull(),
                            F.lit(fk.name)))
    if not flags:
        return df, F.array().cast("array<string>")
    return df, F.array_compact(F.array(*flags))


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, key) for child rows whose foreign key names no parent row.

    A null foreign key is not an orphan.  The key is the child row's first
    column.  Each child table is read once for all of its foreign keys.
    """
    parts = []
    for table in dict.fromkeys(fk.table for fk in FOREIGN_KEYS):
        child = tables[table]
        cols = list(dict.fromkeys([first_column(child),
                                   *[fk.column for fk in FOREIGN_KEYS if fk.table == table]]))
        joined, broken = with_parent_flags(child.select(*cols), tables, table)
        parts.append(joined.select(
            F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
            F.col(first_column(child)).cast("string").alias("key")))
    return _union(parts).distinct()


def audit_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rule breaks, repeated keys and orphans in one result, tagged by ``kind``."""
    return (check_violations(tables).select(F.lit("check").alias("kind"), "*",
                                            F.lit(None).cast("bigint").alias("n"))
            .unionByName(key_violations(tables).select(F.lit("key").alias("kind"), "*"))
            .unionByName(orphan_rows(tables).select(F.lit("orphan").alias("kind"), "*",
                                                    F.lit(None).cast("bigint").alias("n"))))


def flag_rows(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Distinct rows of ``table`` with ``_rules``: the row and foreign-key rules each breaks."""
    df = tables[table].distinct()
    row_flags = broken_rules(df, table)
    joined, fk_flags = with_parent_flags(df.withColumn("_row_rules", row_flags), tables, table)
    return joined.select(*tables[table].columns,
                         F.concat(F.col("_row_rules"), fk_flags).alias("_rules"))


# --------------------------------------------------------------------------
# Re-keying


# Foreign keys that carry changes of ids; register events may outlive their ticket, so audits leave theirs out.
REFERENCES: tuple[ForeignKey, ...] = (*FOREIGN_KEYS, ForeignKey("register_log", "order_id", "tickets", "order_id"))


def key_columns(parent: str) -> list[tuple[str, str]]:
    """The key column of ``parent`` and every (table, column) that refers to it, directly or through another key."""
    found = [next((fk.parent, fk.parent_key) for fk in REFERENCES if fk.parent == parent)]
    for table, column in found:
        found += [(fk.table, fk.column) for fk in REFERENCES
                  if (fk.parent, fk.parent_key) == (table, column) and (fk.table, fk.column) not in found]
    return found


def cascade_rekey(tables: Mapping[str, DataFrame], mapping: DataFrame, parent: str = "menu") -> dict[str, DataFrame]:
    """Carry changes of the ids of ``parent`` into every table that refers to them.

    ``mapping`` has columns old_id and new_id (one row per old id; it is
    master-data sized and joins by broadcast when small).  Returns each
    table re-keyed, plus ``changed``: table_name and rows_changed (raw rows).
    """
    m = mapping.select("old_id", "new_id").dropDuplicates(["old_id"])
    out: dict[str, DataFrame] = {}
    counts = []
    for table, col in key_columns(parent):
        df = tables[table]
        joined = df.join(m, F.col(col) == F.col("old_id"), "left")
        out[table] = joined.select(*[
            F.coalesce(F.col("new_id"), F.col(c)).alias(c) if c == col else F.col(c)
            for c in df.columns])
        counts.append(joined.agg(F.lit(table).alias("table_name"),
                                 F.count(F.when(F.col("new_id") != F.col(col), 1))
                                 .cast("bigint").alias("rows_changed")))
    out["changed"] = _union(counts)
    return out
