"""Changes that respect the rules of the schema.

A database refuses an insert or update that breaks a rule and leaves its tables
as they were.  Parquet refuses nothing, so operators that change tables pass the
rows of a change through ``mark_faults`` first, apply those that break nothing,
and return the others as ``rejected`` (key, reason).

Only what a change sets is judged: faults that stored rows already have stay, and
don't keep a row from being changed elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.quality import broken_rules, with_parent_flags

# Columns without which the schema takes no row, next to those that audits look at.
REQUIRED: dict[str, tuple[str, ...]] = {
    "menu": ("item_id", "name", "category", "price", "is_active"),
    "stock_units": ("quantity",),
    "staff": ("name",),
    "ticket_lines": ("quantity",),
}


def mark_faults(rows: DataFrame, table: str, columns: Sequence[str],
                parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``rows`` with the rules of ``table`` that they break added to the array ``_faults``.

    ``columns`` are those that the change sets.  Foreign keys among them are
    checked against the tables in ``parents``, where given.
    """
    before = F.col("_faults") if "_faults" in rows.columns else F.array().cast("array<string>")
    missing = [F.when(F.col(c).isNull(), F.lit(f"{table}.{c} not null"))
               for c in REQUIRED.get(table, ()) if c in columns]
    found = F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>")
    rows = rows.withColumn("_faults", F.array_distinct(F.concat(before, found, broken_rules(rows, table, columns))))
    if parents is None:
        return rows
    joined, orphaned = with_parent_flags(rows, parents, table, columns)
    return joined.withColumn("_faults", F.concat("_faults", orphaned)).select(*rows.columns)


def mark_taken(rows: DataFrame, table: str, stored: DataFrame, key: str,
               order: Sequence[Column] = ()) -> DataFrame:
    """``rows`` to append, with a fault for each whose ``key`` a stored row has, or an earlier new row without faults."""
    taken = stored.select(F.col(key).alias("_taken")).where("_taken IS NOT NULL").distinct()
    faultless = F.size("_faults") == 0
    earlier = Window.partitionBy(key).orderBy((~faultless).cast("int"), *order)
    repeated = F.col("_taken").isNotNull() | (F.row_number().over(earlier) > 1)
    rule = F.when(F.col(key).isNotNull() & faultless & F.col("_repeated"), F.array(F.lit(f"{table}.{key} unique")))
    return (rows.join(taken, F.col(key) == F.col("_taken"), "left").withColumn("_repeated", repeated)
            .withColumn("_faults", F.coalesce(rule, F.col("_faults"))).select(*rows.columns))


def split(marked: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows without faults, and (key, reason) of the others, one row per broken rule."""
    return (marked.where(F.size("_faults") == 0).drop("_faults"),
            marked.select(F.col(key).cast("string").alias("key"), F.explode("_faults").alias("reason")))
