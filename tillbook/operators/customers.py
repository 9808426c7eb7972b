"""Customer accounts and what customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import java_trim, tickets_once, utc_date


def kept_accounts(patrons: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of every patron; accounts with one email share the smallest id.

    Emails are compared trimmed and in lower case; a blank or null one matches nobody.
    """
    rows = patrons.select("customer_id", F.nullif(F.lower(java_trim("email")), F.lit("")).alias("person"))
    first = rows.where("person IS NOT NULL").groupBy("person").agg(F.min("customer_id").alias("first"))
    return rows.join(first, "person", "left").select(
        "customer_id", F.coalesce("first", "customer_id").alias("kept_id"))


def merge_accounts(patrons: DataFrame, tickets: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per kept account with its number of accounts and tickets, its phone and points.

    Tickets are summed per stored customer first, so the walk-up guest's many
    tickets are a single row by the time accounts are joined.
    """
    bought = (tickets_once(tickets, ["customer_id", "total_price"]).groupBy("customer_id")
              .agg(F.count("*").alias("tickets"), F.sum("total_price").alias("spent")))
    return (patrons.select("customer_id", "phone_number").join(kept, "customer_id")
            .join(bought, "customer_id", "left").groupBy(F.col("kept_id").alias("customer_id"))
            .agg(F.count("*").alias("accounts"),
                 # The kept id is the smallest, so its own phone comes first.
                 F.min_by("phone_number", F.when(F.col("phone_number").isNotNull(), F.col("customer_id")))
                 .alias("phone_number"),
                 F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"),
                 F.coalesce(F.floor(F.sum("spent")), F.lit(0)).cast("bigint").alias("points")))


def merged_patrons(patrons: DataFrame, merged: DataFrame) -> DataFrame:
    """The patrons that are kept, with the phone and points of ``merge_accounts``."""
    return (patrons.drop("phone_number", "points")
            .join(merged.select("customer_id", "phone_number", F.col("points").cast("int").alias("points")),
                  "customer_id").select(*patrons.columns))


def move_tickets(tickets: DataFrame, kept: DataFrame) -> DataFrame:
    """Tickets under their kept customer; null and unknown customers stay."""
    moved = kept.where("customer_id <> kept_id")
    return tickets_once(tickets).join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(*tickets.columns)


def bought_together(lines: DataFrame) -> DataFrame:
    """How often two items share a ticket, and the lift over chance.

    ``lines`` has one row per (order_id, item_id).  A ticket's items are paired
    inside its row, so tickets are shuffled once and pairs are counted before
    they are.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))
    both = baskets.select(F.inline(pairs)).groupBy("item_a", "item_b").agg(F.count("*").alias("baskets_both"))
    single = lines.groupBy("item_id").agg(F.count_distinct("order_id").alias("n"))
    total = lines.agg(F.count_distinct("order_id")).scalar()
    return (both.join(single.select(F.col("item_id").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(single.select(F.col("item_id").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
                    (F.col("baskets_both").cast("double") * total
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def retention(tickets: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in every month since.

    A customer's months are a set, gathered in one shuffle that also absorbs
    repeated deliveries and a guest with very many tickets.
    """
    month = F.trunc(utc_date("order_ts"), "month")
    months = (tickets.where("customer_id IS NOT NULL AND order_ts IS NOT NULL")
              .select("customer_id", month.alias("month")))
    active = (months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    until = months.agg(F.max("month")).scalar()
    grid = active.where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("customers"),
        F.posexplode(F.sequence("cohort_month", until, F.expr("INTERVAL 1 MONTH"))).alias("months_after", "month"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_after", "customers", F.coalesce("active", F.lit(0)).alias("active"))
