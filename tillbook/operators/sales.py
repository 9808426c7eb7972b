"""Sales analytics over ticket headers.

Every operator counts a ticket once even when it was delivered twice, takes
days, weeks, months and hours in UTC, and sums money as recorded at the till
(nulls skipped, zero and negative totals included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import (
    hour_bucket, month_start, synthetic_payment_method, tickets_once,
    top1, utc_date, week_start, lines_once, events_once,
)

SUM_MONEY = "decimal(22,2)"


def total_sales(tickets: DataFrame) -> DataFrame:
    """One row: the sum of recorded totals; null when no total is recorded."""
    return tickets_once(tickets).agg(F.sum("total_price").cast(SUM_MONEY).alias("total_sales"))


def total_num_orders(tickets: DataFrame) -> DataFrame:
    """One row: the number of distinct tickets."""
    return (tickets.select("order_id").distinct()
            .agg(F.count("*").cast("bigint").alias("total_num_orders")))


def distinct_weeks(tickets: DataFrame) -> DataFrame:
    """One row: the number of Monday-based UTC weeks holding at least one ticket."""
    return (tickets.select(week_start("order_ts").alias("w")).distinct()
            .agg(F.count("*").cast("bigint").alias("distinct_weeks")))


def weekly_sales(tickets: DataFrame) -> DataFrame:
    """Ticket count per Monday-based week, in week order."""
    return (tickets_once(tickets)
            .groupBy(week_start("order_ts").alias("week_start"))
            .agg(F.count("*").cast("bigint").alias("order_count"))
            .orderBy("week_start"))


def weekly_revenue(tickets: DataFrame) -> DataFrame:
    """Sum of recorded totals per Monday-based week, in week order."""
    return (tickets_once(tickets)
            .groupBy(week_start("order_ts").alias("week_start"))
            .agg(F.sum("total_price").cast(SUM_MONEY).alias("week_sales"))
            .orderBy("week_start"))


def sales_history(tickets: DataFrame) -> DataFrame:
    """Ticket count and sales per calendar hour (date and hour), in time order."""
    return (tickets_once(tickets)
            .groupBy(hour_bucket("order_ts").alias("hour_bucket"))
            .agg(F.count("*").cast("bigint").alias("order_count"),
                 F.sum("total_price").cast(SUM_MONEY).alias("total_sales"))
            .orderBy("hour_bucket"))


def average_total_month(tickets: DataFrame) -> DataFrame:
    """Monthly ticket count, unrounded mean of recorded totals, and sales."""
    return (tickets_once(tickets)
            .groupBy(month_start("order_ts").alias("month_start"))
            .agg(F.count("*").cast("bigint").alias("orders"),
                 F.try_divide(F.sum("total_price").cast("double"), F.count("total_price"))
                 .alias("avg_ticket"),
                 F.sum("total_price").cast(SUM_MONEY).alias("sales"))
            .orderBy("month_start"))


def daily_sales(tickets: DataFrame) -> DataFrame:
    """Recorded sales per UTC day with at least one ticket: day, total_sales."""
    return (tickets_once(tickets)
            .groupBy(utc_date("order_ts").alias("day"))
            .agg(F.sum("total_price").cast(SUM_MONEY).alias("total_sales")))


def peak_sales_day(tickets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the highest sales; a null day sum ranks first, ties by earlier day."""
    return (daily_sales(tickets)
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("day").asc())
            .limit(n))


def lowest_ten_days(tickets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` trading days with the lowest sales; null sums rank last, ties by earlier day."""
    return (daily_sales(tickets)
            .orderBy(F.col("total_sales").asc_nulls_last(), F.col("day").asc())
            .limit(n))


def peak_hours_per_day(tickets: DataFrame) -> DataFrame:
    """Each day's busiest UTC hour of day by ticket count; the earliest hour wins a tie."""
    hourly = (tickets_once(tickets)
              .groupBy(utc_date("order_ts").alias("day"), F.hour("order_ts").alias("busiest_hour"))
              .agg(F.count("*").cast("bigint").alias("order_count")))
    return (top1(hourly, ["day"], [F.col("order_count").desc(), F.col("busiest_hour").asc()])
            .select("day", "busiest_hour", "order_count")
            .orderBy("day"))


def orders_by_payment(tickets: DataFrame) -> DataFrame:
    """Ticket count and sales per payment method hashed from the order id, highest sales first.

    The stored payment method is ignored: the method is a synthetic split of
    the order ids (see ``synthetic_payment_method``).
    """
    return (tickets_once(tickets)
            .groupBy(synthetic_payment_method("order_id").alias("payment_method"))
            .agg(F.count("*").cast("bigint").alias("orders"),
                 F.sum("total_price").cast(SUM_MONEY).alias("sales"))
            .orderBy(F.col("sales").desc_nulls_last(), F.col("payment_method")))


def daily_order_count(tickets: DataFrame, dates: DataFrame) -> DataFrame:
    """Ticket count per requested business date, 0 for dates without tickets."""
    counts = (tickets_once(tickets)
              .groupBy(utc_date("order_ts").alias("business_date"))
              .agg(F.count("*").cast("bigint").alias("cnt")))
    return (dates.select("business_date").distinct()
            .join(counts, "business_date", "left")
            .select("business_date", F.coalesce("cnt", F.lit(0).cast("bigint")).alias("cnt"))
            .orderBy("business_date"))


def daily_line_sales(tickets: DataFrame, lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Pre-tax line revenue per requested business date, 0 when there is none.

    A line belongs to the UTC date of its ticket; lines of unknown tickets
    drop out.  Tax is never included.
    """
    t = tickets_once(tickets).select("order_id", utc_date("order_ts").alias("business_date"))
    per_day = (lines_once(lines).join(t, "order_id")
               .groupBy("business_date")
               .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("total")))
    return (dates.select("business_date").distinct()
            .join(per_day, "business_date", "left")
            .select("business_date",
                    F.coalesce(F.col("total"), F.lit(0)).cast(SUM_MONEY).alias("total"))
            .orderBy("business_date"))


def register_daily_reconciliation(register_log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per business date, register SALE totals against ticket totals, and the gap.

    ``sales_without_ticket`` counts SALE events of the date whose order id is
    null or names no ticket.
    """
    t = tickets_once(tickets)
    sales = events_once(register_log).where(F.col("activity_type") == "SALE")
    known = t.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_known"))
    reg = (sales.join(known, sales["order_id"] == known["_oid"], "left")
           .groupBy("business_date")
           .agg(F.sum("amount").alias("register_sales"),
                F.count(F.when(F.col("_known").isNull(), 1)).cast("bigint")
                .alias("sales_without_ticket")))
    tic = (t.groupBy(utc_date("order_ts").alias("business_date"))
           .agg(F.sum("total_price").alias("ticket_sales")))
    zero = F.lit(0).cast(SUM_MONEY)
    out = reg.join(tic, "business_date", "full")
    r = F.coalesce(F.col("register_sales").cast(SUM_MONEY), zero)
    s = F.coalesce(F.col("ticket_sales").cast(SUM_MONEY), zero)
    return out.select(
        "business_date",
        r.alias("register_sales"),
        s.alias("ticket_sales"),
        (r - s).cast("decimal(23,2)").alias("gap"),
        F.coalesce("sales_without_ticket", F.lit(0).cast("bigint")).alias("sales_without_ticket"),
    ).orderBy("business_date")

