"""Plan checks: batch jobs stay in the JVM and never window over one partition.

Every batch operator is built from Spark SQL expressions, so no physical plan
may hold a Python evaluation node, and every window must be partitioned (an
unpartitioned window moves a whole table into one task).  Scans must read
only the columns a query uses.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from tillbook.plans import analytics, inventory as inventory_jobs, orders as order_jobs
from tillbook.plans import quality, register

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

JOBS = {
    **{n: getattr(analytics, n) for n in (
        "total_sales", "weekly_revenue", "sales_history", "peak_hours_per_day", "orders_by_payment",
        "daily_line_sales", "register_daily_reconciliation", "top_items_by_quantity",
        "top_items_by_revenue", "seller_per_category", "best_of_worst", "sales_report",
        "menu_item_inv", "inv_cost_summary")},
    **{n: getattr(inventory_jobs, n) for n in (
        "menu_availability", "inventory_listing", "explode_usage", "inventory_usage",
        "restock_report", "deplete_stock", "restock_after_sales", "stock_check")},
    **{n: getattr(register, n) for n in (
        "x_report_hourly", "x_report_totals", "z_report", "z_report_lookup", "sales_activity")},
    **{n: getattr(order_jobs, n) for n in (
        "replay_carts", "consolidate_baskets", "price_orders", "order_item_map",
        "validate_orders", "assign_default_parties")},
    **{n: getattr(quality, n) for n in (
        "check_violations", "key_violations", "orphan_rows", "dataset_summary", "conform_table")},
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    text = buf.getvalue()
    return text[text.index("== Physical Plan =="):]


def assert_jvm_only(text: str) -> None:
    for node in PYTHON_NODES:
        assert node not in text, node
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"unpartitioned window: {line.strip()}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plan_is_jvm_only_and_partitioned(spark, sf001, name):
    assert_jvm_only(plan_text(JOBS[name](spark, sf001)))


def test_scans_read_only_used_columns(spark, sf001):
    text = plan_text(analytics.total_sales(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["order_id:string,total_price:decimal(12,2)"]
    text = plan_text(analytics.sales_report(spark, sf001))
    pushed = [line.split("PushedFilters: ")[1] for line in text.splitlines()
              if "tickets.parquet" in line and "PushedFilters: " in line]
    assert pushed and all("GreaterThanOrEqual(order_ts" in p and "LessThan(order_ts" in p
                          for p in pushed)
