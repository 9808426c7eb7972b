"""Properties of the jobs that write tables: closes, reopens, ingest, bulk load, re-keying."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from tillbook.operators import customers, inventory, loading, quality
from tillbook.plans import analytics, inventory as inventory_jobs, orders, quality as quality_jobs, register as register_jobs
from tillbook.sources import Tables
from tillbook.sources.schemas import SCHEMAS


def _fresh():
    return tempfile.mkdtemp(prefix="tillbook-out-")


def test_ingest_rerun_replaces(spark, sf001):
    target = _fresh()
    first = {r.table_name: r for r in quality_jobs.ingest_pos_tables(spark, sf001, target).collect()}
    second = {r.table_name: r for r in quality_jobs.ingest_pos_tables(spark, sf001, target).collect()}
    assert first == second
    for name, r in first.items():
        assert r.rows_written == r.rows_distinct - r.rows_quarantined
        assert spark.read.parquet(f"{target}/{name}").count() == r.rows_written
    assert first["tickets"].rows_read > first["tickets"].rows_distinct
    clean = {name: spark.read.parquet(f"{target}/{name}") for name in first}
    assert quality.check_violations(clean).count() == 0


def test_bulk_load_truncates_or_appends(spark, sf001):
    target = _fresh()
    counts = {r.table_name: r.rows_written for r in quality_jobs.bulk_load(spark, sf001, target).collect()}
    loading.bulk_load(Tables(spark, sf001).all(), target, truncate_first=True)
    assert spark.read.parquet(f"{target}/tickets").count() == counts["tickets"]
    loading.bulk_load(Tables(spark, sf001).all(), target, truncate_first=False)
    assert spark.read.parquet(f"{target}/tickets").count() == 2 * counts["tickets"]


def test_sales_laws(spark, sf001):
    total = analytics.total_sales(spark, sf001).first()[0]
    n = analytics.total_num_orders(spark, sf001).first()[0]
    for job, col in [(analytics.weekly_revenue, "week_sales"), (analytics.sales_history, "total_sales"),
                     (analytics.average_total_month, "sales"), (analytics.orders_by_payment, "sales")]:
        assert job(spark, sf001).agg(F.sum(col)).first()[0] == total
    assert analytics.orders_by_payment(spark, sf001).agg(F.sum("orders")).first()[0] == n
    assert analytics.daily_order_count(spark, sf001).agg(F.sum("cnt")).first()[0] == n


def test_register_laws(spark, sf001):
    hourly = register_jobs.x_report_hourly(spark, sf001).groupBy("business_date").agg(
        F.sum("sales_count").alias("n"), F.sum("sales_total").alias("s"))
    daily = register_jobs.x_report_totals(spark, sf001).where(F.col("sales_count") > 0)
    joined = daily.join(hourly, "business_date")
    assert joined.count() == daily.count() == hourly.count()
    assert joined.where((F.col("n") != F.col("sales_count")) | (F.col("s") != F.col("sales_total"))).count() == 0


def test_rescale_moves_sales_toward_target(spark, sf001):
    res = orders.rescale_to_target(spark, sf001, _fresh())
    factor = res.select("factor").first()[0]
    assert factor == decimal.Decimal("1.25000000")  # sf0.01 sells far below the target


def test_rekey_keeps_audits_consistent(spark, sf001):
    t = Tables(spark, sf001)
    mapping = t.menu.where(~F.col("is_active")).select(
        F.col("item_id").alias("old_id"), F.concat(F.lit("rk-"), F.col("item_id")).alias("new_id"))
    res = quality.cascade_rekey(t, mapping)
    tables = {**t.all(), **{k: v for k, v in res.items() if k != "changed"}}
    before = quality.orphan_rows(t.all()).groupBy("rule").count().collect()
    after = quality.orphan_rows(tables).groupBy("rule").count().collect()
    assert sorted(before) == sorted(after)


STOCK_CHECK_BY_RECIPE_SQL = """
WITH t AS (SELECT DISTINCT order_id FROM tickets),
l AS (SELECT DISTINCT ON (id) * FROM ticket_lines WHERE order_id IN (SELECT order_id FROM t)),
bom AS (SELECT menu_item_id AS item_id, inventory_id, quantity_used AS per_sale FROM recipes
        UNION ALL SELECT item_id, inventory_id, 1 FROM menu_links
        WHERE item_id NOT IN (SELECT menu_item_id FROM recipes)),
chk AS (SELECT l.order_id,
               l.item_id IS NULL
               OR COALESCE(s.quantity >= greatest(1, l.quantity * greatest(1, b.per_sale)), FALSE) AS ok
        FROM l LEFT JOIN bom b ON b.item_id = l.item_id
        LEFT JOIN stock_units s ON s.inventory_id = b.inventory_id)
SELECT order_id, bool_and(ok) AS available FROM chk GROUP BY order_id
"""


def test_stock_check_by_recipe_demand(spark, sf001):
    from tests.oracle import assert_same, duck
    from tillbook.operators.inventory import stock_check
    t = Tables(spark, sf001)
    got = stock_check(t.tickets, t.ticket_lines, t.menu_links, t.stock_units, t.recipes,
                      use_recipe=True)
    assert_same(got, duck(sf001), STOCK_CHECK_BY_RECIPE_SQL)


def test_conform_accepts_both_item_quantity_forms_and_fills_defaults(spark):
    import datetime as dt

    from tillbook.operators.loading import conform_table, conform_tickets
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    # a made-up ticket for the test, in the map form and the count form of item_quantity
    as_map = spark.createDataFrame(
        [("o1", None, None, ts, None, None, {"a": 2, "b": 1})],
        "order_id string, employee_id string, customer_id string, order_ts timestamp, "
        "total_price decimal(12,2), payment_method string, item_quantity map<string,int>")
    r = conform_tickets(as_map).first()
    assert (r.payment_method, r.total_price, r.item_count) == ("Cash", decimal.Decimal("0.00"), 3)
    assert r.item_quantity == {"a": 2, "b": 1} and r.business_date == dt.date(2024, 1, 1)
    as_count = as_map.drop("item_quantity").withColumn("item_quantity", F.lit(4))
    r = conform_tickets(as_count).first()
    assert (r.item_quantity, r.item_count) == ({}, 4)
    info = spark.createDataFrame([("u1", "Cups")], "inventory_id string, display_name string")
    r = conform_table(info, "stock_info").first()
    assert (r.unit, r.min_quantity, r.is_on_menu, r.base_price) == ("", 0, False, decimal.Decimal("0.00"))


def test_ingest_can_partition_facts_by_date(spark, sf001):
    target = _fresh()
    t = Tables(spark, sf001)
    stats = {r.table_name: r for r in loading.ingest(
        t.all(), target, partition_by={"register_log": ["business_date"]}).collect()}
    log = spark.read.parquet(f"{target}/register_log")
    assert log.count() == stats["register_log"].rows_written
    day = log.select("business_date").first()[0]
    one_day = spark.read.parquet(f"{target}/register_log").where(F.col("business_date") == day)
    assert one_day.count() == t.register_log.distinct().where(F.col("business_date") == day).count()
    import os
    assert any(n.startswith("business_date=") for n in os.listdir(f"{target}/register_log"))


def _copy_with(spark, source, **changed) -> str:
    """A data folder with some tables replaced."""
    folder, t = _fresh(), Tables(spark, source)
    for name in SCHEMAS:
        changed.get(name, t[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_usage_log_grows_only_by_new_sales(spark, sf0001):
    t, path = Tables(spark, sf0001), f"{_fresh()}/log"
    usage = inventory.explode_usage(t.tickets, t.ticket_lines, t.recipes, t.menu_links)
    early = _copy_with(spark, sf0001, ticket_lines=t.ticket_lines.where("line_no = 1"))
    stored = {r.usage_id for r in inventory_jobs.inventory_usage_log(spark, early, path).collect()}
    assert stored
    for _ in range(2):
        log = inventory_jobs.inventory_usage_log(spark, sf0001, path)
        ids = [r.usage_id for r in log.collect()]
        assert len(ids) == len(set(ids)) == usage.count() and stored < set(ids)
        columns = log.columns[1:]
        assert log.select(columns).exceptAll(usage.select(columns)).count() == 0
    assert inventory_jobs.inventory_usage(spark, sf0001, path).collect() == \
        inventory_jobs.inventory_usage(spark, sf0001).collect()


def test_later_recipes_bring_no_usage_for_old_sales(spark, sf0001):
    t, path = Tables(spark, sf0001), f"{_fresh()}/log"
    bare = _copy_with(spark, sf0001, recipes=t.recipes.limit(0), menu_links=t.menu_links.limit(0))
    assert inventory_jobs.inventory_usage_log(spark, bare, path).count() == 0
    assert inventory_jobs.inventory_usage_log(spark, sf0001, path).count() == 0
    first_week = dt.date(2023, 1, 9)
    assert inventory_jobs.inventory_usage_log(spark, sf0001, path, since=first_week).count() == 0


@pytest.mark.parametrize(("parent", "references"), [
    ("menu", 3), ("stock_units", 3), ("staff", 1), ("patrons", 1), ("tickets", 2)])
def test_rekeying_leaves_no_orphans(spark, sf0001, parent, references):
    t = Tables(spark, sf0001)
    key = quality.first_column(t[parent])
    mapping = t[parent].select(F.col(key).alias("old_id"), F.concat(F.lit("rk-"), key).alias("new_id"))
    res = quality.cascade_rekey(t, mapping, parent)
    changed = {r.table_name: r.rows_changed for r in res.pop("changed").collect()}
    assert len(changed) == references + 1 and all(changed.values())
    before = quality.orphan_rows(t).groupBy("rule").count().collect()
    after = quality.orphan_rows({**t.all(), **res}).groupBy("rule").count().collect()
    assert sorted(before) == sorted(after)


def test_merging_accounts_again_merges_nothing(spark, sf001):
    out = _fresh()
    merged = orders.merge_patron_accounts(spark, sf001, out_dir=out)
    patrons, tickets = spark.read.parquet(f"{out}/patrons"), spark.read.parquet(f"{out}/tickets")
    assert merged.agg(F.sum("accounts")).first()[0] == Tables(spark, sf001).patrons.count() > patrons.count()
    kept = customers.kept_accounts(patrons)
    assert kept.where("customer_id <> kept_id").count() == 0
    again = customers.merge_accounts(patrons, tickets, kept).drop("accounts")
    assert again.exceptAll(merged.drop("accounts")).count() == 0
