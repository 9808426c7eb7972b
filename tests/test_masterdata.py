"""Master-data change sets on small tables built by the test (all names and ids are made up)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillbook.operators import masterdata, quality
from tillbook.sources.schemas import SCHEMAS

D = decimal.Decimal
AS_OF = dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def store(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return {
        "menu": df("menu", [
            ("i1", "Milk Tea", "Tea", D("4.00"), True, "whole", 1, 0.5, []),
            ("i2", "Taro", "Tea", D("4.50"), False, "oat", 1, 1.0, ["boba"]),
            ("i3", "Lemonade", "Seasonal", D("3.00"), True, "none", 2, 0.0, []),
        ]),
        "stock_units": df("stock_units", [
            ("s1", 10, AS_OF, AS_OF), ("s2", 0, AS_OF, AS_OF), ("s3", -2, AS_OF, AS_OF),
            ("s4", 5, AS_OF, AS_OF),
        ]),
        "stock_info": df("stock_info", [
            ("s1", "Black Tea", "g", 5, True, D("1.00")),
            ("s2", "Taro Powder", "g", 1, False, None),
            ("s4", "ICE", None, None, None, None),
        ]),
        "menu_links": df("menu_links", [("l1", "s1", "i1"), ("l2", "s2", "i2"), ("l3", "s3", "i2")]),
        "recipes": df("recipes", [("i1", "s1", 2), ("i1", "s4", 1), ("i3", "s4", 1)]),
        "ticket_lines": df("ticket_lines", [("ln1", "o1", 1, "i1", 2, D("4.00"))]),
        "tickets": df("tickets", [
            ("o1", "e1", "c1", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), D("8.00"), "Cash"),
            ("o2", None, None, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), None, None),
        ]),
        "staff": df("staff", [
            ("e1", "Ana", AS_OF, '{"role":"Cashier","active":true}'),
            ("e2", " Bo ", AS_OF, '{"role":"Lead","active":"FALSE","notes":"x"}'),
            ("e3", "Cy", AS_OF, '{"active":true}'),
        ]),
        "patrons": df("patrons", [
            ("c1", "Dee", None, None, 0, []), ("c2", "Eli", None, None, 0, []),
            ("c3", "Flo", "555", None, 0, []),
        ]),
    }


def test_update_items_latest_seq_wins_and_unknown_ids_do_nothing(spark, store):
    changes = spark.createDataFrame(
        [(1, "i3", "Lemonade", "Seasonal", D("3.25"), True),
         (2, "i3", "Lemonade", "Limited", D("3.50"), False),
         (3, "nope", "Ghost", "X", D("1.00"), True)],
        "seq int, item_id string, name string, category string, price decimal(10,2), is_active boolean")
    out = {r.item_id: r for r in masterdata.update_items(store["menu"], changes)["menu"].collect()}
    assert len(out) == 3 and "nope" not in out
    assert (out["i3"].category, out["i3"].price, out["i3"].is_active) == ("Limited", D("3.50"), False)
    assert out["i1"].price == D("4.00")


def test_delete_items_refuses_sold_items_and_cascades(spark, store):
    ids = spark.createDataFrame([("i1",), ("i2",), ("nope",)], "item_id string")
    res = masterdata.delete_items(store["menu"], store["ticket_lines"], store["menu_links"],
                                  store["recipes"], ids)
    assert {r.item_id: r.outcome for r in res["outcome"].collect()} == {"i1": "refused", "i2": "deleted"}
    assert {r.item_id for r in res["menu"].collect()} == {"i1", "i3"}
    assert {r.id for r in res["menu_links"].collect()} == {"l1"}


def test_resolve_ingredients_ignores_case_and_creates_one_unit_per_name(spark, store):
    names = spark.createDataFrame([("black tea", 1), ("Mint", 2), ("MINT", 3), ("ice", 4)],
                                  "name string, seq bigint")
    got = {r.name: r for r in masterdata.resolve_ingredients(store["stock_info"], names).collect()}
    assert got["black tea"].inventory_id == "s1" and not got["black tea"].created
    assert got["ice"].inventory_id == "s4"
    assert got["Mint"].created and got["Mint"].inventory_id == got["MINT"].inventory_id
    assert got["MINT"].display_name == "Mint"


def test_seasonal_items_trim_refuse_blank_and_collapse_repeats(spark, store):
    specs = spark.createDataFrame(
        [(1, " Yuzu Fizz\t", "  ", D("5.00"), "ice, ICE ,,Yuzu", 1), (2, "\u0001 ", "X", D("1.00"), "ice", 1)],
        "seq bigint, name string, category string, price decimal(10,2), ingredients string, "
        "quantity_used int")
    res = masterdata.add_seasonal_items(store["menu"], store["stock_info"], specs, AS_OF)
    out = {r.seq: r for r in res["outcome"].collect()}
    assert (out[1].outcome, out[1].item_name, out[1].category) == ("added", "Yuzu Fizz", "Seasonal")
    assert (out[1].recipe_units, out[1].new_units) == (2, 1)
    assert out[2].outcome == "refused"
    assert res["recipes_added"].count() == 2 and res["stock_added"].count() == 1


def test_update_stock_sets_counts_and_upserts_metadata(spark, store):
    counts = spark.createDataFrame(
        [(1, "s2", 500, None, None, None), (2, "s2", 1000, "Recounted", "units", 50),
         (2, "s3", 7, "Syrup", "ml", 1), (1, "nope", 1, "Ghost", "x", 1)],
        "seq int, inventory_id string, quantity int, name string, unit string, min_quantity int")
    res = masterdata.update_stock(store["stock_units"], store["stock_info"], counts, AS_OF)
    got = {r.inventory_id: r for r in res["counted"].collect()}
    assert set(got) == {"s2", "s3"}
    assert (got["s2"].quantity, got["s2"].display_name, got["s2"].base_price) == (1000, "Recounted", None)
    assert (got["s3"].is_on_menu, got["s3"].base_price) == (False, D("0.00"))
    assert res["stock_info"].count() == 4


def test_delete_stock_counts_removed_rows(spark, store):
    ids = spark.createDataFrame([("s1",), ("nope",)], "inventory_id string")
    res = masterdata.delete_stock(store["stock_units"], store["menu_links"], store["stock_info"],
                                  store["recipes"], ids)
    assert {r.table_name: r.rows_removed for r in res["removed"].collect()} == {
        "stock_units": 1, "menu_links": 1, "stock_info": 1, "recipes": 1}


def test_list_and_delist(spark, store):
    req = spark.createDataFrame([(1, "s2", D("4.50")), (1, "s4", D("4.50"))],
                                "seq int, inventory_id string, price decimal(10,2)")
    res = masterdata.list_on_menu(store["menu"], store["menu_links"], store["recipes"],
                                  store["stock_units"], store["stock_info"], req)
    out = {r.inventory_id: r for r in res["outcome"].collect()}
    assert not out["s2"].created and out["s2"].item_name == "Taro" and out["s2"].is_active
    assert out["s4"].created and (out["s4"].item_name, out["s4"].category) == ("ICE", "")
    assert res["menu"].count() == 4 and res["menu_links"].count() == 4
    ids = spark.createDataFrame([("s1",), ("s4",)], "inventory_id string")
    res = masterdata.delist_from_menu(store["menu"], store["menu_links"], store["stock_info"], ids)
    out = {r.inventory_id: (r.item_id, r.item_active) for r in res["outcome"].collect()}
    assert out == {"s1": ("i1", False), "s4": (None, None)}
    assert res["menu"].where(F.col("item_id") == "i1").first().is_active is False


def test_employees_json_is_escaped_and_replaced_whole(spark, store):
    new = spark.createDataFrame([(1, 'Q "x"', 'A\\B "c"', True), (2, "N", None, False)],
                                "seq bigint, name string, role string, active boolean")
    added = {r.name: r.work_history for r in masterdata.add_employees(store["staff"], new, AS_OF)["added"].collect()}
    assert added['Q "x"'] == '{"role":"A\\\\B \\"c\\"","active":true}'
    assert added["N"] == '{"role":"","active":false}'
    changes = spark.createDataFrame([(1, "e2", None, "Barista", False), (2, "e2", "Bo", "Cashier", True)],
                                    "seq int, employee_id string, name string, role string, active boolean")
    out = {r.employee_id: r for r in masterdata.update_employees(store["staff"], changes)["staff"].collect()}
    assert (out["e2"].name, out["e2"].work_history) == ("Bo", '{"role":"Cashier","active":true}')
    roster = {r.employee_id: (r.role, r.active) for r in masterdata.employee_roster(store["staff"]).collect()}
    assert roster == {"e1": ("Cashier", True), "e2": ("Lead", False), "e3": (None, True)}


def test_delete_parties_and_orders(spark, store):
    res = masterdata.delete_parties(
        store["patrons"], store["staff"], store["tickets"],
        spark.createDataFrame([("c1",), ("c2",)], "customer_id string"),
        spark.createDataFrame([("e1",), ("e3",)], "employee_id string"))
    assert {(r.party, r.id): r.outcome for r in res["outcome"].collect()} == {
        ("customer", "c1"): "refused", ("customer", "c2"): "deleted",
        ("employee", "e1"): "refused", ("employee", "e3"): "deleted"}
    res = masterdata.delete_orders(store["tickets"], store["ticket_lines"],
                                   spark.createDataFrame([("o1",)], "order_id string"))
    assert {r.table_name: (r.distinct_removed, r.rows_removed) for r in res["removed"].collect()} == {
        "tickets": (1, 1), "ticket_lines": (1, 1)}


def test_rekey_changes_every_reference(spark, store):
    mapping = spark.createDataFrame([("i2", "rk-i2")], "old_id string, new_id string")
    res = quality.cascade_rekey(store, mapping)
    assert {r.table_name: r.rows_changed for r in res["changed"].collect()} == {
        "menu": 1, "menu_links": 2, "recipes": 0, "ticket_lines": 0}
    assert res["menu_links"].where(F.col("item_id") == "i2").count() == 0


def reasons(result) -> set[tuple[str, str]]:
    return {(r.key, r.reason) for r in result["rejected"].collect()}


def test_new_items_that_break_a_rule_are_refused(spark, store):
    new = spark.createDataFrame(
        [("n1", "Plum", "Tea", D("4.00")), ("n1", "Quince", "Tea", D("4.00")), ("n1", "Apple", "Tea", D("-4.00")),
         ("i1", "Taken", "Tea", D("4.00")), ("n2", "Debt", "Tea", D("-0.01")), ("n3", None, "Tea", None),
         (None, "No id", "Tea", D("1.00"))], "item_id string, name string, category string, price decimal(10,2)")
    res = masterdata.add_items(store["menu"], new)
    assert {(r.item_id, r.name) for r in res["menu"].collect()} - {("i1", "Milk Tea"), ("i2", "Taro"), ("i3", "Lemonade")} \
        == {("n1", "Plum")}
    assert reasons(res) == {("n1", "menu.item_id unique"), ("n1", "menu.price >= 0"), ("i1", "menu.item_id unique"),
                            ("n2", "menu.price >= 0"), ("n3", "menu.name not null"), ("n3", "menu.price not null"),
                            (None, "menu.item_id not null")}


def test_a_refused_change_leaves_the_one_before_it(spark, store):
    changes = spark.createDataFrame(
        [(1, "i3", "Lemonade", "Seasonal", D("3.25"), True), (2, "i3", "Lemonade", "Limited", D("-1.00"), False)],
        "seq int, item_id string, name string, category string, price decimal(10,2), is_active boolean")
    res = masterdata.update_items(store["menu"], changes)
    assert res["menu"].where("item_id = 'i3'").first().price == D("3.25")
    assert reasons(res) == {("i3", "menu.price >= 0")}


def test_stock_changes_that_break_a_rule_are_refused(spark, store):
    new = spark.createDataFrame([(1, "Mint", None, 5, 1), (2, "Rose", None, -5, 1), (3, None, None, 5, -1)],
                                "seq bigint, display_name string, unit string, quantity int, min_quantity int")
    res = masterdata.add_stock(store["stock_units"], store["stock_info"], new, AS_OF)
    assert [r.display_name for r in res["added"].collect()] == ["Mint"]
    assert reasons(res) == {("2", "stock_units.quantity >= 0"), ("3", "stock_info.display_name not null"),
                            ("3", "stock_info.min_quantity >= 0")}
    counts = spark.createDataFrame([(1, "s1", 7, None, None, -3), (2, "s1", -7, None, None, None), (1, "s3", 4, "Syrup", "ml", -1)],
                                   "seq int, inventory_id string, quantity int, name string, unit string, min_quantity int")
    res = masterdata.update_stock(store["stock_units"], store["stock_info"], counts, AS_OF)
    assert {(r.inventory_id, r.quantity) for r in res["counted"].collect()} == {("s1", 7)}
    assert reasons(res) == {("s1", "stock_units.quantity >= 0"), ("s3", "stock_info.min_quantity >= 0")}


def test_listing_and_staff_changes_that_break_a_rule_are_refused(spark, store):
    req = spark.createDataFrame([(1, "s2", D("-4.50")), (1, "s4", D("4.50"))], "seq int, inventory_id string, price decimal(10,2)")
    res = masterdata.list_on_menu(store["menu"], store["menu_links"], store["recipes"], store["stock_units"],
                                  store["stock_info"], req)
    assert [r.inventory_id for r in res["outcome"].collect()] == ["s4"]
    assert reasons(res) == {("s2", "menu.price >= 0")}
    staff = spark.createDataFrame([(1, None, "Lead", True)], "seq bigint, name string, role string, active boolean")
    assert reasons(masterdata.add_employees(store["staff"], staff, AS_OF)) == {("1", "staff.name not null")}
