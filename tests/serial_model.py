"""A serial model of order admission: one order at a time, as the till does it."""

from __future__ import annotations

from collections import defaultdict


def serial_admission(tickets, lines, links, recipes, stock, use_recipe=False):
    """tickets: dicts with order_id, order_ts, total_price (repeats allowed);
    lines: dicts with id, order_id, item_id, quantity; links: (item_id, inventory_id);
    recipes: (menu_item_id, inventory_id, quantity_used); stock: {inventory_id: qty}."""
    t = {}
    for r in tickets:
        t[r["order_id"]] = r
    ln = {}
    for r in lines:
        ln[r["id"]] = r
    by_order = defaultdict(list)
    for r in ln.values():
        by_order[r["order_id"]].append(r)
    link_map = defaultdict(list)
    for item, inv in links:
        link_map[item].append(inv)
    rec = defaultdict(list)
    for item, inv, q in recipes:
        rec[item].append((inv, q))
    current = dict(stock)
    result = {}
    cands = [o for o in t.values()
             if by_order.get(o["order_id"]) and o["total_price"] is not None and o["total_price"] > 0]
    for o in sorted(cands, key=lambda o: (o["order_ts"], o["order_id"])):
        ok = True
        for line in by_order[o["order_id"]]:
            if line["item_id"] is None:
                continue
            if use_recipe:
                item = line["item_id"]
                bom = rec.get(item) or [(inv, 1) for inv in link_map.get(item, [])]
                needs = [(inv, max(1, line["quantity"] * max(1, per))) for inv, per in bom]
            else:
                needs = [(inv, line["quantity"]) for inv in link_map.get(line["item_id"], [])]
            if not needs:
                ok = False
            for inv, need in needs:
                if inv not in current or current[inv] < need:
                    ok = False
        result[o["order_id"]] = ok
        if not ok:
            continue
        for line in by_order[o["order_id"]]:
            item = line["item_id"]
            if item is None:
                continue
            bom = rec.get(item) or [(inv, 1) for inv in link_map.get(item, [])]
            for inv, per in bom:
                used = max(1, line["quantity"] * max(1, per))
                if inv in current:
                    current[inv] = max(0, current[inv] - used)
    return result
