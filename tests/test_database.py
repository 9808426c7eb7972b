"""Range and hash splits used for parallel database reads."""

from __future__ import annotations

import datetime as dt

from tillbook.sources.database import (
    DATABASE_TABLES, _select_list, hash_predicates, time_range_predicates,
)
from tillbook.sources.schemas import SCHEMAS


def test_time_ranges_cover_everything_once():
    preds = time_range_predicates("date", dt.date(2023, 1, 2), dt.date(2024, 4, 1), 8)
    assert len(preds) == 9
    assert preds[0] == "date < '2023-02-27'"
    assert preds[-2].startswith("date >= ") and "<" not in preds[-2]
    assert preds[-1] == "date IS NULL"
    # consecutive ranges share their boundary
    for a, b in zip(preds[:-3], preds[1:-2]):
        assert a.split("< ")[-1] == b.split(">= ")[1].split(" AND")[0]


def test_hash_buckets():
    assert hash_predicates("id", 3) == [
        "abs(hashtext(id::text)::bigint) % 3 = 0", "abs(hashtext(id::text)::bigint) % 3 = 1",
        "abs(hashtext(id::text)::bigint) % 3 = 2"]


def test_every_database_table_maps_to_declared_columns():
    for name, (_, columns) in DATABASE_TABLES.items():
        names = [c.split(" AS ")[-1].strip("`") for c in _select_list(columns)]
        names = [n.split(" ")[-1] for n in names]
        assert names == SCHEMAS[name].names, name
