"""Every job with result SQL returns what its SQL returns, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tillbook.plans import analytics, inventory, masterdata, orders, quality, register

MODULES = [analytics, inventory, register, orders, quality, masterdata]

CASES = [
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, cons, mod, job, data):
    data_dir, con = cons[data]
    df = getattr(mod, job)(spark, data_dir)
    assert_same(df, con, getattr(mod, job.upper() + "_SQL"))
