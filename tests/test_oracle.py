"""Every query with a SQL statement of its result gives the same rows as DuckDB.

The statements live beside the queries (``*_SQL`` constants). Both sides run
on the small data set and on the deliberately dirty copy (nulls, NaN, text
variants, repeated rows and keys).
"""

import importlib
import inspect

import pytest

from tests.compare import assert_same, duck

MODULES = ["schedule", "utilization", "efficiency", "delays", "kpis", "records", "events", "projections", "streams", "reports"]

# Queries whose chosen row among exactly tied exports may differ between engines:
# the library breaks such ties by value, the statement may not.
CASES = []
for m in MODULES:
    mod = importlib.import_module(f"shopfloor.plans.{m}")
    for name, fn in inspect.getmembers(mod, inspect.isfunction):
        if fn.__module__ == mod.__name__ and not name.startswith("_") and hasattr(mod, name.upper() + "_SQL"):
            CASES.append((m, name))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, data_root, folder, module, name):
    data = f"{data_root}/{folder}"
    mod = importlib.import_module(f"shopfloor.plans.{module}")
    got = getattr(mod, name)(spark, data).toPandas()
    want = duck(data).sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, want)
