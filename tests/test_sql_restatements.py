"""Each query with a SQL restatement returns the same rows as that SQL on DuckDB."""

import os

import pytest

from panelcraft.plans import bars, features, panels, point_in_time, signals, standins, vendor_files
from tests.oracle import assert_same

MODULES = [features, bars, standins, signals, panels, vendor_files, point_in_time]
CASES = [(m, name.lower()[: -len("_SQL")]) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and hasattr(m, name.lower()[: -len("_SQL")])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_matches_its_sql(spark, data_dir, folder, module, query):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is missing")
    df = getattr(module, query)(spark, root)
    assert_same(df, root, getattr(module, query.upper() + "_SQL"))
