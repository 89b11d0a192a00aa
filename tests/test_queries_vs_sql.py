"""Every query that has a plain-SQL statement gives the same rows as DuckDB running it.

Runs on the smallest table folder and on the folder of odd rows (NULLs,
repeats, repeated keys).  Order is compared separately where it is part
of the result.
"""

from __future__ import annotations

import pytest

from taskpilot.operators import sql_equivalents as sq
from taskpilot.plans import queries as q

from .helpers import data_dir, duck_rows, normalise, spark_rows, diff

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(sq)
    if n.endswith("_SQL") and not n.startswith("_") and hasattr(q, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(q, name)(spark, path)
    cols, want = duck_rows(getattr(sq, f"{name.upper()}_SQL"), path)
    assert df.columns == cols
    got, exp = normalise(spark_rows(df)), normalise(want)
    assert got == exp, diff(got, exp)


def test_roi_table_order(spark):
    rows = q.roi_table(spark, data_dir("sf0.001")).select("roi_index", "task_id").collect()
    keys = [(r.roi_index is None, -(r.roi_index or 0.0), r.task_id) for r in rows]
    assert keys == sorted(keys)
