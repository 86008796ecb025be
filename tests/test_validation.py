import os

import pytest

from lustra.plans import sales_validation as q
from tests.compare import assert_same_rows

CASES = [
    (q.null_check, q.NULL_CHECK_SQL),
    (q.unique_check, q.UNIQUE_CHECK_SQL),
    (q.range_check, q.RANGE_CHECK_SQL),
    (q.column_rule_check, q.COLUMN_RULE_CHECK_SQL),
    (q.validate_table, q.VALIDATE_TABLE_SQL),
    (q.total_mismatch_rows, q.TOTAL_MISMATCH_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, d), sql, d)


def test_table_check_reports_each_check(spark, sf001):
    rows = q.table_check(spark, sf001).collect()
    assert {r["check"] for r in rows} == set(q.sales_table_checks())
    assert all((r["error"] is None) == r["passed"] for r in rows)
