import os

import pytest

from lustra.plans import audit_jobs as q
from tests.compare import assert_same_rows

CASES = [(q.sales_audit, q.SALES_AUDIT_SQL), (q.passenger_audit, q.PASSENGER_AUDIT_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_rows_match_duckdb_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, d), sql, d)


def test_stage_audit(spark, sf001):
    import pyarrow.parquet as pq

    rows = [tuple(r) for r in q.stage_audit(spark, sf001).collect()]
    t = pq.read_table(os.path.join(sf001, "transactions.parquet")).to_pandas()
    n = len(t)
    distinct = len(t.drop_duplicates())
    cols = sorted(t.columns)
    assert rows == [
        (1, "read", 0, n, cols, []),
        (2, "clean", n, distinct, [], []),
        (3, "validate", distinct, distinct, ["_validation_failed"], []),
        (4, "flag_anomalies", distinct, distinct, ["_anomaly_flag"], []),
    ]
