import os

import pytest

from lustra.plans import sales_anomalies as q
from tests.compare import assert_same_rows

CASES = [
    (q.zscore_anomalies, q.ZSCORE_ANOMALIES_SQL),
    (q.iqr_anomalies, q.IQR_ANOMALIES_SQL),
    (q.business_rule_anomalies, q.BUSINESS_RULE_ANOMALIES_SQL),
    (q.negative_value_anomalies, q.NEGATIVE_VALUE_ANOMALIES_SQL),
    (q.duplicate_content_anomalies, q.DUPLICATE_CONTENT_ANOMALIES_SQL),
    (q.anomaly_report, q.ANOMALY_REPORT_SQL),
    (q.event_value_anomalies, q.EVENT_VALUE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, d), sql, d)


def test_event_anomalies_smallest_scale(spark, sf0001):
    rows = q.event_value_anomalies(spark, sf0001).collect()
    assert len(rows) == 16 and sum(r["severity"] == "critical" for r in rows) == 2
