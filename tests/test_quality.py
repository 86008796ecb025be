import os

import pytest

from lustra.plans import quality_jobs as q
from tests.compare import assert_same_rows, duck

CASES = [
    (q.completeness_score, q.COMPLETENESS_SCORE_SQL),
    (q.consistency_score, q.CONSISTENCY_SCORE_SQL),
    (q.uniqueness_score, q.UNIQUENESS_SCORE_SQL),
    (q.accuracy_score, q.ACCURACY_SCORE_SQL),
    (q.freshness_score, q.FRESHNESS_SCORE_SQL),
    (q.quality_report, q.QUALITY_REPORT_SQL),
    (q.dataset_profile, q.DATASET_PROFILE_SQL),
    (q.table_quality_scan, q.TABLE_QUALITY_SCAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, d), sql, d)


def _profile_sql(table, cols):
    parts = []
    for c, kind in cols:
        num = kind == "n"
        txt = kind == "s"
        parts.append(
            f"""SELECT '{c}' AS col, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
            count(DISTINCT "{c}") + CAST(count(*) FILTER (WHERE "{c}" IS NULL) > 0 AS INTEGER) AS unique_count,
            count(*) AS n,
            {f'min("{c}")::DOUBLE' if num else 'NULL'} AS min_value, {f'max("{c}")::DOUBLE' if num else 'NULL'} AS max_value,
            {f'avg("{c}")' if num else 'NULL'} AS mean_value, {f'stddev_samp("{c}")' if num else 'NULL'} AS std_value,
            {f'min(octet_length(encode("{c}")))' if txt else 'NULL'} AS min_length,
            {f'max(octet_length(encode("{c}")))' if txt else 'NULL'} AS max_length
            FROM {table}"""
        )
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("approx", [False, True])
def test_column_profile_values(spark, sf001, approx):
    fn = q.approx_column_profile if approx else q.column_profile
    got = {r["column"]: r for r in fn(spark, sf001).collect()}
    cols, rows = duck(_profile_sql("transactions", q.TABLE_SCHEMAS["transactions"]), sf001)
    for r in rows:
        e = dict(zip(cols, r))
        g = got[e["col"]]
        assert g["null_count"] == e["null_count"]
        if approx:
            assert abs(g["unique_count"] - e["unique_count"]) <= 0.05 * e["unique_count"]
        else:
            assert g["unique_count"] == e["unique_count"]
        for k in ["min_value", "max_value", "mean_value", "std_value"]:
            assert (g[k] is None and e[k] is None) or abs(g[k] - e[k]) < 1e-6 * max(1, abs(e[k]))
        assert g["min_length"] == e["min_length"] and g["max_length"] == e["max_length"]
        n = e["n"]
        assert g["null_percentage"] == pytest.approx(round(100 * e["null_count"] / n, 2))
        assert len(g["sample_values"]) <= 5
    assert set(got) == {c for c, _ in q.TABLE_SCHEMAS["transactions"]}
