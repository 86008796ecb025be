import os

import pytest

from lustra.plans import relational_jobs as q
from tests.compare import assert_same_rows

CASES = [
    (q.catalog_lookup_join, q.CATALOG_LOOKUP_JOIN_SQL),
    (q.value_distribution, q.VALUE_DISTRIBUTION_SQL),
    (q.usage_rollup, q.USAGE_ROLLUP_SQL),
    (q.call_pricing, q.CALL_PRICING_SQL),
    (q.catalog_price_drift, q.CATALOG_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, fn, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, d), sql, d)


def test_usage_rollup_total_row_on_empty_log(spark):
    from lustra.operators.relational import usage_rollup

    empty = spark.createDataFrame(
        [], "provider string, input_tokens long, output_tokens long, cost_usd double, latency_ms double, error string"
    )
    rows = usage_rollup(empty).collect()
    assert [tuple(r) for r in rows] == [("*", 0, 0, 0, 0.0, 0.0)]


def test_call_cost_reconciliation_matches_duckdb_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    assert_same_rows(q.call_cost_reconciliation(spark, d), q.CALL_COST_RECONCILIATION_SQL, d)


def test_longest_prefix_and_dearest_row_price_a_call(spark):
    from lustra.operators import relational

    calls = spark.createDataFrame(
        [(1, "p", "m-mini-x", 1000, 10, False), (2, "p", "m-large", 10, 10, True), (3, "q", "z", 1, 1, False), (4, None, None, 1, 1, True)],
        "call_id long, provider string, model string, input_tokens long, output_tokens long, cache_hit boolean",
    )
    prices = spark.createDataFrame(
        [("p", "", 1.0, 1.0), ("p", "m", 2.0, 2.0), ("p", "m-mini", 3.0, 3.0), ("p", "m-mini", 3.0, 3.0), ("p", "m-mini", 2.0, 9.0)],
        "provider string, model_prefix string, input_per_million double, output_per_million double",
    )
    want = {(1, "m-mini-x", "m-mini", (1000 * 3 + 10 * 3) / 1e6), (2, "m-large", "m", 0.0), (3, "z", None, None), (4, None, None, None)}
    assert {tuple(r) for r in relational.price_calls(calls, prices).collect()} == want
