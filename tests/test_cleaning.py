import pytest

from lustra.plans import cleaning as q
from tests.compare import assert_same_rows

CASES = [
    (q.drop_sparse_columns, q.DROP_SPARSE_COLUMNS_SQL),
    (q.dedup_by_key, q.DEDUP_BY_KEY_SQL),
    (q.trim_strings, q.TRIM_STRINGS_SQL),
    (q.fill_nulls, q.FILL_NULLS_SQL),
    (q.coerce_dates, q.COERCE_DATES_SQL),
    (q.coerce_numbers, q.COERCE_NUMBERS_SQL),
    (q.clean_table, q.CLEAN_TABLE_SQL),
    (q.iqr_filter, q.IQR_FILTER_SQL),
    (q.median_impute, q.MEDIAN_IMPUTE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, fn, sql):
    import os

    assert_same_rows(fn(spark, os.path.join(data_root, "odd")), sql, os.path.join(data_root, "odd"))
