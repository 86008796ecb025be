import datetime as dt
import json

import pytest

from lustra.operators.relationships import linked_columns
from lustra.plans import delivery_reports as q
from lustra.plans import quality_jobs
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", [(q.delivery_scorecard, q.DELIVERY_SCORECARD_SQL), (q.revenue_restatement, q.REVENUE_RESTATEMENT_SQL)], ids=["deliveries", "revenue"])
def test_matches_duckdb_sql(spark, data_root, folder, report, sql):
    assert assert_same_rows(report(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}") > 1


def test_a_late_correction_moves_revenue_between_months(spark):
    schema = "transaction_id string, date string, quantity bigint, unit_price double, total double, source_file string, received_at timestamp_ntz"
    rows = [
        ("t1", "2024-01-05", 1, 2.0, 2.0, "a", dt.datetime(2024, 1, 6)), ("t1", "2024-02-05", 1, 2.0, 2.0, "b", dt.datetime(2024, 2, 1)),
        ("t2", "2024-01-31", 1, 5.0, 5.0, "a", dt.datetime(2024, 1, 31)), ("t2", "2024-01-31", 1, 6.0, 6.0, "c", dt.datetime(2024, 5, 1)),
        ("t3", "2024-01-31", 1, 9.0, 9.0, "c", dt.datetime(2024, 2, 1)), (None, "2024-01-31", 1, 9.0, 9.0, "c", dt.datetime(2024, 1, 1)),
    ]
    got = {tuple(r) for r in q.restate_revenue(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert got == {(dt.date(2024, 1, 1), 2, 7.0, 2, 15.0, 1, 1), (dt.date(2024, 2, 1), 1, 2.0, 1, 2.0, 0, 0)}


def test_linked_columns_are_those_that_share_values(spark, data_root):
    folder = f"{data_root}/odd"
    values = {}
    for table in quality_jobs.RELATED_TABLES:
        for name, kind, *_ in duck(f"DESCRIBE {table}", folder)[1]:
            if kind == "VARCHAR":
                values[table, name] = [r[0] for r in duck(f'SELECT "{name}" FROM {table} WHERE "{name}" IS NOT NULL', folder)[1]]
    sets = {c: set(v) for c, v in values.items()}
    wanted = {
        (*a, *b, len(sets[a]), len(sets[a] & sets[b]), sum(v not in sets[b] for v in values[a]))
        for a in sets for b in sets if a[0] != b[0] and sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a])
    }
    got = [tuple(r) for r in quality_jobs.table_relationships(spark, folder).collect()]
    assert wanted and len(got) == len(wanted) and set(got) == wanted


def test_long_and_empty_values_link_columns(spark):
    long = "x" * 500
    a = spark.createDataFrame([(long, None), ("", None), ("", None)], "text string, none string")
    b = spark.createDataFrame([(long, 1), (long + "y", 2)], "text string, n int")
    assert [tuple(r) for r in linked_columns({"a": a, "b": b}, 50).orderBy("table_name").collect()] == [("a", "text", "b", "text", 2, 1, 2), ("b", "text", "a", "text", 2, 1, 1)]
