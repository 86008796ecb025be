"""Tables that grow by additions, and streams with late rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lustra.plans import history
from lustra.sinks import upserts
from lustra.streaming import jobs

KEY, ORDER = ["id"], ["at"]


@pytest.mark.parametrize("rewrite_after", [1, 2, 50])
def test_the_newest_row_of_each_key_counts_in_any_order(spark, tmp_path, rewrite_after):
    rng = random.Random(rewrite_after)
    rows = [(rng.choice([None, "a", "b", "c", "d", "e"]), rng.randrange(6), rng.choice([None, "x", "y"])) for _ in range(60)]
    target = str(tmp_path / "table")
    for i in [0, 1, 2, 3, 4, 5, 2]:
        batch = spark.createDataFrame(rows[i * 10 : i * 10 + 10], "id string, at int, note string")
        upserts.merge(target, batch, KEY, ORDER, name=f"batch-{i}", rewrite_after=rewrite_after)
    expected = {}
    for row in rows:
        rank = (row[1], row[0] or "", row[2] or "")
        expected[row[0]] = max(expected.get(row[0], (rank, row)), (rank, row), key=lambda x: x[0])
    found = [tuple(r) for r in upserts.current(spark, target, KEY, ORDER).collect()]
    assert sorted(found, key=repr) == sorted((r for _, r in expected.values()), key=repr)


def test_a_batch_or_rewrite_that_broke_off_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "id string, at int")
    upserts.merge(target, rows, KEY, ORDER)
    upserts.rewrite(spark, target, KEY, ORDER)
    upserts.merge(target, spark.createDataFrame([("a", 2)], "id string, at int"), KEY, ORDER)
    # What jobs leave that end before they are done: rows without the mark of a finished write, and a whole table that isn't declared.
    for name in ("added/batch=half", "whole/number=2"):
        rows.withColumn("at", F.lit(99)).write.parquet(os.path.join(target, name))
    os.remove(os.path.join(target, "added/batch=half/_SUCCESS"))
    assert sorted(map(tuple, upserts.current(spark, target, KEY, ORDER).collect())) == [("a", 2), ("b", 1)]
    upserts.rewrite(spark, target, KEY, ORDER)
    assert sorted(map(tuple, upserts.current(spark, target, KEY, ORDER).collect())) == [("a", 2), ("b", 1)]


def test_versions_of_a_sale(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    rows = [("t", day[0], 1, "f1"), ("t", day[1], 1, "f2"), ("t", day[2], None, "f3"), ("t", day[4], 1, "f1"), ("u", day[3], 5, "f9")]
    sales = spark.createDataFrame(rows, "transaction_id string, received_at timestamp_ntz, quantity int, source_file string")
    found = sorted(tuple(r) for r in history.sales_versions(sales).collect())
    assert found == [("t", 1, day[0], day[2], 1, "f1"), ("t", 2, day[2], day[4], None, "f3"), ("t", 3, day[4], None, 1, "f1"), ("u", 1, day[3], None, 5, "f9")]


def test_sales_that_come_late_are_kept_once(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "rows", "checkpoint"))

    def row(i, days):
        return (i, "2025-01-01", "c", "p", 1, 2.0, 2.0, "card", " store ", None, None, "f", dt.datetime(2025, 12, 1) - dt.timedelta(days))

    for n, rows in enumerate([[row("a", 0), row("a", 0)], [row("b", 300), row("a", 0)], [row("b", 300), row("b", 299), row("a", 0)]]):
        spark.createDataFrame(rows, jobs.SALES_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={n}")
        jobs.sales_audit_stream(spark, f"{landing}/*", target, checkpoint)
    found = jobs.audited_sales(spark, target)
    assert sorted((r.transaction_id, r.received_at.month, r.store_location) for r in found.collect()) == [("a", 12, "store"), ("b", 2, "store"), ("b", 2, "store")]
    assert found.columns == [*(c.split()[0] for c in jobs.SALES_SCHEMA.split(", ")), "_validation_failed"]
