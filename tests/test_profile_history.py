import bisect
import datetime as dt

from lustra.operators import profile_history as h
from lustra.operators.relational import number_rows
from lustra.plans import quality_jobs as q
from pyspark.sql import functions as F
from tests.compare import duck

EXACT_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month FROM transactions)
SELECT m.month, count(*) AS n, count(*) FILTER (WHERE total IS NULL) AS nulls, count(DISTINCT notes) + (count(*) FILTER (WHERE notes IS NULL) > 0)::INT AS notes,
       count(DISTINCT transaction_id) + (count(*) FILTER (WHERE transaction_id IS NULL) > 0)::INT AS ids,
       min(total), max(total), avg(total), list_sort(list(total) FILTER (WHERE total IS NOT NULL)) AS totals
FROM m JOIN transactions t ON t.received_at < m.month + INTERVAL 1 MONTH GROUP BY m.month
"""


def test_every_month_describes_all_rows_so_far(spark, data_root):
    for folder in ("odd", "sf0.01"):
        got = {(r.month, r.column): r for r in q.profile_history(spark, f"{data_root}/{folder}").collect()}
        _, months = duck(EXACT_SQL, f"{data_root}/{folder}")
        assert len(got) == 13 * len(months)
        for month, n, nulls, notes, ids, low, high, mean, totals in months:
            r = got[month, "total"]
            assert (r.row_count, r.null_count, r.min_value, r.max_value) == (n, nulls, low, high)
            assert abs(r.mean_value - mean) <= 1e-9 * abs(mean)
            for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                first, last = bisect.bisect_left(totals, value) + 1, bisect.bisect_right(totals, value)
                assert first <= last
                wanted, slack = share * len(totals), 0.01 * len(totals) + 1
                assert first - slack <= wanted <= last + slack
            assert abs(got[month, "notes"].unique_count - notes) <= 0.05 * notes
            assert abs(got[month, "transaction_id"].unique_count - ids) <= 0.05 * ids
            assert got[month, "notes"].q1 is None and got[month, "notes"].mean_value is None


def test_a_new_month_reads_no_older_rows(spark, tmp_path):
    schema = "v double, t string, at timestamp_ntz"
    store = str(tmp_path / "store")

    def deliver(*rows):
        h.store_months(h.summarize_months(spark.createDataFrame(list(rows), schema), "at"), store)
        return sorted((str(r.month), r.column, r.row_count, r.unique_count, r.mean_value, r.median) for r in h.profiles_over_time(h.read_months(spark, store)).collect() if r.column != "at")

    january = [(1.0, "", dt.datetime(2024, 1, 5)), (None, None, dt.datetime(2024, 1, 31, 23))]
    february = [(3.0, "b", dt.datetime(2024, 2, 1)), (3.0, "", dt.datetime(2024, 2, 2))]
    assert deliver(*january) == [("2024-01-01", "t", 2, 2, None, None), ("2024-01-01", "v", 2, 2, 1.0, 1.0)]
    both = deliver(*february)
    assert both[2:] == [("2024-02-01", "t", 4, 3, None, None), ("2024-02-01", "v", 4, 3, 7 / 3, 3.0)]
    assert deliver(*february) == both
    assert deliver() == both
    # Columns without any value, and values that are no numbers.
    later = deliver((float("nan"), None, None))
    assert later[-1][:3] == ("None", "v", 1) and later[1][2] == 3


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("rank_of"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(rows, [F.desc("v")], "n")
        assert numbered.where("n != 5000 - v").count() == 0 and numbered.count() == 5000
        assert numbered.columns == ["v", "rank_of", "n"]
        assert number_rows(rows.where("v < 0"), [F.desc("v")]).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
