import datetime as dt

from lustra.plans import sales_reports as q

SALES = (
    "transaction_id string, date string, product_id string, quantity bigint, unit_price double, total double, "
    "store_location string, source_file string, received_at timestamp_ntz"
)


def _sale(key, date, product, quantity, total, store="Online", file="a", hour=1):
    return key, date, product, quantity, 1.0, total, store, file, dt.datetime(2024, 5, 1, hour)


def _sales(spark):
    rows = [
        _sale("t1", "2024-01-05", "p1", 1, 1.0), _sale("t1", "2024-01-05", "p1", 2, 2.0, " online ", "b", 2),
        _sale("t2", "1/9/2024", "p1", 3, 3.0, "ONLINE"), _sale("t2", "1/9/2024", "p1", 3, 3.0, "ONLINE"),
        _sale("t3", "TBD", "p1", 1, 1.0), _sale("t4", "2024-02-01", "p9", 1, 7.0, None),
        _sale("t5", "2024-02-01", "p1", None, 7.0), _sale("t6", "2024-02-01", "p1", 1, None), _sale(None, "2024-02-01", "p1", 1, 1.0),
    ]
    return spark.createDataFrame(rows, SALES)


def _catalog(spark):
    return spark.createDataFrame([("p1", "Lamp", "Home"), ("p1", "Lamp ", "Garden"), ("p2", "Cup", None)], "product_id string, name string, category string")


def test_unusable_sales_have_a_reason_and_the_rest_add_up(spark):
    judged = q.judge_sales(_sales(spark))
    assert {r.transaction_id: r.reason for r in judged.collect()} == {
        "t1": None, "t2": None, "t3": "date cannot be read", "t4": None, "t5": "fails validation", "t6": "has no total", None: "fails validation",
    }
    months = q.revenue_by_month(judged.where("reason is null"), _catalog(spark)).collect()
    assert {tuple(r) for r in months} == {(dt.date(2024, 1, 1), "ONLINE", "Garden", 2, 5, 5.0), (dt.date(2024, 2, 1), None, None, 1, 1, 7.0)}


def test_scorecard_counts_each_review_once(spark):
    reviews = spark.createDataFrame([("r1", "p1", " 4.0"), ("r1", "p1", " 4.0"), ("r2", "p1", "ok"), ("r3", "p1", "1"), ("r4", "p9", "1")], "review_id string, product_id string, rating string")
    accepted = q.judge_sales(_sales(spark)).where("reason is null")
    rows = {tuple(r) for r in q.score_products(_catalog(spark), accepted, reviews).collect()}
    assert rows == {("p1", "Lamp", "Home", 2, 5, 5.0, 3, 2, 2.5), ("p2", "Cup", None, 0, 0, 0.0, 0, 0, None)}


def test_monthly_sales_add_up_on_odd_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    report = q.monthly_sales(spark, folder, str(tmp_path / "out"))
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside")).count()
    ids = spark.read.parquet(f"{folder}/transactions.parquet").select("transaction_id").distinct().count()
    assert sum(r.transactions for r in report.collect()) + aside == ids
    assert spark.table("monthly_sales").count() == report.count()
    assert q.product_scorecard(spark, folder).count() == spark.read.parquet(f"{folder}/catalog.parquet").select("product_id").distinct().count()
