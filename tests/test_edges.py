import pytest

from lustra.operators import clean, relational
from lustra.sources import http


def test_lookup_join_suffixes_clashing_names_and_keeps_rows(spark):
    left = spark.createDataFrame([("P1", "sale"), ("P2", "sale"), (None, "sale"), ("P1", "sale")], "product_id string, name string")
    right = spark.createDataFrame([("P1", "Lamp", "home"), ("P1", "Lamp v2", "home"), ("P3", "Cup", "kitchen")], "product_id string, name string, category string")
    out = relational.lookup_join(left, right, "product_id", ["name", "category"])
    assert out.columns == ["product_id", "name", "name_product", "category"]
    rows = sorted((r["product_id"] or "", r["name_product"] or "") for r in out.collect())
    assert rows == [("", ""), ("P1", "Lamp"), ("P1", "Lamp"), ("P2", "")]


def test_lookup_join_without_the_key_returns_the_left_side(spark):
    left = spark.createDataFrame([(1,)], "a long")
    assert relational.lookup_join(left, spark.createDataFrame([(1,)], "b long"), "product_id", ["b"]) is left


def test_body_lines_handle_crlf_and_trailing_newline(spark):
    fetched = spark.createDataFrame([("http://x.test/a", 200, "id,q\r\n1,2\r\n", None)], "url string, status int, body string, error string")
    lines = [(r["line_no"], r["line"]) for r in http.body_lines(fetched).orderBy("line_no").collect()]
    assert lines == [(1, "id,q"), (2, "1,2")]


def test_apply_mapping_from_a_table(spark):
    df = spark.createDataFrame([(1, 2.0)], "item_code long, unit_cost double")
    mapping = spark.createDataFrame([("item_code", "product_id", 0.9, ""), ("unit_cost", "unit_price", 0.4, "")], "s string, t string, c double, h string")
    assert clean.apply_mapping(df, mapping, 0.5).columns == ["product_id", "unit_cost"]


def test_union_by_name_widens_dates_to_text(spark):
    import datetime as dt

    a = spark.createDataFrame([("x", "2024-01-05")], "id string, date string")
    b = spark.createDataFrame([(dt.date(2024, 2, 1), 7)], "date date, line_no int")
    out = relational.union_by_name([a, b])
    assert dict(out.dtypes)["date"] == "string"
    assert sorted((r["date"], r["line_no"]) for r in out.collect()) == [("2024-01-05", None), ("2024-02-01", 7)]


def test_value_distribution_ranks_ties_by_value_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",)], "v string")
    got = [tuple(r) for r in relational.value_distribution(df, "v").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), (None, 2, 3), ("c", 1, 4)]


def test_validation_messages_name_column_and_count(spark):
    from lustra.operators import validate as v

    rows = spark.createDataFrame([(None, 5, 1.0, 5.0), (None, 20000, 1.0, 1.0), ("x", 1, 1.0, 1.0)], "date string, quantity int, unit_price double, total double")
    result = v.validate(rows, not_null=["date"], ranges={"quantity": (0, 10000), "unit_price": (0, 9)}, total_check=True)
    assert {tuple(r) for r in result.messages.collect()} == {
        ("null_date", "error", "Column 'date' has 2 null values", 2),
        ("quantity_out_of_range", "error", "Column 'quantity': 1 values outside range [0, 10000]", 1),
        ("total_mismatches", "error", "1 rows where total ≠ quantity × unit_price", 1),
    }
