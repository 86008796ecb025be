"""Validation jobs over the sales table and review emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import WHITESPACE_CLASS
from lustra.operators import validate as v
from lustra.sources.tables import read_table

# Columns the sales job requires, and its allowed value ranges (inclusive).
SALES_REQUIRED = ["transaction_id", "date", "quantity"]
SALES_RANGES = {"quantity": (0, 10000), "unit_price": (0, 100000)}

# local@domain.tld: one '@', something before it, a dotted part after it, no white space.
_NOT_AT_OR_WS = "[^@" + WHITESPACE_CLASS[1:-1] + "]"
EMAIL_SHAPE = f"^{_NOT_AT_OR_WS}+@{_NOT_AT_OR_WS}+\\.{_NOT_AT_OR_WS}+\\z"


def email_rule(c: Column) -> Column:
    return c.rlike(EMAIL_SHAPE)


def validate_sales(df: DataFrame) -> v.ValidationResult:
    """The sales job's validation: required columns, ranges and the total check."""
    return v.validate(df, not_null=SALES_REQUIRED, ranges=SALES_RANGES, total_check=True)


def validation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed checks of the sales validation, with a message for people to read."""
    return validate_sales(read_table(spark, data_dir, "transactions")).messages


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the required sales columns (rows are flagged by the operator)."""
    report, _ = v.null_check(read_table(spark, data_dir, "transactions"), SALES_REQUIRED, "_null_failed")
    return report.select("column", "null_count", "rows_checked", "failed")


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of transaction_id (null counts as one value)."""
    return v.unique_check(read_table(spark, data_dir, "transactions"), "transaction_id")


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and unit price values outside their allowed ranges."""
    report, _ = v.range_check(read_table(spark, data_dir, "transactions"), SALES_RANGES, "_range_failed")
    return report


def column_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review emails checked against the local@domain.tld shape."""
    rows, _, _ = v.column_rule_check(read_table(spark, data_dir, "reviews"), "email", email_rule, keep=["review_id"])
    return rows


def sales_table_checks() -> dict:
    """Whole-table checks of the sales job; each returns an error message or None."""

    def has_rows(df: DataFrame):
        return None if df.limit(1).count() else "table is empty"

    def ids_present(df: DataFrame):
        n = df.filter(F.col("transaction_id").isNull()).count()
        return f"{n} rows without transaction_id" if n else None

    def totals_mostly_consistent(df: DataFrame):
        row = df.agg(F.count("*").alias("n"), F.count_if(v.total_mismatch()).alias("bad")).collect()[0]
        share = row["bad"] / row["n"] if row["n"] else 0.0
        return f"{share:.2%} of totals disagree with quantity x unit_price" if share > 0.05 else None

    def received_not_before_sale_span(df: DataFrame):
        n = df.filter(F.col("received_at") < F.lit("2024-01-01").cast("timestamp_ntz")).count()
        return f"{n} rows received before 2024-01-01" if n else None

    return {
        "has_rows": has_rows,
        "ids_present": ids_present,
        "totals_mostly_consistent": totals_mostly_consistent,
        "received_in_span": received_not_before_sale_span,
    }


def table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-style whole-table checks on the sales table; no row is flagged."""
    return v.table_checks(read_table(spark, data_dir, "transactions"), sales_table_checks())


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales validation in one pass: per-check counts, failed rows and validity."""
    res = validate_sales(read_table(spark, data_dir, "transactions"))
    return res.summary.select(
        "rows_checked",
        F.col("null_transaction_id"),
        F.col("null_date"),
        F.col("null_quantity"),
        F.col("quantity_out_of_range"),
        F.col("unit_price_out_of_range"),
        F.col("total_mismatches"),
        "rows_failed",
        "is_valid",
    )


def total_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose total differs from quantity x unit price by more than a cent."""
    tx = read_table(spark, data_dir, "transactions")
    expected = F.col("quantity") * F.col("unit_price")
    return tx.filter(v.total_mismatch()).select(
        "transaction_id", "source_file", "received_at", "quantity", "unit_price", "total",
        expected.alias("expected_total"), (F.col("total") - expected).alias("difference"),
    )


NULL_CHECK_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE transaction_id IS NULL) AS a,
  count(*) FILTER (WHERE date IS NULL) AS b,
  count(*) FILTER (WHERE quantity IS NULL) AS q FROM transactions)
SELECT 'transaction_id' AS "column", a AS null_count, n AS rows_checked, a > 0 AS failed FROM c
UNION ALL SELECT 'date', b, n, b > 0 FROM c
UNION ALL SELECT 'quantity', q, n, q > 0 FROM c
"""

UNIQUE_CHECK_SQL = """
SELECT 'transaction_id' AS "column", count(*) AS rows,
       count(DISTINCT transaction_id) + (count(*) FILTER (WHERE transaction_id IS NULL) > 0)::BIGINT AS distinct_values,
       count(*) - distinct_values AS duplicates, count(*) - distinct_values > 0 AS failed
FROM transactions
"""

RANGE_CHECK_SQL = """
SELECT 'quantity' AS "column", 0.0::DOUBLE AS low, 10000.0::DOUBLE AS high,
       count(*) FILTER (WHERE quantity < 0 OR quantity > 10000) AS violations FROM transactions
UNION ALL
SELECT 'unit_price', 0.0::DOUBLE, 100000.0::DOUBLE,
       count(*) FILTER (WHERE NOT isnan(unit_price) AND (unit_price < 0 OR unit_price > 100000)) FROM transactions
"""

COLUMN_RULE_CHECK_SQL = f"""
SELECT review_id, email,
       CASE WHEN email IS NULL THEN false ELSE NOT regexp_matches(email, '{EMAIL_SHAPE}') END AS failed
FROM reviews
"""

VALIDATE_TABLE_SQL = """
SELECT count(*) AS rows_checked,
  count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
  count(*) FILTER (WHERE date IS NULL) AS null_date,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE quantity < 0 OR quantity > 10000) AS quantity_out_of_range,
  count(*) FILTER (WHERE NOT isnan(unit_price) AND (unit_price < 0 OR unit_price > 100000)) AS unit_price_out_of_range,
  count(*) FILTER (WHERE abs(total - quantity * unit_price) > 0.01) AS total_mismatches,
  count(*) FILTER (WHERE transaction_id IS NULL OR date IS NULL OR quantity IS NULL
                   OR quantity < 0 OR quantity > 10000
                   OR (NOT isnan(unit_price) AND (unit_price < 0 OR unit_price > 100000))) AS rows_failed,
  (null_transaction_id + null_date + null_quantity + quantity_out_of_range + unit_price_out_of_range + total_mismatches) = 0 AS is_valid
FROM transactions
"""

TOTAL_MISMATCH_ROWS_SQL = """
SELECT transaction_id, source_file, received_at, quantity, unit_price, total,
       quantity * unit_price AS expected_total, total - quantity * unit_price AS difference
FROM transactions WHERE abs(total - quantity * unit_price) > 0.01
"""
