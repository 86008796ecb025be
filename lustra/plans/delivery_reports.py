"""Reports on how sales are delivered: what each file is worth, and what late rows changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.functions.text import parse_date, quote
from lustra.operators.validate import total_mismatch
from lustra.plans.cleaning import DATE_SQL
from lustra.plans.sales_reports import last_received, with_reason
from lustra.plans.sales_validation import validate_sales
from lustra.sources.tables import read_table


def score_deliveries(sales: DataFrame) -> DataFrame:
    """Repeated, resent, invalid and late rows of every delivered file.

    A transaction is resent if another file had it before. Rows without a
    transaction_id can't be; those without a file are scored together.
    """
    rows = validate_sales(sales).rows
    distinct = rows.groupBy(*[F.col(quote(c)) for c in rows.columns]).agg(F.count("*").alias("_n"))

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    per_sale = distinct.groupBy("source_file", "transaction_id").agg(
        F.min("received_at").alias("first"), F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated"), rows_where(F.col("_validation_failed")).alias("failed"),
        rows_where(total_mismatch()).alias("mismatches"), F.max(F.datediff(F.col("received_at").cast("date"), parse_date("date"))).alias("delay"),
    )
    before = F.min("first").over(Window.partitionBy("transaction_id")) < F.col("first")
    return per_sale.withColumn("resent", before & F.col("transaction_id").isNotNull()).groupBy("source_file").agg(
        F.min("first").alias("first_received_at"), F.sum("rows").alias("row_count"), F.sum("repeated").alias("repeated_rows"),
        F.count_if("resent").alias("resent_transactions"), F.sum("failed").alias("failed_rows"), F.sum("mismatches").alias("total_mismatches"), F.max("delay").alias("max_delay_days"),
    )


def restate_revenue(sales: DataFrame) -> DataFrame:
    """Sales of each month as known when it ended, and as known now.

    Of a transaction's rows received by then, the last one counts. All months
    end with a calendar month, so the last row of each month of receipt is all
    that any of them needs.
    """
    received = F.trunc("received_at", "month")
    # A missing id fails validation, so such rows never count.
    last = last_received(sales.where("transaction_id is not null").withColumn("_received", received), "_received")
    later = F.lead(F.struct("_received")).over(Window.partitionBy("transaction_id").orderBy("_received"))
    states = with_reason(last.withColumn("_later", later)).withColumn("month", F.trunc("day", "month")).where("reason is null")
    at_close = (F.col("_received") <= F.col("month")) & (F.col("_later").isNull() | (F.col("_later._received") > F.col("month")))
    per_sale = states.groupBy("transaction_id", "month").agg(F.max(F.when(at_close, F.col("total"))).alias("then"), F.max(F.when(F.col("_later").isNull(), F.col("total"))).alias("now"))

    def revenue(state):
        return F.coalesce(F.sum(state), F.lit(0.0))

    return per_sale.where("then is not null or now is not null").groupBy("month").agg(
        F.count("then").alias("transactions_at_close"), revenue("then").alias("revenue_at_close"), F.count("now").alias("transactions_now"), revenue("now").alias("revenue_now"),
        F.count_if(F.col("then").isNull()).alias("added"), F.count_if(F.col("now").isNull()).alias("removed"),
    )


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each delivered sales file is, to trace bad deliveries to their source."""
    return score_deliveries(read_table(spark, data_dir, "transactions"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and corrected deliveries changed in each month's revenue after the month had ended."""
    return restate_revenue(read_table(spark, data_dir, "transactions"))


_FAILED = "(transaction_id IS NULL OR date IS NULL OR quantity IS NULL OR coalesce(quantity NOT BETWEEN 0 AND 10000, false) OR coalesce(unit_price NOT BETWEEN 0 AND 100000, false))"

DELIVERY_SCORECARD_SQL = f"""
WITH s AS (SELECT source_file, transaction_id, min(received_at) AS first FROM transactions WHERE transaction_id IS NOT NULL GROUP BY ALL),
r AS (SELECT a.source_file, count(*) AS n FROM s a WHERE EXISTS (FROM s b WHERE b.transaction_id = a.transaction_id AND b.source_file IS DISTINCT FROM a.source_file AND b.first < a.first) GROUP BY ALL),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM transactions) GROUP BY ALL),
t AS (SELECT source_file, min(received_at) AS first_received_at, count(*) AS row_count, count(*) FILTER ({_FAILED}) AS failed_rows,
  count(*) FILTER (abs(total - quantity * unit_price) > 0.01) AS total_mismatches, max(date_diff('day', {DATE_SQL}, received_at::DATE))::INT AS max_delay_days FROM transactions GROUP BY ALL)
SELECT t.source_file, first_received_at, row_count, row_count - d.n AS repeated_rows, coalesce(r.n, 0) AS resent_transactions, failed_rows, total_mismatches, max_delay_days
FROM t JOIN d ON t.source_file IS NOT DISTINCT FROM d.source_file LEFT JOIN r ON t.source_file IS NOT DISTINCT FROM r.source_file
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', {DATE_SQL})::DATE AS month, NOT {_FAILED} AND total IS NOT NULL AS fine FROM transactions WHERE transaction_id IS NOT NULL),
m AS (SELECT DISTINCT month AS closed, month + INTERVAL 1 MONTH AS until FROM t WHERE month IS NOT NULL UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
v AS (SELECT closed, t.* FROM m JOIN t ON received_at < until QUALIFY row_number() OVER (PARTITION BY closed, transaction_id ORDER BY received_at DESC, source_file DESC NULLS LAST,
  date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total DESC NULLS LAST,
  payment_method DESC NULLS LAST, store_location DESC NULLS LAST, salesperson DESC NULLS LAST, notes DESC NULLS LAST) = 1),
a AS (SELECT transaction_id, month, total FROM v WHERE fine AND closed = month), b AS (SELECT transaction_id, month, total FROM v WHERE fine AND closed IS NULL AND month IS NOT NULL)
SELECT coalesce(a.month, b.month) AS month, count(a.total) AS transactions_at_close, coalesce(sum(a.total), 0) AS revenue_at_close, count(b.total) AS transactions_now,
  coalesce(sum(b.total), 0) AS revenue_now, count(*) FILTER (a.total IS NULL) AS added, count(*) FILTER (b.total IS NULL) AS removed
FROM a FULL JOIN b ON a.transaction_id = b.transaction_id AND a.month = b.month GROUP BY 1
"""
