"""Anomaly jobs over the sales table (``transactions``).

Sales rows are identified by ``transaction_id``, ``source_file`` and
``received_at``; exact repeat rows give repeated findings. The SQL
constants state each result in DuckDB's dialect over the same tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import anomalies as an
from lustra.sources.tables import read_table

SALES_KEY = ["transaction_id", "source_file", "received_at"]
SALES_NUMERIC = ["quantity", "unit_price", "total"]

# Rules of the sales job: each condition selects the violating rows.
SALES_RULES = [
    an.BusinessRule("total_mismatch", "abs(total - quantity * unit_price) > 0.01", "total"),
    an.BusinessRule("missing_customer", "customer_id IS NULL", "customer_id"),
]

FINDING_COLUMNS = [*SALES_KEY, "column", "value", "anomaly_type", "severity", "confidence"]


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales values more than three sample deviations from their column mean."""
    tx = read_table(spark, data_dir, "transactions")
    return an.zscore_findings(tx, SALES_NUMERIC, SALES_KEY).select(*FINDING_COLUMNS, "z")


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales values outside the nearest-rank interquartile fences."""
    tx = read_table(spark, data_dir, "transactions")
    return an.iqr_findings(tx, SALES_NUMERIC, SALES_KEY).select(*FINDING_COLUMNS)


def approx_iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR findings with sketched quartiles, for tables too large to rank exactly."""
    tx = read_table(spark, data_dir, "transactions")
    return an.iqr_findings(tx, SALES_NUMERIC, SALES_KEY, approximate=True).select(*FINDING_COLUMNS)


def business_rule_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows violating the job's named SQL rules (row JSON kept by the operator)."""
    tx = read_table(spark, data_dir, "transactions")
    found, _ = an.business_rule_findings(tx, SALES_RULES, SALES_KEY)
    return found.select("rule", *SALES_KEY, "column", "anomaly_type", "severity", "confidence")


def negative_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values in columns whose names say they should be positive."""
    tx = read_table(spark, data_dir, "transactions")
    return an.negative_findings(tx, SALES_KEY, SALES_NUMERIC).select(*FINDING_COLUMNS)


def duplicate_content_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose descriptive content repeats another row's (possible fraud)."""
    tx = read_table(spark, data_dir, "transactions")
    return an.duplicate_content_findings(tx, SALES_KEY, SALES_NUMERIC).select(
        *SALES_KEY, "column", "anomaly_type", "severity", "confidence"
    )


def anomaly_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_table(spark, data_dir, "transactions")
    return an.anomaly_findings(tx, SALES_KEY, SALES_NUMERIC)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: input rows, findings of every detector, and counts by severity."""
    tx = read_table(spark, data_dir, "transactions")
    _, summary = an.anomaly_report(tx, SALES_KEY, SALES_NUMERIC)
    return summary


_CELLS_SQL = """
cells AS (
  SELECT transaction_id, source_file, received_at, 'quantity' AS "column", CAST(quantity AS DOUBLE) AS value FROM transactions
  UNION ALL
  SELECT transaction_id, source_file, received_at, 'unit_price', CAST(unit_price AS DOUBLE) FROM transactions
  UNION ALL
  SELECT transaction_id, source_file, received_at, 'total', CAST(total AS DOUBLE) FROM transactions
),
clean AS (SELECT * FROM cells WHERE value IS NOT NULL AND NOT isnan(value)),
zst AS (SELECT "column", count(*) AS n, avg(value) AS m, stddev_samp(value) AS s FROM clean GROUP BY 1),
zcell AS (
  SELECT c.*, abs(c.value - zst.m) / zst.s AS z
  FROM clean c JOIN zst USING ("column")
  WHERE zst.n >= 10 AND zst.s > 0 AND abs(c.value - zst.m) / zst.s > 3
),
ranked AS (
  SELECT "column", value,
         row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY "column") AS n
  FROM clean
),
quart AS (
  SELECT "column", max(n) AS n,
         max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN value END) AS q1,
         max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN value END) AS q3
  FROM ranked GROUP BY 1
),
icell AS (
  SELECT c.* FROM clean c JOIN quart q USING ("column")
  WHERE q.n >= 10 AND q.q3 - q.q1 <> 0
    AND (c.value < q.q1 - 1.5 * (q.q3 - q.q1) OR c.value > q.q3 + 1.5 * (q.q3 - q.q1))
)"""

_DUP_SQL = """
grp AS (
  SELECT date, payment_method, store_location, salesperson, notes, count(*) AS n
  FROM transactions GROUP BY ALL
),
guard AS (SELECT coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS rep, sum(n) AS tot FROM grp),
dup AS (
  SELECT t.transaction_id, t.source_file, t.received_at
  FROM transactions t JOIN grp g
    ON t.date IS NOT DISTINCT FROM g.date
   AND t.payment_method IS NOT DISTINCT FROM g.payment_method
   AND t.store_location IS NOT DISTINCT FROM g.store_location
   AND t.salesperson IS NOT DISTINCT FROM g.salesperson
   AND t.notes IS NOT DISTINCT FROM g.notes
  WHERE g.n > 1 AND (SELECT rep > 0 AND rep < 0.1 * tot FROM guard)
)"""

ZSCORE_ANOMALIES_SQL = (
    "WITH" + _CELLS_SQL + """
SELECT transaction_id, source_file, received_at, "column", value, 'data_error' AS anomaly_type,
       CASE WHEN z < 5 THEN 'warning' ELSE 'critical' END AS severity,
       least(CAST(1.0 AS DOUBLE), z / 10) AS confidence, z
FROM zcell"""
)

IQR_ANOMALIES_SQL = (
    "WITH" + _CELLS_SQL + """
SELECT transaction_id, source_file, received_at, "column", value, 'data_error' AS anomaly_type,
       'warning' AS severity, CAST(0.7 AS DOUBLE) AS confidence
FROM icell"""
)

BUSINESS_RULE_ANOMALIES_SQL = """
SELECT 'total_mismatch' AS rule, transaction_id, source_file, received_at, 'total' AS "column",
       'inconsistency' AS anomaly_type, 'warning' AS severity, CAST(0.9 AS DOUBLE) AS confidence
FROM transactions WHERE abs(total - quantity * unit_price) > 0.01
UNION ALL
SELECT 'missing_customer', transaction_id, source_file, received_at, 'customer_id',
       'inconsistency', 'warning', CAST(0.9 AS DOUBLE)
FROM transactions WHERE customer_id IS NULL
"""

NEGATIVE_VALUE_ANOMALIES_SQL = (
    "WITH" + _CELLS_SQL + """
SELECT transaction_id, source_file, received_at, "column", value, 'data_error' AS anomaly_type,
       'critical' AS severity, CAST(0.95 AS DOUBLE) AS confidence
FROM clean WHERE value < 0"""
)

DUPLICATE_CONTENT_ANOMALIES_SQL = (
    "WITH" + _DUP_SQL + """
SELECT transaction_id, source_file, received_at, 'transaction_id,customer_id,product_id' AS "column",
       'potential_fraud' AS anomaly_type, 'warning' AS severity, CAST(0.6 AS DOUBLE) AS confidence
FROM dup"""
)

ANOMALY_REPORT_SQL = (
    "WITH" + _CELLS_SQL + "," + _DUP_SQL + """,
found AS (
  SELECT CASE WHEN z < 5 THEN 'warning' ELSE 'critical' END AS severity FROM zcell
  UNION ALL
  SELECT 'warning' FROM icell i
  WHERE NOT EXISTS (
    SELECT 1 FROM zcell z
    WHERE z.transaction_id = i.transaction_id AND z.source_file = i.source_file
      AND z.received_at = i.received_at AND z."column" = i."column" AND z.value = i.value)
  UNION ALL
  SELECT 'critical' FROM clean WHERE value < 0
  UNION ALL
  SELECT 'warning' FROM dup
)
SELECT (SELECT count(*) FROM transactions) AS total_rows,
       count(*) AS findings,
       count(*) FILTER (WHERE severity = 'critical') AS critical_count,
       count(*) FILTER (WHERE severity = 'warning') AS warning_count,
       count(*) FILTER (WHERE severity = 'info') AS info_count
FROM found"""
)



def event_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose value lies more than three sample deviations from the mean value."""
    ev = read_table(spark, data_dir, "events")
    return an.zscore_findings(ev, ["value"], ["event_id"]).select("event_id", "column", "value", "severity", "confidence")


EVENT_VALUE_ANOMALIES_SQL = """
WITH clean AS (SELECT event_id, CAST(value AS DOUBLE) AS value FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
st AS (SELECT count(*) AS n, avg(value) AS m, stddev_samp(value) AS s FROM clean)
SELECT c.event_id, 'value' AS "column", c.value,
       CASE WHEN abs(c.value - st.m) / st.s < 5 THEN 'warning' ELSE 'critical' END AS severity,
       least(CAST(1.0 AS DOUBLE), abs(c.value - st.m) / st.s / 10) AS confidence
FROM clean c, st
WHERE st.n >= 10 AND st.s > 0 AND abs(c.value - st.m) / st.s > 3
"""
