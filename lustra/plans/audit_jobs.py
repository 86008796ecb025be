"""End-to-end audit jobs: sales rows, the passenger list, and the stage audit.

Each job cleans, validates and flags anomalies in one lazy plan per step; the
cleaned rows are written once to the shared folder and read back, so the
statistics passes (moments, quartiles, repeated content) do not redo the
deduplication shuffle.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import WHITESPACE
from lustra.operators import anomalies as an
from lustra.operators import clean, profile, quality, relational
from lustra.operators import validate as v
from lustra.plans.cleaning import SALES_FILLS
from lustra.plans.sales_validation import SALES_RANGES, SALES_REQUIRED
from lustra.session import materialize, scratch_path
from lustra.sinks import files, tables
from lustra.sources.tables import read_table

SALES_KEY = ["transaction_id", "source_file", "received_at"]
SALES_NUMERIC = ["quantity", "unit_price", "total"]
PASSENGER_NUMERIC = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
PASSENGER_REQUIRED = ["passenger_id", "survived", "pclass"]
PASSENGER_RANGES = {"age": (0, 120), "fare": (0, 1_000_000)}
# Null replacement of the passenger job.
PASSENGER_FILLS = {"embarked": "Unknown"}
AS_OF = dt.datetime(2026, 12, 31)


@dataclass
class AuditResult:
    rows: DataFrame
    findings: DataFrame
    validation: DataFrame
    profile: DataFrame
    quality: DataFrame
    outputs: dict


def clean_sales(df: DataFrame) -> DataFrame:
    """Drop exact repeats, strip strings, fill notes and salesperson."""
    return clean.fill_nulls(clean.trim_strings(clean.dedup(df)), SALES_FILLS)


def _finish(rows: DataFrame, findings: DataFrame, validation: DataFrame, name: str, write_to: str | None, table: str | None) -> AuditResult:
    outputs = {}
    if write_to:
        rows_path = os.path.join(write_to, "rows")
        outputs["rows"] = files.write_table(rows, rows_path, "parquet")
        outputs["findings"] = files.write_table(findings, os.path.join(write_to, "findings.csv"), "csv")
        rows = rows.sparkSession.read.parquet(rows_path)
    if table:
        outputs["table"] = tables.load_table(rows, table, "replace", os.path.join(write_to, "table") if write_to else None)
    from concurrent.futures import ThreadPoolExecutor

    # The two reports are independent scans of the written rows; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        prof_f = pool.submit(profile.column_profile, rows)
        qual_f = pool.submit(quality.quality_report, rows, AS_OF)
        prof, qual = prof_f.result(), qual_f.result()
    if write_to:
        for part, df in [("validation", validation), ("profile", prof), ("quality", qual)]:
            outputs[part] = files.write_table(df, os.path.join(write_to, part), "parquet")
    return AuditResult(rows, findings, validation, prof, qual, outputs)


def sales_audit_job(spark: SparkSession, data_dir: str, write_to: str | None = None, table: str | None = None) -> AuditResult:
    """Clean, validate and anomaly-check the sales rows; optionally write every output.

    With ``table``, the audited rows also replace the catalog table of that name.
    """
    cleaned = materialize(clean_sales(read_table(spark, data_dir, "transactions")), "sales-audit-clean")
    checked = v.validate(cleaned, not_null=SALES_REQUIRED, ranges=SALES_RANGES, total_check=True)
    findings, flagged = an.findings_and_flags(cleaned, SALES_KEY, SALES_NUMERIC, "_anomaly_flag", ("anomaly", "normal"), checked.rows)
    return _finish(flagged, findings, checked.summary, "sales", write_to, table)


def sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited sales rows: cleaned, with validation and anomaly flags (outputs written too)."""
    return sales_audit_job(spark, data_dir, write_to=scratch_path(spark, "sales-audit"), table="sales_audited").rows


def clean_passengers(df: DataFrame) -> DataFrame:
    """Drop exact repeats, strip strings, fill embarked, impute age with the median."""
    return clean.median_impute(clean.fill_nulls(clean.trim_strings(clean.dedup(df)), PASSENGER_FILLS), ["age"])


def passenger_audit_job(spark: SparkSession, data_dir: str, write_to: str | None = None, table: str | None = None) -> AuditResult:
    """Open-data audit of the passenger list; optionally write every output."""
    cleaned = materialize(clean_passengers(read_table(spark, data_dir, "passengers")), "passenger-audit-clean")
    checked = v.validate(cleaned, not_null=PASSENGER_REQUIRED, ranges=PASSENGER_RANGES)
    findings, flagged = an.findings_and_flags(cleaned, ["passenger_id"], PASSENGER_NUMERIC, "_anomaly_flag", ("flagged", "ok"), checked.rows)
    return _finish(flagged, findings, checked.summary, "passengers", write_to, table)


def passenger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited passengers: cleaned, imputed, with validation and anomaly flags."""
    return passenger_audit_job(spark, data_dir, write_to=scratch_path(spark, "passenger-audit"), table="passengers_audited").rows


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out and columns added or removed at each stage of the sales audit."""
    raw = read_table(spark, data_dir, "transactions")
    cleaned = materialize(clean.dedup(raw), "stage-audit-clean")
    validated = v.validate(cleaned, not_null=SALES_REQUIRED, ranges=SALES_RANGES).rows
    flagged = an.flag_anomalies(validated, SALES_NUMERIC)
    audit, _ = relational.stage_audit([("read", raw), ("clean", cleaned), ("validate", validated), ("flag_anomalies", flagged)])
    return audit


def stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "transactions")
    cleaned = clean.dedup(raw)
    validated = v.validate(cleaned, not_null=SALES_REQUIRED, ranges=SALES_RANGES).rows
    flagged = validated.withColumn("_anomaly_flag", F.lit(None).cast("string"))
    _, lineage = relational.stage_audit([("read", raw), ("clean", cleaned), ("validate", validated), ("flag_anomalies", flagged)])
    return lineage


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB dialect) for the audited rows.

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _flag_sql(numeric: list[str], content: list[str], negative: list[str], labels: tuple[str, str]) -> str:
    """CTEs over ``base`` ending in ``flagged``: base plus the anomaly label."""
    ctes = []
    hits = []
    for i, c in enumerate(numeric):
        v = f"CAST(b.{c} AS DOUBLE)"
        ctes.append(
            f"s{i} AS (SELECT count(x) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM (SELECT CAST({c} AS DOUBLE) AS x FROM base) WHERE x IS NOT NULL AND NOT isnan(x))"
        )
        ctes.append(
            f"r{i} AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i, count(*) OVER () AS n FROM (SELECT CAST({c} AS DOUBLE) AS x FROM base) WHERE x IS NOT NULL AND NOT isnan(x))"
        )
        ctes.append(
            f"q{i} AS (SELECT max(n) AS n, max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN x END) AS q1, "
            f"max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN x END) AS q3 FROM r{i})"
        )
        z = f"(SELECT n >= 10 AND sd > 0 AND abs({v} - m) / sd > 3 FROM s{i})"
        iq = (
            f"(SELECT n >= 10 AND q3 - q1 <> 0 AND ({v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1)) FROM q{i})"
        )
        hits.append(f"coalesce(NOT isnan({v}) AND {z}, false)")
        hits.append(f"coalesce(NOT isnan({v}) AND {iq}, false)")
        if c in negative:
            hits.append(f"coalesce({v} < 0, false)")
    cols = ", ".join(content)
    ctes.append(f"grp AS (SELECT {cols}, count(*) AS n FROM base GROUP BY ALL)")
    ctes.append("guard AS (SELECT coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS rep, sum(n) AS tot FROM grp)")
    same = " AND ".join(f"g.{c} IS NOT DISTINCT FROM b.{c}" for c in content)
    hits.append(f"(EXISTS (SELECT 1 FROM grp g WHERE g.n > 1 AND {same}) AND (SELECT rep > 0 AND rep < 0.1 * tot FROM guard))")
    ctes.append(
        f"flagged AS (SELECT b.*, CASE WHEN {' OR '.join(hits)} THEN '{labels[0]}' ELSE '{labels[1]}' END AS _anomaly_flag FROM base b)"
    )
    return ", ".join(ctes)


_SALES_STRINGS = ["transaction_id", "date", "customer_id", "product_id", "payment_method", "store_location", "salesperson", "notes", "source_file"]
_SALES_BASE = (
    "base AS (SELECT "
    + ", ".join(
        (f"coalesce(trim({c}, {_WS}), '') AS {c}" if c == "notes" else f"coalesce(trim({c}, {_WS}), 'Unknown') AS {c}" if c == "salesperson" else f"trim({c}, {_WS}) AS {c}")
        if c in _SALES_STRINGS else c
        for c in ["transaction_id", "date", "customer_id", "product_id", "quantity", "unit_price", "total", "payment_method", "store_location", "salesperson", "notes", "source_file", "received_at"]
    )
    + ", (transaction_id IS NULL OR date IS NULL OR quantity IS NULL OR coalesce(quantity < 0 OR quantity > 10000, false)"
    + " OR coalesce(NOT isnan(unit_price) AND (unit_price < 0 OR unit_price > 100000), false)) AS _validation_failed"
    + " FROM (SELECT DISTINCT * FROM transactions))"
)

SALES_AUDIT_SQL = (
    "WITH "
    + _SALES_BASE
    + ", "
    + _flag_sql(SALES_NUMERIC, ["date", "payment_method", "store_location", "salesperson", "notes"], SALES_NUMERIC, ("anomaly", "normal"))
    + " SELECT * FROM flagged"
)

_P_STRINGS = ["name", "sex", "ticket", "cabin", "embarked"]
_P_COLS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
_P_BASE = (
    "d AS (SELECT DISTINCT * FROM passengers), med AS (SELECT median(age) AS m FROM d), "
    "base AS (SELECT "
    + ", ".join(
        (f"coalesce(trim({c}, {_WS}), 'Unknown') AS {c}" if c == "embarked" else f"trim({c}, {_WS}) AS {c}")
        if c in _P_STRINGS else ("coalesce(age, (SELECT m FROM med)) AS age" if c == "age" else c)
        for c in _P_COLS
    )
    + ", (passenger_id IS NULL OR survived IS NULL OR pclass IS NULL"
    + " OR coalesce(NOT isnan(coalesce(age, (SELECT m FROM med))) AND (coalesce(age, (SELECT m FROM med)) < 0 OR coalesce(age, (SELECT m FROM med)) > 120), false)"
    + " OR coalesce(NOT isnan(fare) AND (fare < 0 OR fare > 1000000), false)) AS _validation_failed"
    + " FROM d)"
)

PASSENGER_AUDIT_SQL = (
    "WITH "
    + _P_BASE
    + ", "
    + _flag_sql(PASSENGER_NUMERIC, ["name", "sex", "ticket", "cabin", "embarked"], [], ("flagged", "ok"))
    + " SELECT * FROM flagged"
)
