"""Model-backed reports and the model-backed end-to-end jobs.

Each takes the ``Models`` that it may ask.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import WHITESPACE
from lustra.model import reports, tasks
from lustra.model.service import Models
from lustra.operators import anomalies as an
from lustra.operators import clean, invoices, pii, profile, quality, relational
from lustra.plans.cleaning import REVIEW_FILLS
from lustra.plans.quality_jobs import AS_OF
from lustra.plans.web_jobs import api_inventory_ingest
from lustra.session import scratch_path
from lustra.sinks import files, tables
from lustra.sources import documents
from lustra.sources.tables import read_table

SALES_KEY = ["transaction_id", "source_file", "received_at"]
SALES_NUMERIC = ["quantity", "unit_price", "total"]
ENRICH_COLUMNS = ["sentiment_label", "sentiment_score", "entities", "category", "detected_language"]


def anomaly_explanation(spark: SparkSession, data_dir: str, models: Models, write_to: str | None = None) -> DataFrame:
    """Every anomaly finding of the sales table explained and reclassified by a model.

    ``write_to`` gets the findings and how many there are of each severity.
    """
    tx = read_table(spark, data_dir, "transactions")
    out = reports.explain_findings(tx, lambda df, key: an.anomaly_findings(df, key, SALES_NUMERIC), SALES_KEY, models)
    write_to = write_to or scratch_path(spark, "anomaly-explanation")
    files.write_table(out, os.path.join(write_to, "findings"), "parquet")
    out = spark.read.parquet(os.path.join(write_to, "findings"))
    files.write_table(relational.value_distribution(out, "severity"), os.path.join(write_to, "severity_counts"), "parquet")
    return out


def semantic_profile(spark: SparkSession, data_dir: str, models: Models, write_to: str | None = None) -> DataFrame:
    """Column profiles of the sales table with a model's semantic type, description and issues.

    ``write_to`` gets the model's summary of the table, with the relationships
    it sees and its recommendations.
    """
    prof = profile.column_profile(read_table(spark, data_dir, "transactions"))
    out, table = reports.semantic_profile(spark, prof, "transactions", models)
    row = spark.createDataFrame([table], "summary string, relationships array<string>, recommendations array<string>, _error string")
    files.write_table(row, write_to or scratch_path(spark, "semantic-profile"), "parquet")
    return out


def quality_narrative(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """A model's summary of the sales table's quality scores; the scores are not changed."""
    tx = read_table(spark, data_dir, "transactions")
    scores = quality.scan_quality(tx, AS_OF).scores()
    return reports.quality_narrative(spark, tx, scores, "transactions", models)


def schema_matching(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """A model's mapping of inventory record columns onto sales columns."""
    src = api_inventory_ingest(spark, data_dir).drop("start", "page_no", "record_no")
    mapping, _ = reports.match_schemas(spark, src, read_table(spark, data_dir, "transactions"), models)
    return mapping


def semantic_validation(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """A model's errors and warnings about the sales rows against a free-text context."""
    tx = read_table(spark, data_dir, "transactions")
    return reports.semantic_validation(tx, models, context="Retail sales uploads; prices in USD; one row per sale.")


def cleaned_sales_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = clean.trim_strings(clean.dedup(read_table(spark, data_dir, "transactions")))
    return relational.lookup_join(sales, read_table(spark, data_dir, "catalog"), "product_id", ["name", "category", "description"])


def transform_advice(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """A model's suggested transforms and checks for the cleaned sales rows joined to the catalog."""
    return reports.transform_advice(spark, cleaned_sales_with_catalog(spark, data_dir), "sales_with_catalog", models, "analytics")


def invoice_intake(spark: SparkSession, data_dir: str, models: Models, write_to: str | None = None) -> DataFrame:
    """Every scanned invoice read by a vision model, audited and flattened.

    ``write_to`` gets the records, their audit issues, totals and quality scores.
    """
    scans = read_table(spark, data_dir, "invoice_scans")
    files_df = scans.select("scan_id", "path", "content", documents.media_type(F.col("content")).alias("media_type"))
    replies = tasks.vision_replies(files_df, "scan_id", "content", "media_type", models)
    write_to = write_to or scratch_path(spark, "invoice-intake")
    rec = tasks.invoice_records_from_replies(replies, "scan_id")
    ok = rec.filter(F.col("_error").isNull())
    files.write_table(invoices.issues(ok.select("scan_id", *invoices.INVOICE_FIELDS)), os.path.join(write_to, "issues"), "parquet")
    issue_counts = invoices.issue_counts(ok.select("scan_id", *invoices.INVOICE_FIELDS))
    flat = invoices.flatten(rec.select("scan_id", *invoices.INVOICE_FIELDS, "_extraction_tokens", "_error"))
    out = flat.join(issue_counts, "scan_id", "left").join(scans.select("scan_id", "path"), "scan_id")
    out = out.select(
        "scan_id", "path", "vendor_name", "vendor_address", "invoice_number", "invoice_date", "due_date",
        F.when(F.col("_error").isNull(), F.col("line_items_count")).alias("line_items_count"),
        F.when(F.col("_error").isNull(), F.col("line_items_json")).alias("line_items_json"),
        "subtotal", "tax", "total", "currency", "notes", "_extraction_tokens",
        F.when(F.col("_error").isNull(), F.coalesce(F.col("_validation_issues"), F.lit(0))).alias("_validation_issues"),
        "_error",
    )
    records_path = os.path.join(write_to, "records")
    out.write.mode("errorifexists").parquet(records_path)
    out = spark.read.parquet(records_path)
    tables.load_table(out, "invoice_records", "replace", os.path.join(write_to, "table"))
    files.write_table(out, os.path.join(write_to, "records.csv"), "csv")
    files.write_table(invoices.totals(ok), os.path.join(write_to, "totals.parquet"), "parquet")
    files.write_table(quality.quality_report(out, AS_OF), os.path.join(write_to, "quality"), "parquet")
    return out


def review_analysis(
    spark: SparkSession, data_dir: str, models: Models, write_to: str | None = None, model_pii: bool = False
) -> DataFrame:
    """Reviews cleaned, redacted, enriched by a model and flagged for rating-sentiment contradictions.

    With ``model_pii`` the personal data a model finds (names, addresses) is
    masked too, on top of the fixed patterns.
    """
    from lustra.plans.model_jobs import consistency_flag

    rv = clean.fill_nulls(clean.trim_strings(clean.dedup(read_table(spark, data_dir, "reviews"))), REVIEW_FILLS)
    if model_pii:
        redacted, _ = tasks.redact_with_model(rv, "review_id", ["review_text", "customer_name", "email"], models)
    else:
        redacted = pii.redact(rv, ["review_text", "customer_name", "email"])
    write_to = write_to or scratch_path(spark, "review-analysis")
    red_path = os.path.join(write_to, "redacted")
    redacted.write.mode("errorifexists").parquet(red_path)
    redacted = spark.read.parquet(red_path)
    # Texts are matched by content, as a review_id can have several.
    keyed = redacted.withColumn("_text_key", F.sha2(F.coalesce("review_text", F.lit("")), 256))
    enriched = tasks.enrich(keyed, "_text_key", "review_text", models).drop("review_text")
    out = keyed.join(enriched, "_text_key", "left").select(
        *redacted.columns,
        *[F.coalesce(F.col(c), tasks.enrich_default(c)).alias(c) for c in ENRICH_COLUMNS],
        consistency_flag(F.col("rating"), F.col("sentiment_label")).alias("_consistency_flag"),
        "_error",
    )
    result_path = os.path.join(write_to, "reviews")
    out.write.mode("errorifexists").parquet(result_path)
    out = spark.read.parquet(result_path)
    tables.load_table(out, "reviews_enriched", "replace", os.path.join(write_to, "table"))
    files.write_table(out, os.path.join(write_to, "reviews.csv"), "csv")
    for c in ["sentiment_label", "category", "detected_language"]:
        files.write_table(relational.value_distribution(out, c), os.path.join(write_to, f"distribution_{c}"), "parquet")
    files.write_table(pii.report(rv, ["review_text", "customer_name", "email"]), os.path.join(write_to, "pii_report"), "parquet")
    return out


def multisource_integration(spark: SparkSession, data_dir: str, models: Models, write_to: str | None = None) -> DataFrame:
    """Sales joined to the catalog; inventory and documents read and reported, mapping and advice as side outputs."""
    rows = cleaned_sales_with_catalog(spark, data_dir)
    write_to = write_to or scratch_path(spark, "integration")
    out_path = os.path.join(write_to, "integrated")
    files.write_table(rows, out_path, "parquet")
    rows = spark.read.parquet(out_path)
    tables.load_table(rows, "sales_integrated", "replace", os.path.join(write_to, "table"))
    inventory = api_inventory_ingest(spark, data_dir).drop("start", "page_no", "record_no")
    mapping, _ = reports.match_schemas(spark, inventory, read_table(spark, data_dir, "transactions"), models)
    files.write_table(mapping, os.path.join(write_to, "schema_mapping"), "parquet")
    files.write_table(reports.transform_advice(spark, rows, "integrated_sales", models), os.path.join(write_to, "advice"), "parquet")
    files.write_table(documents.list_documents(read_table(spark, data_dir, "invoice_scans")), os.path.join(write_to, "documents"), "parquet")
    return rows


_TRIM = "trim({c}, (" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + "))"
_SALES_COLS = ["transaction_id", "date", "customer_id", "product_id", "quantity", "unit_price", "total", "payment_method", "store_location", "salesperson", "notes", "source_file", "received_at"]
_SALES_TEXT = {"transaction_id", "date", "customer_id", "product_id", "payment_method", "store_location", "salesperson", "notes", "source_file"}

MULTISOURCE_INTEGRATION_SQL = (
    "WITH s AS (SELECT "
    + ", ".join((_TRIM.format(c=c) + f" AS {c}") if c in _SALES_TEXT else c for c in _SALES_COLS)
    + " FROM (SELECT DISTINCT * FROM transactions)), "
    + "c AS (SELECT product_id, name, category, description, row_number() OVER (PARTITION BY product_id "
    + "ORDER BY name NULLS FIRST, category NULLS FIRST, description NULLS FIRST) AS rn FROM catalog) "
    + "SELECT s.*, c.name, c.category, c.description FROM s LEFT JOIN c ON s.product_id = c.product_id AND c.rn = 1"
)
