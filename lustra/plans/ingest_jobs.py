"""Ingest jobs: uploaded files into typed sales rows, and stacking sources by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.operators import relational
from lustra.sources import uploads
from lustra.sources.tables import read_table

UPLOAD_COLUMNS = ["file_id", "line_no", *uploads.SALES_UPLOAD_COLUMNS]


def parsed_uploads(spark: SparkSession, data_dir: str) -> uploads.ParsedUploads:
    return uploads.parse_upload_lines(read_table(spark, data_dir, "upload_lines"))


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable line of every uploaded CSV, TSV and NDJSON file as a typed sales row."""
    return parsed_uploads(spark, data_dir).rows.select(*UPLOAD_COLUMNS)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that could not be read, and surplus fields of ragged lines, with the reason."""
    return parsed_uploads(spark, data_dir).quarantine


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows from the sales table and from the uploaded files, stacked by column name."""
    tx = read_table(spark, data_dir, "transactions")
    up = upload_ingest(spark, data_dir)
    out = relational.union_by_name([tx, up])
    return out.select(*tx.columns, "file_id", "line_no")
