"""Scanned documents: discovery from a folder, media typing from leading bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading-byte signatures, as upper-case hex, of the media types recognised.
MEDIA_SIGNATURES = [
    ("image/png", "^89504E470D0A1A0A"),
    ("image/jpeg", "^FFD8FF"),
    ("image/gif", "^474946383[79]61"),  # GIF87a or GIF89a
    ("image/webp", "^52494646.{8}57454250"),  # RIFF, 4 size bytes, WEBP
    ("application/pdf", "^255044462D"),  # %PDF-
]
UNKNOWN_MEDIA = "application/octet-stream"
# Suffixes the image intake picks up.
IMAGE_SUFFIXES = (".png", ".jpg")


def media_type(content: Column) -> Column:
    """Media type from the first 12 bytes; the file name is not consulted."""
    head = F.hex(F.substring(content, 1, 12))
    out = None
    for mt, pat in MEDIA_SIGNATURES:
        out = F.when(head.rlike(pat), F.lit(mt)) if out is None else out.when(head.rlike(pat), F.lit(mt))
    return out.otherwise(F.lit(UNKNOWN_MEDIA))


def is_image_path(path: Column) -> Column:
    low = F.lower(path)
    cond = F.lit(False)
    for s in IMAGE_SUFFIXES:
        cond = cond | low.endswith(s)
    return cond


def list_documents(files: DataFrame, key: str = "scan_id", path: str = "path", content: str = "content") -> DataFrame:
    """One row per file: key, path, size_bytes, media_type, is_image. Bytes are not carried on."""
    return files.select(
        F.col(key), F.col(path).alias("path"), F.length(F.col(content)).cast("long").alias("size_bytes"),
        media_type(F.col(content)).alias("media_type"), is_image_path(F.col(path)).alias("is_image"),
    )


def read_document_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files of a folder as rows (path, modificationTime, length, content), optionally filtered by glob."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)
