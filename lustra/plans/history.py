"""The history of sales that are delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Of the rows of a sale received at one time, one counts.
VERSION_KEY = ["transaction_id", "received_at"]


def version_order(sales: DataFrame) -> list[str]:
    """Columns that decide which of the rows received at one time counts."""
    return ["source_file", *(c for c in sales.columns if c not in [*VERSION_KEY, "source_file"])]


def sales_versions(sales: DataFrame) -> DataFrame:
    """One row per version of each sale, with the time from and up to which it is valid.

    ``sales`` has one row per sale and time of receipt. A row that only repeats
    the one before it starts no version; the newest version has no end.
    """
    by_time = Window.partitionBy("transaction_id").orderBy("received_at")
    facts = [c for c in sales.columns if c not in [*VERSION_KEY, "source_file"]]
    row = F.struct(*facts)
    changed = sales.withColumn("_before", F.lag(row).over(by_time)).where(F.col("_before").isNull() | ~row.eqNullSafe(F.col("_before")))
    return changed.select(
        "transaction_id", F.row_number().over(by_time).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_time).alias("valid_to"), *facts, "source_file",
    )
