"""Reports over cleared sales: revenue by month, and what each product sells and how it is rated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import parse_date, parse_decimal, quote, strip_ws
from lustra.operators.relational import one_per_key, sized_broadcast
from lustra.plans.sales_validation import validate_sales
from lustra.session import materialize, scratch_path
from lustra.sinks.tables import load_table
from lustra.sources.tables import read_table


def last_received(sales: DataFrame, *within: str) -> DataFrame:
    """One row per transaction_id (and value of ``within``): the last received, of the greatest file; ties go to the greatest other values."""
    first = ["received_at", "source_file"]
    keys = ["transaction_id", *within]
    order = first + [c for c in sales.columns if c not in (*keys, *first)]
    picked = sales.groupBy(*keys).agg(F.max(F.struct(*[F.col(quote(c)) for c in order])).alias("_row"))
    return picked.select(*keys, "_row.*")


def with_reason(sales: DataFrame) -> DataFrame:
    """Each row with its ``day``, and the ``reason`` why it can't be used, null if it can."""
    reason = (
        F.when(F.col("_validation_failed"), "fails validation")
        .when(F.col("day").isNull(), "date cannot be read")
        .when(F.col("total").isNull(), "has no total")
    )
    return validate_sales(sales).rows.withColumn("day", parse_date("date")).withColumn("reason", reason).drop("_validation_failed")


def judge_sales(sales: DataFrame) -> DataFrame:
    """The last received row of each transaction, its ``day``, and the ``reason`` why it can't be used, null if it can."""
    return with_reason(last_received(sales))


def revenue_by_month(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Transactions, units and revenue per month, store and category; case and padding of stores don't matter."""
    categories = catalog.where("product_id is not null").groupBy("product_id").agg(F.min("category").alias("category"))
    return (
        accepted.join(sized_broadcast(categories), "product_id", "left")
        .groupBy(F.trunc("day", "month").alias("month"), F.upper(strip_ws("store_location")).alias("store_location"), "category")
        .agg(F.count("*").alias("transactions"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue"))
    )


def score_products(catalog: DataFrame, accepted: DataFrame, reviews: DataFrame) -> DataFrame:
    """Accepted sales and distinct reviews of every product in the catalog."""
    sold = accepted.groupBy("product_id").agg(F.count("*").alias("transactions"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue"))
    row = F.sha2(F.to_json(F.struct(*[F.col(quote(c)) for c in reviews.columns]), {"ignoreNullFields": "false"}), 256)
    rating = parse_decimal(strip_ws("rating"))
    rated = reviews.select("product_id", rating.alias("_rating"), row.alias("_row")).distinct().groupBy("product_id").agg(
        F.count("*").alias("reviews"), F.count("_rating").alias("rated_reviews"), F.avg("_rating").alias("mean_rating")
    )
    products = one_per_key(catalog, "product_id", ["name", "category"])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("transactions", "units")]
    return products.join(sold, "product_id", "left").join(rated, "product_id", "left").select(
        "product_id", "name", "category", *counts, F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"), F.coalesce("rated_reviews", F.lit(0)).alias("rated_reviews"), "mean_rating",
    )


def monthly_sales(spark: SparkSession, data_dir: str, write_to: str | None = None) -> DataFrame:
    """Monthly revenue per store and category, also as catalog table ``monthly_sales``.

    Transactions that can't be used are written to the folder ``set_aside``, each with its reason.
    """
    write_to = write_to or scratch_path(spark, "monthly-sales")
    judged = materialize(judge_sales(read_table(spark, data_dir, "transactions")), "judged-sales")
    judged.where("reason is not null").write.parquet(os.path.join(write_to, "set_aside"))
    report = materialize(revenue_by_month(judged.where("reason is null"), read_table(spark, data_dir, "catalog")), "monthly-revenue")
    load_table(report, "monthly_sales", "replace", os.path.join(write_to, "table"))
    return report


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product of the catalog sells and how buyers rate it."""
    accepted = judge_sales(read_table(spark, data_dir, "transactions")).where("reason is null")
    return score_products(read_table(spark, data_dir, "catalog"), accepted, read_table(spark, data_dir, "reviews"))
