"""Model-backed jobs over reviews, scans, sales findings and table profiles.

Every job takes the ``Models`` that it may ask: the clients, and the folder of
the call log and reply cache that the jobs share.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import strip_ws
from lustra.model import tasks
from lustra.model.digest import digest
from lustra.model.service import LOG_COLUMNS, Models, pack
from lustra.operators import invoices
from lustra.session import scratch_path
from lustra.sources.documents import is_image_path, media_type
from lustra.sources.tables import read_table

COMPLETION_INSTRUCTIONS = "Summarise the customer review in one line and name its tone."


def review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text request per distinct review_id whose stripped text is non-empty."""
    base = tasks.one_text_each(read_table(spark, data_dir, "reviews"), "review_id", "review_text")
    return base.select("review_id", tasks.task_prompt("text", COMPLETION_INSTRUCTIONS, F.struct(F.col("review_text").alias("text"))).alias("prompt"))


def completion_fallback(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """One reply per review request from the first client in the chain that answers."""
    out = models.ask(review_requests(spark, data_dir), ["review_id"], "text")
    return out.select("review_id", "reply", "provider", "model", "input_tokens", "output_tokens", "_error")


def structured_completion(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Sentiment records that validate against (label, score), trying the next client on invalid replies."""
    return tasks.structured_sentiment(read_table(spark, data_dir, "reviews"), "review_id", "review_text", models)


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = read_table(spark, data_dir, "invoice_scans")
    return scans.filter(is_image_path(F.col("path"))).withColumn("media_type", media_type(F.col("content")))


def vision_completion(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """One vision request per PNG/JPG scan, answered only by clients that accept images."""
    out = tasks.vision_replies(image_files(spark, data_dir), "scan_id", "content", "media_type", models, validate=None)
    return out.select("scan_id", "reply", "provider", "input_tokens", "output_tokens", "_error")


def reply_cache_merge(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """The reply cache after answering every review request, calling only for missing keys."""
    models.ask(review_requests(spark, data_dir), ["review_id"], "text")
    return models.cache(spark).select("key", F.col("reply").alias("response"), "input_tokens", "output_tokens", F.col("called_at").alias("created_at"))


def model_call_log(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """What it costs to ask about every review text, and to ask again: the call log of two runs.

    The second run is answered from the cache, so it costs nothing.
    """
    texts = read_table(spark, data_dir, "reviews").select("review_text").distinct()
    shown = strip_ws(F.col("review_text"))
    texts = texts.where(shown.isNotNull() & (shown != "")).select(F.sha2("review_text", 256).alias("text_hash"), F.col("review_text").alias("prompt"))
    runs = []
    for run in (1, 2):
        asked = replace(models, run=f"{models.run}-{run}")
        keys = asked.ask(texts, ["text_hash"], "review_text", system=COMPLETION_INSTRUCTIONS).select("key", "text_hash")
        runs.append(asked.log(spark).where(F.col("run") == asked.run).drop("run").join(keys, "key").select(F.lit(run).alias("run"), "text_hash", *LOG_COLUMNS[3:]))
    return runs[0].union(runs[1])


def reply_parsing(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Enrichment replies parsed into typed fields, one row per item the model returned."""
    reviews = tasks.one_text_each(read_table(spark, data_dir, "reviews"), "review_id", "review_text")
    batches = pack(reviews.select(F.col("review_id").alias("id"), F.col("review_text").alias("text")))
    requests = batches.select("batch_id", tasks.enrich_prompt(tasks.ALL_OPERATIONS, "auto")(F.col("items")).alias("prompt"))
    return tasks.parse_enrichment(models.ask(requests, ["batch_id"], "enrich")).withColumnRenamed("id", "review_id")


def _enrich(spark: SparkSession, data_dir: str, operations: list[str], models: Models) -> DataFrame:
    """One row per review: of several texts of one review, the smallest counts."""
    reviews = read_table(spark, data_dir, "reviews").groupBy("review_id").agg(F.min("review_text").alias("review_text"))
    return tasks.enrich(reviews, "review_id", "review_text", models, operations).drop("review_text")


def review_enrichment(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Sentiment, entities, topic and language of every text of every review."""
    return tasks.enrich(read_table(spark, data_dir, "reviews"), "review_id", "review_text", models)


def review_sentiment(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Sentiment label and score of every review."""
    return _enrich(spark, data_dir, ["sentiment"], models)


def review_entities(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Named entities of every review."""
    return _enrich(spark, data_dir, ["entities"], models)


def review_topics(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Free-text topic of every review."""
    return _enrich(spark, data_dir, ["category"], models)


def review_language(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Two-letter language code of every review."""
    return _enrich(spark, data_dir, ["language"], models)


def review_summary(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """One-sentence summary of every review."""
    return _enrich(spark, data_dir, ["summary"], models)


def review_digest(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """One short summary of all reviews of each product."""
    return digest(read_table(spark, data_dir, "reviews"), "product_id", "review_text", models)


def contextual_pii(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Personal data the fixed patterns miss (names, addresses), found by a model over whole cells."""
    found, unread = tasks.contextual_pii(read_table(spark, data_dir, "reviews"), "review_id", ["review_text", "customer_name"], models)
    unread.write.mode("errorifexists").parquet(scratch_path(spark, "pii-errors"))
    return found


def consistency_flag(rating: F.Column, label: F.Column) -> F.Column:
    """'inconsistent' when a numeric rating >= 4 meets negative sentiment or <= 2 meets positive."""
    r = parsing_rating(rating)
    bad = ((r >= 4) & (label == "negative")) | ((r <= 2) & (label == "positive"))
    return F.when(F.coalesce(bad, F.lit(False)), F.lit("inconsistent")).otherwise(F.lit("consistent"))


def parsing_rating(rating: F.Column) -> F.Column:
    from lustra.functions.text import parse_decimal

    return parse_decimal(strip_ws(rating))


def rating_sentiment_check(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """Reviews whose star rating contradicts the sentiment of their text."""
    rv = read_table(spark, data_dir, "reviews")
    labels = review_sentiment(spark, data_dir, models).select("review_id", "sentiment_label")
    return rv.join(labels, "review_id", "left").select(
        "review_id", "rating", "sentiment_label", consistency_flag(F.col("rating"), F.col("sentiment_label")).alias("flag")
    )


def image_extraction(spark: SparkSession, data_dir: str, models: Models) -> DataFrame:
    """A structured invoice record per PNG/JPG scan, or an error row."""
    replies = tasks.vision_replies(image_files(spark, data_dir), "scan_id", "content", "media_type", models)
    rec = tasks.invoice_records_from_replies(replies, "scan_id")
    paths = read_table(spark, data_dir, "invoice_scans").select("scan_id", F.col("path").alias("_source_file"))
    return rec.join(paths, "scan_id").select("scan_id", "_source_file", *invoices.INVOICE_FIELDS, "_error")


def pdf_extraction(spark: SparkSession, data_dir: str, models: Models | None) -> DataFrame:
    """An invoice record per PDF scan, sent whole as one page."""
    scans = read_table(spark, data_dir, "invoice_scans")
    pdfs = scans.filter(F.lower("path").endswith(".pdf")).withColumn("media_type", F.lit("application/pdf"))
    if models is None:
        # Without a model only the file facts are known.
        none = F.lit(None)
        return pdfs.select(
            "scan_id", F.lit(1).alias("_page"), F.length("content").cast("long").alias("size_bytes"),
            none.cast("string").alias("vendor_name"), none.cast("string").alias("invoice_number"),
            none.cast("array<struct<description:string,quantity:double,unit_price:double,total:double>>").alias("line_items"),
            none.cast("double").alias("subtotal"), none.cast("double").alias("tax"), none.cast("double").alias("total"),
            none.cast("string").alias("currency"), none.cast("string").alias("_error"),
        )
    replies = tasks.vision_replies(pdfs, "scan_id", "content", "media_type", models)
    rec = tasks.invoice_records_from_replies(replies, "scan_id")
    sizes = pdfs.select("scan_id", F.length("content").cast("long").alias("size_bytes"))
    return rec.join(sizes, "scan_id").select(
        "scan_id", F.lit(1).alias("_page"), "size_bytes", "vendor_name", "invoice_number", "line_items",
        "subtotal", "tax", "total", "currency", "_error",
    )
