"""Structured Streaming versions of the ingest and audit jobs.

Every job reads a folder that new Parquet files land in, keeps its progress
in a checkpoint folder (on shared storage), and can be stopped and restarted
at any point: the file source records which files were taken, and each
micro-batch writes its output under a folder named by its batch id with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it. Triggers default to ``availableNow`` (process what
has landed, then stop), which suits scheduled runs; pass
``processingTime`` for a long-running query.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.model import tasks
from lustra.model.service import Models
from lustra.operators import clean, pii
from lustra.operators import validate as v
from lustra.session import list_folder, materialize
from lustra.sinks import upserts
from lustra.sources import api, uploads


def _run(query_builder, trigger: dict | None) -> None:
    writer = query_builder
    trig = trigger or {"availableNow": True}
    q = writer.trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()


def _batch_writer(target: str, transform: Callable[[DataFrame], DataFrame], extra: Callable[[DataFrame, int], None] | None = None):
    """A foreachBatch function writing each batch's rows to ``target/batch=<id>`` (replayed batches overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        if extra is not None:
            extra(batch, batch_id)

    return write


def read_stream_output(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a batch-folder target (the batch column dropped)."""
    return spark.read.option("basePath", target).parquet(os.path.join(target, "batch=*")).drop("batch")


def upload_stream(
    spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
    files_per_batch: int = 8, trigger: dict | None = None,
) -> None:
    """Parse newly landed upload-line files (whole files per landed Parquet file) into typed rows."""
    schema = "file_id long, path string, line_no int, line string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def both(batch: DataFrame, batch_id: int) -> None:
        parsed = uploads.parse_upload_lines(batch)
        parsed.rows.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        parsed.quarantine.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    _run(stream.writeStream.foreachBatch(both).option("checkpointLocation", checkpoint), trigger)


SALES_SCHEMA = (
    "transaction_id string, date string, customer_id string, product_id string, quantity bigint, unit_price double, "
    "total double, payment_method string, store_location string, salesperson string, notes string, source_file string, "
    "received_at timestamp_ntz"
)


def sales_audit_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 4, trigger: dict | None = None) -> None:
    """Audit sales rows as they arrive: drop exact repeats, strip, flag.

    Repeats are found however late they come: equal rows were received on the
    same day, so a batch is compared with the rows of its own days in
    ``target``, which is parted by day. No row is too late, and no state grows.
    """
    stream = spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def add(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none"))
        rows = batch.distinct().withColumns({"_row_key": F.sha2(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}), 256), "_day": day})
        days = [r["_day"] for r in rows.select("_day").distinct().collect()]
        names = [n for n in list_folder(spark, target) if n.startswith("batch=") and int(n.removeprefix("batch=")) < batch_id]
        if names:
            before = spark.read.option("basePath", target).schema("_row_key string, batch int, _day string").parquet(*[os.path.join(target, n) for n in names])
            rows = rows.join(before.where(F.col("_day").isin(days)).select("_row_key"), "_row_key", "left_anti")
        audited = v.validate(clean.trim_strings(rows), not_null=["transaction_id", "date", "quantity"], ranges={"quantity": (0, 10000), "unit_price": (0, 100000)}).rows
        audited.write.mode("overwrite").partitionBy("_day").parquet(os.path.join(target, f"batch={batch_id}"))

    _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)


def audited_sales(spark: SparkSession, target: str) -> DataFrame:
    """The rows that ``sales_audit_stream`` has written."""
    return read_stream_output(spark, target).drop("_row_key", "_day")


REVIEW_SCHEMA = (
    "review_id string, product_id string, customer_name string, email string, rating string, review_text string, "
    "date string, language string"
)
REDACT_COLUMNS = ["review_text", "customer_name", "email"]


def pii_redact_stream(
    spark: SparkSession, landing: str, target: str, report: str, checkpoint: str,
    files_per_batch: int = 4, trigger: dict | None = None,
) -> None:
    """Redact personal data in newly landed review exports; count matches per batch."""
    stream = spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def counts(batch: DataFrame, batch_id: int) -> None:
        pii.report(batch, REDACT_COLUMNS).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(report, f"batch={batch_id}")
        )

    writer = _batch_writer(target, lambda b: pii.redact(b, REDACT_COLUMNS), counts)
    _run(stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), trigger)


CALL_SCHEMA = (
    "call_id long, provider string, model string, task string, request_key string, input_tokens long, output_tokens long, "
    "cost_usd double, latency_ms double, cache_hit boolean, error string, called_at timestamp_ntz"
)


def usage_rollup_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 4, trigger: dict | None = None,
) -> None:
    """Keep the per-provider usage roll-up current; aggregation state lives in the checkpoint."""
    stream = spark.readStream.schema(CALL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    per = stream.filter(F.col("error").isNull()).groupBy("provider").agg(
        F.count("*").alias("calls"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        F.sum("latency_ms").alias("latency_sum"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    _run(per.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint), trigger)


def latest_usage(spark: SparkSession, target: str) -> DataFrame:
    """The roll-up of the newest committed batch, with the '*' total row."""
    batches = [int(p.split("=")[1]) for p in list_folder(spark, target) if p.startswith("batch=") and _complete(spark, os.path.join(target, p))]
    if not batches:
        per = spark.createDataFrame([], "provider string, calls long, input_tokens long, output_tokens long, cost_usd double, latency_sum double")
    else:
        per = spark.read.parquet(os.path.join(target, f"batch={max(batches)}"))
    calls_like = per.select(
        "provider", "calls", "input_tokens", "output_tokens", "cost_usd", "latency_sum",
    )
    total = calls_like.agg(
        F.lit("*").alias("provider"),
        F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("calls"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        F.coalesce(F.sum("latency_sum"), F.lit(0.0)).alias("latency_sum"),
    )
    both = calls_like.unionByName(total)
    return both.select(
        "provider", "calls", "input_tokens", "output_tokens", "cost_usd",
        F.when(F.col("calls") > 0, F.col("latency_sum") / F.col("calls")).otherwise(F.lit(0.0)).alias("avg_latency_ms"),
    )


PAGE_SCHEMA = "fetch_id long, endpoint string, page int, fetched_at timestamp_ntz, status int, body string"


def inventory_stream(
    spark: SparkSession, landing: str, pages_store: str, target: str, quarantine: str, checkpoint: str,
    files_per_batch: int = 4, trigger: dict | None = None,
) -> None:
    """Ingest API pages as they are fetched; emit records as chains reach them.

    State per batch: the store of parsed usable pages (each endpoint once) and
    the open chain ends (start, page_no, next URL not yet fetched). A batch
    parses only its own pages, appends the endpoints not stored yet, starts the
    chains whose first page arrived, and extends the open ends plus the new
    chains through the store with at most ten joins. A page that arrives
    before the page linking to it waits in the store until the chain reaches
    it; nothing is emitted twice.
    """
    stream = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    state_root = os.path.join(pages_store, "_open")

    def prior(root: str, batch_id: int) -> list[str]:
        return [os.path.join(root, b) for b in list_folder(spark, root)
                if b.startswith("batch=") and int(b.split("=")[1]) < batch_id and _complete(spark, os.path.join(root, b))]

    def step(batch: DataFrame, batch_id: int) -> None:
        usable, bad = api.parse_pages(batch)
        stored = prior(pages_store, batch_id)
        fresh = usable
        if stored:
            fresh = usable.join(spark.read.parquet(*stored).select("endpoint"), "endpoint", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(pages_store, f"batch={batch_id}"))
        fresh = spark.read.parquet(os.path.join(pages_store, f"batch={batch_id}"))
        store = spark.read.parquet(*stored, os.path.join(pages_store, f"batch={batch_id}"))
        first = fresh.filter(F.col("page") == 1).select(F.col("endpoint").alias("start"), F.lit(1).alias("page_no"), "records", "next")
        open_before = prior(state_root, batch_id)
        ends = first.select("start", "page_no", "next")
        if open_before:
            ends = spark.read.parquet(max(open_before, key=lambda p: int(p.rsplit("=", 1)[1]))).unionByName(ends)
        reached, still_open = api.extend_chains(ends, store)
        api.typed_records(first.unionByName(reached)).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        still_open.write.mode("overwrite").parquet(os.path.join(state_root, f"batch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger)


def _complete(spark: SparkSession, path: str) -> bool:
    return "_SUCCESS" in list_folder(spark, path)


ENRICHED_AT = ["enriched_at"]


def enrich_upsert(
    reviews: DataFrame, target: str, models: Models, key: str = "review_id", text: str = "review_text", operations: list[str] | None = None
) -> DataFrame:
    """Bring the table of enriched reviews up to date; the current rows.

    The table keeps each text that was enriched. A key whose text is already
    there is skipped, a changed text replaces its row. With nothing new, no
    request is made and nothing is written. Of several texts of one key the
    smallest counts.
    """
    spark = reviews.sparkSession
    todo = reviews.groupBy(key).agg(F.min(text).alias(text))
    if upserts.exists(spark, target):
        done = upserts.current(spark, target, [key], ENRICHED_AT).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        todo = todo.join(done, F.col(key).eqNullSafe(F.col("_key")) & F.col(text).eqNullSafe(F.col("_text")), "left_anti")
    todo = materialize(todo, "to-enrich")
    if not todo.isEmpty():
        enriched = tasks.enrich(todo, key, text, models, operations)
        upserts.merge(target, enriched.withColumn("enriched_at", F.expr("cast(current_timestamp() as timestamp_ntz)")), [key], ENRICHED_AT)
    return upserts.current(spark, target, [key], ENRICHED_AT).drop(text, "enriched_at")
