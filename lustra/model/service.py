"""Model clients with the call log and the reply cache that all jobs share.

A job sends its requests with ``Models.ask``, or texts that are answered one by
one with ``Models.ask_items``. Every answered request is a row of one table of
calls, which is both the log (who answered, tokens, cost, time) and the cache
(the reply). Replies are written before anything uses them, so a lost executor
or a repeated action never pays for a request twice.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.functions.text import strip_ws
from lustra.model import calls, parsing
from lustra.model.client import ClientFactory, chain_name
from lustra.session import materialize, path_exists

CALL_COLUMNS = (
    "run string, task string, key string, reply string, provider string, model string, input_tokens bigint, output_tokens bigint, "
    "cost_usd double, latency_ms double, called_at timestamp_ntz, attempts int, cache_hit boolean, _error string"
)
ITEM_COLUMNS = "key string, answer string, answered_at timestamp_ntz"
LOG_COLUMNS = ["run", "task", "key", "provider", "model", "input_tokens", "output_tokens", "cost_usd", "latency_ms", "cache_hit", "called_at"]
#: Rows of one window partition when items are cut into requests.
ITEMS_PER_BUCKET = 10_000


def request_key(chain: str, prompt: Column, system: str, temperature: float, max_tokens: int, images: Column | None = None) -> Column:
    """SHA-256 of everything that a reply depends on."""
    image = F.sha2(images, 256) if images is not None else F.lit("")
    body = F.struct(
        F.lit(chain).alias("chain"), prompt.alias("prompt"), F.lit(system).alias("system"),
        F.lit(float(temperature)).alias("temperature"), F.lit(int(max_tokens)).alias("max_tokens"), image.alias("images"),
    )
    return F.sha2(F.to_json(body), 256)


def pack(items: DataFrame, size: int = 10, max_chars: int = 100_000) -> DataFrame:
    """Requests of up to ``size`` items (``id``, ``text``) and ``max_chars`` characters: ``batch_id`` and ``items``.

    Items are dealt into buckets by a hash of their id and cut in the order of
    the ids, so requests don't depend on partitions. A text longer than half of
    ``max_chars`` has a request of its own and is sent whole.
    """
    half = max_chars // 2
    buckets = max(1, math.ceil(items.count() / ITEMS_PER_BUCKET))
    long = F.length("text") > half
    dealt = items.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"), F.when(long, F.col("id")).alias("own"))
    order = Window.partitionBy("bucket", "own").orderBy("id")
    before = F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("text")
    parts = dealt.withColumn("part", F.floor(before / half))
    place = F.row_number().over(Window.partitionBy("bucket", "own", "part").orderBy("id")) - 1
    parts = parts.withColumn("cut", F.floor(place / size))
    grouped = parts.groupBy("bucket", "own", "part", "cut").agg(F.array_sort(F.collect_list(F.struct("id", "text"))).alias("items"))
    return grouped.select(F.concat_ws("-", "bucket", "own", "part", "cut").alias("batch_id"), "items")


@dataclass(frozen=True)
class Models:
    """An ordered chain of model clients, and the shared folder of their call log and reply cache.

    ``run`` names the job's run in the log. A run that is retried under the
    same name takes the replies it has already paid for from the cache and
    logs no request a second time.
    """

    clients: ClientFactory
    folder: str
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _table(self, spark: SparkSession, name: str, columns: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        if not path_exists(spark, path):
            return spark.createDataFrame([], columns)
        kept = [c.split()[0] for c in columns.split(", ")]
        return spark.read.schema(columns + ", part string").parquet(path).select(*kept)

    def _append(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows as a new part of a table; the part, read back."""
        path = os.path.join(self.folder, name, f"part={uuid.uuid4().hex}")
        rows.write.mode("errorifexists").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def calls(self, spark: SparkSession) -> DataFrame:
        """Every request that was answered or failed, with replies."""
        return self._table(spark, "calls", CALL_COLUMNS)

    def log(self, spark: SparkSession) -> DataFrame:
        """One row per run, task and answered request; those answered from the cache cost nothing."""
        return self.calls(spark).where("_error is null").select(*LOG_COLUMNS)

    def cache(self, spark: SparkSession) -> DataFrame:
        """The newest reply to each request that was ever answered."""
        paid = self.calls(spark).where("_error is null and not cache_hit and reply is not null")
        newest = paid.groupBy("key").agg(F.max_by(F.struct("reply", "provider", "model", "input_tokens", "output_tokens", "called_at"), F.struct("called_at", "reply")).alias("r"))
        return newest.select("key", "r.*")

    def _log_hits(self, hits: DataFrame, task: str) -> None:
        """Log requests answered from the cache, but for those that this run has logged already."""
        spark = hits.sparkSession
        logged = self.calls(spark).where((F.col("run") == self.run) & (F.col("task") == task) & F.col("_error").isNull()).select("key")
        rows = hits.join(logged, "key", "left_anti").select(
            F.lit(self.run).alias("run"), F.lit(task).alias("task"), "key", F.lit(None).cast("string").alias("reply"), "provider", "model", "input_tokens", "output_tokens",
            F.lit(0.0).alias("cost_usd"), F.lit(0.0).alias("latency_ms"), F.expr("cast(current_timestamp() as timestamp_ntz)").alias("called_at"), F.lit(0).alias("attempts"),
            F.lit(True).alias("cache_hit"), F.lit(None).cast("string").alias("_error"),
        )
        if not rows.isEmpty():
            self._append(rows, "calls")

    def ask(
        self, requests: DataFrame, keep: list[str], task: str, *, prompt: str = "prompt", system: str = "", temperature: float = 0.0, max_tokens: int = 4096,
        images: str | None = None, media_types: str | None = None, validate: Callable[[str], bool] | None = None, cached: bool = True, threads: int = 4,
    ) -> DataFrame:
        """The ``keep`` columns of every request with its reply, who gave it, tokens, ``cache_hit`` and ``_error``.

        Equal requests are sent once. With ``cached``, requests that were ever
        answered aren't sent again.
        """
        spark = requests.sparkSession
        image = F.col(images) if images else None
        keyed = requests.withColumn("key", request_key(chain_name(self.clients()), F.col(prompt), system, temperature, max_tokens, image))
        asked = materialize(keyed.select("key", *keep), "model-requests")
        source = keyed.select("key", prompt, *([images, media_types] if images else [])).dropDuplicates(["key"])
        hits = None
        if cached:
            wanted = asked.select("key").distinct()
            hits = materialize(self.cache(spark).join(wanted, "key", "left_semi"), "model-hits")
            source = source.join(hits.select("key"), "key", "left_anti")
            self._log_hits(hits, task)
        # Requests are small but slow to answer: dealt out by size, most would wait in one task.
        source = source.repartition(spark.sparkContext.defaultParallelism, "key")
        made = calls.complete(source, self.clients, ["key"], prompt, system, temperature, max_tokens, images, media_types, validate, threads)
        rows = made.withColumns({"run": F.lit(self.run), "task": F.lit(task), "cache_hit": F.lit(False)})
        new = self._append(rows.select(*[c.split()[0] for c in CALL_COLUMNS.split(", ")]), "calls").drop("run", "task")
        if hits is not None:
            new = new.unionByName(hits.withColumn("cache_hit", F.lit(True)), allowMissingColumns=True)
        return asked.join(new, "key")

    def ask_items(self, items: DataFrame, task: str, request: Callable[[Column], Column], options: str = "", size: int = 10, max_chars: int = 100_000) -> DataFrame:
        """Answers to single texts that are sent several to a request: ``text``, ``answer`` (JSON) and ``_error``.

        ``items`` has a column ``text``; blank ones are left out, equal ones are
        sent once. ``request`` builds the prompt from an array of items (``id``,
        ``text``); ``options`` is what else the answers depend on. The model
        echoes the id in each of its results. An answer is kept for its text,
        whatever else was in the request, so one new text makes one call.
        A text that the model passed over has no answer and no error.
        """
        spark = items.sparkSession
        about = F.to_json(F.struct(F.lit(chain_name(self.clients())).alias("chain"), F.lit(task).alias("task"), F.lit(options).alias("options"), F.col("text").alias("text")))
        shown = strip_ws(F.col("text"))
        wanted = materialize(items.where(shown.isNotNull() & (shown != "")).select("text").distinct().select("text", F.sha2(about, 256).alias("key")), "model-items")
        known = self._table(spark, "items", ITEM_COLUMNS).join(wanted.select("key"), "key", "left_semi")
        known = materialize(known.groupBy("key").agg(F.max_by("answer", F.struct("answered_at", "answer")).alias("answer")), "model-hits")
        nothing, none = F.lit(0).cast("bigint"), F.lit(None).cast("string")
        self._log_hits(known.select("key", none.alias("provider"), none.alias("model"), nothing.alias("input_tokens"), nothing.alias("output_tokens")), task)
        batches = pack(wanted.join(known, "key", "left_anti").select(F.col("key").alias("id"), "text"), size, max_chars)
        sent = batches.select("batch_id", F.col("items.id").alias("ids"), request(F.col("items")).alias("prompt"))
        replies = self.ask(sent, ["batch_id", "ids"], task)
        results = replies.where("_error is null").select("batch_id", F.explode(parsing.result_items(parsing.reply_json(F.col("reply")))).alias("r"))
        results = results.select("batch_id", F.try_variant_get("r", "$.id", "string").alias("key"), F.to_json("r").alias("answer"))
        members = replies.select("batch_id", F.explode("ids").alias("key"), "_error")
        answers = members.join(results.groupBy("batch_id", "key").agg(F.min("answer").alias("answer")), ["batch_id", "key"], "left").select("key", "answer", "_error")
        answers = materialize(answers, "model-answers")
        self._append(answers.where("answer is not null").select("key", "answer", F.expr("cast(current_timestamp() as timestamp_ntz)").alias("answered_at")), "items")
        return wanted.join(known.withColumn("_error", none).unionByName(answers), "key").select("text", "answer", "_error")
