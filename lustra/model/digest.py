"""One summary for many texts, however many and however long they are.

A model reads the texts of a subject in requests of bounded size. Where one
request can't hold them all, it then summarises the summaries, until each
subject has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lustra.functions.text import quote, strip_ws
from lustra.model.service import Models
from lustra.model.tasks import task_prompt
from lustra.operators.relational import sized_broadcast
from lustra.session import materialize

READ_INSTRUCTIONS = "Summarise what these customer reviews of one product say, in at most three sentences. Reply with the summary alone."
JOIN_INSTRUCTIONS = "These are summaries of parts of one product's reviews. Join them into one of at most three sentences. Reply with the summary alone."
#: Requests' worth of text that one task cuts into requests; a subject with more is dealt to several tasks.
REQUESTS_PER_SLICE = 1000
#: Summaries that are joined by one request, on average.
JOINED = 10


def _prompt(instructions: str, texts: Column) -> Column:
    return task_prompt("digest", instructions, F.struct(texts.alias("texts")))


def text_requests(texts: DataFrame, sizes: DataFrame, max_chars: int) -> DataFrame:
    """The distinct ``text`` of each ``subject`` dealt to requests of ``max_chars`` characters or less.

    A longer text is cut into several pieces, any other stays whole. ``sizes``
    has the total of ``characters`` of each subject; if one request can hold
    them, it has one. Gives ``subject``, ``part``, ``texts`` and ``chars``.
    """
    pieces = F.when(F.length("text") > max_chars, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chars}}}"), F.lit(0))).otherwise(F.array("text"))
    cut = texts.select("subject", F.sha2("text", 256).alias("id"), F.posexplode(pieces).alias("no", "piece")).join(sized_broadcast(sizes), "subject")
    half, length, fits = max_chars // 2, F.length("piece"), F.col("characters") <= max_chars
    slices = F.ceil(F.col("characters") / (max_chars * REQUESTS_PER_SLICE))
    cut = cut.select(
        "subject", "id", "no", "piece", fits.alias("fits"), F.pmod(F.xxhash64("id"), slices).alias("slice"),
        # A piece of more than half a request has one of its own.
        F.when(~fits & (length > half), F.concat_ws("-", "id", "no")).alias("own"),
    )
    # The others start within one half of a request and end before the next half does.
    so_far = Window.partitionBy("subject", "slice", "own").orderBy("id", "no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.when(F.col("fits"), 0).otherwise(F.floor((F.sum(length).over(so_far) - length) / half))
    requests = cut.withColumn("place", place).groupBy("subject", "slice", "own", "place").agg(
        F.array_sort(F.collect_list(F.struct("id", "no", "piece"))).alias("pieces"), F.sum(length).cast("int").alias("chars")
    )
    return requests.select("subject", F.concat_ws("-", "slice", "place", "own").alias("part"), F.col("pieces.piece").alias("texts"), "chars")


def _summaries(requests: DataFrame, models: Models, instructions: str) -> DataFrame:
    asked = requests.select("subject", "part", _prompt(instructions, F.col("texts")).alias("prompt"))
    return models.ask(asked, ["subject", "part"], "digest").select("subject", "part", strip_ws("reply").alias("summary"), "_error")


def digest(df: DataFrame, subject: str, text: str, models: Models, max_chars: int = 8000) -> DataFrame:
    """For each subject its number of texts and characters, the requests that carried them, and one ``summary``.

    Equal texts of a subject count once; null subjects and blank texts are left
    out. If a request gets no reply, the summary is empty and ``_error`` says why.
    """
    shown = strip_ws(F.col(quote(text)))
    texts = df.where(F.col(quote(subject)).isNotNull() & (shown != "")).select(F.col(quote(subject)).alias("subject"), F.col(quote(text)).alias("text")).distinct()
    texts = materialize(texts, "digest-texts")
    sizes = materialize(texts.groupBy("subject").agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("characters")), "digest-sizes")
    requests = materialize(text_requests(texts, sizes, max_chars), "digest-requests")
    sent = requests.groupBy("subject").agg(F.count("*").alias("requests"), F.max("chars").alias("largest_request"))
    parts = materialize(_summaries(requests, models, READ_INSTRUCTIONS), "digest-parts")
    while True:
        open_ones = parts.groupBy("subject").agg(F.count("*").alias("n"), F.min("_error").alias("failed")).where("n > 1 and failed is null").select("subject", "n")
        open_ones = materialize(open_ones, "digest-open")
        if open_ones.isEmpty():
            break
        # Fewer groups than parts, so this ends; no group depends on the order of rows.
        group = F.pmod(F.xxhash64("part"), F.ceil(F.col("n") / JOINED)).cast("string")
        joined = parts.join(open_ones, "subject").groupBy("subject", group.alias("group")).agg(F.array_sort(F.collect_list(F.struct("part", "summary"))).alias("all"))
        joined = joined.select("subject", F.col("group").alias("part"), F.col("all.summary").alias("texts"))
        parts = materialize(parts.join(open_ones, "subject", "left_anti").unionByName(_summaries(joined, models, JOIN_INSTRUCTIONS)), "digest-parts")
    last = parts.groupBy("subject").agg(F.min("_error").alias("_error"), F.max("summary").alias("summary"))
    summary = F.when(F.col("_error").isNull(), F.coalesce("summary", F.lit(""))).otherwise("").alias("summary")
    return sizes.join(sent, "subject").join(last, "subject").select(F.col("subject").alias(subject), "texts", "characters", "requests", "largest_request", summary, "_error")
