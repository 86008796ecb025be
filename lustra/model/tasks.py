"""Model-backed table operators: enrichment, structured and vision extraction, personal data in context.

Texts go to the model several to a request. Replies are matched back by the id
that the model echoes, never by position, so a short, reordered or malformed
reply only affects its own texts, which then get defaults and ``_error``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote, strip_ws
from lustra.model import parsing
from lustra.model.service import Models
from lustra.operators.invoices import INVOICE_FIELDS, INVOICE_SCHEMA, TEXT_FIELDS, with_defaults

ALL_OPERATIONS = ["sentiment", "entities", "category", "language", "summary"]
DEFAULT_OPERATIONS = ["sentiment", "entities", "category", "language"]
ENTITY_ARRAY = "array<struct<text:string,type:string>>"
# Personal-data kinds a model may report; anything else is 'other'.
PII_KINDS = ["person", "address", "phone", "dob", "financial", "medical", "other"]


def task_prompt(task: str, instructions: str, payload: Column) -> Column:
    """The text of a task request: a task line, instructions and a JSON input block."""
    return F.concat(F.lit(f"TASK: {task}\n{instructions}\nINPUT:\n"), F.to_json(payload))


ENRICH_INSTRUCTIONS = (
    "For each item return an object with its id and the requested fields: sentiment (label positive, negative, "
    "neutral or mixed, and score from -1 to 1), entities (text and type: PERSON, ORG, PRODUCT, LOCATION, DATE, MONEY), "
    "category (a short topic), language (ISO 639-1 code), summary (one sentence). Reply with JSON {\"results\": [...]}."
)


def enrich_prompt(operations: list[str], language: str) -> Callable[[Column], Column]:
    """Builds the prompt of an enrichment request from its items."""
    return lambda items: task_prompt("enrich", ENRICH_INSTRUCTIONS, F.struct(F.lit(operations).alias("operations"), F.lit(language).alias("language_hint"), items.alias("items")))


def enrichment_fields(item: Column) -> dict[str, Column]:
    """Every enrichment field of one result, with its default where the result lacks it."""
    return {
        "sentiment_label": parsing.sentiment_label(item), "sentiment_score": parsing.sentiment_score(item), "entities": parsing.entities(item),
        "category": F.trim(parsing.text_field(item, "$.category")), "detected_language": parsing.language_code(item), "summary": F.trim(parsing.text_field(item, "$.summary")),
    }


def parse_enrichment(replies: DataFrame) -> DataFrame:
    """One row per result in each reply: ``batch_id``, ``id`` and the enrichment fields."""
    items = parsing.result_items(parsing.reply_json(F.col("reply")))
    results = replies.filter(F.col("_error").isNull()).select("batch_id", F.explode(items).alias("r"))
    fields = [c.alias(name) for name, c in enrichment_fields(F.col("r")).items()]
    return results.select("batch_id", F.try_variant_get("r", "$.id", "string").alias("id"), *fields).dropDuplicates(["batch_id", "id"])


ENRICH_DEFAULT_VALUES = {
    "sentiment_label": "unknown",
    "sentiment_score": 0.0,
    "entities": None,
    "category": "",
    "detected_language": "",
    "summary": "",
}


def enrich_default(field: str) -> Column:
    if field == "entities":
        return F.array().cast(ENTITY_ARRAY)
    return F.lit(ENRICH_DEFAULT_VALUES[field])


OPERATION_FIELDS = {
    "sentiment": ["sentiment_label", "sentiment_score"],
    "entities": ["entities"],
    "category": ["category"],
    "language": ["detected_language"],
    "summary": ["summary"],
}


def enrich(df: DataFrame, key: str, text: str, models: Models, operations: list[str] | None = None, batch_size: int = 10, language: str = "auto") -> DataFrame:
    """The fields that the operations give for each distinct pair of key and text, and ``_error``.

    Whole texts are sent, each once. Null and blank texts get the defaults
    without a call; so do texts whose request failed, with an ``_error``.
    """
    ops = list(operations or DEFAULT_OPERATIONS)
    answers = models.ask_items(df.select(F.col(quote(text)).alias("text")), "enrich", enrich_prompt(ops, language), json.dumps([ops, language]), batch_size)
    found = enrichment_fields(F.try_parse_json("answer"))
    fields = [f for op in ops for f in OPERATION_FIELDS[op]]
    answers = answers.select(F.sha2("text", 256).alias("_text_key"), *[F.coalesce(found[f], enrich_default(f)).alias(f) for f in fields], "_error")
    pairs = df.select(F.col(quote(key)).cast("string").alias(key), F.col(quote(text)).alias(text)).distinct()
    joined = pairs.withColumn("_text_key", F.sha2(F.col(quote(text)), 256)).join(answers, "_text_key", "left")
    return joined.select(key, text, *[F.coalesce(F.col(f), enrich_default(f)).alias(f) for f in fields], "_error")


def one_text_each(df: DataFrame, key: str, text: str) -> DataFrame:
    """The key and text of every key with a text that isn't blank; of several, the smallest."""
    t = strip_ws(F.col(quote(text)))
    return df.where(t.isNotNull() & (t != "")).groupBy(key).agg(F.min(F.col(quote(text))).alias(text))


STRUCTURED_INSTRUCTIONS = "Classify the sentiment of the text. Reply with JSON matching the schema."


def sentiment_record_valid(text: str) -> bool:
    """The reply is JSON (optionally fenced) with a text label and a score in -1..1."""
    body = text.strip()
    if body.startswith("```"):
        body = body.split("\n", 1)[1].rsplit("```", 1)[0] if "\n" in body else ""
    try:
        obj = json.loads(body)
    except ValueError:
        return False
    if not isinstance(obj, dict) or not isinstance(obj.get("label"), str):
        return False
    score = obj.get("score")
    if score is None:
        return True
    return isinstance(score, (int, float)) and not isinstance(score, bool) and -1 <= score <= 1


def structured_sentiment(df: DataFrame, key: str, text: str, models: Models) -> DataFrame:
    """key, label, score, provider, _error; the next client is tried when a reply does not validate."""
    reqs = one_text_each(df, key, text).select(
        key,
        task_prompt(
            "structured", STRUCTURED_INSTRUCTIONS,
            F.struct(F.col(text).alias("text"), F.lit('{"label": "string (required)", "score": "number in -1..1"}').alias("schema")),
        ).alias("prompt"),
    )
    out = models.ask(reqs, [key], "structured", validate=sentiment_record_valid, cached=False)
    v = parsing.reply_json(F.col("reply"))
    return out.select(
        key,
        F.when(F.col("_error").isNull(), F.try_variant_get(v, "$.label", "string")).alias("label"),
        F.when(F.col("_error").isNull(), F.try_variant_get(v, "$.score", "double")).alias("score"),
        "provider", "_error",
    )


INVOICE_INSTRUCTIONS = (
    "Read the invoice in the image and reply with one JSON object with vendor_name, vendor_address, invoice_number, "
    "invoice_date, due_date, line_items (description, quantity, unit_price, total), subtotal, tax, total, currency, notes."
)


def invoice_record_valid(text: str) -> bool:
    """A JSON object of the record's types: texts, numbers, and line items that each have a description."""
    body = text.strip()
    if body.startswith("```"):
        body = body.split("\n", 1)[1].rsplit("```", 1)[0] if "\n" in body else ""
    try:
        obj = json.loads(body)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False

    def typed(record: dict, kind: type | tuple[type, ...], names: list[str]) -> bool:
        return all(record.get(n) is None or isinstance(record[n], kind) and not isinstance(record[n], bool) for n in names)

    items = obj.get("line_items") or []
    return (
        typed(obj, str, [*TEXT_FIELDS, "currency"]) and typed(obj, (int, float), ["subtotal", "tax", "total"]) and isinstance(items, list)
        and all(isinstance(i, dict) and isinstance(i.get("description"), str) and typed(i, (int, float), ["quantity", "unit_price", "total"]) for i in items)
    )


def vision_replies(files: DataFrame, key: str, content: str, media: str, models: Models, instructions: str = INVOICE_INSTRUCTIONS, validate=invoice_record_valid) -> DataFrame:
    """One vision request per file; the bytes are dropped after the call."""
    reqs = files.select(
        key, content, media, task_prompt("invoice", instructions, F.struct(F.col(media).alias("media_type"))).alias("prompt")
    )
    return models.ask(reqs, [key], "invoice", images=content, media_types=media, validate=validate, threads=2)


def invoice_records_from_replies(replies: DataFrame, key: str) -> DataFrame:
    """Invoice fields from validated replies (defaults applied); failed rows keep null fields and ``_error``."""
    rec = F.from_json(parsing.strip_fence(F.col("reply")), INVOICE_SCHEMA)
    ok = F.col("_error").isNull()
    full = with_defaults(rec)
    return replies.select(
        key,
        *[F.when(ok, full[f]).alias(f) for f in INVOICE_FIELDS],
        (F.col("input_tokens") + F.col("output_tokens")).alias("_extraction_tokens"),
        "_error",
    )


PII_INSTRUCTIONS = (
    "List personal data in each item's cells that fixed patterns miss: person, address, phone, dob, financial, "
    "medical or other. Reply with JSON {\"results\": [{\"id\": ..., \"entities\": [{\"column\", \"type\", \"text\"}]}]}."
)


ENTITIES = "array<struct<column:string,type:string,text:string>>"


def pii_prompt(items: Column) -> Column:
    """The prompt of a request for the personal data in some rows' cells."""
    rows = F.transform(items, lambda it: F.struct(it["id"].alias("id"), F.from_json(it["text"], "map<string,string>").alias("cells")))
    return task_prompt("pii", PII_INSTRUCTIONS, F.struct(rows.alias("items")))


def contextual_pii(df: DataFrame, key: str, columns: list[str], models: Models, batch_size: int = 10) -> tuple[DataFrame, DataFrame]:
    """(entities: key, column, pii_type, text; rows that no model read: key, _error) over all rows and whole cells."""
    cells = F.to_json(F.struct(*[F.col(quote(c)) for c in columns]))
    # Keyed by what the cells hold: rows that share a key are all read, equal rows once.
    packed = df.select(F.col(quote(key)).cast("string").alias(key), cells.alias("text")).distinct()
    answers = models.ask_items(packed, "pii", pii_prompt, json.dumps(columns), batch_size)
    read = packed.join(answers, "text")
    each = F.explode(F.try_variant_get(F.try_parse_json("answer"), "$.entities", ENTITIES)).alias("e")
    found = read.select(key, F.from_json("text", "map<string,string>").alias("cells"), each)
    kind, cell = F.lower("e.type"), F.try_element_at("cells", F.col("e.column"))
    entities = found.where(F.col("e.column").isin(columns) & (F.length("e.text") > 0) & F.contains(cell, F.col("e.text"))).select(
        key, F.col("e.column").alias("column"), F.when(kind.isin(PII_KINDS), kind).otherwise("other").alias("pii_type"), F.col("e.text").alias("text")
    )
    return entities, read.where("_error is not null").select(key, "_error")


def redact_with_model(df: DataFrame, key: str, columns: list[str], models: Models, mask: str = "***") -> tuple[DataFrame, DataFrame]:
    """(redacted rows, model entities): pattern redaction plus every model-found entity text.

    The model reads the whole original cells; its entity texts (a handful for
    each row) are joined back by key and masked wherever they occur in any of
    the columns, after the fixed patterns.
    """
    from lustra.operators import pii

    ents, _ = contextual_pii(df, key, columns, models)
    per = ents.groupBy(key).agg(F.collect_set("text").alias("_found"))
    joined = df.withColumn("_k", F.col(quote(key)).cast("string")).join(per.withColumnRenamed(key, "_k"), "_k", "left")
    extra = {c: F.coalesce(F.col("_found"), F.array().cast("array<string>")) for c in columns}
    out = pii.redact(joined, columns, mask, extra).select(*[F.col(quote(c)) for c in df.columns])
    return out, ents
