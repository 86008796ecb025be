"""Turning reply text into typed fields, as JVM expressions.

Replies may wrap JSON in a code fence, return a bare list, or wrap the list
in ``results``; fields may be missing or have the wrong type. Every field
gets an explicit default, so a malformed reply only affects its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_LABELS = ["positive", "negative", "neutral", "mixed"]
ENTITY_TYPES = ["PERSON", "ORG", "PRODUCT", "LOCATION", "DATE", "MONEY"]
FENCE = r"(?s)^\s*```[A-Za-z0-9_-]*\s*\n(.*?)\n?\s*```\s*$"


def strip_fence(text: Column) -> Column:
    """The body of a fenced code block, else the trimmed text."""
    return F.when(text.rlike(FENCE), F.regexp_extract(text, FENCE, 1)).otherwise(F.trim(text))


def reply_json(text: Column) -> Column:
    """The reply as a variant (null when it is not JSON)."""
    return F.try_parse_json(strip_fence(text))


def result_items(v: Column) -> Column:
    """The list of per-item results: ``results`` of an object, a bare list, or one object."""
    kind = F.schema_of_variant(v)
    inner = F.try_variant_get(v, "$.results", "array<variant>")
    return (
        F.when(kind.startswith("OBJECT") & inner.isNotNull(), inner)
        .when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        .when(kind.startswith("OBJECT"), F.array(v))
    )


def text_field(item: Column, *paths: str, default: str = "") -> Column:
    return F.coalesce(*[F.try_variant_get(item, p, "string") for p in paths], F.lit(default))


def sentiment_label(item: Column) -> Column:
    """The label, given as text or as an object with ``label`` or ``value``; else 'unknown'."""
    raw = F.lower(F.trim(F.coalesce(
        F.try_variant_get(item, "$.sentiment.label", "string"),
        F.try_variant_get(item, "$.sentiment.value", "string"),
        F.try_variant_get(item, "$.sentiment", "string"),
        F.try_variant_get(item, "$.sentiment_label", "string"),
        F.try_variant_get(item, "$.label", "string"),
    )))
    return F.when(raw.isin(SENTIMENT_LABELS), raw).otherwise(F.lit("unknown"))


def sentiment_score(item: Column) -> Column:
    """A score in -1..1; missing or out-of-range scores become 0."""
    s = F.coalesce(
        F.try_variant_get(item, "$.sentiment.score", "double"),
        F.try_variant_get(item, "$.sentiment_score", "double"),
        F.try_variant_get(item, "$.score", "double"),
    )
    return F.when(s.between(-1.0, 1.0), s).otherwise(F.lit(0.0))


def entities(item: Column, path: str = "$.entities") -> Column:
    """(text, type) entries with a known type and non-empty text."""
    raw = F.coalesce(F.try_variant_get(item, path, "array<struct<text:string,type:string>>"), F.array().cast("array<struct<text:string,type:string>>"))
    cleaned = F.transform(raw, lambda e: F.struct(F.trim(e["text"]).alias("text"), F.upper(F.trim(e["type"])).alias("type")))
    return F.filter(cleaned, lambda e: e["type"].isin(ENTITY_TYPES) & (F.length(e["text"]) > 0))


def language_code(item: Column) -> Column:
    raw = F.lower(F.trim(F.coalesce(F.try_variant_get(item, "$.language", "string"), F.try_variant_get(item, "$.detected_language", "string"))))
    return F.when(raw.rlike("^[a-z]{2}$"), raw).otherwise(F.lit(""))
