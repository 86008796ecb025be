"""Personal data: pattern detection, redaction and reports.

Everything runs as JVM regular expressions inside one projection: no Python
on the executors and no shuffle except the final report aggregate. Patterns
run with Java's ``UNICODE_CHARACTER_CLASS`` flag so ``\\b``, ``\\d`` and ``\\s``
follow Unicode rules, as the patterns intend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import quote

# The five detection patterns, in the order they are applied. The '|' inside
# the email's last character class is a literal character.
PII_PATTERNS = [
    ("email", r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"),
    ("phone", r"\b(?:\+?\d{1,3}[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b"),
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("credit_card", r"\b(?:\d{4}[-\s]?){3}\d{4}\b"),
    ("ip_address", r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b"),
]

DEFAULT_MASK = "***"


def java_pattern(pattern: str) -> str:
    return "(?U)" + pattern


def _java_replacement(mask: str) -> str:
    return mask.replace("\\", "\\\\").replace("$", "\\$")


def matches_with_offsets(c: Column, pattern: str) -> Column:
    """Array of (text, start) for the non-overlapping matches, leftmost first.

    Offsets are 0-based character positions. They come from the pieces
    between matches (``split`` runs the same matcher as
    ``regexp_extract_all``), so no per-row Python is needed.
    """
    p = java_pattern(pattern)
    found = F.regexp_extract_all(c, F.lit(p), 0)
    pieces = F.split(c, p, -1)

    def start(j):
        before = F.aggregate(F.slice(pieces, 1, j + 1), F.lit(0), lambda acc, x: acc + F.length(x))
        matched = F.aggregate(F.slice(found, 1, j), F.lit(0), lambda acc, x: acc + F.length(x))
        return before + matched

    return F.transform(found, lambda m, j: F.struct(m.alias("text"), start(j).alias("start")))


def detect(df: DataFrame, columns: list[str], key: list[str], patterns=PII_PATTERNS) -> DataFrame:
    """One row per pattern match: key, column, pii_type, text, start. Nulls give nothing."""
    def labelled(column: str, name: str):
        return lambda m: F.struct(
            F.lit(column).alias("column"), F.lit(name).alias("pii_type"), m["text"].alias("text"), m["start"].alias("start")
        )

    parts = [
        F.transform(matches_with_offsets(F.col(quote(c)), pat), labelled(c, name))
        for c in columns
        for name, pat in patterns
    ]
    empty = F.array().cast("array<struct<column:string,pii_type:string,text:string,start:int>>")
    allm = F.flatten(F.array(*[F.coalesce(p, empty) for p in parts]))
    return df.select(*[quote(k) for k in key], F.explode(allm).alias("m")).select(
        *[quote(k) for k in key], "m.column", "m.pii_type", "m.text", F.col("m.start").cast("int").alias("start")
    )


def redact_column(c: Column, mask: str = DEFAULT_MASK, patterns=PII_PATTERNS, extra: Column | None = None) -> Column:
    """Apply each pattern in order, replacing all its matches with the mask.

    ``extra`` is an optional array of literal texts (for example entities a
    model found) that are also masked wherever they occur.
    """
    out = c
    for _, pat in patterns:
        out = F.regexp_replace(out, java_pattern(pat), _java_replacement(mask))
    if extra is not None:
        out = F.aggregate(
            F.filter(extra, lambda t: F.length(t) > 0), out, lambda acc, t: F.replace(acc, t, F.lit(mask))
        )
    return out


def redact(df: DataFrame, columns: list[str], mask: str = DEFAULT_MASK, extra: dict[str, Column] | None = None) -> DataFrame:
    """The table with every pattern match in ``columns`` replaced by ``mask``."""
    extra = extra or {}
    return df.select(
        *[
            redact_column(F.col(quote(c)), mask, extra=extra.get(c)).alias(c) if c in columns else F.col(quote(c))
            for c in df.columns
        ]
    )


def report(df: DataFrame, columns: list[str], patterns=PII_PATTERNS) -> DataFrame:
    """Entity and affected-row counts per (column, pii_type), plus a ('*', '*') total row.

    Counts come from one aggregate over per-row match counts, so repeated
    input rows count once each and no row identity is needed.
    """
    counts = {}
    any_hit = F.lit(False)
    aggs = []
    for i, c in enumerate(columns):
        for j, (name, pat) in enumerate(patterns):
            k = F.coalesce(F.size(F.regexp_extract_all(F.col(quote(c)), F.lit(java_pattern(pat)), 0)), F.lit(0))
            counts[(i, j)] = k
            any_hit = any_hit | (k > 0)
            aggs += [F.sum(k).alias(f"e{i}_{j}"), F.count_if(k > 0).alias(f"r{i}_{j}")]
    total = sum((counts[key] for key in counts), F.lit(0))
    aggs += [F.sum(total).alias("e_all"), F.count_if(any_hit).alias("r_all")]
    agg = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(name).alias("pii_type"), F.coalesce(F.col(f"e{i}_{j}"), F.lit(0)).cast("long").alias("entities"), F.col(f"r{i}_{j}").alias("rows_affected"))
        for i, c in enumerate(columns)
        for j, (name, _) in enumerate(patterns)
    ]
    rows.append(F.struct(F.lit("*").alias("column"), F.lit("*").alias("pii_type"), F.coalesce(F.col("e_all"), F.lit(0)).cast("long").alias("entities"), F.col("r_all").alias("rows_affected")))
    out = agg.select(F.inline(F.array(*rows)))
    return out.filter((F.col("entities") > 0) | (F.col("column") == "*"))


def affected_columns(report_df: DataFrame) -> list[str]:
    """Sorted list of columns with at least one match (bounded by the column count)."""
    return sorted({r["column"] for r in report_df.filter(F.col("column") != "*").select("column").collect()})
