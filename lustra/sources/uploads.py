"""Raw uploaded files, one row per line, parsed into typed sales rows.

The input is a table of lines (``file_id, path, line_no, line``), which is how
landed files look after a line-oriented read at any scale. The format comes
from the lower-cased path suffix: ``.csv`` (comma), ``.tsv`` (tab) or
``.ndjson``. Delimited files carry a header line; each data line is split
with one regular expression (quoted fields may hold separators and doubled
quotes) and mapped to columns through its own file's header, which joins in
from a small per-file header table. NDJSON lines are parsed as JSON objects.
Everything runs as JVM expressions; lines that cannot be read go to a
quarantine table with the reason, and so do surplus fields of ragged lines.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lustra.functions.text import parse_date, parse_long, parse_plain_decimal
from lustra.operators.relational import BROADCAST_LIMIT_BYTES, sized_broadcast

# Tokens read as null in delimited files.
NULL_TOKENS = ["", "NULL", "null", "N/A", "n/a", "NA", "None", "none", "-"]

# Columns of the sales upload files, in their usual header order.
SALES_UPLOAD_COLUMNS = [
    "transaction_id", "date", "customer_id", "product_id", "quantity", "unit_price", "total",
    "payment_method", "store_location", "salesperson", "notes",
]

# How each sales column is typed.
SALES_UPLOAD_TYPES = {
    "date": parse_date,
    "quantity": parse_long,
    "unit_price": parse_plain_decimal,
    "total": parse_plain_decimal,
}

FORMAT_SEPARATORS = {"csv": ",", "tsv": "\t"}


@dataclass
class ParsedUploads:
    rows: DataFrame
    quarantine: DataFrame


def file_format(path: Column) -> Column:
    """'csv', 'tsv' or 'ndjson' from the lower-cased suffix, else null."""
    suffix = F.regexp_extract(F.lower(path), r"\.([a-z0-9]+)$", 1)
    return F.when(suffix.isin("csv", "tsv", "ndjson"), suffix)


def _field_pattern(sep: str) -> str:
    s = re.escape(sep) if sep != "\t" else "\\t"
    return s + '("(?:[^"]|"")*+"|[^' + s + "]*)"


def split_fields(line: Column, sep: str) -> Column:
    """Raw fields of a delimited line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)


def fields_well_formed(line: Column, fields: Column, sep: str) -> Column:
    """True when the fields cover the whole line and every quoted field is closed."""
    covers = F.concat_ws(sep, fields) == line
    quoted_ok = F.forall(fields, lambda f: ~f.startswith('"') | f.rlike('^"(?:[^"]|"")*+"$'))
    return covers & quoted_ok


def unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike('^"(?:[^"]|"")*+"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _typed(value: Column, name: str) -> Column:
    fn = SALES_UPLOAD_TYPES.get(name)
    return fn(value) if fn else value


def parse_upload_lines(
    lines: DataFrame,
    columns: list[str] = SALES_UPLOAD_COLUMNS,
    header_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> ParsedUploads:
    """Typed rows (file_id, line_no, columns...) and quarantined lines of every file."""
    base = lines.select("file_id", "path", "line_no", "line", file_format(F.col("path")).alias("_fmt"))
    out_cols = [F.col("file_id"), F.col("line_no")]

    # Delimited files: header per file, then fields by header position.
    delimited = []
    bad = []
    for fmt, sep in FORMAT_SEPARATORS.items():
        part = base.filter(F.col("_fmt") == fmt).withColumn("_fields", split_fields(F.col("line"), sep))
        part = part.withColumn("_ok", fields_well_formed(F.col("line"), F.col("_fields"), sep))
        part = part.withColumn("_fields", F.transform("_fields", unquote))
        headers = part.filter(F.col("line_no") == 1).select(F.col("file_id").alias("_hf"), F.col("_fields").alias("_header"))
        headers = sized_broadcast(headers, header_limit_bytes)
        data = part.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(headers, F.col("file_id") == F.col("_hf"), "left")
        bad.append(
            data.filter(~F.col("_ok") | F.col("_header").isNull()).select(
                "file_id", "line_no", "line",
                F.when(F.col("_header").isNull(), F.lit("missing_header")).otherwise(F.lit("malformed_quotes")).alias("reason"),
                F.lit(None).cast("string").alias("surplus"),
            )
        )
        good = data.filter(F.col("_ok") & F.col("_header").isNotNull())
        n_head = F.size("_header")
        bad.append(
            good.filter(F.size("_fields") > n_head).select(
                "file_id", "line_no", "line", F.lit("surplus_field").alias("reason"),
                F.to_json(F.slice("_fields", n_head + 1, F.size("_fields") - n_head)).alias("surplus"),
            )
        )
        values = []
        for c in columns:
            raw = F.get(F.col("_fields"), F.array_position(F.col("_header"), F.lit(c)).cast("int") - 1)
            raw = F.when(F.array_position(F.col("_header"), F.lit(c)) > 0, raw)
            values.append(_typed(F.when(~raw.isin(NULL_TOKENS), raw), c).alias(c))
        delimited.append(good.select(*out_cols, *values))

    # NDJSON: one JSON object per line.
    nd = base.filter(F.col("_fmt") == "ndjson").withColumn("_v", F.try_parse_json("line"))
    trimmed = F.btrim(F.col("line"), F.lit(" \t\r\n"))
    is_obj = F.col("_v").isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")
    bad.append(nd.filter(~is_obj).select("file_id", "line_no", "line", F.lit("unparsable_json").alias("reason"), F.lit(None).cast("string").alias("surplus")))
    nd_rows = nd.filter(is_obj).select(
        *out_cols,
        *[_typed(F.try_variant_get(F.col("_v"), f"$.{c}", "string"), c).alias(c) for c in columns],
    )
    bad.append(base.filter(F.col("_fmt").isNull()).select("file_id", "line_no", "line", F.lit("unknown_format").alias("reason"), F.lit(None).cast("string").alias("surplus")))

    rows = delimited[0]
    for d in delimited[1:] + [nd_rows]:
        rows = rows.unionByName(d)
    quarantine = bad[0]
    for b in bad[1:]:
        quarantine = quarantine.unionByName(b)
    return ParsedUploads(rows, quarantine)
