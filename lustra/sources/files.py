"""Reading data files by path: CSV, TSV, Parquet, JSON array, NDJSON and workbooks.

Delimited files are read as text (header row, doubled quotes, permissive mode
with a corrupt-record column for ragged or broken lines); the nine null tokens
become null; then one aggregate pass chooses each column's type: long when
every value is an optional sign and digits, double when every value is a
plain or exponent decimal, date when every value is one of the accepted date
forms, else text. Several files stack by column name with types widened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, parse_date, parse_decimal, parse_long, quote
from lustra.operators.relational import union_by_name
from lustra.sources.uploads import NULL_TOKENS

CORRUPT = "_corrupt_record"
SUFFIXES = {".csv": "csv", ".tsv": "tsv", ".parquet": "parquet", ".json": "json", ".ndjson": "ndjson", ".jsonl": "ndjson", ".xlsx": "xlsx"}


def format_of(path: str) -> str:
    low = path.lower().rstrip("/")
    for s, f in SUFFIXES.items():
        if low.endswith(s):
            return f
    raise ValueError(f"unsupported file format: {path!r}")


def null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    return df.select(
        *[
            F.when(~F.col(quote(f.name)).isin(tokens), F.col(quote(f.name))).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name != CORRUPT else F.col(quote(f.name))
            for f in df.schema.fields
        ]
    )


def choose_types(df: DataFrame, skip: tuple[str, ...] = (CORRUPT,)) -> DataFrame:
    """Type text columns by what all their non-null values parse as (one aggregate pass)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    if not text:
        return df
    aggs = []
    for i, c in enumerate(text):
        col = F.col(quote(c))
        nn = col.isNotNull()
        aggs += [
            F.count_if(nn & ~col.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(nn & (~col.rlike(DECIMAL_PATTERN) | parse_decimal(col).isNull())).alias(f"d{i}"),
            F.count_if(nn & parse_date(col).isNull()).alias(f"t{i}"),
            F.count(col).alias(f"n{i}"),
        ]
    r = df.agg(*aggs).collect()[0]
    out = []
    for f in df.schema.fields:
        if f.name not in text:
            out.append(F.col(quote(f.name)))
            continue
        i = text.index(f.name)
        col = F.col(quote(f.name))
        if r[f"n{i}"] == 0:
            out.append(col)
        elif r[f"i{i}"] == 0:
            out.append(parse_long(col).alias(f.name))
        elif r[f"d{i}"] == 0:
            out.append(parse_decimal(col).alias(f.name))
        elif r[f"t{i}"] == 0:
            out.append(parse_date(col).alias(f.name))
        else:
            out.append(col)
    return df.select(*out)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", strict: bool = False, typed: bool = True) -> DataFrame:
    """A CSV or TSV file (or folder) with a header; ragged lines land in ``_corrupt_record``."""
    reader = (
        spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", False)
        .option("inferSchema", False).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    )
    head = reader.csv(path)
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in head.schema.fields] + ([] if strict else [T.StructField(CORRUPT, T.StringType())]))
    df = reader.schema(schema).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    df = null_tokens(df)
    return choose_types(df) if typed else df


def read_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """One data file or folder, the format from the argument or the lower-cased suffix."""
    fmt = fmt or format_of(path)
    if fmt == "csv":
        return read_delimited(spark, path, ",")
    if fmt == "tsv":
        return read_delimited(spark, path, "\t")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "json":
        return spark.read.option("multiLine", True).json(path)
    if fmt == "ndjson":
        return spark.read.json(path)
    if fmt == "xlsx":
        from lustra.sources import workbooks

        rows = workbooks.read_workbooks(spark, path)
        return rows
    raise ValueError(f"unsupported file format {fmt!r}")


def read_many(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several files of any supported format stacked by column name; duplicates kept."""
    return union_by_name([read_file(spark, p) for p in paths])
