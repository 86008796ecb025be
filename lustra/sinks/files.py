"""File sinks: CSV, Parquet, JSON array and NDJSON, each returning a receipt.

A receipt is (format, rows, size_bytes). Rows are counted by an
``Observation`` on the write itself, so the data is not read twice; the byte
size comes from listing the written part files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.session import ship_package

FORMATS = ("csv", "parquet", "json", "ndjson")
SUFFIX_FORMATS = {".csv": "csv", ".parquet": "parquet", ".json": "json", ".ndjson": "ndjson", ".jsonl": "ndjson"}


def format_for(path: str, fmt: str | None = None) -> str:
    """The output format, from the argument or the path suffix; unknown formats raise."""
    if fmt is None:
        low = path.lower()
        fmt = next((f for s, f in SUFFIX_FORMATS.items() if low.endswith(s)), None)
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r} for {path!r}")
    return fmt


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV holds only flat values."""
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _json_array_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's JSON rows into one JSON array, a row per line."""
    first = True
    for pdf in batches:
        if pdf.empty:
            continue
        lines = pdf["value"].tolist()
        out = []
        for v in lines:
            out.append(("[" if first else ",") + v)
            first = False
        yield pd.DataFrame({"value": out})
    if not first:
        yield pd.DataFrame({"value": ["]"]})


def written_bytes(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0))).collect()[0][0]


def write_table(df: DataFrame, path: str, fmt: str | None = None) -> tuple[str, int, int]:
    """Write ``df`` to the folder ``path`` (replacing it) and return (format, rows, size_bytes)."""
    fmt = format_for(path, fmt)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        flat_for_csv(observed).write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    elif fmt == "parquet":
        observed.write.mode("overwrite").parquet(path)
    elif fmt == "ndjson":
        observed.write.mode("overwrite").json(path)
    else:
        ship_package(df.sparkSession)
        rows = observed.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"))
        rows.mapInPandas(_json_array_parts, "value string").write.mode("overwrite").text(path)
    n = obs.get["rows"]
    return fmt, n, written_bytes(df.sparkSession, path)


def read_table_file(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back what :func:`write_table` wrote."""
    fmt = format_for(path, fmt)
    if fmt == "csv":
        r = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        return r.csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.json(path)
