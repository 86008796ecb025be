"""Reading document tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def whole_groups(batches: Iterator[pa.RecordBatch], least: int = 0, key: str = "key") -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of ``least`` rows or more (the last may have fewer), no key in two of them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        if sum(b.num_rows for b in rest) > least:
            table = pa.Table.from_batches(rest)
            last = pc.index(table[key], table[key][-1]).as_py()
            if last:
                yield table.slice(0, last)
                rest = table.slice(last).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % folds


@contextmanager
def tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end in this block delete their shuffle files at once, not when Spark's driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def save(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new shared folder; the table read back, and the folder.

    The table outlives lost executors, and what is read from it has no long
    lineage behind it.
    """
    path = scratch_path(df.sparkSession, purpose)
    with tidy_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``save`` made."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def passing(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """A saved table that is deleted when the block ends."""
    table, path = save(df, purpose)
    try:
        yield table
    finally:
        remove(df.sparkSession, path)


@contextmanager
def dealt_out(df: DataFrame, key: str, purpose: str) -> Iterator[DataFrame]:
    """A saved table in buckets by ``key``, whose rows stay in place when it is joined on that; deleted when the block ends."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    name = os.path.basename(path).replace("-", "_")
    with tidy_shuffles(spark):
        df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        remove(spark, path)
