"""Tables that hold the newest row of each key and grow by small additions.

A batch is written beside the table, never into it, and the newest row of each
key is chosen when the table is read. So a small batch costs a small write, and
a job that breaks off leaves the table as it was. From time to time the rows
are written anew as one whole table; until that is finished, readers use the
former one with its additions.

A table has one writer at a time. Folders under its root:

- ``added/batch=<name>``: the rows of each batch;
- ``whole/number=<n>``: whole tables;
- ``merged/number=<n>``: names of the batches in whole table ``n``, written last.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.session import list_folder


def _finished(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """What follows the prefix in the names of the folders that were written to the end."""
    names = [n for n in list_folder(spark, root) if n.startswith(prefix)]
    return [n.removeprefix(prefix) for n in names if "_SUCCESS" in list_folder(spark, os.path.join(root, n))]


def newest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key, the greatest by ``order`` and then by all columns; null is a key like any other."""
    whole = F.struct(*[F.col(quote(c)) for c in rows.columns])
    best = rows.groupBy(*[F.col(quote(k)) for k in key]).agg(F.max(F.struct(*[F.col(quote(o)) for o in order], whole.alias("_row"))).alias("_best"))
    return best.select("_best._row.*")


def merge(target: str, batch: DataFrame, key: list[str], order: list[str], name: str | None = None, rewrite_after: int = 20) -> None:
    """Add a batch to the table at ``target``.

    The result depends neither on how rows are split into batches nor on their
    order. A batch that is applied again under the same ``name`` replaces
    itself. After ``rewrite_after`` batches the table is written anew.
    """
    spark = batch.sparkSession
    path = os.path.join(target, "added", f"batch={name or uuid.uuid4().hex}")
    newest(batch, key, order).write.mode("overwrite").parquet(path)
    if len(_waiting(spark, target)) >= rewrite_after:
        rewrite(spark, target, key, order)


def _last(spark: SparkSession, target: str) -> int | None:
    return max(map(int, _finished(spark, os.path.join(target, "merged"), "number=")), default=None)


def _waiting(spark: SparkSession, target: str) -> list[str]:
    """Names of the batches that aren't in the last whole table."""
    last, names = _last(spark, target), _finished(spark, os.path.join(target, "added"), "batch=")
    if last is None:
        return sorted(names)
    merged = spark.read.schema("name string").parquet(os.path.join(target, "merged", f"number={last}"))
    return sorted(set(names) - {r["name"] for r in merged.collect()})


def exists(spark: SparkSession, target: str) -> bool:
    return _last(spark, target) is not None or bool(_waiting(spark, target))


def current(spark: SparkSession, target: str, key: list[str], order: list[str]) -> DataFrame:
    """The newest row of each key. Only keys that waiting batches hold are compared; the others are read as they are."""
    last, waiting = _last(spark, target), _waiting(spark, target)
    whole = None if last is None else spark.read.parquet(os.path.join(target, "whole", f"number={last}"))
    if not waiting:
        if whole is None:
            raise FileNotFoundError(f"no table at {target}")
        return whole
    added = newest(spark.read.parquet(*[os.path.join(target, "added", f"batch={n}") for n in waiting]), key, order)
    if whole is None:
        return added
    changed = added.select(*[F.col(quote(k)).alias(f"_key{i}") for i, k in enumerate(key)])
    same = F.lit(True)
    for i, k in enumerate(key):
        same &= F.col(quote(k)).eqNullSafe(F.col(f"_key{i}"))
    return whole.join(changed, same, "left_anti").unionByName(newest(whole.join(changed, same, "left_semi").unionByName(added), key, order))


def rewrite(spark: SparkSession, target: str, key: list[str], order: list[str]) -> None:
    """Write the table anew, waiting batches included.

    Former whole tables and merged batches are no longer read then; they stay
    until whoever runs the table removes them.
    """
    waiting = _waiting(spark, target)
    last = _last(spark, target)
    before = [] if last is None else [r["name"] for r in spark.read.schema("name string").parquet(os.path.join(target, "merged", f"number={last}")).collect()]
    number = 1 + max([int(n.removeprefix("number=")) for n in list_folder(spark, os.path.join(target, "whole")) if n.startswith("number=")], default=0)
    current(spark, target, key, order).write.parquet(os.path.join(target, "whole", f"number={number}"))
    names = spark.createDataFrame([(n,) for n in before + waiting], "name string")
    names.coalesce(1).write.parquet(os.path.join(target, "merged", f"number={number}"))
