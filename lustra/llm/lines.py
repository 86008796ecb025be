"""Removal of lines that recur in many documents, reversible as documents come and go.

An exact table counts the documents that hold each line. Documents that are
added raise the counts and documents that are taken away lower them, so the
lines to drop are always those of the present corpus. Testing every line of
the corpus against that table would shuffle all lines; each shard of it is
instead summed up in a cuckoo filter of the lines that are frequent, which is
updated by insertions and deletions. The few rarer lines that a filter mistakes
for frequent ones are listed beside it, so its answers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.cuckoo import CuckooFilter
from lustra.llm.tables import documents, remove, save, utf8

COUNTS = "high bigint, low bigint, docs bigint"
FILTERS = "shard int, shards int, filter binary, rare binary"
#: Lines of the count table in one shard, about.
SHARD_LINES = 100_000
#: Bytes of filters that are broadcast at a time.
FILTER_BYTES = 64 << 20


def line_key(line: bytes) -> bytes:
    """What makes lines equal: outer ASCII white space and the case of A-Z don't count."""
    return line.strip().lower()


def line_hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes, as two unsigned columns."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").reshape(-1, 2).astype(np.uint64)


def count_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Number of documents that hold each line of at least ``min_chars`` characters, by the line's hash.

    Each row of ``docs`` is a document, repeated rows too. Null texts hold no lines.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for text in utf8(batch.column(0)) if text for k in set(map(line_key, text.split(b"\n"))) if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)]
            found, n = np.unique(line_hashes(keys).view("u8,u8").ravel(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found["f0"].view(np.int64)), pa.array(found["f1"].view(np.int64)), pa.array(n)], ["high", "low", "docs"])

    return docs.select("text").mapInArrow(lines, COUNTS).groupBy("high", "low").agg(F.sum("docs").alias("docs"))


def update_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None, min_chars: int = 1) -> DataFrame:
    """The counts after documents were added and removed, with each line's former count as ``before``."""
    changes = counts.select("high", "low", "docs", F.col("docs").alias("before"))
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            changes = changes.unionByName(count_lines(docs, min_chars).select("high", "low", (sign * F.col("docs")).alias("docs"), F.lit(0).cast("bigint").alias("before")))
    return changes.groupBy("high", "low").agg(F.sum("docs").alias("docs"), F.sum("before").alias("before"))


def frequent_line_filters(counts: DataFrame, min_docs: int, filters: DataFrame | None = None) -> DataFrame:
    """A cuckoo filter of the lines held by ``min_docs`` documents or more, for each shard of the counts.

    With the ``filters`` that belonged to the ``before`` column of the counts,
    only lines that crossed the threshold are inserted and deleted.
    """
    spark = counts.sparkSession
    if "before" not in counts.columns:
        counts = counts.withColumn("before", F.lit(0).cast("bigint"))
    old = filters or spark.createDataFrame([], FILTERS)
    shards = (old.agg(F.max("shards")).first()[0]) or max(1, -(-counts.count() // SHARD_LINES))

    def refresh(key: tuple[pa.Scalar, ...], rows: pa.Table, former: pa.Table) -> pa.Table:
        high, low, docs, before = (rows.column(c).to_numpy() for c in ("high", "low", "docs", "before"))
        high, low = high.view(np.uint64), low.view(np.uint64)
        now, then = docs >= min_docs, before >= min_docs
        table = CuckooFilter.from_bytes(former.column("filter")[0].as_py()) if former.num_rows else CuckooFilter.sized(int(now.sum()))
        if former.num_rows:
            table.delete(high[then & ~now])
        new = now & ~then if former.num_rows else now
        room = int(now.sum())
        full = not table.insert(high[new])
        while full:
            room = room * 2 + 8
            table = CuckooFilter.sized(room)
            full = not table.insert(high[now])
        wrong = ~now & (docs > 0) & table.contains(high)
        rare = np.stack([high[wrong], low[wrong]], 1).tobytes()
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "shards": pa.array([shards], pa.int32()), "filter": [table.to_bytes()], "rare": pa.array([rare], pa.binary())})

    sharded = counts.select(F.pmod("low", F.lit(shards)).cast("int").alias("shard"), "high", "low", "docs", "before")
    return sharded.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(refresh, FILTERS)


class FrequentLines:
    """The filters of some shards, as a worker asks them."""

    def __init__(self, rows: list[tuple[int, int, bytes, bytes]]):
        self.shards = rows[0][1]
        self.tables = {shard: (CuckooFilter.from_bytes(table), set(zip(*np.frombuffer(rare, np.uint64).reshape(-1, 2).T.tolist(), strict=True)) if rare else set()) for shard, _, table, rare in rows}

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        shard, out = hashes[:, 1].view(np.int64) % self.shards if len(hashes) else np.zeros(0, int), np.zeros(len(hashes), bool)
        order = np.argsort(shard, kind="stable")
        ends = np.flatnonzero(np.r_[shard[order][1:] != shard[order][:-1], True]) + 1 if len(order) else []
        start = 0
        for end in ends:
            at = order[start:end]
            start = end
            if known := self.tables.get(int(shard[at[0]])):
                at = at[known[0].contains(hashes[at, 0])]
                out[at] = [tuple(h) not in known[1] for h in hashes[at].tolist()] if known[1] else True
        return out


def drop_frequent_lines(docs: DataFrame, filters: DataFrame, min_chars: int = 1) -> DataFrame:
    """The documents, all columns kept, with their frequent lines taken out of ``text``.

    ``_lines`` and ``_dropped`` count the lines before and the lines taken out;
    columns of these names are replaced. The rest of the lines stay joined by
    newlines. An empty text is one empty line, which always stays; a null text
    stays null. ``docs`` must be among the documents that were counted. The
    filters are broadcast a bounded number of bytes at a time, each share in a
    pass of its own over the texts.
    """
    docs = docs.drop("_lines", "_dropped").withColumns({"_lines": F.lit(0).cast("bigint"), "_dropped": F.lit(0).cast("bigint")})
    sizes = filters.select("shard", (F.length("filter") + F.length("rare")).alias("n")).orderBy("shard").collect()
    shares: list[list[int]] = [[]]
    held = 0
    for shard, n in sizes:
        if shares[-1] and held + n > FILTER_BYTES:
            shares.append([])
            held = 0
        shares[-1].append(shard)
        held += n
    for share in shares:
        rows = [tuple(r) for r in filters.where(F.col("shard").isin(share)).collect()] if share else []
        docs = _drop_pass(docs, rows, min_chars)
    return docs


def _drop_pass(docs: DataFrame, rows: list[tuple], min_chars: int) -> DataFrame:
    known, at, width = docs.sparkSession.sparkContext.broadcast(rows), docs.columns.index("text"), len(docs.columns)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = FrequentLines(known.value) if known.value else None
        for batch in batches:
            split = [(text or b"").split(b"\n") for text in utf8(batch.column(at))]
            keys = [line_key(line) for lines in split for line in lines]
            long = np.fromiter((len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars) for k in keys), bool, len(keys))
            gone = frequent.holds(line_hashes(keys)) & long if frequent and keys else np.zeros(len(keys), bool)
            texts, dropped, start = [], [], 0
            for lines, text in zip(split, batch.column(at), strict=True):
                out = gone[start : start + len(lines)]
                start += len(lines)
                dropped.append(int(out.sum()))
                texts.append(b"\n".join(line for line, o in zip(lines, out, strict=True) if not o) if text.is_valid else None)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.binary()).cast(batch.column(at).type)
            before = columns[width - 1].to_numpy(zero_copy_only=False)
            # The first pass sees all lines; a later one those that are left.
            columns[width - 2] = pa.array(np.maximum(columns[width - 2].to_numpy(zero_copy_only=False), [len(lines) for lines in split]).astype(np.int64))
            columns[width - 1] = pa.array((before + np.array(dropped, np.int64)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(drop, docs.schema)


def dedup_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Take lines that ``min_docs`` documents or more hold out of every document."""
    spark = docs.sparkSession
    counts, counted = save(count_lines(docs, min_chars), "line-counts")
    filters, _ = save(frequent_line_filters(counts, min_docs), "line-filters")
    remove(spark, counted)
    return drop_frequent_lines(docs, filters, min_chars)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what line deduplication leaves of it."""
    kept = dedup_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", F.col("_lines").alias("n_lines"), F.col("_dropped").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
