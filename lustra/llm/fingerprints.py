"""Document fingerprints by winnowing, and how alike they are."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.tables import documents
from lustra.llm.winnow import distinct_sorted, gram_hashes, window_minima

GRAM = 12
#: Passages of GRAM + WINDOW - 1 bytes in two texts always leave a common hash.
WINDOW = 36
FIRST = -(1 << 63)
NEIGHBOURS = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

TYPES = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (32 bits) of a text and their places in its UTF-8 bytes; a text shorter than a gram has one hash."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = gram_hashes(data, min(GRAM, len(data)))
    places = distinct_sorted(window_minima(hashes, WINDOW))
    return (hashes[places] >> np.uint64(32)).astype(np.uint32), places


def fingerprint(hashes: np.ndarray, places: np.ndarray) -> str:
    """Hashes, then the steps from place to place (a byte each), in base64."""
    return base64.b64encode(hashes.astype("<u4").tobytes() + np.diff(places, prepend=0).astype(np.uint8).tobytes()).decode()


def read_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a fingerprint."""
    data = base64.b64decode(text)
    n = len(data) // 5
    return np.frombuffer(data[: 4 * n], "<u4"), np.cumsum(np.frombuffer(data[4 * n :], np.uint8), dtype=np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the different hashes of two texts that both have (Dice's coefficient); 1 for two texts without any."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def edited(text: str, other: str) -> str:
    """The text with its last half replaced by as many characters of the other one, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _block(key: Column, bounds: list[int], first: int = 0) -> Column:
    """The number of sorted bounds below the key, by binary search."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key <= bounds[middle], _block(key, bounds[:middle], first)).otherwise(_block(key, bounds[middle + 1 :], first + middle + 1))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in blocks of consecutive ids, so that each document's successor follows it in its block.

    Columns ``block``, ``ahead``, ``key``, ``text``. The order is by descending
    id, null ids last, equal ids by text. Each block ends with a copy of the
    rows that begin the next one (``ahead``), the last block with those that
    begin the first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST)).alias("key"), "text")
    blocks = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.agg(F.percentile_approx("key", F.array(*(F.lit(i / blocks) for i in range(1, blocks))), 10 * blocks)).first()[0] or []))
    block = _block(F.col("key"), bounds)
    heads = sorted((r["block"], r["head"]) for r in docs.groupBy(block.alias("block")).agg(F.max("key").alias("head")).collect())
    # The block that comes before each one in descending order; the highest follows the lowest.
    before = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    ahead = F.broadcast(spark.createDataFrame(before, "head bigint, before int"))
    copies = F.array(F.struct(block.alias("block"), F.lit(False).alias("ahead")), F.struct(F.col("before").alias("block"), F.lit(True).alias("ahead")))
    return (
        docs.join(ahead, F.col("key") == F.col("head"), "left").withColumn("copy", F.explode(copies)).where("copy.block is not null")
        .select("copy.block", "copy.ahead", "key", "text")
        .repartition("block").sortWithinPartitions("block", "ahead", F.desc("key"), "text")
    )


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and a copy that ends like the next document, and compare.

    The next document is the one with the next smaller id; the largest id
    follows the smallest. ``edited`` makes the copy. A null text is an empty
    one. Rows with one id are ordered by text; a single row follows itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            rows = []
            for block, ahead, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is None and ahead:  # the last row of the block is done
                    continue
                text = text or ""
                hashes, places = winnow(text)
                if last is not None:
                    of, chars, own, own_places = last[1:]
                    changed = edited(chars, text)
                    new, new_places = winnow(changed)
                    rows.append((
                        None if of == FIRST else of, len(chars), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
                        fingerprint(own, own_places), fingerprint(new, new_places), likeness(own, new), likeness(own, hashes),
                    ))
                last = None if ahead else (block, key, text, hashes, places)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 7, TYPES, strict=True)], [c.split()[0] for c in NEIGHBOURS.split(", ")])

    return with_next(docs).mapInArrow(compare, NEIGHBOURS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and their likeness."""
    return compare_neighbours(documents(spark, folder))
