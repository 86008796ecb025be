"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
document's word shingles. To find fingerprints that differ in few bits, their
distances to some fixed pivots are tabulated: by the triangle inequality, two
fingerprints are at least as far apart as their distances to any pivot differ.
Only pairs that pass all pivots are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.components import connected_components
from lustra.llm.tables import documents, save, utf8

SEED = 42
#: 16 fixed fingerprints with no pattern in common.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i]), SEED) for i in range(16)], np.uint64)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a text's word shingles, repeats counted; 0 without words.

    Words are parted by ASCII white space, and A-Z are lower-cased. A text of
    fewer words is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-shingle]].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=True)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _text_id() -> Column:
    return F.xxhash64("text", F.isnull("text")).alias("text_id")


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text) and ``fingerprint`` (its 64 bits as a signed integer) of every row."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in utf8(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "text_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), _text_id(), "text").mapInArrow(hashes, "doc_id bigint, text_id bigint, fingerprint bigint")


def _blocks(distance: int, extra: int) -> list[int]:
    """Bit masks of which any two fingerprints within the distance agree on one at least.

    The bits are cut into ``distance + extra`` blocks; a mask takes ``extra`` of them.
    """
    cuts = np.linspace(0, 64, distance + extra + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, extra)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(fingerprints: DataFrame, distance: int = 3, extra: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` between fingerprints at most ``distance`` bits apart, enough to connect all such pairs.

    ``fingerprints`` must be distinct. Fingerprints meet where they agree on
    some blocks of bits, so pairs too far apart seldom do. ``extra`` sets how
    many bits those are: 2 serves hundreds of millions of fingerprints; with
    more, raise it to 3 or 4. Within a meeting place a pair that is connected
    already is not compared again, so large groups of copies stay cheap.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in _blocks(distance, extra)))
    meeting = fingerprints.select("fingerprint", F.posexplode(masks).alias("place", "mask")).select(
        "place", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint",
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0])))).alias("first_pivot"),
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            # The last group may go on in the next batch.
            same = (rows[:2] == rows[:2, -1:]).all(axis=0)
            rest, rows = rows[:, same], rows[:, ~same]
            yield from _link_groups(rows, distance)
        if rest is not None:
            yield from _link_groups(rest, distance)

    return meeting.repartition("place", "shared").sortWithinPartitions("place", "shared", "first_pivot", "fingerprint").mapInArrow(link, "a bigint, b bigint")


def _link_groups(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Connect near fingerprints in rows sorted by group and by the distance to the first pivot."""
    place, shared, signed, _ = rows
    inner = (place[1:] == place[:-1]) & (shared[1:] == shared[:-1])
    alone = ~(np.r_[inner, False] | np.r_[False, inner])
    place, shared, signed = place[~alone], shared[~alone], signed[~alone]
    prints = signed.view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(prints))
    left = np.arange(len(prints))
    step = 1
    while True:
        # Pairs ``step`` rows apart; later ones are further from each other on the first pivot.
        left = left[left + step < len(prints)]
        right = left + step
        going = (place[left] == place[right]) & (shared[left] == shared[right]) & (table[right, 0] - table[left, 0] <= distance)
        left = left[going]
        if not len(left):
            return
        a = left[label[left] != label[left + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= distance]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(signed[a]), pa.array(signed[a + step])], ["a", "b"])
            label = _joined(label, label[a], label[a + step])
        step += 1


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the sets ``a`` and ``b`` became one, pair by pair."""
    root = np.arange(len(label))
    while (differ := root[a] != root[b]).any():
        a, b = a[differ], b[differ]
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (next_root := root[root] != root).any():
            root = np.where(next_root, root[root], root)
    return root[label]


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``group`` and ``component_id``, the smallest id in it, of every fingerprint."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return save(grouped.join(first, "group").select("fingerprint", "group", "component_id"), "near-groups")[0]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: documents linked, directly or not, by near fingerprints.

    ``component_id`` is the smallest id in the group, null if the group has no
    ids. Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows give repeated results, an empty table an empty one.
    """
    prints, _ = save(fingerprint_documents(docs, shingle), "fingerprints")
    return prints.join(_groups(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, all columns kept.

    The row with the smallest id stays; rows without an id come last, and of
    several texts with one id any may stay, always the same. A text is never
    dropped because another one has its id. Of repeated rows one stays.
    """
    prints, _ = save(fingerprint_documents(docs, shingle), "fingerprints")
    rows = prints.join(_groups(prints, distance), "fingerprint").groupBy("group", "doc_id", "text_id").agg(F.count("*").alias("n"))
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_id")
    chosen = rows.groupBy("group").agg(F.min(order).alias("first"))
    changed, _ = save(rows.join(chosen, "group").withColumn("kept", order == F.col("first")).where("n > 1 or not kept").select("doc_id", "text_id", "kept"), "near-rows")
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), _text_id())

    def same(other: DataFrame) -> Column:
        return marked["id"].eqNullSafe(other["doc_id"]) & (marked["text_id"] == other["text_id"])

    repeated = changed.where("kept")
    if repeated.isEmpty():
        return marked.join(changed, same(changed), "left_anti").select("row.*")
    once = marked.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "text_id"])
    return marked.join(changed, same(changed), "left_anti").union(once).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document as 16 hexadecimal digits, and its near-duplicate group."""
    return near_duplicates(documents(spark, folder)).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
