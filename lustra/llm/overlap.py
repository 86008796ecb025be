"""Groups of documents whose sets of word shingles are nearly the same.

Comparing every set with every other one is out of reach, so sets are compared
with groups of sets. For each group, a table lists the shingles that any of its
sets has. A set can only be like one of the group if enough of its own shingles
are in that list; only then is the group opened and each of its sets compared.

Two sets that are alike must also share shingles among the rarest ones of both,
so the table that all sets look into holds no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.components import connected_components
from lustra.llm.tables import dealt_out, documents, passing, remove, save, utf8
from lustra.operators.relational import sized_broadcast

#: So many of the most frequent shingles are told to all tasks, to be looked up last. This sets the speed, not the result.
FREQUENT = 1 << 18
#: Shingles of all sets of a group together, about.
PER_GROUP = 1 << 16


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def shingle_hashes(text: bytes | None, shingle: int, words: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a text with fewer words is one shingle."""
    split = text.lower().split() if text else []
    if not split:
        return np.zeros(0, np.int64)
    each = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    size = min(shingle, len(split))
    hashes = np.full(len(split) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ each[i : i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((hashes ^ (hashes >> np.uint64(32))).view(np.int64))


@dataclass(frozen=True)
class Likeness:
    """Two sets are alike if their intersection has ``percent`` or more of their union."""

    percent: int = 85

    def least(self, n: int) -> int:
        """Shingles of a set of ``n`` that one like it has too."""
        return -(-n * self.percent // 100)

    def shared(self, n: int) -> int:
        """How many of the rarest shingles a set of ``n`` shares with any like it."""
        return max(1, self.least(n) // 20)

    def rarest(self, n: int) -> int:
        """How many of the rarest shingles are looked up."""
        return min(n, n - self.least(n) + max(1, n // 20))

    def sizes_fit(self, n: str, smallest: str, largest: str) -> Column:
        """Whether a set of ``n`` can be like one whose size is from ``smallest`` to ``largest``."""
        return F.expr(f"100 * {largest} >= {self.percent} * {n} and {self.percent} * {smallest} <= 100 * {n}")

    def alike(self, both: np.ndarray, a: int, b: np.ndarray) -> np.ndarray:
        return 100 * both >= self.percent * (a + b - both)


def _frequent(docs: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many different sets they were counted.

    Shingles that come once in a batch of documents are not counted there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordHashes()
            sets = {s.tobytes() for t in utf8(batch.column(0)) if len(s := shingle_hashes(t, shingle, words))}
            found, n = np.unique(np.frombuffer(b"".join(sets), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1]), pa.array(n[n > 1])], ["shingle", "n"])

    top = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingles = top["shingle"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy()[order]


def _sets(docs: DataFrame, shingle: int, like: Likeness) -> DataFrame:
    """``doc_id``, ``n`` and ``set_id`` (null if empty) of every row; the first row of each set in a batch also has its ``rarest`` shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(docs, shingle))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, n = shared.value
        for batch in batches:
            words, seen, sizes, ids, rarest = WordHashes(), set(), [], [], []
            for text in utf8(batch.column(1)):
                s = shingle_hashes(text, shingle, words)
                sizes.append(len(s))
                ids.append(xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None)
                if ids[-1] in seen or not len(s):
                    rarest.append(None)
                    continue
                seen.add(ids[-1])
                count = np.zeros(len(s), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    count = np.where(frequent[at] == s, n[at], 0)
                rarest.append(s[np.lexsort((s, count))[: like.rarest(len(s))]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))], ["doc_id", "n", "set_id", "rarest"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(look, "doc_id bigint, n bigint, set_id bigint, rarest array<bigint>")


def _contents(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents with these ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordHashes()
            sets = [shingle_hashes(t, shingle, words) for t in utf8(batch.column(0))]
            ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(sized_broadcast(ids), F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    return chosen.select("text").mapInArrow(read, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])


class _Group:
    """Sets of shingles, and for each shingle the sets that have it."""

    def __init__(self, like: Likeness) -> None:
        self.like, self.ids, self.sets, self.union = like, [], [], None

    def add(self, set_id: int, shingles: np.ndarray) -> None:
        self.ids.append(set_id)
        self.sets.append(shingles)

    def links(self, set_id: int, shingles: np.ndarray) -> list[int]:
        """Sets of the group that are like this one, one of those that are linked already."""
        if self.union is None:
            self.union, self.column = np.unique(np.concatenate([*self.sets, np.zeros(0, np.int64)]), return_inverse=True)
            self.sizes = np.array([len(s) for s in self.sets])
            self.owner = np.repeat(np.arange(len(self.sets)), self.sizes)
            self.label = np.arange(len(self.sets))
        inside = np.isin(self.union, shingles, assume_unique=True)
        if np.count_nonzero(inside) < self.like.least(len(shingles)):
            return []
        both = np.bincount(self.owner[inside[self.column]], minlength=len(self.sets))
        near = np.flatnonzero(self.like.alike(both, len(shingles), self.sizes))
        near = near[np.array([self.ids[i] != set_id for i in near], bool)]
        labels, first = np.unique(self.label[near], return_index=True)
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]
        return [self.ids[i] for i in near[first]]


def _open_groups(asks: DataFrame, members: DataFrame, contents: DataFrame, like: Likeness) -> DataFrame:
    """Edges ``a``, ``b`` from the sets of ``asks`` to those like them among the ``members`` of the ``group`` they ask."""
    rows = members.select("group", F.lit(False).alias("asks"), "set_id").union(asks.select("group", F.lit(True), "set_id")).join(contents, "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group = None, None
        for batch in batches:
            edges = []
            lists = batch.column(3)
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
            for key, asking, set_id, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), [0, *ends], ends, strict=False):
                if key != now:
                    now, group = key, _Group(like)
                if asking:
                    edges += [(set_id, other) for other in group.links(set_id, flat[a:b])]
                else:
                    group.add(set_id, flat[a:b])
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.select("group", "asks", "set_id", "shingles").repartition("group").sortWithinPartitions("group", "asks").mapInArrow(compare, "a bigint, b bigint")


def overlapping_documents(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when the intersection of their sets of shingles has
    ``percent`` or more of the union. ``component_id`` is the smallest id that
    links lead to, its own included. Words are parted by ASCII white space, and
    A-Z are lower-cased. Texts without words link with nothing: they have 0
    shingles and their own id. Repeated rows give repeated results; a row
    without an id has the smallest id of its group, or null.

    Sets are first compared with one set for each rare shingle they have, which
    links large groups of near copies in proportion to their size. Then those
    that are still apart are compared group by group.
    """
    spark, like = docs.sparkSession, Likeness(percent)
    with passing(_sets(docs, shingle, like), "shingle-lists") as listed:
        sets, _ = save(listed.drop("rarest"), "shingle-sets")
        # Counting the ids, not the rows, leaves both sides of the join the same columns, so they are dealt out once.
        rare = listed.where("rarest is not null").select("set_id", F.explode("rarest").alias("shingle")).repartition("shingle")
        repeated = rare.groupBy("shingle").agg(F.count("set_id").alias("n")).where("n > 1").select("shingle")
        seen, seen_path = save(rare.join(repeated, "shingle").distinct(), "rare-shingles")
    needs = F.greatest(F.lit(1), F.expr(f"(n * {percent} + 99) div 100 div 20"))
    distinct = sets.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.min("doc_id").alias("first_id")).withColumn("shared", needs)
    # A set that shares too little with all others together is like none.
    hopeful = seen.groupBy("set_id").count().join(distinct, "set_id").where("count >= shared").select("set_id", "n", "shared", "first_id")
    hopeful, _ = save(hopeful, "open-sets")
    table, table_path = save(seen.join(hopeful.select("set_id", "n", "shared"), "set_id"), "open-shingles")
    remove(spark, seen_path)
    with dealt_out(_contents(docs, hopeful.select("first_id").distinct(), shingle), "set_id", "contents") as contents:
        first = table.groupBy("shingle").agg(F.min(F.struct("set_id", "n")).alias("first")).select("shingle", F.col("first.set_id").alias("group"), F.col("first.n").alias("size"))
        stars = table.join(first, "shingle").where(like.sizes_fit("n", "size", "size") & (F.col("set_id") != F.col("group"))).select("set_id", "group").distinct()
        # Saved questions free the disk of the shuffles that found them before whole sets are shuffled.
        with passing(stars, "star-questions") as stars:
            links, _ = save(_open_groups(stars, stars.select("group", F.col("group").alias("set_id")).distinct(), contents, like), "overlaps")

        known = connected_components(links).withColumnRenamed("node", "set_id")
        home = table.join(first, "shingle").groupBy("set_id").agg(F.min("group").alias("home"))
        placed = hopeful.join(known, "set_id", "left").join(home, "set_id").withColumn("place", F.xxhash64(F.coalesce("component", "home"), F.isnull("component")))
        parts = placed.groupBy("place").agg(F.expr(f"sum(n) div {PER_GROUP} + 1").alias("parts"))
        group = F.xxhash64("place", F.pmod(F.xxhash64("set_id"), "parts")).alias("group")
        members, members_path = save(placed.join(parts, "place").select("set_id", "component", group), "set-groups")
        in_group = table.join(members, "set_id")
        matrix = in_group.groupBy("shingle", "group", F.col("component").alias("theirs")).agg(F.min("n").alias("smallest"), F.max("n").alias("largest"), F.count("*").alias("sets"))
        apart = F.col("component").isNull() | F.col("theirs").isNull() | (F.col("component") != F.col("theirs"))
        # A set that is alone with a shingle in its own group finds only itself there.
        other = (F.col("own") != F.col("group")) | (F.col("sets") > 1)
        pairs = in_group.withColumnRenamed("group", "own").join(matrix, "shingle").where(apart & other & like.sizes_fit("n", "smallest", "largest"))
        asks = pairs.groupBy("set_id", "group").agg(F.count("*").alias("both"), F.first("shared").alias("shared")).where("both >= shared").select("set_id", "group")
        with passing(asks, "group-questions") as asks:
            more = _open_groups(asks, members.join(asks.select("group").distinct(), "group", "left_semi"), contents, like)
            groups = connected_components(links.union(more)).withColumnRenamed("node", "set_id")
    for path in (table_path, members_path):
        remove(spark, path)

    joined = distinct.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named, _ = save(joined.join(smallest, "component").select("set_id", "component_id"), "overlap-groups")
    return sets.join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Number of four-word shingles and group of every document."""
    return overlapping_documents(documents(spark, folder))
