"""Removal of passages that an earlier document holds already.

A passage counts if ``PASSAGE`` bytes of it stand in a document with a smaller
id. A suffix array over the whole corpus would show them all, but most of a
corpus repeats nowhere. Winnowing therefore picks anchors, short byte strings
that equal passages pick alike, and only the surroundings of anchors that
several documents share are looked at. Each anchor stands for the run of
windows that chose it. Equal runs repeat as a whole, which their hashes show;
where an anchor has different runs, the suffixes in them are sorted to find
the windows that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.suffixes import equal_prefixes
from lustra.llm.tables import documents, save, utf8
from lustra.llm.winnow import gram_hashes, window_minima

PASSAGE = 50
#: Bytes of an anchor. Texts that only have some words in common seldom share so many.
GRAM = 24
#: Anchors with more different runs than this have their windows dealt one by one, which takes many times the room.
CROWD = 20_000
#: Short texts are hashed together up to this many bytes.
PIECE = 1 << 16
#: Stands for a null id, which comes after all others.
LAST = (1 << 63) - 1

ANCHORS = "bucket int, anchors array<int>, runs array<bigint>, ids array<bigint>, settled boolean"
FOUND = "id bigint, run bigint, ask boolean, crowded boolean"
RUNS = "bucket int, runs array<bigint>, ids array<bigint>, lengths array<bigint>, offsets array<bigint>, places array<bigint>, text binary"
PARTS = "id bigint, run bigint, start int, end int"
BASE = 0x9E3779B97F4A7C15
NONE = np.zeros(0, np.int64)


def text_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its hash, the hash of its run of windows, and where the run starts and ends."""
    return runs_of_texts([text])[:4]


def runs_of_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``text_runs`` for many texts, with the number of the text that each run is in."""
    before = np.cumsum([0, *map(len, texts)])
    found, first = [(NONE,) * 5], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(before, before[first] + PIECE, "right")) - 1)
        found.append(_runs_end_to_end(texts[first:last], before[first : last + 1] - before[first], first))
        first = last
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _runs_end_to_end(texts: list[bytes], before: np.ndarray, number: int) -> tuple[np.ndarray, ...]:
    if before[-1] < PASSAGE:
        return (NONE,) * 5
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), GRAM)
    chosen = window_minima(hashes, PASSAGE - GRAM + 1)
    # Windows that reach into the next text don't count.
    inside = np.flatnonzero(np.arange(PASSAGE, before[-1] + 1) <= np.repeat(before[1:], np.diff(before))[: len(chosen)])
    new = np.flatnonzero(np.diff(chosen[inside], prepend=-1))
    start, end = inside[new], inside[np.r_[new[1:], len(inside)][: len(new)] - 1] + PASSAGE
    # A polynomial in the hashes of the run's grams, from sums over all texts.
    power = np.full(len(hashes), BASE, np.uint64).cumprod()
    sums = np.r_[np.uint64(0), (hashes * power).cumsum()]
    back = np.full(len(hashes), pow(BASE, -1, 1 << 64), np.uint64).cumprod()
    runs = (sums[end - GRAM + 1] - sums[start]) * back[start]
    text = np.searchsorted(before, start, "right") - 1
    return hashes[chosen[start]].view(np.int64), runs.view(np.int64), start - before[text], end - before[text], text + number


def _within_texts(runs: np.ndarray, text: np.ndarray, *lists: pa.Array) -> list[np.ndarray]:
    """Numbers for runs, and for those that each text has in some lists; equal for equal runs of one text."""
    runs = [runs, *(x.flatten().to_numpy() for x in lists)]
    text = [text, *(np.repeat(np.arange(len(x)), pa.compute.list_value_length(x).fill_null(0).to_numpy()) for x in lists)]
    number = np.unique(np.concatenate(runs), return_inverse=True)[1]
    return np.split(np.concatenate(text) * len(number) + number, np.cumsum([len(r) for r in runs])[:-1])


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int64)))


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column(column).chunks)])


def _parted(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and the places of its members."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for places in np.split(order, edges[1:]) if len(order) else ():
        yield int(bucket[places[0]]), places


def _document_anchors(buckets: int):
    """Anchors and runs of some documents at a time, dealt to buckets by anchor.

    Of equal runs only the one with the smallest id goes there as a question.
    The others repeat it, whatever else there is, and are settled.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, runs, _, _, text = runs_of_texts([t or b"" for t in utf8(batch.column(1))])
            anchors, runs, ids = anchors.view(np.uint64), runs.view(np.uint64), batch.column(0).to_numpy()[text]
            order = np.lexsort((ids, runs, anchors))
            anchors, runs, ids = anchors[order], runs[order], ids[order]
            new = np.r_[True, (anchors[1:] != anchors[:-1]) | (runs[1:] != runs[:-1])][: len(ids)]
            smallest = ids[new][np.cumsum(new) - 1]
            repeat = ids > smallest
            for rows, settled in ((np.flatnonzero(new), False), (np.flatnonzero(repeat), True)):
                rows = rows[np.argsort(ids[rows], kind="stable")]
                # Settled ones only need to get to their documents, by any bucket.
                bucket = (runs if settled else anchors)[rows] % np.uint64(buckets)
                for b, at in _parted(bucket.astype(np.int64)):
                    short = _lists([(anchors[rows[at]] >> np.uint64(32)).astype(np.uint32).view(np.int32)]).cast(pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), short, _lists([runs[rows[at]].view(np.int64)]), _lists([ids[rows[at]]]), pa.array([settled])], ["bucket", "anchors", "runs", "ids", "settled"])

    return collect


def _shared_runs(crowd: int):
    """Runs that repeat one with a smaller id; and those to sort (``ask``), one of each kind where an anchor has several kinds."""

    def share(rows: pa.Table) -> pa.Table:
        settled, asked = rows.filter(rows.column("settled")), rows.filter(pa.compute.invert(rows.column("settled")))
        settled_ids = _flat(settled, "ids")
        anchors, runs, ids = (_flat(asked, c) for c in ("anchors", "runs", "ids"))
        order = np.lexsort((ids, runs, anchors))
        anchors, runs, ids = anchors[order], runs[order], ids[order]
        other = np.r_[True, anchors[1:] != anchors[:-1]][: len(ids)]
        new = other | np.r_[True, runs[1:] != runs[:-1]][: len(ids)]
        repeat = ids > ids[new][np.cumsum(new) - 1]
        place = np.cumsum(other) - 1
        kinds = np.bincount(place[new], minlength=1)[place] if len(ids) else place
        ask = new & (kinds > 1)
        known = len(settled_ids) + repeat.sum()
        return pa.table({
            "id": np.r_[settled_ids, ids[repeat], ids[ask]], "run": np.r_[_flat(settled, "runs"), runs[repeat], runs[ask]],
            "ask": np.r_[np.zeros(known, bool), np.ones(ask.sum(), bool)], "crowded": np.r_[np.zeros(known, bool), kinds[ask] > crowd],
        })

    return share


def _cut_runs(buckets: int):
    """The texts of the runs to sort, dealt to buckets by anchor.

    Windows of crowded anchors are dealt one by one, by their own bytes. Equal
    texts are sent once a batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [t or b"" for t in utf8(batch.column(1))]
            anchors, runs, start, end, text = runs_of_texts(whole)
            own, asked, crowded = _within_texts(runs, text, batch.column(2), batch.column(3))
            at = np.flatnonzero(np.isin(own, np.r_[asked, crowded]))
            at = at[np.unique(own[at], return_index=True)[1]]
            single = np.isin(own[at], crowded)
            windows = np.where(single, end[at] - start[at] - PASSAGE + 1, 1)
            at, single = np.repeat(at, windows), np.repeat(single, windows)
            offset = np.arange(len(at)) - np.repeat(np.cumsum(windows) - windows, windows)
            first = start[at] + offset
            last = np.where(single, first + PASSAGE, end[at])
            texts = [whole[i][a:b] for i, a, b in zip(text[at].tolist(), first.tolist(), last.tolist(), strict=True)]
            deal = anchors[at].view(np.uint64)
            deal[single] = [crc32(texts[i]) for i in np.flatnonzero(single).tolist()]
            bucket = (deal % np.uint64(buckets)).astype(np.int64)
            columns = runs[at], batch.column(0).to_numpy()[text[at]], last - first, offset
            for b, at in _parted(bucket):
                places: dict[bytes, int] = {}
                size, where = 0, []
                for i in at.tolist():
                    if texts[i] not in places:
                        places[texts[i]] = size
                        size += len(texts[i])
                    where.append(places[texts[i]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), *(_lists([c[at]]) for c in columns), _lists([np.array(where)]), pa.array([b"".join(places)], pa.binary())],
                    ["bucket", "runs", "ids", "lengths", "offsets", "places", "text"])

    return cut


def _shared_windows(rows: pa.Table) -> pa.Table:
    """The parts of each run that stand in a run with a smaller id."""
    runs, ids, lengths, offsets, places = (_flat(rows, c) for c in ("runs", "ids", "lengths", "offsets", "places"))
    texts = rows.column("text").to_pylist()
    text = np.frombuffer(b"".join(texts), np.uint8)
    before = np.cumsum([0, *map(len, texts)])[:-1]
    places = places + np.repeat(before, pa.compute.list_value_length(rows.column("runs")).to_numpy())
    windows = lengths - PASSAGE + 1
    run = np.repeat(np.arange(len(runs)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    distinct, same = np.unique(np.repeat(places, windows) + offset, return_inverse=True)
    group = equal_prefixes(text, distinct, PASSAGE)[same]
    offset = offset + offsets[run]
    smallest = np.full(len(group), LAST, np.int64)
    np.minimum.at(smallest, group, ids[run])
    covered = np.flatnonzero(ids[run] > smallest[group])
    run, offset = run[covered], offset[covered]
    first = np.r_[True, (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)][: len(run)]
    last = np.r_[first[1:], True][: len(run)]
    return pa.table({"id": ids[run[first]], "run": runs[run[first]], "start": offset[first].astype(np.int32), "end": (offset[last] + PASSAGE).astype(np.int32)})


def find_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every document with its repeated runs: ``id``, ``text``, ``whole`` (run hashes) and ``parts`` (a run's hash, start and end).

    The lists are null where nothing repeats. A null text has no runs.
    Documents with one id never repeat each other; those without an id (which
    is the largest number here) repeat any that has one. Buckets are four for
    each shuffle partition, so size ``spark.sql.shuffle.partitions`` as for any
    shuffle of the texts.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"), "text")
    found = docs.mapInArrow(_document_anchors(buckets), ANCHORS).groupBy("bucket").applyInArrow(_shared_runs(crowd), FOUND)
    found, _ = save(found.groupBy("id").agg(
        F.collect_set(F.when(~F.col("ask"), F.col("run"))).alias("whole"), F.collect_set(F.when(F.col("ask") & ~F.col("crowded"), F.col("run"))).alias("asked"),
        F.collect_set(F.when(F.col("crowded"), F.col("run"))).alias("crowded")), "repeated-runs")
    parts = (
        docs.join(found.where(F.size("asked") + F.size("crowded") > 0).select("id", "asked", "crowded"), "id").mapInArrow(_cut_runs(buckets), RUNS)
        .groupBy("bucket").applyInArrow(_shared_windows, PARTS)
        .groupBy("id").agg(F.collect_set(F.struct("run", "start", "end")).alias("parts"))
    )
    return docs.join(found.select("id", "whole").join(parts, "id", "left"), "id", "left").select("id", "text", "whole", "parts")


def repeated_stretches(texts: list[bytes], whole: pa.Array, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches that repeated runs and parts of runs cover: the number of the text, start and end, in order."""
    some = (pa.compute.list_value_length(whole).fill_null(0).to_numpy() > 0) | (pa.compute.list_value_length(parts).fill_null(0).to_numpy() > 0)
    _, runs, start, end, text = runs_of_texts([t if s else b"" for t, s in zip(texts, some.tolist(), strict=True)])
    part = parts.flatten()
    lengths = pa.compute.list_value_length(parts).fill_null(0).to_numpy()
    part_runs = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), part.field("run"))
    own, repeated, partly = _within_texts(runs, text, whole, part_runs)
    at = np.flatnonzero(np.isin(own, repeated))
    # A text can have the run of a part several times.
    order = np.argsort(own, kind="stable")
    low, high = (np.searchsorted(own[order], partly, side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(partly)), high - low)
    run = order[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    first = np.r_[start[at], start[run] + part.field("start").to_numpy()[which]]
    last = np.r_[end[at], start[run] + part.field("end").to_numpy()[which]]
    text = np.r_[text[at], text[run]]
    # Places in all texts laid out with a gap between them, so that no stretch goes on in the next text.
    before = np.cumsum([0, *(len(t) + 1 for t in texts)])[text]
    order = np.argsort(first + before)
    first, last, before, text = first[order], last[order], before[order], text[order]
    reach = np.maximum.accumulate(last + before)
    new = np.flatnonzero(np.r_[True, (first + before)[1:] > reach[:-1]][: len(first)])
    return text[new], first[new], (reach - before)[np.r_[new[1:], len(first)][: len(new)] - 1]


def cut_stretches(text: bytes, stretches: list[tuple[int, int]]) -> bytes:
    """The text without some stretches, which are in order and apart."""
    edges = [0, *(edge for stretch in stretches for edge in stretch), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """What is left of every document as bytes (``kept``), and how many bytes in how many stretches went.

    A cut can part the bytes of a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in utf8(batch.column(1))]
            cuts: dict[int, list[tuple[int, int]]] = {}
            for i, *stretch in zip(*(x.tolist() for x in repeated_stretches(texts, batch.column(2), batch.column(3))), strict=True):
                cuts.setdefault(i, []).append(stretch)
            left = [cut_stretches(t, cuts[i]) if i in cuts else t for i, t in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if i == LAST else i for i in batch.column(0).to_pylist()], pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array([len(t) - len(k) for t, k in zip(texts, left, strict=True)], pa.int64()), pa.array([len(cuts.get(i, ())) for i in range(len(texts))], pa.int64()), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return find_repeats(docs, crowd).mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
