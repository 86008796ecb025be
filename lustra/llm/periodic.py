"""Runs of words that repeat with a period, found while the words arrive.

A run is a longest stretch of words in which words one period apart are equal.
To find runs of four or more repetitions, catchers watch completed blocks of
the text whose lengths are powers of two: when such a block comes again at most
its own length later, the text holds a square (a stretch said twice in a row).
The suffixes before and after a new square are compared to extend it to its
run; squares of one run merge, and runs that reach the end of the text go on
with the next words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.llm.tables import utf8

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
TIMES = 4


def _powers(base: int, first: int, n: int) -> np.ndarray:
    """``base ** first`` and the next powers, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = pow(base, first, 1 << 64)
    return np.multiply.accumulate(steps)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements from the start are equal."""
    step, at = 64, 0
    while at < len(a):
        differ = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 4
    return len(a)


class SquareCatchers:
    """Finds the runs of a sequence of numbers to which more are appended."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        self._sums = np.zeros(1, np.uint64)
        self._inverse = np.zeros(0, np.uint64)
        #: Start, end and period of every square so far, extended as far as the words go.
        self._found: list[list[int]] = []
        self._newest: dict[int, list[int]] = {}

    def append(self, words: np.ndarray) -> None:
        """Add words: open runs go on, and every catcher compares its block with the new ones."""
        before, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        terms = (self.words[before:].astype(np.uint64) + np.uint64(1)) * _powers(BASE, before, len(words))
        self._sums = np.concatenate([self._sums, self._sums[-1] + np.cumsum(terms, dtype=np.uint64)])
        self._inverse = np.concatenate([self._inverse, _powers(INVERSE, before, len(words))])
        for run in self._found:
            if run[1] == before:
                run[1] += _agree(self.words[before:], self.words[before - run[2] : n - run[2]])
        length = 1
        while 2 * length <= n:
            self._catch(length, max(0, before - length + 1), n - length + 1)
            length *= 2

    def _catch(self, length: int, first: int, last: int) -> None:
        """Compare the windows that start from ``first`` to ``last`` with the blocks a period before them.

        Blocks start at each half of their length. A window is compared with
        the one block that starts more than half a length, and at most a
        length, before it.
        """
        half = max(1, length // 2)
        first = max(first, length // 2 + 1)
        if first >= last:
            return
        at = np.arange(first, last)
        block = (-(-at // half) - (2 if length > 1 else 1)) * half
        own = (self._sums[first + length : last + length] - self._sums[first:last]) * self._inverse[first:last]
        edges = np.arange(block[0], block[-1] + half, half)
        blocks = (self._sums[edges + length] - self._sums[edges]) * self._inverse[edges]
        same = np.flatnonzero(own == blocks[(block - block[0]) // half])
        if not len(same):
            return
        start, end, period = block[same], at[same] + length, at[same] - block[same]
        # Within a run of a shorter period, longer ones are its multiples.
        inside = self._reach(half if length > 1 else 0)
        if inside is not None:
            starts, ends = inside
            place = np.searchsorted(starts, start, "right") - 1
            fresh = (place < 0) | (ends[place] < end)
            start, end, period = start[fresh], end[fresh], period[fresh]
        for a, b, p in zip(start.tolist(), end.tolist(), period.tolist(), strict=True):
            newest = self._newest.get(p)
            if newest is None or a < newest[0] or b > newest[1]:
                self._extend(a, b, p)

    def _reach(self, period: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Starts of the runs of up to this period, and the furthest end of those that start no later."""
        rows = sorted(r for r in self._found if r[2] <= period and r[1] - r[0] >= TIMES * r[2])
        if not rows:
            return None
        table = np.array(rows)
        return table[:, 0], np.maximum.accumulate(table[:, 1])

    def _extend(self, a: int, b: int, period: int) -> None:
        """Turn a square into its run, by the words before and after it."""
        w = self.words
        if not np.array_equal(w[a : b - period], w[a + period : b]):
            return  # equal hashes of different words
        b += _agree(w[b:], w[b - period : len(w) - period])
        a -= _agree(w[:a][::-1], w[period : a + period][::-1])
        run = [a, b, period]
        self._found.append(run)
        self._newest[period] = run

    def runs(self, shortest: int = 6) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of each run of four repetitions and ``shortest`` words, in order."""
        kept = {}
        for a, b, period in sorted(self._found, key=lambda r: r[2]):
            if b - a >= max(shortest, TIMES * period):
                kept.setdefault((a, b), period)
        return sorted((a, b - a, period) for (a, b), period in kept.items())


def periodic_runs(words: list[bytes], shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs in a list of words."""
    numbers: dict[bytes, int] = {}
    catchers = SquareCatchers()
    catchers.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    return catchers.runs(shortest)


def find_periodic_runs(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """The periodic runs of every document, and its text without the repetitions.

    Words are parted by ASCII white space. ``runs`` has the start (a word's
    number, from 0), length and period of each stretch that repeats four times
    or more and has ``shortest`` words, by start and period. ``collapsed`` is
    the text's words joined by single spaces; of each run only the first period
    stays. A null or empty text has no words and no runs. Repeated rows give
    repeated results, an empty table an empty one; other columns are ignored.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, collapsed = [], [], []
            for text in utf8(batch.column(1)):
                words = text.split() if text else []
                runs = periodic_runs(words, shortest)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, run), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        find, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of ``find_periodic_runs``: its longest run, and digests of all runs and of the collapsed text.

    Of runs of equal length the one that starts first counts, then the one
    with the shortest period. Without a run, its four columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"), (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("(-longest.less * 1000) div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
