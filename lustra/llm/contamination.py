"""Benchmark items that occur in documents, found with a suffix automaton.

All items together make one generalised suffix automaton over words. A
document's words are streamed through it, which gives at every word the length
of the longest passage ending there that also stands in some item. Passages of
at least ``window`` words count, and whole items that are shorter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.tables import documents, utf8

WINDOW = 13
#: Words of items in one automaton; each takes about 1 KB of a worker's memory.
AUTOMATON_WORDS = 100_000
#: ASCII letters in lower case and digits stay, other ASCII characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class ItemAutomaton:
    """The generalised suffix automaton of some items, and which items each passage belongs to."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        #: Items that hold a state's passages, and short items that end with it.
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        self.shortest = window
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]) for item, text in items]
        for _, code in coded:
            state = 0
            for word in code:
                state = self._extend(state, word)
        for item, code in coded:
            self._mark(item, code)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the passages of ``state`` with ``word`` after them, parted from longer ones."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(self.length[state] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = copy
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _mark(self, item: str, code: list[int]) -> None:
        state = 0
        for word in code:
            state = up = self.next[state][word]
            while self.length[up] >= self.window and item not in self.items.get(up, ()):
                self.items[up].add(item)
                up = self.link[up]
        if code and len(code) < self.window:
            self.short[state].append((len(code), item))
            self.shortest = min(self.shortest, len(code))

    def passages(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start and end of each window of an item in the text, with the items that hold it."""
        code = np.fromiter(map(self.vocabulary.get, text, [-1] * len(text)), np.int64, len(text))
        # Only runs of words that stand in some item can hold a passage.
        edges = np.flatnonzero(np.diff(np.r_[False, code >= 0, False]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= self.shortest:
                yield from self._walk(code[start:end].tolist(), start)

    def _walk(self, code: list[int], start: int) -> Iterator[tuple[int, int, set[str]]]:
        following, length, link, window = self.next, self.length, self.link, self.window
        state = matched = 0
        for at, word in enumerate(code, start + 1):
            while word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            if matched >= self.shortest:
                up = state
                if matched >= window:
                    while length[link[up]] >= window:
                        up = link[up]
                    yield at - window, at, self.items[up]
                while self.short and up > 0:
                    for n, item in self.short.get(up, ()):
                        if n <= matched:
                            yield at - n, at, {item}
                    up = link[up]


def item_automata(items: DataFrame, window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """Automata that hold all items (``item_id`` and ``text``), a bounded number of words in each."""
    block: list[tuple[str, bytes]] = []
    size = 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("item_id is not null and text is not null").toLocalIterator():
        text = bytes(text)
        n = len(words(text))
        if block and size + n > AUTOMATON_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item, text))
        size += n
    yield ItemAutomaton(block, window)


def _hit_words(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching spans joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document its number of words, those inside benchmark passages, and whose passages.

    ``spans`` holds the word positions [start, end) of the passages; ``items``
    the ids found, sorted as strings. A null or empty text has no words, and
    items without words or an id are never found. Repeated rows give repeated
    results. Large benchmarks are split over several automata, which the texts
    pass one after another.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = found.select("doc_id", "text", *(F.lit(None).cast(t).alias(c) for c, t in (("items", "array<string>"), ("spans", "array<array<int>>"))), F.lit(0).cast("bigint").alias("n_words"))
    for automaton in item_automata(items, window):
        found = found.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(automaton)), found.schema)
    return found.select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0]).alias("n_hit"), "items", "spans",
    )


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            items, spans, n = [], [], []
            for text, old_items, old_spans in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text = words(text)
                passages = list(automaton.passages(text))
                items.append(sorted(set(old_items or ()).union(*(p[2] for p in passages))))
                spans.append(_hit_words([tuple(s) for s in old_spans or ()] + [p[:2] for p in passages]))
                n.append(len(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(items, batch.column(2).type), pa.array(spans, batch.column(3).type), pa.array(n, pa.int64())], schema=batch.schema)

    return search


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", share: int = 20):
    """Whether benchmark passages make up at least one word in ``share``."""
    return (F.col(n_hit) > 0) & (share * F.col(n_hit) >= F.col(n_words))


def _rewrite(docs: DataFrame, items: DataFrame, window: int, change: Callable[[bytes, Callable], bytes | None]) -> DataFrame:
    """The documents with ``change(text, find)`` as text, without those for which that is null; null texts stay.

    ``find`` gives the joined passages of benchmark items in a list of words.
    """
    at = docs.columns.index("text")
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in item_automata(items, window)]

    def find(text: list[bytes]) -> list[list[int]]:
        return _hit_words([p[:2] for a in automata for p in a.value.passages(text)])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = utf8(batch.column(at))
            new = [None if t is None else change(t, find) for t in old]
            texts = pa.array(new, pa.binary()).cast(batch.schema.field(at).type)
            kept = pa.array([t is None or n is not None for t, n in zip(old, new, strict=True)], pa.bool_())
            yield batch.set_column(at, batch.schema.field(at), texts).filter(kept)

    return docs.mapInArrow(rewrite, docs.schema)


def _is_clean(text: bytes, find: Callable, share: int) -> bool:
    text = words(text)
    hit = sum(end - start for start, end in find(text))
    return not hit or share * hit < len(text)


def cut_passages(text: bytes, find: Callable[[list[bytes]], list[list[int]]], least: int = WINDOW) -> bytes:
    """The text without the passages of at least ``least`` words, each cut up to the word that follows it.

    What a cut brings together is searched again.
    """
    while spans := [s for s in find(words(text)) if s[1] - s[0] >= least]:
        starts = [m.start() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))] + [len(text)]
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at : starts[start]])
            at = starts[end]
        text = b"".join([*kept, text[at:]])
    return text


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """The documents, all columns kept, of which less than one word in ``share`` is benchmark text."""
    return _rewrite(docs, items, window, lambda text, find: text if _is_clean(text, find, share) else None)


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: int = 20, least: int = WINDOW) -> DataFrame:
    """The documents that ``drop_contaminated`` keeps, without their benchmark passages of at least ``least`` words."""
    return _rewrite(docs, items, window, lambda text, find: cut_passages(text, find, least) if _is_clean(text, find, share) else None)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "items",
    )
