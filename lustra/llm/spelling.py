"""Groups of words that are spelling variants of one another.

Two words are near if one letter more, less or other makes one into the other.
Then they share their first or their second half exactly. Words meet in a task
where they share a half; there, an index of suffix ranks matches that half and
goes on across the other one, allowing one error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.llm.tables import remove, save, utf8, whole_groups
from lustra.llm.word_index import WordIndex

LETTERS = "a-z\u00c0-\u00ff"
#: Words of one task, and those indexed together.
PER_TASK, PER_INDEX = 100_000, 50_000


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` of every word with ``shortest`` letters or more that occurs ``least`` times in all texts together.

    Words are runs of the letters A-Z, a-z and those from U+00C0 to U+00FF;
    only A-Z are lower-cased. Null texts have no words. Every row counts, also
    repeated ones.
    """
    word = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: Counter[str] = Counter()
            for text in utf8(batch.column(0)):
                if text:
                    totals.update(word.findall(text.lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every pair of words one letter apart, in both directions.

    ``words`` has distinct words and their number ``n``. A word goes where its
    half goes, and one of even length also where the half of a word one letter
    shorter goes; so each pair meets at the half that they share.
    """
    half, even = F.expr("char_length(word) div 2"), F.expr("char_length(word) % 2 = 0")
    places = []
    for mark, side in (("<", F.reverse("word")), (">", F.col("word"))):
        for less, asks in ((0, True), (1, False)):
            key = F.concat(F.lit(mark), F.right(side, half - less))
            places.append(F.when(F.lit(asks) | even, F.struct(key.alias("key"), F.lit(asks).alias("asks"))))
    rows = words.select("word", "n", F.explode(F.filter(F.array(*places), lambda p: p.isNotNull())).alias("at")).select("at.key", "at.asks", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, PER_INDEX):
            keys, word = group["key"].to_pylist(), group["word"].to_pylist()
            asks, n = group["asks"].to_numpy(), group["n"].to_numpy()
            for mark, step in (("<", -1), (">", 1)):
                here = np.array([k[0] == mark for k in keys], bool)
                # A word may stand in two places; it is indexed once.
                rank: dict[str, int] = {}
                for i in np.flatnonzero(here):
                    if asks[i] or word[i] not in rank:
                        rank[word[i]] = i
                if not rank:
                    continue
                rows = np.fromiter(rank.values(), np.int64, len(rank))
                a, b = WordIndex([w[::step] for w in rank]).near(np.flatnonzero(asks[rows]))
                a, b = rows[np.r_[a, b]], rows[np.r_[b, a]]
                yield pa.RecordBatch.from_arrays([group["word"].take(pa.array(a)).combine_chunks(), group["word"].take(pa.array(b)).combine_chunks(), pa.array(n[b])], ["word", "near", "near_n"])

    tasks = 1 + words.count() * 3 // PER_TASK
    return rows.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(search, "word string, near string, near_n bigint").dropDuplicates(["word", "near"])


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Every word of the documents, with the more frequent word that it is likely a variant of.

    ``form`` is the near word with the largest ``n`` (of equal ones the first
    in code-point order), if it occurs ``times`` as often as the word, else
    null. ``root`` follows the forms to the last one; a word without a form is
    its own root. Of ``docs`` only ``text`` is read; without words the result
    is empty.
    """
    spark = docs.sparkSession
    words, _ = save(count_words(docs, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    better = -F.col("best.less") >= times * F.col("n")
    forms, _ = save(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"), F.when(better, -F.col("best.less")).alias("form_n")
        ),
        "forms",
    )
    # Each step doubles how far a root is followed. Forms are ever more frequent, so this ends.
    steps, path = save(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined, new = save(steps.join(ahead, "root", "left"), "roots")
        remove(spark, path)
        steps, path = joined.select("word", F.coalesce("next", "root").alias("root")), new
        if joined.where("next is not null").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
