"""Overlap groups against a comparison of all pairs."""

from __future__ import annotations

import random
import time
from pathlib import Path

from lustra.llm.overlap import overlapping_documents
from lustra.llm.tables import save
from lustra.session import shared_dir


def plain_groups(rows, percent=85, shingle=4):
    """Shingle count and smallest linked id of each row."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {}
    for (i, _), x in zip(rows, label, strict=True):
        ids[x] = min(ids.get(x, i), i)
    return sorted((i, len(s), ids[x]) for (i, _), s, x in zip(rows, sets, label, strict=True))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new%d" % rng.randrange(50)], [words[i], "more"]])
    return words or ["left"]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(3), []
    passage = ["p%d" % i for i in range(40)]
    for _ in range(25):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 4, 5, 8, 30, 120, 400]))]
        base += passage if rng.random() < 0.5 else []
        texts += [" ".join(edited(rng, base, rng.randrange(0, 1 + len(base) // 25))) for _ in range(rng.choice([1, 2, 12]))]
    # A chain in which each text is like the next one only, and copies.
    chain = [f"c{i}" for i in range(160)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 60, 6)] + texts[:10] + ["", None, " \t", "", "One", "one"]
    rng.shuffle(texts)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_id string")
    assert sorted(map(tuple, overlapping_documents(docs).collect())) == plain_groups(rows)


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (2, "other words"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, overlapping_documents(docs).collect()), key=str)
    assert found == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (2, 1, 2), (None, 0, None)], key=str)
    assert overlapping_documents(docs.limit(0)).count() == 0


def test_saved_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffles()
    table, _ = save(spark.range(1000).repartition(4, "id"), "test-tidy")
    # Spark deletes them in the background.
    end = time.monotonic() + 20
    while (left := shuffles() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left and table.count() == 1000


def test_lists_of_shingles_do_not_stay_on_disk(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))

    def size() -> int:
        return sum(p.stat().st_size for p in folder.rglob("*.parquet"))

    rng, before = random.Random(4), size()
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))) for i in range(100)], "doc_id long, text string")
    found = overlapping_documents(docs)
    # A fifth of the shingles of each text are looked up: 320 kB in all.
    assert size() - before < 100_000
    assert sorted(map(tuple, found.collect())) == [(i, 1997, i) for i in range(100)]
