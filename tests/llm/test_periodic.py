"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lustra.llm.periodic import SquareCatchers, find_periodic_runs, periodic_runs, run_digests


def plain_runs(words, shortest=6):
    """Every longest stretch of each period, less those that have a shorter period."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def random_words(rng):
    words = []
    while len(words) < rng.randrange(1, 150):
        unit = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return words


@pytest.mark.parametrize("seed", range(300))
def test_runs_match_a_plain_search_however_the_words_arrive(seed):
    rng = random.Random(seed)
    words = random_words(rng)
    expected = plain_runs(words)
    assert periodic_runs([b"%d" % w for w in words]) == expected
    catchers, at = SquareCatchers(), 0
    while at < len(words):
        step = rng.choice([1, 1, 2, 7, 40])
        catchers.append(np.array(words[at : at + step]))
        at += step
    assert catchers.runs() == expected


def test_thue_morse_words_have_no_runs_and_long_repeats_are_found_whole():
    thue = [bin(i).count("1") % 2 for i in range(1 << 14)]
    assert periodic_runs([b"%d" % w for w in thue]) == []
    assert periodic_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    unit = [b"%d" % i for i in range(1000)]
    assert periodic_runs([b"x"] + unit * 50 + [b"y"]) == [(1, 50_000, 1000)]


def test_documents_of_every_kind(spark):
    rows = [(1, "a b a b a b a b c", "x"), (1, "a b a b a b a b c", "x"), (2, None, None), (None, " \n", "x"), (3, "é é é é é é", "x"), (4, "no run here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in find_periodic_runs(docs).collect()}
    assert found == {(1, 9, ((0, 8, 2),), "a b c"), (2, 0, (), ""), (None, 0, (), ""), (3, 6, ((0, 6, 1),), "é"), (4, 3, (), "no run here")}
    digests = {r.doc_id: r for r in run_digests(find_periodic_runs(docs)).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 0, 8, 2, 4000)
    assert digests[4].start is None and digests[4].runs_sha256 == digests[2].collapsed_sha256
    assert find_periodic_runs(docs.limit(0)).count() == 0
