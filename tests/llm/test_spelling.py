"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lustra.llm.spelling import near_words, spelling_variants
from lustra.llm.word_index import WordIndex


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] if len(a) < len(b) else len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def made_words(rng, n, letters="abcé"):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(n)})


@pytest.mark.parametrize("seed", range(30))
def test_index_finds_an_error_in_the_first_half(seed):
    words = made_words(random.Random(seed), 200)
    a, b = WordIndex(words).near(np.arange(len(words)))
    found = {(words[i], words[j]) for i, j in zip(a, b, strict=True)}

    def expected(v, w):
        end = v[len(v) - len(v) // 2 :]
        return len(w) >= len(v) and one_apart(v, w) and w.endswith(end) and one_apart(v[: len(v) - len(end)], w[: len(w) - len(end)])

    assert found == {(v, w) for v in words for w in words if expected(v, w)}


def test_near_words_are_all_pairs_one_letter_apart(spark):
    words = made_words(random.Random(7), 900) + ["q" * 3000, "q" * 3001]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near, r.near_n) for r in near_words(table).collect()]
    expected = {(v, w, i) for v in words for i, w in enumerate(words) if abs(len(v) - len(w)) < 2 and one_apart(v, w)}
    assert len(found) == len(set(found)) and set(found) == expected


def test_variants_follow_forms_to_their_root(spark):
    texts = ["Colour colour COLOUR colours, colours colours"] * 4 + ["color colour"] * 3 + ["colouur coloyur é", None, "", "colouur-coloyur colouur coloyur"]
    texts += ["\u00c9TUDES études"] * 3 + ["\u00c9tudes"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    counts = Counter({"colour": 15, "colours": 12, "color": 3, "colouur": 3, "coloyur": 3, "\u00c9tudes": 4, "études": 3})
    assert {w: r[2] for w, r in found.items()} == counts
    assert found["color"] == ("colour", "colour", 3, 1, 15)
    assert found["colours"] == (None, "colours", 12, 1, None)
    assert found["colouur"] == ("colour", "colour", 3, 2, 15)
    assert found["études"] == (None, "études", 3, 1, None)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_a_chain_of_forms_has_one_root(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 3 * 2**i),) for i, w in enumerate(chain)], "text string")
    found = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert found == {w: (f, chain[-1]) for w, f in zip(chain, [*chain[1:], None], strict=True)}
