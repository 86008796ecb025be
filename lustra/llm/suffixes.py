"""Deep-shallow sorting of suffixes into groups that start with the same bytes."""

from __future__ import annotations

import numpy as np

WORD = 8


def equal_prefixes(text: np.ndarray, starts: np.ndarray, depth: int, shallow: int = 16) -> np.ndarray:
    """A number for each suffix of ``text`` that begins at ``starts``, equal for those whose first ``depth`` bytes are.

    All suffixes are ``depth`` bytes long or longer. Multikey quicksort by
    words of eight bytes parts them to the ``shallow`` depth. What is left are
    groups with long common prefixes. Each becomes a blind trie: it is built
    around one of its suffixes, and the others leave that path at the first
    byte that differs, where those with the same byte go on as a trie of their
    own. All groups are worked on at once.
    """
    group, alive = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for at in range(0, shallow, WORD):
        word = np.zeros(len(alive), np.uint64)
        for i in range(WORD):
            word = word << np.uint64(8) | text[starts[alive] + at + i]
        order = np.lexsort((word, group[alive]))
        alive, word = alive[order], word[order]
        new = np.r_[True, (word[1:] != word[:-1]) | (group[alive][1:] != group[alive][:-1])][: len(alive)]
        group[alive] = alive[new][np.cumsum(new) - 1]
        # A suffix alone in its group is done.
        alive = alive[~(new & np.r_[new[1:], True][: len(alive)])]
    while len(alive):
        first = np.r_[True, group[alive][1:] != group[alive][:-1]]
        path = starts[alive[first][np.cumsum(first) - 1]]
        branch = np.full(len(alive), depth, np.int16)
        on_path = np.arange(len(alive))
        for at in range(shallow, depth):
            same = text[starts[alive[on_path]] + at] == text[path[on_path] + at]
            branch[on_path[~same]] = at
            on_path = on_path[same]
        group[alive[on_path]] = alive[first][np.cumsum(first) - 1][on_path]
        left = np.flatnonzero(branch < depth)
        alive, branch = alive[left], branch[left].astype(np.int64)
        key = branch << 8 | text[starts[alive] + branch]
        order = np.lexsort((key, group[alive]))
        alive, key = alive[order], key[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (group[alive][1:] != group[alive][:-1])][: len(alive)]
        group[alive] = alive[new][np.cumsum(new) - 1]
    return group
