"""A full-text index of a list of words, to find those that differ in one letter.

The words stand one after another, parted by a delimiter. Sorting all suffixes
of that text puts those with the same beginning in one interval of ranks, and
the letters before them (the Burrows-Wheeler transform) tell the interval of
every longer beginning. So a word is matched from its end to its start.
"""

from __future__ import annotations

import numpy as np

#: Words searched together, which bounds the number of open intervals.
AT_ONCE = 10_000


class WordIndex:
    """Suffix-rank intervals over distinct words; build one of the reversed words to match from the start."""

    def __init__(self, words: list[str]) -> None:
        #: Numbers of the words in code-point order, in which the text has them.
        self.sorted = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        text = "\0" + "\0".join(words[i] for i in self.sorted.tolist()) + "\0"
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.starts = np.flatnonzero(letters == 0) + 1
        self.lengths = np.diff(self.starts) - 1
        # Letters as small numbers; the delimiter is 0.
        self.letters = np.unique(letters, return_inverse=True)[1].astype(np.int64)
        n, delimiters = len(letters), len(self.starts)
        # Delimiters are ranked by the word behind them, the last one first, which makes all suffixes differ.
        rank = self.letters + delimiters
        rank[self.starts - 1] = np.r_[1:delimiters, 0]
        reach = 1
        while True:
            order = np.lexsort((np.r_[rank[reach:], np.zeros(min(reach, n), np.int64)][:n], rank))
            new = rank[order[1:]] != rank[order[:-1]]
            if new.all():
                break
            after = np.r_[rank[reach:], np.zeros(min(reach, n), np.int64)][:n][order]
            new |= after[1:] != after[:-1]
            rank = np.empty(n, np.int64)
            rank[order] = np.r_[0, np.cumsum(new)]
            reach *= 2
        self.before = self.letters[order - 1]
        self.n = n
        #: Sorted pairs of a letter and the rank of the suffix behind it.
        self.places = np.sort(self.before * n + np.arange(n))

    def _longer(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have one more letter in front."""
        return np.searchsorted(self.places, letter * self.n + low), np.searchsorted(self.places, letter * self.n + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, every letter that stands before one of its suffixes: interval number and letter."""
        intervals, which = np.unique(low * (self.n + 1) + high, return_inverse=True)
        first, size = intervals // (self.n + 1), intervals % (self.n + 1) - intervals // (self.n + 1)
        owner = np.repeat(np.arange(len(intervals)), size)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        most = int(self.letters.max()) + 1
        pairs = np.unique(owner * most + self.before[rows])
        begin = np.searchsorted(pairs, np.arange(len(intervals) + 1) * most)
        count = np.diff(begin)[which]
        state = np.repeat(np.arange(len(low)), count)
        return state, pairs[np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[which], count)] % most

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a queried word and one that has another or a further letter in its first half.

        The second half (the longer one) must match exactly. Both are numbers of words.
        """
        place = np.empty_like(self.sorted)
        place[self.sorted] = np.arange(len(place))
        found = [self._near(place[queries[i : i + AT_ONCE]]) for i in range(0, len(queries), AT_ONCE)]
        return tuple(self.sorted[np.concatenate(x)] for x in zip(*found, strict=True)) if found else (queries, queries)

    def _near(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, start = self.lengths[word], self.starts[word]
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.starts), np.int64)
        until = left - left // 2
        while (going := left > until).any():
            low[going], high[going] = self._longer(self.letters[start[going] + left[going] - 1], low[going], high[going])
            left[going] -= 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # One error made: word, letters left, interval.
        late = tuple(np.zeros(0, np.int64) for _ in range(4))
        while len(word) or len(late[0]):
            state, letter = self._branches(low, high)
            wanted = np.where(left > 0, self.letters[self.starts[word] + left - 1], -1)
            below, above = self._longer(letter, low[state], high[state])
            further, other = letter > 0, (letter > 0) & (letter != wanted[state]) & (left[state] > 0)
            wrong = [(word[state[m]], left[state[m]] - less, below[m], above[m]) for m, less in ((further, 0), (other, 1))]
            right = (letter == wanted[state]) & (left[state] > 0)
            word, left, low, high = word[state[right]], left[state[right]] - 1, below[right], above[right]
            # Those with an error go on without another, up to the delimiter.
            w, rest, a, b = late
            a, b = self._longer(np.where(rest > 0, self.letters[self.starts[w] + rest - 1], 0), a, b)
            alive = a < b
            done = alive & (rest == 0)
            found.append((w[done], a[done] - 1))
            alive &= rest > 0
            late = tuple(np.concatenate(x) for x in zip((w[alive], rest[alive] - 1, a[alive], b[alive]), *wrong, strict=True))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
