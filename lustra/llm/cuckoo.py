"""A cuckoo filter over 64-bit keys with batch insertion and deletion.

Every key leaves a 16-bit fingerprint in one of two buckets of four slots.
Either bucket follows from the other one and the fingerprint, so a filter can
move fingerprints to make room, and forget a key again, without the keys.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter that takes so many keys at a load of 80 % or less."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.uint64)
        return ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was inserted, and for about one in 10,000 others."""
        prints, bucket = self._prints(keys)
        return (self.table[bucket] == prints[:, None]).any(1) | (self.table[self._other(prints, bucket)] == prints[:, None]).any(1)

    def insert(self, keys: np.ndarray, kicks: int = 400) -> bool:
        """Insert distinct keys that are not in the filter; False if it is too full, which leaves it unusable."""
        prints, bucket = self._prints(keys)
        for kick in range(kicks):
            if not len(prints):
                return True
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            first = np.r_[True, bucket[1:] != bucket[:-1]]
            # One fingerprint for each bucket and round: into a free slot, or in place of one that moves on.
            into, new = bucket[first], prints[first]
            free = self.table[into] == 0
            slot = np.where(free.any(1), free.argmax(1), kick % SLOTS)
            moved = self.table[into, slot]
            self.table[into, slot] = new
            out = moved != 0
            waiting = ~first
            prints, bucket = (
                np.r_[moved[out], prints[waiting]],
                np.r_[self._other(moved[out], into[out]), self._other(prints[waiting], bucket[waiting])],
            )
        return not len(prints)

    def delete(self, keys: np.ndarray) -> None:
        """Take out one fingerprint for each key; every key must be in the filter."""
        prints, bucket = self._prints(keys)
        for fingerprint, here, there in zip(prints, bucket, self._other(prints, bucket), strict=True):
            row = here if (self.table[here] == fingerprint).any() else there
            self.table[row, (self.table[row] == fingerprint).argmax()] = 0
