"""A cuckoo filter over 64-bit hashes: a small set with deletion and rare false hits, never misses."""

from __future__ import annotations

import numpy as np

from tastegraph.llm.shingles import mix

SLOTS = 4
_KICKS = 200


class CuckooFilter:
    """Buckets of four 16-bit fingerprints, each in one of two buckets; what finds no room is kept in full."""

    def __init__(self, table: np.ndarray, extra: np.ndarray):
        self.table, self.extra = table, extra

    @classmethod
    def sized(cls, keys: int) -> "CuckooFilter":
        """Empty filter with room for ``keys`` hashes at about 80 % load."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.zeros(0, np.uint64))

    @classmethod
    def loads(cls, packed: bytes) -> "CuckooFilter":
        buckets = int(np.frombuffer(packed, np.int64, 1)[0])
        end = 8 + 2 * SLOTS * buckets
        return cls(np.frombuffer(packed[8:end], np.uint16).reshape(buckets, SLOTS).copy(),
                   np.frombuffer(packed[end:], np.uint64).copy())

    def dumps(self) -> bytes:
        return np.int64(len(self.table)).tobytes() + self.table.tobytes() + self.extra.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes)
        hit = (self.table[first] == prints[:, None]).any(axis=1) | (self.table[second] == prints[:, None]).any(axis=1)
        return hit | np.isin(hashes, self.extra) if len(self.extra) else hit

    def insert(self, hashes: np.ndarray) -> None:
        """Add hashes that the filter doesn't hold yet."""
        jumps = self._jump(np.arange(1 << 16, dtype=np.uint16))
        for h, mark, *places in zip(hashes, *(x.tolist() for x in self._places(hashes))):
            trail, at = [], places[0]
            for kick in range(_KICKS):
                free = [(p, s) for p in (places if not kick else [at]) for s in range(SLOTS) if not self.table[p, s]]
                if free:
                    self.table[free[0]] = mark
                    break
                slot = kick % SLOTS
                trail.append((at, slot, int(self.table[at, slot])))
                self.table[at, slot], mark = mark, int(self.table[at, slot])
                at ^= int(jumps[mark])
            else:
                for p, s, old in reversed(trail):
                    self.table[p, s] = old
                self.extra = np.append(self.extra, h)

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before."""
        for h, mark, *places in zip(hashes, *(x.tolist() for x in self._places(hashes))):
            if (at := np.flatnonzero(self.extra == h)).size:
                self.extra = np.delete(self.extra, at[0])
                continue
            held = [(p, s) for p in places for s in range(SLOTS) if self.table[p, s] == mark]
            self.table[held[0]] = 0
