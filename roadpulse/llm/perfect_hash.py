"""A minimal perfect hash table using hash-and-displace (Belazzougui et al., 2009)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest as seeded_hash


class PerfectHashTable:
    """An immutable mapping of n byte strings in exactly n slots, with single-probe lookups.

    A first hash assigns keys to buckets. Each bucket stores the seed of a second hash that maps its
    keys to free slots; a bucket with one key stores its slot directly, as a negative number.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        size = len(entries)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[seeded_hash(key) % size].append(key)

        self._seeds = [0] * size
        free_slots = set(range(size))
        for bucket_idx in sorted(range(size), key=lambda i: -len(buckets[i])):
            keys = buckets[bucket_idx]
            if len(keys) == 1:
                self._seeds[bucket_idx] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {seeded_hash(key, seed) % size for key in keys}
                if len(slots) == len(keys) and slots <= free_slots:
                    self._seeds[bucket_idx] = seed
                    free_slots -= slots
                    break
        self._entries = sorted(entries.items(), key=lambda entry: self.slot(entry[0]))

    def slot(self, key: bytes) -> int:
        """Return a slot in ``range(n)``: unique for each stored key, arbitrary for unknown keys."""
        size = len(self._seeds)
        seed = self._seeds[seeded_hash(key) % size]
        return ~seed if seed < 0 else seeded_hash(key, seed) % size

    def get(self, key: bytes) -> int | None:
        if not self._entries:
            return None
        stored_key, value = self._entries[self.slot(key)]
        return value if stored_key == key else None
