"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from array import array
from collections.abc import Collection
from itertools import count

from xxhash import xxh64_intdigest


class PerfectHash:
    """Maps n distinct byte strings to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    A first hash partitions the keys into buckets. In descending order of size, each bucket is assigned a seed for a
    second hash that maps all its keys to free slots. A single-key bucket stores its slot directly, encoded as a
    negative number.
    """

    def __init__(self, keys: Collection[bytes]) -> None:
        size = len(keys)
        if not keys or len(set(keys)) < size:
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh64_intdigest(key) % size, []).append(key)

        self._seeds = array("q", [0]) * size
        free_slots = set(range(size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            if len(bucket_keys) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {xxh64_intdigest(key, seed) % size for key in bucket_keys}
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    self._seeds[bucket] = seed
                    free_slots -= slots
                    break

    def slot(self, key: bytes) -> int:
        """Return the slot for ``key``, using at most two hashes and no probing."""
        size = len(self._seeds)
        seed = self._seeds[xxh64_intdigest(key) % size]
        return ~seed if seed < 0 else xxh64_intdigest(key, seed) % size
