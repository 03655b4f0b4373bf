"""A cuckoo filter over 64-bit keys (Fan et al., 2014) for approximate membership tests on an index shard."""

import random
from array import array
from collections.abc import Sequence

BUCKET_SLOTS = 4
INITIAL_BUCKETS = 64
MAX_KICKS = 250
_EMPTY = 0


class CuckooFilter:
    """A filter that stores a 16-bit fingerprint per key in one of two candidate buckets.

    There are no false negatives for keys inserted and not deleted. The false positive rate is about 1 in 8,000.
    """

    def __init__(self, table: bytes = bytes(2 * BUCKET_SLOTS * INITIAL_BUCKETS)):
        self._slots = array("H", table)
        self.n_buckets = len(self._slots) // BUCKET_SLOTS

    @classmethod
    def of(
        cls, keys: Sequence[int], n_buckets: int = INITIAL_BUCKETS
    ) -> "CuckooFilter":
        """Build a filter from distinct keys, doubling ``n_buckets`` until they all fit."""
        while True:
            if n_buckets * BUCKET_SLOTS >= len(keys):
                cuckoo_filter = cls(bytes(2 * BUCKET_SLOTS * n_buckets))
                if all(map(cuckoo_filter.insert, keys)):
                    return cuckoo_filter
            n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        fingerprint, primary, alternate = self._places(key)
        return fingerprint in self._bucket(primary) or fingerprint in self._bucket(
            alternate
        )

    def insert(self, key: int) -> bool:
        """Insert a key. Return False on overflow: a fingerprint was lost and the filter must be rebuilt larger."""
        fingerprint, primary, bucket = self._places(key)
        if self._replace(primary, _EMPTY, fingerprint) or self._replace(
            bucket, _EMPTY, fingerprint
        ):
            return True
        rng = random.Random(key)
        for _ in range(MAX_KICKS):
            slot = bucket * BUCKET_SLOTS + rng.randrange(BUCKET_SLOTS)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
        return False

    def delete(self, key: int) -> bool:
        """Delete a key, which must have been inserted. Return False if its fingerprint is not found."""
        fingerprint, primary, alternate = self._places(key)
        return self._replace(primary, fingerprint, _EMPTY) or self._replace(
            alternate, fingerprint, _EMPTY
        )

    def _places(self, key: int) -> tuple[int, int, int]:
        fingerprint = (key >> 40) % 0xFFFF + 1
        bucket = key % self.n_buckets
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32) % self.n_buckets

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * BUCKET_SLOTS : (bucket + 1) * BUCKET_SLOTS]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old in fingerprints:
            self._slots[bucket * BUCKET_SLOTS + fingerprints.index(old)] = new
        return old in fingerprints
