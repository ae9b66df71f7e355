"""A vectorized cuckoo filter over 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from dataclasses import dataclass

import numpy as np

from trailmill.llm.texts import HASH_MULTIPLIER

SLOTS_PER_BUCKET = 4
_FEWEST_NESTS, _KEYS_AT_ONCE = 16, 1_024
# Maximum eviction rounds before a filter is considered full, and the maximum load factor after a rebuild.
_MAX_KICKS, _REBUILT_LOAD = 200, 0.5


class FilterOverflow(Exception):
    """Raised when no slot is found for a fingerprint. It is lost, so the filter must be rebuilt from the keys."""


@dataclass
class CuckooFilter:
    """Stores fingerprints of up to 16 ``bits``, each in one of two buckets (rows of ``nests``). 0 marks a free slot.

    Lookups have no false negatives. The false positive rate is at most about ``8 / 2**bits``.
    """

    nests: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray, bits: int = 16) -> "CuckooFilter":
        """Build a filter from the keys, with capacity for at least twice as many."""
        n_buckets = max(
            _FEWEST_NESTS,
            1 << int(len(keys) / (SLOTS_PER_BUCKET * _REBUILT_LOAD)).bit_length(),
        )
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2"), bits)
            try:
                cuckoo_filter.insert(keys)
            except FilterOverflow:
                n_buckets *= 2
            else:
                return cuckoo_filter

    @classmethod
    def from_bytes(cls, slots: bytes, bits: int) -> "CuckooFilter":
        return cls(
            np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy(), bits
        )

    def to_bytes(self) -> bytes:
        return self.nests.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self.locate(keys)
        matches = (self.nests[buckets] == fingerprints[:, None]) | (
            self.nests[self._other(buckets, fingerprints)] == fingerprints[:, None]
        )
        return matches.any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert distinct keys, one per bucket per round. A full bucket evicts an entry to its alternate bucket."""
        fingerprints, buckets = self.locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.nests[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(first_idx)),
            )
            fingerprints[first_idx], self.nests[target_buckets, slots] = (
                self.nests[target_buckets, slots],
                fingerprints[first_idx],
            )
            buckets[first_idx] = self._other(target_buckets, fingerprints[first_idx])
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        if len(fingerprints):
            raise FilterOverflow

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint per key. Every key must have been inserted."""
        fingerprints, primary = self.locate(keys)
        while len(fingerprints):
            buckets = np.where(
                (self.nests[primary] == fingerprints[:, None]).any(axis=1),
                primary,
                self._other(primary, fingerprints),
            )
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            matches = self.nests[target_buckets] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("A key to delete is not in the filter")
            self.nests[target_buckets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            primary = np.delete(primary, first_idx)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and primary bucket index."""
        hashes = keys.astype(np.uint64) * HASH_MULTIPLIER
        fingerprints = (hashes >> 48) % ((1 << self.bits) - 1) + 1
        return fingerprints.astype("<u2"), ((hashes >> 20) % len(self.nests)).astype(
            np.intp
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            (fingerprints * HASH_MULTIPLIER >> 32) % len(self.nests)
        ).astype(np.intp)


def flag_probable_duplicates(keys: np.ndarray, bits: int = 16) -> np.ndarray:
    """Stream keys through a new filter, inserting the misses, and return a mask of the probable duplicates.

    Keys are inserted in rounds of at most one per primary bucket, so at most one copy of a key goes unflagged. On
    overflow, a larger filter is rebuilt from the keys inserted so far.
    """
    seen = CuckooFilter.of(keys[:0], bits)
    is_inserted = np.zeros(len(keys), bool)
    for start in range(0, len(keys), _KEYS_AT_ONCE):
        pending = np.arange(start, min(start + _KEYS_AT_ONCE, len(keys)))
        while len(pending := pending[~seen.contains(keys[pending])]):
            _, first_idx = np.unique(seen.locate(keys[pending])[1], return_index=True)
            is_inserted[pending[first_idx]] = True
            try:
                seen.insert(keys[pending[first_idx]])
            except FilterOverflow:
                seen = CuckooFilter.of(keys[is_inserted], bits)
            pending = np.delete(pending, first_idx)
    return ~is_inserted
