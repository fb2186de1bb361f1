"""Static membership filter for 64-bit keys, at about 18 bits per key. See Graf and Lemire, "Binary Fuse Filters" (2022)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

_ARITY = 3


def scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash unsigned keys with the SplitMix64 mixer. Each seed gives a different bijection."""
    mixed = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _peel(
    slots: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys in rounds, removing each via a slot no other remaining key uses. Return None if any keys remain."""
    n_keys = slots.shape[1]
    degrees = np.bincount(slots.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(n_keys), _ARITY))
    rounds = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, _ARITY))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return None if degrees.any() else rounds


@dataclass(frozen=True)
class FuseFilter:
    """Binary fuse filter. A key matches if its cells in three consecutive segments XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1 in 65,536.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from unsigned 64-bit keys, ignoring duplicates. The same key set always gives the same filter."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for arity 3.
        segment_length = 1 << min(18, int(math.log(size) / math.log(3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        n_slots = max(_ARITY, math.ceil(capacity / segment_length)) * segment_length
        for seed in count():
            fuse_filter = cls(seed, segment_length, np.zeros(n_slots, "<u2"))
            slots, fingerprints = fuse_filter._locate(keys)
            if (rounds := _peel(slots, n_slots)) is not None:
                break
        for key_indices, assigned_slots in reversed(rounds):
            fuse_filter.cells[assigned_slots] = fingerprints[
                key_indices
            ] ^ np.bitwise_xor.reduce(fuse_filter.cells[slots[:, key_indices]])
        return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = scrambled(keys, self.seed)
        segment_length = np.uint64(self.segment_length)
        first_segment = (hashes >> np.uint64(16)) % np.uint64(
            len(self.cells) // self.segment_length - _ARITY + 1
        )
        slots = [
            (first_segment + np.uint64(offset)) * segment_length
            + scrambled(hashes, offset) % segment_length
            for offset in range(_ARITY)
        ]
        return np.array(slots, np.int64), hashes.astype("<u2")
