"""A minimal perfect hash of 128-bit digests (after Limasset et al., SEA 2017)."""

from itertools import count

import numpy as np

from starweave.llm.text import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps the n distinct ``digests``, each a row of two uint64 values, to slots 0 to n - 1.

    Each level is a bit array with one bit set for every digest that hashes to a position without a collision.
    Colliding digests fall through to the next level. A digest's slot is its rank: the number of set bits before its own.
    """

    def __init__(self, digests: np.ndarray):
        distinct = pending = np.unique(digests, axis=0)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        for level in count():
            if not len(pending):
                break
            n_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, level, n_bits)
            is_collision_free = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(is_collision_free, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (words, len(distinct) - len(pending) + np.cumsum(popcounts) - popcounts)
            )
            pending = pending[~is_collision_free[positions]]

        slots = self._unverified(distinct)
        if (np.bincount(slots, minlength=len(distinct)) != 1).any():
            raise AssertionError("two digests were given the same slot")
        self._owners = np.empty_like(distinct)
        self._owners[slots] = distinct

    def __len__(self) -> int:
        return len(self._owners)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or -1 if unknown. Hits can be false positives, so the stored digest is checked."""
        slots = self._unverified(digests)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[(self._owners[slots[hits]] != digests[hits]).any(axis=1)]] = -1
        return slots

    def _unverified(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (words, ranks) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _bit_positions(digests[pending], level, 64 * len(words)), 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words[word_idx] & mask != 0
            slots[pending[is_set]] = (
                ranks[word_idx]
                + np.bitwise_count(words[word_idx] & (mask - np.uint64(1)))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
        % np.uint64(n_bits)
    ).astype(np.int64)
