"""A read-only hash table over 64-bit keys, searched for whole numpy arrays at once."""

from __future__ import annotations

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)


class HashIndex:
    """Maps distinct uint64 keys to int32 values; unknown keys give ``missing``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int = -1):
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.shift, self.mask, self.missing = np.uint64(64 - bits), (1 << bits) - 1, missing
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, missing, np.int32)
        used = np.zeros(1 << bits, bool)
        keys, values = keys.astype(np.uint64), values.astype(np.int32)
        slot = self._slot(keys)
        while len(keys):
            # Of the keys that want one free slot the first gets it; the others move on.
            free = ~used[slot]
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            wins = np.zeros(len(slot), bool)
            wins[first] = True
            wins &= free
            used[slot[wins]] = True
            self.keys[slot[wins]], self.values[slot[wins]] = keys[wins], values[wins]
            keys, values, slot = keys[~wins], values[~wins], (slot[~wins] + 1) & self.mask
        self.used = used

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        flat = keys.ravel()
        slot = self._slot(flat)
        same = self.keys[slot] == flat
        out = np.where(same, self.values[slot], self.missing).astype(np.int32)
        left = np.flatnonzero(~same & self.used[slot])
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.mask
            same = self.keys[slot] == flat[left]
            out[left[same]] = self.values[slot[same]]
            on = ~same & self.used[slot]
            left, slot = left[on], slot[on]
        return out.reshape(keys.shape)
