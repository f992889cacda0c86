"""Static binary-fuse filters in numpy.

A filter answers "was this key in the set?" with about nine bits a key, no
false negatives and one false positive in 256. Each key owns three slots in
three neighbouring segments; their fingerprints XOR to the key's own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser over ``keys + seed`` (wraps around)."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class FuseFilter:
    seed: int
    segment: int  # slots in a segment, a power of two
    segments: int  # segments in which a key's first slot may lie
    table: np.ndarray

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        span, mask = np.uint64(self.segments * self.segment), np.uint64(self.segment - 1)
        first = ((hashes >> np.uint64(32)) * span) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((hashes >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (hashes & mask)
        return np.stack([first, second, third]).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        hashes = _mixed(keys.astype(np.uint64), self.seed)
        a, b, c = self.table[self.slots(hashes)]
        return (a ^ b ^ c) == _fingerprints(hashes)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """Filter over the distinct ``keys``; tries new seeds until the keys peel off."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 2 ** max(2, int(math.log(n) / math.log(3.33) + 2.25))
    slots = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
    segments = max(1, math.ceil(slots / segment) - 2)
    seed = 0
    while True:
        made = FuseFilter(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
        if _filled(made, keys):
            return made
        seed += 1
        if seed % 20 == 0:  # very small sets may need more room
            segments += 1


def _filled(made: FuseFilter, keys: np.ndarray) -> bool:
    """Peel the keys in layers, each key by a slot that it alone still uses,
    then set those slots from the last layer to the first."""
    hashes = _mixed(keys, made.seed)
    slots = made.slots(hashes)
    users = np.bincount(slots.ravel(), minlength=len(made.table))
    total = np.zeros(len(made.table), np.int64)  # sum of the users' indexes: with one user, the user
    np.add.at(total, slots.ravel(), np.tile(np.arange(len(keys)), 3))
    layers, left = [], len(keys)
    free = np.flatnonzero(users == 1)
    while len(free):
        key, at = np.unique(total[free], return_index=True)
        layers.append((key, free[at]))
        left -= len(key)
        touched = slots[:, key].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(total, touched, np.tile(key, 3))
        touched = np.unique(touched)
        free = touched[users[touched] == 1]
    if left:
        return False
    prints = _fingerprints(hashes)
    for key, slot in reversed(layers):
        a, b, c = made.table[slots[:, key]]  # the slot to set is still zero
        made.table[slot] = prints[key] ^ a ^ b ^ c
    return True
