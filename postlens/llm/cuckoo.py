"""A cuckoo filter over numpy arrays of 64-bit keys: add, look up and delete many keys at a time."""

from __future__ import annotations

import numpy as np

from postlens.llm.blocks import mix

SLOTS = 4
FIRST_BUCKETS = 1 << 12
MOST_KICKS = 500


class CuckooFilter:
    """Keys leave a 16-bit fingerprint in one of two buckets of four slots.

    Layers double in size; a new one is opened when a key finds no place in the others, so the filter
    grows with its keys. A key that was added is always found; of other keys, a few in ten thousand are.
    """

    def __init__(self, saved: bytes = b""):
        flat, at = np.frombuffer(saved, np.uint16), 0
        self.layers: list[np.ndarray] = []
        while at < len(flat):
            size = SLOTS * FIRST_BUCKETS << len(self.layers)
            self.layers.append(flat[at:at + size].reshape(-1, SLOTS).copy())
            at += size
        self.used = np.count_nonzero(self.layers[-1]) if self.layers else 0

    def save(self) -> bytes:
        return b"".join(layer.tobytes() for layer in self.layers)

    @staticmethod
    def places(keys: np.ndarray, layer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and the two buckets of each key."""
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        one = (keys & np.uint64(len(layer) - 1)).astype(np.int64)
        return prints, one, CuckooFilter.other(one, prints, layer)

    @staticmethod
    def other(bucket: np.ndarray, prints: np.ndarray, layer: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(layer) - 1)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for layer in self.layers:
            prints, one, two = self.places(keys, layer)
            found |= ((layer[one] == prints[:, None]) | (layer[two] == prints[:, None])).any(1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys to the last layer, and to a new one what would fill it over three quarters."""
        while len(keys):
            if self.layers:
                layer = self.layers[-1]
                room = max(0, layer.size * 3 // 4 - self.used)
                if room and self._place(layer, *self.places(keys[:room], layer)[:2]):
                    self.used, keys = self.used + len(keys[:room]), keys[room:]
                    continue
            self.layers.append(np.zeros((FIRST_BUCKETS << len(self.layers), SLOTS), np.uint16))
            self.used = 0

    def _place(self, layer: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> bool:
        """Put fingerprints into their buckets; those they push out go to their other bucket.

        If some find no place, the layer is left as it was.
        """
        rng, done = np.random.default_rng(len(prints)), []
        for _ in range(MOST_KICKS):
            if not len(prints):
                return True
            first = np.unique(bucket, return_index=True)[1]
            target, free = bucket[first], layer[bucket[first]] == 0
            slot = np.where(free.any(1), free.argmax(1), rng.integers(0, SLOTS, len(first)))
            pushed = layer[target, slot]
            layer[target, slot] = prints[first]
            done.append((target, slot, pushed))
            waits = np.ones(len(prints), bool)
            waits[first] = False
            out = pushed != 0
            prints = np.concatenate([prints[waits], pushed[out]])
            bucket = np.concatenate([bucket[waits], self.other(target[out], pushed[out], layer)])
        if len(prints):
            for target, slot, pushed in reversed(done):
                layer[target, slot] = pushed
        return not len(prints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete one fingerprint of each distinct key that the filter holds."""
        for layer in self.layers:
            prints, one, two = self.places(keys, layer)
            left = np.ones(len(keys), bool)
            for bucket in (one, two):
                todo = np.flatnonzero(left & (layer[bucket] == prints[:, None]).any(1))
                while len(todo):  # one key of a bucket at a time: two may share a fingerprint
                    first = todo[np.unique(bucket[todo], return_index=True)[1]]
                    match = layer[bucket[first]] == prints[first, None]
                    hit = match.any(1)
                    layer[bucket[first[hit]], match[hit].argmax(1)] = 0
                    left[first[hit]] = False
                    todo = np.setdiff1d(todo, first)
            keys = keys[left]
        self.used = np.count_nonzero(self.layers[-1]) if self.layers else 0
