"""A compact hash table of byte strings, backed by two NumPy arrays, with vectorized batch probing."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from starmart.llm.workers import bytes_and_offsets, mix64

_KEY_BYTES = 24


def encode_keys(values: pa.Array) -> np.ndarray:
    """Encode each value as three 64-bit words: its bytes and length, or its BLAKE2 digest if 24 bytes or longer."""
    data, offsets = bytes_and_offsets(values)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)[lengths]
    for row in np.flatnonzero(lengths == _KEY_BYTES):
        digest = blake2b(
            data[offsets[row] : offsets[row + 1]], digest_size=_KEY_BYTES
        ).digest()
        keys[row] = np.frombuffer(digest, np.uint8)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class KeyIndex:
    """Maps up to ``capacity`` keys to zero-based indices, using open addressing with a load factor of at most 0.5."""

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros((capacity + 1, _KEY_BYTES // 8), np.uint64)
        # Each slot stores its key's index plus one, so that 0 marks an empty slot.
        self._slots = np.zeros(2 << max(capacity - 1, 0).bit_length(), np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            stored_indices = self._slots[slots] - 1
            difference = self._keys.take(stored_indices, axis=0) ^ keys.take(
                pending, axis=0
            )
            is_collision = (stored_indices >= 0) & (
                (difference[:, 0] | difference[:, 1] | difference[:, 2]) != 0
            )
            indices[pending] = stored_indices
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return indices

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys and return their sequential indices. Keys must be distinct and not already present."""
        indices = self.size + np.arange(len(keys))
        self._keys[indices] = keys
        self.size += len(keys)
        pending = indices + 1
        slots = self._first_slots(keys)
        while len(pending):
            is_empty = self._slots[slots] == 0
            self._slots[slots[is_empty]] = pending[is_empty]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = self._next(slots[is_collision])
        return indices

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
        return hashes.view(np.int64) & (len(self._slots) - 1)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
