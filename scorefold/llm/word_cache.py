"""A cache of token ids per word, with vectorised batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KEY_BYTES, _VALUE_BYTES = 24, 48
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer into byte strings at the given offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: list[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def join_by_offsets(
    parts: pa.Array, offsets: list[int] | np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _pad_strings(strings: pa.Array, width: int) -> np.ndarray:
    """Pad byte strings to fixed-width rows with the length in the last byte. Oversized strings are all zeros, like b""."""
    lengths = pc.binary_length(strings).to_numpy()
    fits = lengths < width
    rows = np.zeros((len(strings), width), np.uint8)
    rows[:, -1] = lengths * fits
    data = join_by_offsets(strings.filter(fits), [0, fits.sum()])[0].as_buffer()
    rows[np.arange(width, dtype=np.uint8) < rows[:, -1:]] = np.frombuffer(
        data, np.uint8
    )
    return rows


def _unpad_strings(rows: np.ndarray) -> pa.Array:
    return split_at_offsets(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]],
        lengths_to_offsets(rows[:, -1]),
    )


class WordCache:
    """A fixed-size, direct-mapped cache keyed by word. Oversized keys and values are not cached."""

    def __init__(self, slot_bits: int = 20) -> None:
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros((2**slot_bits, _KEY_BYTES + _VALUE_BYTES), np.uint8)

    def resolve(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, calling ``compute`` only on the distinct cache misses."""
        encoded = words.dictionary_encode()
        keys = _pad_strings(encoded.dictionary, _KEY_BYTES)
        slot_indices = (keys.view(np.uint64) @ _HASH_MULTIPLIERS) >> self._shift
        cached_entries = self._slots.take(slot_indices, axis=0)
        is_hit = (keys[:, -1] > 0) & (
            cached_entries[:, :_KEY_BYTES].view(np.uint64) == keys.view(np.uint64)
        ).all(axis=1)

        computed = compute(encoded.dictionary.filter(~is_hit))
        new_entries = np.hstack([keys[~is_hit], _pad_strings(computed, _VALUE_BYTES)])
        is_cacheable = (new_entries[:, _KEY_BYTES - 1] > 0) & (new_entries[:, -1] > 0)
        self._slots[slot_indices[~is_hit][is_cacheable]] = new_entries[is_cacheable]

        results = pa.concat_arrays(
            [computed, _unpad_strings(cached_entries[is_hit, _KEY_BYTES:])]
        )
        result_indices = (
            np.where(is_hit, len(computed) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return results.take(result_indices).take(encoded.indices)
