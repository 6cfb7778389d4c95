"""Wu-Manber multi-pattern search for word sequences of equal length.

A window slides over the text. Its last block of words determines how far it can shift without
skipping a match. When the shift is zero, the block selects the bucket of patterns that end with it,
a hash of the preceding words filters that bucket, and the remaining candidates are verified word by
word (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

The text is split into lanes with one window each, so that every step is vectorized across lanes.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.batches import concat_ranges

BLOCK_WORDS = 2
LANE_WORDS = 512
# Shift table slots per pattern block, sized to keep hash collisions with other blocks rare.
SLOTS_PER_BLOCK = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift and hash tables for ``patterns``, a matrix with one distinct sequence of word IDs per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_WORDS, self.length)
        max_shift = self.length - self._block + 1
        self._slot_bits = (SLOTS_PER_BLOCK * max_shift * len(patterns)).bit_length()

        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in ``words`` and the pattern index of every match, including overlapping ones."""
        if len(words) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(words, self.length)
        starts = self._unskipped(windows)
        keys = self._bucket_keys(windows[starts])
        left = np.searchsorted(self._keys, keys, "left")
        right = np.searchsorted(self._keys, keys, "right")
        starts = np.repeat(starts, right - left)
        pattern_indices = self._by_bucket[concat_ranges(left, right - left)]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _unskipped(self, windows: np.ndarray) -> np.ndarray:
        """Return the start offsets of the candidate windows, whose shift is zero."""
        offsets = np.arange(0, len(windows), LANE_WORDS)
        lane_ends = np.minimum(offsets + LANE_WORDS, len(windows))
        candidates = []
        while len(offsets):
            shifts = self._shifts[self._slots(windows[offsets, -self._block :])]
            candidates.append(offsets[shifts == 0])
            offsets = offsets + np.maximum(shifts, 1)
            is_active = offsets < lane_ends
            offsets = offsets[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash(blocks) >> np.uint64(64 - self._slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the slot of each window's last block (high bits) with the hash of the preceding words (low bits)."""
        suffix = self._slots(windows[:, -self._block :]) << np.uint64(
            64 - self._slot_bits
        )
        return suffix | _hash(windows[:, : -self._block]) >> np.uint64(self._slot_bits)


def _hash(sequences: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(sequences), np.uint64)
    for words in sequences.T:
        hashes = (hashes + words.astype(np.uint64)) * _MULTIPLIER
    return hashes
