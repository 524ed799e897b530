"""Wu-Manber (1994) multi-pattern matching over sequences of word IDs."""

import numpy as np

from eventspans.llm.words import combine_hashes, concat_ranges

_BLOCK_WORDS = 2
# The scan is vectorized across cursors, with one cursor per chunk of this many words.
_SCAN_CHUNK_SIZE = 256


class PatternTable:
    """Search index for distinct patterns of equal `length`, defined by their offsets (`starts`) in a word ID array.

    The shift table maps the block of words at a cursor to the distance the cursor can advance without skipping a
    match. When the shift is 0, the block's hash selects the bucket of patterns with that suffix. Buckets are sorted
    by prefix hash, so large ones can be binary searched. Candidates are then verified by exact comparison.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self._words = words
        self._starts = starts.astype(np.int32)
        self.length = length
        patterns = self._sequences(words, starts)
        self._block = min(_BLOCK_WORDS, length)
        self._bits = int(np.clip(patterns.size.bit_length() + 1, 10, 23))

        max_shift = length - self._block + 1
        self.shifts = np.full(1 << self._bits, min(max_shift, 255), np.uint8)
        for start in range(max_shift):
            self.shifts[self._slots(patterns[:, start : start + self._block])] = min(
                max_shift - 1 - start, 255
            )
        keys = self._keys(patterns)
        self._order = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._order]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in `words`, including overlapping matches."""
        starts = self.stops(words) - self.length
        windows = self._sequences(words, starts)
        keys = self._keys(windows)
        lower_bounds = np.searchsorted(self._sorted_keys, keys)
        counts = np.searchsorted(self._sorted_keys, keys, "right") - lower_bounds
        ids = self._order[concat_ranges(lower_bounds, counts)]
        is_match = (
            np.repeat(windows, counts, axis=0)
            == self._sequences(self._words, self._starts[ids])
        ).all(axis=1)
        return np.repeat(starts, counts)[is_match], ids[is_match]

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the exclusive end offsets of candidate matches that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(words) + 1, _SCAN_CHUNK_SIZE)
        limits = np.minimum(cursors + _SCAN_CHUNK_SIZE, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(words[cursors[:, None] + np.arange(-self._block, 0)])
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _sequences(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return words[starts[:, None] + np.arange(self.length)]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> np.uint64(64 - self._bits)

    def _keys(self, sequences: np.ndarray) -> np.ndarray:
        suffix = self._slots(sequences[:, -self._block :])
        prefix = _hash_rows(sequences[:, : -self._block])
        return suffix << np.uint64(64 - self._bits) | prefix >> np.uint64(self._bits)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes = combine_hashes(hashes, column)
    return hashes
