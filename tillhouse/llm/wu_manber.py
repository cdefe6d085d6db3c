"""Wu-Manber multi-pattern search (1994) over sequences of word ids."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import concat_ranges, splitmix64

BLOCK_SIZE = 2
TABLE_BITS = 20
# The text is split into lanes of this length, which all advance in one vectorized step.
LANE_SIZE = 256


@dataclass(frozen=True)
class PatternTable:
    """Lookup tables for distinct, equal-length ``patterns``, sorted by their ``keys``.

    ``shifts`` maps a block's hash to how far the search can advance when the window ends with that
    block. A key is the hash of a pattern's last block followed by the hash of the rest, so patterns
    with the same suffix share a bucket.
    """

    patterns: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray) -> tuple["PatternTable", np.ndarray]:
        """Build a table from the rows of ``windows`` and return it with each row's pattern id."""
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        length = patterns.shape[1]
        symbols = patterns.ravel()
        block_size = min(BLOCK_SIZE, length)
        starts = np.arange(0, patterns.size, length)
        shifts = np.full(
            2**TABLE_BITS, length - block_size + 1, np.min_scalar_type(length)
        )
        for end in range(block_size, length + 1):
            shifts[_compute_table_slots(symbols, starts + end, block_size)] = (
                length - end
            )
        keys = _compute_pattern_keys(symbols, starts, length)
        order = np.argsort(keys)
        return (
            cls(patterns[order], keys[order], shifts),
            np.argsort(order)[pattern_ids.ravel()],
        )

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping ones."""
        starts = self._unskipped_ends(text) - self.length
        keys = _compute_pattern_keys(text, starts, self.length)
        first_ids = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - first_ids
        starts = np.repeat(starts, counts)
        pattern_ids = concat_ranges(first_ids, counts)
        windows = text[starts[:, None] + np.arange(self.length)]
        is_match = (windows == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _unskipped_ends(self, text: np.ndarray) -> np.ndarray:
        ends = np.arange(self.length, len(text) + 1, LANE_SIZE)
        limits = np.minimum(ends + LANE_SIZE, len(text) + 1)
        candidates = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _compute_table_slots(text, ends, min(BLOCK_SIZE, self.length))
            ]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidates)


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = splitmix64(
            hashes + symbols[starts + offset].astype(np.uint64) + np.uint64(1)
        )
    return hashes


def _compute_table_slots(
    symbols: np.ndarray, ends: np.ndarray, block_size: int
) -> np.ndarray:
    return _hash_windows(symbols, ends - block_size, block_size) >> np.uint64(
        64 - TABLE_BITS
    )


def _compute_pattern_keys(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    block_size = min(BLOCK_SIZE, length)
    suffix_hashes = _compute_table_slots(
        symbols, starts + length, block_size
    ) << np.uint64(64 - TABLE_BITS)
    return suffix_hashes | _hash_windows(
        symbols, starts, length - block_size
    ) >> np.uint64(TABLE_BITS)
