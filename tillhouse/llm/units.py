"""Tokenization units for measuring passages: bytes, or words regardless of spacing.

Both flatten a batch of texts into one ``symbols`` array, in which two symbols are equal if and only
if their units are. ``offsets`` holds the start of each text, followed by the end of the last one.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import batches
from tillhouse.llm.prefix_free import sort_suffixes, compute_suffix_ranks


class ByteUnit:
    join_touching = True

    def __init__(self, texts: pa.Array):
        self.symbols, self.offsets = batches.flatten_to_bytes(texts)

    def fingerprints(self) -> np.ndarray:
        """Return an integer fingerprint for each unit that is stable across batches."""
        return self.symbols

    def in_bytes(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert spans of units to start and end byte offsets, relative to each row's text."""
        return np.array([starts, ends])

    def ordered(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Sort ``positions`` by the first ``depth`` symbols of their suffixes."""
        return sort_suffixes(self.symbols, self.offsets, positions, depth)


class WordUnit:
    """Words delimited by ASCII whitespace. Matching is sensitive to case and punctuation."""

    # The whitespace between two adjacent passages belongs to neither.
    join_touching = False

    def __init__(self, texts: pa.Array):
        data, self._byte_offsets = batches.flatten_to_bytes(texts)
        in_word = batches.NON_WHITESPACE_MASK.take(data)
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        boundary = word_before != word_after
        boundary[self._byte_offsets] = True
        self._starts = np.flatnonzero(boundary & word_after)
        self._ends = np.flatnonzero(boundary & word_before)
        self._letters = data[in_word]
        self.offsets = np.searchsorted(self._starts, self._byte_offsets)

    @cached_property
    def _numbered(self) -> pa.DictionaryArray:
        word_offsets = np.append(0, np.cumsum(self._ends - self._starts))
        return batches.unflatten_bytes(self._letters, word_offsets).dictionary_encode()

    @property
    def symbols(self) -> np.ndarray:
        return self._numbered.indices.to_numpy()

    def fingerprints(self) -> np.ndarray:
        hashes = map(
            xxhash.xxh3_64_intdigest, self._numbered.dictionary.to_numpy(False)
        )
        return np.fromiter(hashes, np.uint64).take(self.symbols)

    def in_bytes(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        first_words = self.offsets[rows] + starts
        last_words = self.offsets[rows] + ends - 1
        return (
            np.array([self._starts[first_words], self._ends[last_words]])
            - self._byte_offsets[rows]
        )

    def ordered(self, positions: np.ndarray, depth: int) -> np.ndarray:
        # Dictionary-encoded words already form a parse, so rank their suffixes directly.
        return positions[
            np.argsort(
                compute_suffix_ranks(self.symbols, self.offsets, depth)[positions]
            )
        ]


Unit = type[ByteUnit] | type[WordUnit]
