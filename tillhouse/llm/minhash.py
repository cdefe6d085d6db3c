"""Word shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import batches

SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: binary, signature: binary, buckets: array<long>>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts with a Jaccard similarity of at least ``min_percent``.

    Similarity is measured on sets of word shingles, stored as 64-bit fingerprints. With the default
    bands, the probability that a pair shares no bucket is 3 in a million at exactly 80% similarity
    and 7 in a billion at 85%. ``signature_miss`` is the additional false negative rate of the
    signature filter for a pair at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    signature_miss: float = 1e-6

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """Return how many signature values must match: a binomial quantile at the threshold."""
        threshold = self.min_percent / 100
        n_hashes = self.hashes
        probabilities = (
            math.comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        return sum(cdf <= self.signature_miss for cdf in accumulate(probabilities))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array plus per-text offsets.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with
        fewer than ``shingle_words`` words yields a single shingle containing all of them.
        """
        words, offsets = batches.split_words(texts, batches.NON_WHITESPACE_MASK)
        word_counts = np.diff(offsets)
        padding = self.shingle_words - 1
        padded_hashes = np.insert(
            _hash_words(words), np.repeat(offsets[1:], padding), 0
        )
        shingles = np.zeros(max(len(padded_hashes) - padding, 0), np.uint64)
        for position in range(self.shingle_words):
            shingles = batches.splitmix64(
                shingles + padded_hashes[position : position + len(shingles)]
            )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        shingles = shingles[
            batches.concat_ranges(
                offsets[:-1] + padding * np.arange(len(word_counts)), shingle_counts
            )
        ]

        offsets = np.append(0, np.cumsum(shingle_counts))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.zeros(len(shingles) + 1, bool)
        is_first_occurrence[batches.find_run_starts(shingles)] = is_first_occurrence[
            offsets
        ] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, set digest, 8-bit MinHash signature and LSH buckets."""
        shingles, offsets = self.shingle_sets(texts)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.hashes, len(texts)), np.uint64)
        if len(nonempty_indices):
            # Multiplying by a random odd number gives Dietzfelbinger's universal hash family.
            multipliers = batches.splitmix64(
                np.arange(1, self.hashes + 1, dtype=np.uint64)
            )
            starts = offsets[nonempty_indices]
            min_hashes[:, nonempty_indices] = [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers | np.uint64(1)
            ]
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None]
        for rows in min_hashes.reshape(self.band_rows, self.bands, -1):
            buckets = batches.splitmix64(buckets + rows)
        signatures = batches.splitmix64(min_hashes).T.astype(np.uint8)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        bucket_offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.bands
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                bucket_offsets, buckets.T.ravel().view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def by_signature(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an approximate similarity predicate with high recall and some false positives."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.hashes)
        return (
            lambda query, candidates: (matrix[candidates] == matrix[query]).sum(axis=1)
            >= self.min_agreement
        )

    def by_full_sets(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard similarity predicate. Every text must have at least one word."""
        shingles, offsets = self.shingle_sets(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        set_sizes = np.diff(offsets)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(distinct_shingles), np.int32)
            in_query[shingle_ids[offsets[query] : offsets[query + 1]]] = 1
            intersection_sizes = np.add.reduceat(
                in_query[shingle_ids], offsets[:-1], dtype=np.int64
            )[candidates]
            return 100 * intersection_sizes >= self.min_percent * (
                set_sizes[query] + set_sizes[candidates] - intersection_sizes
            )

        return is_similar


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = batches.flatten_to_bytes(words)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        batches.splitmix64((positions * 256 + data).view(np.uint64)), offsets[:-1]
    )
