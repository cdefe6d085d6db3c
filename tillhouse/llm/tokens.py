"""Byte-level BPE tokenization using a published rank file."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tillhouse.llm import batches

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that vocabularies in this format expect to be applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer. ``ranks`` maps byte strings to token IDs; the next ID marks end of text."""

    ranks: dict[bytes, int]

    @classmethod
    def from_rank_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, by default from the directory set in ``TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = map(bytes.split, path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens, with ``end_of_text`` after each text, and text offsets.

        No token crosses the boundary just before a word's leading space. Splitting there yields the
        same tokens and lets each distinct word be encoded once instead of at every occurrence.
        """
        data, offsets = batches.flatten_to_bytes(texts)
        is_boundary = _mark_word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = batches.unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        tokens = np.insert(
            encoded.values.to_numpy(), text_offsets[1:], self.end_of_text
        )
        return tokens, text_offsets + np.arange(len(text_offsets))

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word, batching consecutive words with a leading space into one call.

        This is safe because no token crosses the boundary before such a word.
        """
        data, offsets = batches.flatten_to_bytes(words)
        starts_new_chunk = ~_mark_word_starts(data, offsets)[offsets[:-1]]
        chunk_bounds = pairwise(
            [0, *offsets[:-1][starts_new_chunk].tolist(), len(data)]
        )
        texts = (data[start:end].tobytes().decode() for start, end in chunk_bounds)
        encoded = map(self._encoding.encode_ordinary, texts)
        tokens = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_ends = np.cumsum(self._token_sizes[tokens])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), tokens
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        sizes = np.zeros(self.end_of_text, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    def __reduce__(self):
        return Tokenizer, (self.ranks,)


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask (length ``len(data) + 1``) of spaces that precede a word in the same text."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & ~WHITESPACE_LEAD_BYTE_MASK[data[1:]]
    is_word_start[offsets - 1] = False
    return is_word_start
