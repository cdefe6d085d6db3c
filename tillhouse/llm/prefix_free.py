"""Suffix sorting via prefix-free parsing (Boucher et al., 2019).

A text is split into phrases wherever the rolling hash of a short window hits a trigger value, and
adjacent phrases overlap by that window. As a result, no phrase suffix longer than the window is a
proper prefix of another. Two text suffixes can therefore be compared by their phrase suffixes in
the dictionary, with ties broken by the following suffixes of the parse. For repetitive text, the
dictionary and the parse are much smaller than the text itself.
"""

from collections.abc import Callable

import numpy as np

from tillhouse.llm import batches

TRIGGER_WINDOW = 8
TRIGGER_MODULUS = 32
# The initial sort, before prefix doubling, bit-packs as many symbols as fit into a 64-bit key.
KEY_BITS = 63
# Adjacent windows are compared in chunks small enough to stay in the CPU cache.
COMPARED_BYTES = 2**16


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width``-byte window by repeatedly doubling the width."""
    base = 0x9E3779B97F4A7C15
    n_windows = max(len(data) - width + 1, 0)
    hashes, current_width = data.astype(np.uint64), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(base, current_width, 2**64)) + hashes[step:]
        )
        current_width += step
    return batches.splitmix64(hashes[:n_windows])


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    depth: int,
    window: int = TRIGGER_WINDOW,
    modulus: int = TRIGGER_MODULUS,
) -> np.ndarray:
    """Sort ``positions`` by the first ``depth`` bytes of their suffixes, within text boundaries."""
    starts, lengths, parse_offsets = _parse_phrases(data, offsets, window, modulus)
    phrase_bytes = data[batches.concat_ranges(starts, lengths)]
    phrases = batches.unflatten_bytes(
        phrase_bytes, np.append(0, np.cumsum(lengths))
    ).dictionary_encode()

    dictionary, dictionary_offsets = batches.flatten_to_bytes(phrases.dictionary)
    dictionary_ranks = compute_suffix_ranks(dictionary, dictionary_offsets, depth)
    entry_offsets = dictionary_offsets[phrases.indices.to_numpy()]

    parse_ranks = compute_suffix_ranks(
        dictionary_ranks[entry_offsets], parse_offsets, depth
    )
    next_parse_ranks = np.append(parse_ranks[1:], 0)
    next_parse_ranks[parse_offsets[1:] - 1] = 0

    phrase_indices = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_indices] + positions - starts[phrase_indices]
    ]
    return positions[
        np.argsort(
            phrase_suffix_ranks * (len(starts) + 1) + next_parse_ranks[phrase_indices]
        )
    ]


def compute_suffix_ranks(
    symbols: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array of the strings delimited by ``offsets``, by prefix doubling.

    Ranks are 1-based. Suffixes that are identical, or match in at least their first ``depth``
    symbols, may share a rank. Each pass sorts only the suffixes that are still tied.
    """
    tied_suffixes = np.arange(len(symbols))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - tied_suffixes
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = KEY_BITS // bits_per_symbol
    padded_symbols = np.append(
        symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)
    )
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded_symbols[offset : offset + len(symbols)]
    short_suffixes = np.flatnonzero(suffix_lengths < prefix_length)
    keys[short_suffixes] &= -1 << bits_per_symbol * (
        prefix_length - suffix_lengths[short_suffixes]
    )

    ranks = np.ones(len(symbols), np.int64)
    sorted_positions = tied_suffixes + 1
    while len(tied_suffixes):
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        run_starts = batches.find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied_suffixes))
        ranks[tied_suffixes] = np.repeat(sorted_positions[run_starts], run_lengths)
        unresolved = np.flatnonzero(
            np.repeat((run_lengths > 1) & (prefix_length < depth), run_lengths)
        )
        unresolved = unresolved[
            suffix_lengths[tied_suffixes[unresolved]] >= prefix_length
        ]
        tied_suffixes = tied_suffixes[unresolved]
        sorted_positions = sorted_positions[unresolved]
        next_ranks = ranks.take(tied_suffixes + prefix_length, mode="clip") * (
            suffix_lengths[tied_suffixes] > prefix_length
        )
        keys = ranks[tied_suffixes] * (len(symbols) + 1) + next_ranks
        prefix_length = 2 * prefix_length
    return ranks


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    sort_fn: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start of each repeated window of ``length`` symbols, in text order.

    ``sort_fn`` sorts positions by their suffixes, up to a given depth.
    """
    positions = batches.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    is_repeated = np.zeros(len(data), bool)
    if len(positions):
        sorted_positions = sort_fn(positions, length)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        chunk_size = COMPARED_BYTES // length + 1
        for chunk_start in range(0, len(sorted_positions), chunk_size):
            chunk_positions = sorted_positions[
                chunk_start : chunk_start + chunk_size + 1
            ]
            chunk_windows = windows[chunk_positions]
            match_indices = np.flatnonzero(
                (chunk_windows[1:] == chunk_windows[:-1]).all(axis=1)
            )
            is_repeated[chunk_positions[match_indices]] = is_repeated[
                chunk_positions[match_indices + 1]
            ] = True
    starts = np.flatnonzero(is_repeated)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return text_indices, starts - offsets[text_indices]


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int, modulus: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each phrase, plus per-text offsets into the phrase list."""

    def get_text_ends(positions: np.ndarray) -> np.ndarray:
        return offsets[np.searchsorted(offsets, positions, "right")]

    triggers = np.flatnonzero(
        rolling_hashes(data, window) <= np.uint64((2**64 - 1) // modulus)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        triggers[triggers + window <= get_text_ends(triggers)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.minimum(boundaries[1:] + window, get_text_ends(starts)) - starts
    return starts, lengths, np.searchsorted(boundaries, offsets)
