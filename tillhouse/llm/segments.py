"""Split texts into segments so that all occurrences of a passage can be grouped by one key.

A window's anchor is its minimizer: the minimum hash over its fixed-length substrings. It depends
only on the window's units, so identical windows have identical anchors. Adjacent windows usually
share an anchor, and each run of such windows forms one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm import batches
from tillhouse.llm.prefix_free import rolling_hashes
from tillhouse.llm.units import Unit

SEGMENTS_SCHEMA = (
    "owner long, check long, copies int, "
    "position int, start int, size int, anchor long, digest long, periodic boolean"
)
# Windows processed per block, regardless of text length. Sized so their hashes fit in CPU cache.
SCAN_BLOCK_SIZE = 2**16


def cut_segments(
    arriving: Iterator[pa.RecordBatch], unit: Unit, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``content`` into segments that contain each ``length``-unit window exactly once.

    Output batches follow ``SEGMENTS_SCHEMA``. ``position`` is in units, while ``start`` and
    ``size`` are in bytes. A segment is ``periodic`` if its anchor recurs within it, which is always
    the case when two of its windows are identical.
    """
    for batch in (
        input_batch[rows]
        for input_batch in arriving
        for rows in batches.iter_chunk_slices(input_batch["content"])
    ):
        units = unit(batch["content"])
        data, offsets = units.fingerprints(), units.offsets
        if len(data) < length:
            continue
        block_segments = [
            _segment_block(data, offsets, block_start, length, anchor_length)
            for block_start in range(0, len(data) - length + 1, SCAN_BLOCK_SIZE)
        ]
        starts, sizes, anchors, periodic = map(np.concatenate, zip(*block_segments))
        rows, view = np.searchsorted(offsets, starts, "right") - 1, memoryview(data)
        bounds = zip(starts.tolist(), (starts + sizes).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds],
            np.uint64,
        )
        positions = starts - offsets[rows]
        byte_starts, byte_ends = units.in_bytes(
            rows, positions, positions + sizes
        ).astype(np.int32)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(rows)
                    for name in ("owner", "check", "copies")
                },
                "position": positions.astype(np.int32),
                "start": byte_starts,
                "size": byte_ends - byte_starts,
                "anchor": anchors.view(np.int64),
                "digest": digests.view(np.int64),
                "periodic": periodic,
            }
        )


def _segment_block(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    hashes = rolling_hashes(
        data[block_start : block_start + SCAN_BLOCK_SIZE + length - 1], anchor_length
    )
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    n_windows = len(anchors)

    is_segment_start = np.append(True, anchors[1:] != anchors[:-1])
    local_offsets = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [block_start, block_start + n_windows + length]
                )
            )
        ]
        - block_start
    )
    boundaries = np.concatenate([local_offsets, local_offsets - length + 1])
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    local_starts = np.flatnonzero(is_segment_start)

    anchor_recurs = np.append(
        (hashes[: n_windows - 1] == anchors[:-1]) & ~is_segment_start[1:], False
    )
    periodic = np.logical_or.reduceat(anchor_recurs, local_starts)
    starts = block_start + local_starts
    sizes = np.diff(local_starts, append=n_windows) + length - 1
    within_text = starts + sizes <= offsets[np.searchsorted(offsets, starts, "right")]
    return tuple(
        column[within_text]
        for column in (starts, sizes, anchors[local_starts], periodic)
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
