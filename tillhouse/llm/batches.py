"""Utilities for processing Arrow batches of text on executors, chunked to bound memory use."""

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.columns import text_or_empty
from tillhouse.storage.scratch import create_scratch_folder

CHUNK_BYTES = 2**21


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.match(pattern, bytes([value])) is not None for value in range(256)]
    )


# Lookup tables of the bytes that can be part of a word. Both treat non-ASCII characters as letters.
NON_WHITESPACE_MASK = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_MASK = _build_byte_mask(rb"[0-9a-z\x80-\xFF]")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF, treating nulls as empty strings."""
    ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_or_empty())


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_starts = find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` without copying it. The inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words and per-text offsets into it."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    is_word_byte = word_byte_mask.take(data)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = data[is_word_byte]
    words = unflatten_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words.view(pa.large_string()), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element of the lists defined by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair in ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def group_into_lists(
    values: pa.Array, sorted_parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by their sorted parent indices."""
    offsets = np.searchsorted(sorted_parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ship_package(spark: SparkSession) -> None:
    """Distribute this library to executors so Python workers can import it without installation."""
    _ship_package_once(spark.sparkContext)


@cache
def _ship_package_once(context: SparkContext) -> None:
    package = files("tillhouse")
    if not isinstance(package, Path):
        return  # Running from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "code")
    folder.write_file("tillhouse-modules.zip", zip_buffer.getvalue())
    context.addPyFile((folder / "tillhouse-modules.zip").path)
