"""Best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. The resulting segments are
hash-partitioned into shards of bounded size, which barely affects packing efficiency because each
shard holds thousands of segments. Tokens are shuffled once, and each shard is packed and assembled
in a single task.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tillhouse.llm import batches
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.tokens import Tokenizer

SEQUENCE_LENGTHS = (256, 512, 1024, 2048, 4096, 8192)
SHARD_BYTES = 4_000_000
# Tokenize in large chunks, since a larger chunk has a higher proportion of repeated words.
TOKENIZER_CHUNK_BYTES = 2**24

PIECES_SCHEMA = "doc_id long, token_start long, token_ids array<int>"
SEQUENCES_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, "
    "token_starts array<long>, token_counts array<int>, token_ids array<int>"
)


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_length: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, measured in tokens.

    Each sequence has a fixed ``overhead``, and attention doubles the per-token cost at
    ``attention_length``, so neither the shortest nor the longest length is cheapest per token.
    """
    return {
        length: overhead + length * (1 + length / attention_length)
        for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into training sequences, returning one row per sequence.

    ``costs`` maps each allowed sequence length to its cost. ``token_ids`` holds ``n_tokens``
    tokens, to be padded to ``capacity``. ``doc_ids``, ``token_starts`` and ``token_counts`` give
    the source of each segment, so a trainer can build the attention mask. Every input token appears
    in exactly one sequence.

    Rows with a null or duplicate ``doc_id`` are packed like any other. A null or empty text yields
    only the end-of-text token, and a long text is split into segments of the maximum length. Ties
    are broken by ``doc_id``, so the result does not depend on input partitioning. Other columns are
    ignored, and empty input produces empty output.
    """
    costs = dict(costs or compute_training_costs())
    spark = documents.sparkSession
    batches.ship_package(spark)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Upper bound: one token per byte, plus an end-of-text token per document.
    max_total_tokens = (
        documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 1
    )
    tokenize_fn = partial(
        _tokenize_and_split,
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        longest=max(costs),
    )
    segments = texts.mapInArrow(tokenize_fn, PIECES_SCHEMA)
    segment_hash = xxhash64("doc_id", "token_start", "token_ids")
    shard_id = pmod(col("lot"), lit(math.ceil(max_total_tokens / shard_bytes)))

    def pack_group(key: tuple[pa.Scalar, ...], shard_segments: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), shard_segments, costs)

    sharded_segments = segments.withColumn("lot", segment_hash).withColumn(
        "shard", shard_id
    )
    return sharded_segments.groupBy("shard").applyInArrow(pack_group, SEQUENCES_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return each item's bin index and each bin's capacity.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin
    is opened with the lowest cost per usable token, given the tokens left to pack. Finally, each bin
    is resized to the cheapest capacity that holds its contents. Ties go to the smaller capacity.
    """
    capacities = sorted(costs)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    assignments = []
    loads = []
    remaining_tokens = sum(sizes)

    def select_cheapest_capacity(min_capacity: int, usable_tokens: int) -> int:
        candidates = capacities[bisect_left(capacities, min_capacity) :]
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, usable_tokens),
        )

    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = select_cheapest_capacity(size, remaining_tokens)
            bin_index = len(loads)
            loads.append(0)
        assignments.append(bin_index)
        loads[bin_index] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_index)
    return assignments, [select_cheapest_capacity(load, load) for load in loads]


def _tokenize_and_split(
    arriving: Iterator[pa.RecordBatch], tokenizer: Broadcast, longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in arriving:
        for row_slice in batches.iter_chunk_slices(
            batch["text"], TOKENIZER_CHUNK_BYTES
        ):
            tokens, offsets = tokenizer.value.encode(batch["text"][row_slice])
            segment_counts = -(-np.diff(offsets) // longest)
            doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
            token_starts = (
                batches.concat_ranges(np.zeros_like(segment_counts), segment_counts)
                * longest
            )
            segment_offsets = np.append(
                offsets[doc_indices] + token_starts, len(tokens)
            ).astype(np.int32)
            doc_ids = batch["doc_id"][row_slice].take(doc_indices)
            columns = [
                doc_ids,
                token_starts,
                pa.ListArray.from_arrays(segment_offsets, tokens),
            ]
            yield pa.record_batch(columns, ["doc_id", "token_start", "token_ids"])


def _pack_shard(
    shard_id: int, segments: pa.Table, costs: Mapping[int, float]
) -> pa.Table:
    tokens = segments["token_ids"].combine_chunks()
    metadata = segments.drop_columns("token_ids").append_column(
        "size", tokens.value_lengths()
    )
    metadata = metadata.append_column("piece", pa.array(np.arange(len(segments))))
    tiebreakers = [(name, "ascending") for name in ("doc_id", "token_start", "lot")]
    metadata = metadata.sort_by([("size", "descending"), *tiebreakers])
    assignments, capacities = pack_best_fit(metadata["size"].to_numpy().tolist(), costs)

    metadata = metadata.take(np.argsort(assignments, kind="stable"))
    bin_offsets = np.append(0, np.cumsum(np.bincount(assignments))).astype(np.int32)
    tokens = tokens.take(metadata["piece"].combine_chunks())
    token_offsets = tokens.offsets.to_numpy()[bin_offsets]

    def collect_per_sequence(column_name: str) -> pa.Array:
        return pa.ListArray.from_arrays(
            bin_offsets, metadata[column_name].combine_chunks()
        )

    return pa.table(
        {
            "sequence_id": (shard_id << 32) + np.arange(len(capacities)),
            "capacity": pa.array(capacities, pa.int32()),
            "n_tokens": np.diff(token_offsets),
            "doc_ids": collect_per_sequence("doc_id"),
            "token_starts": collect_per_sequence("token_start"),
            "token_counts": collect_per_sequence("size"),
            "token_ids": pa.ListArray.from_arrays(token_offsets, tokens.values),
        }
    )
