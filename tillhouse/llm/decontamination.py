"""Detect benchmark contamination in a corpus to keep evaluation data out of the training set.

The benchmark is the query set. It is indexed in blocks of bounded size, and each block is broadcast
and matched against all documents, so the corpus is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    lit,
    sort_array,
    transform,
)

from tillhouse.llm import batches
from tillhouse.llm.columns import text_or_empty, array_sum, pack_row_struct
from tillhouse.llm.spans import merge_spans
from tillhouse.llm.wu_manber import PatternTable
from tillhouse.storage.scratch import materialize

NGRAM_SIZE = 10
BLOCK_CHARS = 4_000_000
CONTAMINATION_SCHEMA = "struct<n_words: long, hits: array<struct<start: int, end: int>>, items: array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``n_words``, matched word spans (``hits``), ``n_hit`` and ``items``.

    A word is a hit if it is part of a match of ``ngram_size`` consecutive words of a benchmark
    item, or of an entire shorter item. Words are runs of letters and digits, with ASCII letters
    lowercased. ``items`` holds the IDs of the matched items, sorted as strings.

    Returns one row per input row, including rows with a null or duplicate ``doc_id``. In both
    inputs, null and empty texts have no words and long texts are not truncated. Benchmark rows with
    the same ``item_id`` form one item, and a null ID is treated as an empty string. A passage
    shared by several items matches all of them. Other columns are ignored, and an empty benchmark
    produces no hits.
    """
    scanned_df = _scan_documents(
        documents, col("doc_id"), benchmark, ngram_size, block_chars
    )
    n_hit = array_sum(transform("hits", lambda hit: hit["end"] - hit["start"]))
    return scanned_df.select("doc_id", "found.*").withColumn("n_hit", n_hit)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, preserving all columns."""
    scanned_df = _scan_documents(
        documents, pack_row_struct(documents), benchmark, ngram_size, block_chars
    )
    return scanned_df.filter(F.size("found.hits") == 0).select("row.*")


@dataclass(frozen=True)
class BenchmarkBlock:
    """A search index over a block of benchmark items.

    Each n-gram length has its own pattern table, so short items do not slow down the whole search.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: Sequence[tuple[PatternTable, pa.ListArray]]

    @classmethod
    def of(cls, items: Sequence[tuple[str, str]], ngram_size: int) -> "BenchmarkBlock":
        ids = pa.array([item_id for item_id, _ in items], pa.string())
        texts = pa.array([text for _, text in items], pa.string())
        item_ids = pc.unique(ids).sort()
        item_indices = pc.index_in(ids, item_ids).to_numpy()
        words, offsets = batches.split_words(texts, batches.ALPHANUMERIC_MASK)
        vocabulary = pc.unique(words)
        token_ids = _numbered(words, vocabulary)
        word_counts = np.diff(offsets)
        ngram_lengths = np.minimum(word_counts, ngram_size)
        tables = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            row_indices = np.flatnonzero(ngram_lengths == length)
            ngram_counts = word_counts[row_indices] - length + 1
            starts = batches.concat_ranges(offsets[row_indices], ngram_counts)
            table, pattern_ids = PatternTable.of(
                token_ids[starts[:, None] + np.arange(length)]
            )
            pattern_ids, pattern_items = _distinct_pairs(
                pattern_ids, np.repeat(item_indices[row_indices], ngram_counts)
            )
            items_by_pattern = batches.group_into_lists(
                pa.array(pattern_items), pattern_ids, len(table.patterns)
            )
            tables.append((table, items_by_pattern))
        return cls(vocabulary, item_ids, tables)

    def search(self, texts: pa.Array) -> pa.Array:
        """Search the texts and return one ``CONTAMINATION_SCHEMA`` struct for each."""
        words, offsets = batches.split_words(texts, batches.ALPHANUMERIC_MASK)
        # Insert an out-of-vocabulary token after each text so matches and spans cannot cross texts.
        token_ids = np.insert(_numbered(words, self.vocabulary), offsets[1:], 0)
        text_starts = offsets[:-1] + np.arange(len(texts))
        hit_mask = np.zeros(len(token_ids), bool)
        row_indices = [text_starts[:0]]
        item_indices = [text_starts[:0]]
        for table, items_by_pattern in self.tables:
            match_starts, pattern_ids = table.search(token_ids)
            for offset in range(table.length):
                hit_mask[match_starts + offset] = True
            matched_rows, pattern_ids = _distinct_pairs(
                text_starts.searchsorted(match_starts, "right") - 1, pattern_ids
            )
            matched_items = items_by_pattern.take(pattern_ids)
            row_indices.append(np.repeat(matched_rows, matched_items.value_lengths()))
            item_indices.append(matched_items.flatten().to_numpy())
        row_indices, item_indices = _distinct_pairs(
            np.concatenate(row_indices), np.concatenate(item_indices)
        )
        item_lists = batches.group_into_lists(
            self.item_ids.take(item_indices), row_indices, len(texts)
        )
        columns = [np.diff(offsets), _get_hit_spans(hit_mask, text_starts), item_lists]
        return pa.StructArray.from_arrays(columns, ["n_words", "hits", "items"])


def _scan_documents(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    ngram_size: int,
    block_chars: int,
) -> DataFrame:
    """Return ``passthrough_col`` and a ``found`` struct with the merged results of all blocks.

    Materializing between blocks keeps only one block in memory at a time.
    """
    spark = documents.sparkSession
    search_cols = (
        _search_benchmark_block(spark, items, ngram_size)
        for items in _blocks(benchmark, block_chars)
    )
    result_df = documents.select(
        passthrough_col, "text", next(search_cols).alias("found")
    )
    for search_col in search_cols:
        accumulated = col("found")
        block_result = col("more")
        hits = merge_spans(concat(accumulated["hits"], block_result["hits"]))
        items = sort_array(array_union(accumulated["items"], block_result["items"]))
        merged = accumulated.withField("hits", hits).withField("items", items)
        result_df = (
            materialize(result_df, "searched")
            .withColumn("more", search_col)
            .withColumn("found", merged)
        )
    return result_df.drop("text", "more")


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Yield one or more blocks, each with at most ``block_chars`` characters or a single item."""
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")), text_or_empty()
    )
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and size + len(item_id) + len(text) >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(item_id) + len(text) + 1
    yield block


def _search_benchmark_block(
    spark: SparkSession, items: Sequence[tuple[str, str]], ngram_size: int
) -> Column:
    broadcast_block = spark.sparkContext.broadcast(BenchmarkBlock.of(items, ngram_size))
    return batches.apply_text_udf(
        spark, lambda texts: broadcast_block.value.search(texts), CONTAMINATION_SCHEMA
    )


def _numbered(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Encode each word as its one-based vocabulary index, or 0 if it is out of vocabulary."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) * 2**32 + right), 2**32)


def _get_hit_spans(hit_mask: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    bounds = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
    row_indices = text_starts.searchsorted(bounds[:, 0], "right") - 1
    starts, ends = (bounds.T - text_starts[row_indices]).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return batches.group_into_lists(spans, row_indices, len(text_starts))
