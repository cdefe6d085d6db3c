"""Exact substring deduplication of a corpus using suffix sorting (Lee et al., 2022).

A global suffix array would be many times the size of the corpus, and nearly all of it would index
unique text. Instead, suffixes are sharded by anchor (minimizer), which identical passages share,
and those whose anchor occurs only once are filtered out. The text remaining in each shard is highly
repetitive and is sorted with prefix-free parsing. A passage is repeated if and only if it equals an
adjacent one in sort order.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    crc32,
    flatten,
    inline,
    least,
    lit,
    nvl2,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import batches
from tillhouse.llm.columns import evaluate_once
from tillhouse.llm.prefix_free import find_repeated_windows
from tillhouse.llm.segments import SEGMENTS_SCHEMA, cut_segments
from tillhouse.llm.spans import merge_spans, span
from tillhouse.llm.units import ByteUnit, Unit, WordUnit
from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize

# Composite key of a text: a document's ID and hash, or a segment's anchor and digest.
TEXT_KEY_COLUMNS = ["owner", "check"]


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. They do not affect the result.

    A skewed anchor with more than ``crowded_bytes`` of distinct segments, such as a boilerplate
    line that appears in many contexts, is split recursively using longer anchors. The longest
    anchor is a whole window, which has only one distinct value, so every shard stays close to
    ``shard_bytes``.
    """

    shard_bytes: int = 2**20
    crowded_bytes: int = 2**19

    def anchor_lengths(self, length: int) -> list[int]:
        return sorted(
            {length // 4 + 1, length - length // 12, length - length // 100, length}
        )


def remove_repeated_passages(
    documents_df: DataFrame,
    length: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    report_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it falls in a window of ``length`` bytes that also occurs
    at another position, in the same document or a different one. All occurrences are removed, and
    matching is always against the original input. A span boundary may split a character, so
    ``kept`` is binary; use ``make_valid_utf8`` to convert it to a string. Identical segments are
    detected by two 64-bit hashes, and all others are compared byte by byte.

    A repeated passage of many short words may still be too short to be removed. Setting
    ``report_words`` adds a ``repeated`` column with the spans covered by sequences of that many
    words that also occur elsewhere, ignoring whitespace differences. Each span has ``start`` and
    ``end`` byte offsets and a ``words`` count. Passages that overlap by at least one word are
    merged. These spans are informational and do not affect what is removed.

    Every row is treated as a document, even with a null or duplicate ``doc_id``, so duplicate rows
    count as repeats of each other. Null text is treated as empty, long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    batches.ship_package(documents_df.sparkSession)
    content = coalesce(col("text"), lit("")).cast("binary")
    texts_df = documents_df.select(
        "doc_id",
        coalesce(col("doc_id").try_cast("long"), xxhash64(content)).alias("owner"),
        crc32(content).alias("check"),
        content.alias("content"),
    )
    single_copy_df = texts_df.withColumn("copies", lit(1))
    repeats_df = _find_repeats(
        single_copy_df, ByteUnit, length, sharding.anchor_lengths(length), sharding
    )
    runs = col("runs")
    removed = coalesce(runs, array()).alias("removed")
    kept = when(runs.isNull(), col("content")).otherwise(
        _remove_byte_runs(col("content"), runs)
    )
    output_columns = [
        F.length("content").cast("long").alias("n_bytes"),
        removed,
        kept.alias("kept"),
    ]
    # The runs are tiny relative to each partition, so a shuffle hash join avoids sorting the texts.
    joined_df = texts_df.join(repeats_df.hint("shuffle_hash"), TEXT_KEY_COLUMNS, "left")
    if report_words is not None:
        anchor_lengths = sharding.anchor_lengths(report_words)
        repeats_df = _find_repeats(
            single_copy_df, WordUnit, report_words, anchor_lengths, sharding
        )
        repeats_df = repeats_df.withColumnRenamed("runs", "word_runs")
        joined_df = joined_df.join(
            repeats_df.hint("shuffle_hash"), TEXT_KEY_COLUMNS, "left"
        )
        output_columns.append(
            _word_runs_to_byte_spans(col("content"), col("word_runs")).alias("repeated")
        )
    return joined_df.select("doc_id", *output_columns)


def _find_repeats(
    texts_df: DataFrame,
    unit: Unit,
    length: int,
    anchor_lengths: list[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the repeated ``runs`` of units per text, if any. Each row counts ``copies`` times."""
    segment_fn = partial(
        cut_segments, unit=unit, length=length, anchor_length=anchor_lengths[0]
    )
    texts_df = texts_df.select(*TEXT_KEY_COLUMNS, "copies", "content")
    segments_df = materialize(
        texts_df.mapInArrow(segment_fn, SEGMENTS_SCHEMA), "segments"
    )
    candidates_df = materialize(_filter_shared_anchors(segments_df), "shared")
    distinct_segments_df = materialize(
        _deduplicate_segments(candidates_df, texts_df), "forms"
    )

    anchor_sizes_df = distinct_segments_df.groupBy(col("owner").alias("id")).agg(
        F.sum("size").alias("load")
    )
    skewed_anchors_df = materialize(
        anchor_sizes_df.filter(col("load") > sharding.crowded_bytes), "crowded"
    )
    if anchor_lengths[1:] and skewed_anchors_df.count():
        flagged_df = attach(
            distinct_segments_df, {"owner": skewed_anchors_df}, spread_by=["check"]
        )
        skewed_repeats_df = _find_repeats(
            flagged_df.dropna(subset="load"), unit, length, anchor_lengths[1:], sharding
        )
        repeats_df = _search_shards(
            flagged_df.filter("load IS NULL"), unit, length, sharding
        ).union(skewed_repeats_df)
    else:
        repeats_df = _search_shards(distinct_segments_df, unit, length, sharding)

    segment_runs_df = repeats_df.select(
        concat_ws(":", *TEXT_KEY_COLUMNS).alias("id"), "runs"
    )
    segment_key = concat_ws(":", "anchor", "digest").alias("form")
    occurrences_df = candidates_df.select(
        *TEXT_KEY_COLUMNS, col("position").alias("start"), segment_key
    )
    start = col("start")
    shifted_runs = transform(
        "runs", lambda run: span(start + run["start"], start + run["end"])
    )
    return materialize(
        attach(
            occurrences_df,
            {"form": materialize(segment_runs_df, "found")},
            spread_by=[*TEXT_KEY_COLUMNS, "start"],
        )
        .dropna(subset="runs")
        .groupBy(TEXT_KEY_COLUMNS)
        .agg(flatten(collect_set(shifted_runs)).alias("runs"))
        .withColumn("runs", merge_spans(col("runs"), unit.join_touching)),
        "repeats",
    )


def _filter_shared_anchors(segments_df: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once; only these can contain a repeat."""
    occurrences = F.sum(col("copies") + col("periodic").cast("int")).alias(
        "occurrences"
    )
    shared_anchors_df = (
        segments_df.groupBy(col("anchor").alias("id"))
        .agg(occurrences)
        .filter("occurrences > 1")
    )
    joined_df = attach(
        segments_df,
        {"anchor": shared_anchors_df},
        spread_by=[*TEXT_KEY_COLUMNS, "start"],
    )
    return joined_df.filter("occurrences > 1").drop("occurrences", "periodic")


def _deduplicate_segments(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return distinct segments as texts. ``copies`` is capped at 2, enough to detect a repeat."""
    distinct_segments_df = segments_df.groupBy("anchor", "digest").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct(*TEXT_KEY_COLUMNS, "start", "size")).alias("first"),
    )
    slice_spec = struct("anchor", "digest", "first.size", "copies", "first.start")
    slices_df = distinct_segments_df.groupBy("first.owner", "first.check").agg(
        collect_list(slice_spec).alias("orders")
    )

    def extract_segment(spec: Column, content: Column) -> Column:
        return struct(
            spec["anchor"].alias("owner"),
            spec["digest"].alias("check"),
            spec["size"].alias("size"),
            spec["copies"].alias("copies"),
            substring(content, spec["start"] + 1, spec["size"]).alias("content"),
        )

    extracted = evaluate_once(
        col("content"),
        lambda data: transform("orders", lambda x: extract_segment(x, data)),
    )
    return texts_df.join(slices_df, TEXT_KEY_COLUMNS).select(inline(extracted))


def _search_shards(
    segments_df: DataFrame, unit: Unit, length: int, sharding: ShardingConfig
) -> DataFrame:
    [total_bytes] = segments_df.agg(F.sum(col("size") * col("copies"))).first()
    shard = pmod(
        xxhash64("owner"), lit(math.ceil((total_bytes or 1) / sharding.shard_bytes))
    )
    sharded_df = segments_df.select(
        shard.alias("shard"), *TEXT_KEY_COLUMNS, "copies", "content"
    )

    def search_shard(texts: pa.Table) -> pa.Table:
        return _find_repeated_runs(texts, unit, length)

    output_schema = "owner long, check long, runs array<struct<start: int, end: int>>"
    return sharded_df.groupBy("shard").applyInArrow(search_shard, output_schema)


def _find_repeated_runs(texts: pa.Table, unit: Unit, length: int) -> pa.Table:
    """Return the unit spans covered by consecutive repeated windows for each segment in a shard."""
    expanded_rows = np.append(
        np.arange(len(texts)), np.flatnonzero(texts["copies"].to_numpy() > 1)
    )
    units = unit(texts["content"].take(expanded_rows).combine_chunks())
    rows, starts = find_repeated_windows(
        units.symbols, units.offsets, length, units.ordered
    )
    run_starts = batches.find_run_starts(rows * 2**32 + starts - np.arange(len(starts)))
    ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) - 1 + length
    spans = pa.StructArray.from_arrays(
        np.array([starts[run_starts], ends], np.int32), ["start", "end"]
    )
    runs = batches.group_into_lists(spans, rows[run_starts], len(texts))
    with_runs = texts.select(TEXT_KEY_COLUMNS).append_column("runs", runs)
    return with_runs.filter(runs.value_lengths().to_numpy() > 0)


def _word_runs_to_byte_spans(content: Column, runs: Column) -> Column:
    """Convert word ``runs`` to byte spans with a ``words`` count. Null yields an empty array."""

    def convert_chunk(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        rows = batches.offsets_to_parent_indices(run_lists.offsets.to_numpy())
        starts, ends = (field.to_numpy() for field in run_lists.flatten().flatten())
        fields = np.array(
            [*WordUnit(texts).in_bytes(rows, starts, ends), ends - starts], np.int32
        )
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "words"])
        return batches.group_into_lists(spans, rows, len(texts))

    def convert_batch(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                convert_chunk(texts[chunk], run_lists[chunk])
                for chunk in batches.iter_chunk_slices(texts)
            ]
        )

    convert_udf = arrow_udf(
        convert_batch, "array<struct<start: int, end: int, words: int>>"
    )
    return convert_udf(nvl2(runs, content, lit(b"")), coalesce(runs, array()))


def _remove_byte_runs(content: Column, runs: Column) -> Column:
    """Return the bytes outside ``runs``. Casts between binary and string preserve the bytes."""

    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(evaluate_once(content, extract_gaps), "").cast("binary")
