"""Find which members of a group are connected by similarity, without enumerating all pairs.

A group can be as large as a third of the corpus, so it is hash-partitioned into blocks of bounded
size. One member, the pivot, is replicated to every block. In a group of near-duplicates, all
members connect to the pivot and the cost is linear. Outliers that do not (flagged as ``stray``) are
then compared with the whole group, tile by tile, so no connection is missed. Each task emits fewer
edges than it has members.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.measures import zero_if_null
from tillhouse.llm import batches
from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize

# Takes a block's payloads and returns a function that tests candidates for similarity to a member.
ComparatorFactory = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Each tile side spans several blocks, since larger tiles mean less replication of each member.
BLOCKS_PER_TILE_SIDE = 8
OUTPUT_BATCH_ROWS = 2048
LABELLED_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "label": pa.int64(),
        "stray": pa.bool_(),
        "payload": pa.binary(),
    }
)


def find_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    comparer: ComparatorFactory,
    block_bytes: int,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all similar pairs within groups.

    ``members_df`` has ``group``, ``doc_id`` and ``weight`` (the payload size), and is read more
    than once. ``payloads_df`` has ``id`` and the binary ``payload`` passed to ``comparer``.
    """
    batches.ship_package(members_df.sparkSession)
    blocks_df = materialize(_assign_blocks(members_df, block_bytes), "blocks")
    with_payloads_df = attach(
        blocks_df, {"doc_id": payloads_df}, spread_by=["group", "cell"]
    )
    labelled_df = materialize(
        _label_local_components(
            with_payloads_df.withColumn("label", col("doc_id")), comparer
        ),
        "labels",
    )
    multi_block_df = labelled_df.where(isnotnull("payload"))
    outlier_groups_df = materialize(
        _find_groups_with_outliers(multi_block_df, block_bytes * BLOCKS_PER_TILE_SIDE),
        "unsettled",
    )
    if not outlier_groups_df.isEmpty():
        labelled_df = labelled_df.union(
            _label_local_components(
                _assign_tiles(multi_block_df, outlier_groups_df), comparer
            )
        )
    return labelled_df.where("doc_id != label").select("doc_id", "label").toDF("a", "b")


def _assign_blocks(members_df: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each group into blocks and replicate its pivot to every block.

    A random pivot most likely belongs to the largest near-duplicate cluster in its group.
    """
    groups_df = members_df.groupBy(col("group").alias("id")).agg(
        min_by("doc_id", xxhash64("group", "doc_id")).alias("pivot"),
        least(ceil(F.sum("weight") / block_bytes), ceil(count("*") / 2)).alias(
            "blocks"
        ),
    )
    blocks_df = attach(members_df, {"group": groups_df}, spread_by=["doc_id"]).select(
        "group",
        _hash_bucket(col("blocks")).alias("cell"),
        (col("blocks") > 1).alias("divided"),
        "pivot",
        "doc_id",
    )
    exploded_id = explode(array("doc_id", "pivot")).alias("doc_id")
    with_pivots_df = blocks_df.select("group", "cell", "divided", "pivot", exploded_id)
    is_pivot = (col("doc_id") == col("pivot")).alias("is_pivot")
    return with_pivots_df.select(
        "group", "cell", "divided", is_pivot, "doc_id"
    ).distinct()


def _find_groups_with_outliers(multi_block_df: DataFrame, side_bytes: int) -> DataFrame:
    """Return groups with outliers and the number of tile sides their outliers and core need.

    The core (the pivot's component) has no rows if block 0 is empty and nothing connects to the
    pivot. Each outlier has already been compared with the pivot in its own block, but the outliers
    must still be compared with each other.
    """
    size = octet_length("payload")
    is_outlier = col("stray")
    groups_df = multi_block_df.groupBy(col("group").alias("id")).agg(
        ceil(F.sum(when(is_outlier, size)) / side_bytes).alias("stray_sides"),
        ceil(zero_if_null(F.sum(when(~is_outlier, size))) / side_bytes).alias(
            "core_sides"
        ),
        F.min(when(~is_outlier, col("label"))).alias("core_label"),
    )
    return groups_df.where("stray_sides > 0")


def _assign_tiles(multi_block_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Number each group's tile sides, outliers first, and pair each outlier side with all sides."""
    is_outlier, outlier_sides, core_sides = map(
        col, ("stray", "stray_sides", "core_sides")
    )
    side = when(is_outlier, _hash_bucket(outlier_sides)).otherwise(
        outlier_sides + _hash_bucket(core_sides)
    )
    n_paired_sides = when(is_outlier, outlier_sides + core_sides).otherwise(
        outlier_sides
    )
    return (
        attach(multi_block_df, {"group": groups_df}, spread_by=["doc_id", "label"])
        .where(outlier_sides > 0)
        .withColumn(
            "label", when(is_outlier, col("label")).otherwise(col("core_label"))
        )
        .withColumn(
            "partner", explode(sequence(lit(0).cast("long"), n_paired_sides - 1))
        )
        .withColumn(
            "cell", shiftleft(least(side, "partner"), 32) + greatest(side, "partner")
        )
        .withColumns({"divided": lit(False), "is_pivot": ~is_outlier})
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_buckets)


def _label_local_components(
    cells_df: DataFrame, comparer: ComparatorFactory
) -> DataFrame:
    """Assign each member the minimum label of its connected component within its block or tile."""
    sorted_df = (
        cells_df.select(
            "group", "cell", "divided", "is_pivot", "doc_id", "label", "payload"
        )
        .repartition("group", "cell")
        .sortWithinPartitions("group", "cell", "is_pivot", "doc_id")
    )
    return sorted_df.mapInArrow(
        partial(_label_cells, comparer=comparer), from_arrow_schema(LABELLED_SCHEMA)
    )


def _label_cells(
    arriving: Iterator[pa.RecordBatch], comparer: ComparatorFactory
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in arriving
        for row in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
    )
    results = (
        result
        for cell_key, cell_rows in groupby(rows, itemgetter(0, 1, 2))
        for result in _label_cell(*cell_key, [row[3:] for row in cell_rows], comparer)
    )
    while output_rows := list(islice(results, OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*output_rows)), LABELLED_SCHEMA)


def _label_cell(
    group: int,
    cell_id: int,
    is_multi_block: bool,
    rows: list[tuple],
    comparer: ComparatorFactory,
) -> Iterator[tuple]:
    """Label the connected components of one block or tile.

    Members of a multi-block group keep their payload for the tile pass. The pivot keeps its payload
    only in block 0.
    """
    pivot_flags, doc_ids, labels, payloads = zip(*rows)
    labels = _merge_similar_labels(np.array(labels), comparer(payloads)).tolist()
    for is_pivot, doc_id, label, payload in zip(pivot_flags, doc_ids, labels, payloads):
        keep_payload = is_multi_block and (cell_id == 0 or not is_pivot)
        if keep_payload or label != doc_id:
            yield group, doc_id, label, label != labels[-1], (
                payload if keep_payload else None
            )


def _merge_similar_labels(
    labels: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge the labels of similar members, skipping pairs that already share a label."""
    for member in range(len(labels) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if not len(candidates):
            break
        matched_labels = labels[candidates[is_similar(member, candidates)]]
        if len(matched_labels):
            merge_mask = (labels[:, None] == matched_labels).any(axis=1) | (
                labels == labels[member]
            )
            labels[merge_mask] = labels[merge_mask].min()
    return labels
