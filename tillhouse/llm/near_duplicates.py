"""Near-duplicate document detection using MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping the lowest ``doc_id``.
2. Cluster candidates that share an LSH bucket and enough signature values.
3. Verify edges within each cluster on the full shingle sets, so each text is fetched about once
   rather than once per band or candidate pair.
4. Group documents by the connected components of the verified edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    base64,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import batches
from tillhouse.llm.columns import text_or_empty, pack_row_struct
from tillhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from tillhouse.llm.spanning import find_spanning_edges
from tillhouse.llm.stars import find_star_components
from tillhouse.operators.joins import attach
from tillhouse.operators.merge import get_latest_records
from tillhouse.storage.scratch import materialize

BLOCK_BYTES = 2**16
# Sized so that a chunk's shingles stay in the CPU cache while all hash functions are applied.
SKETCH_CHUNK_BYTES = 2**18


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the lowest ``doc_id`` in the row's connected component. The similarity
    threshold is inclusive. A null or blank text has no shingles and matches nothing, and long texts
    are not truncated. Rows sharing a ``doc_id`` are treated as one document with the edges of all
    its texts. A row with a null ID is never matched: it has no component and is kept. Other columns
    are ignored, and empty input produces empty output. ``block_bytes`` limits how much data is
    compared at once and does not affect the result.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    sketch = batches.apply_text_udf(
        documents.sparkSession, minhash.sketch, SKETCH_SCHEMA, SKETCH_CHUNK_BYTES
    )
    sketches = documents.select(
        doc_id, octet_length("text").alias("size"), sketch.alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "size", "sketch.*"), "sketches")

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    valid_sketches = valid_sketches.withColumn("digest", base64("digest"))
    unique_sketches = materialize(_deduplicate_sketches(valid_sketches), "originals")
    buckets = materialize(_find_shared_buckets(unique_sketches), "buckets")

    signatures = valid_sketches.select("doc_id", "signature").toDF("id", "payload")
    bucket_members = buckets.select(
        "group", "doc_id", lit(minhash.hashes).alias("weight")
    )
    candidate_edges = find_spanning_edges(
        bucket_members, signatures, minhash.by_signature, block_bytes
    )

    texts = documents.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    texts = texts.select(doc_id, text_or_empty().cast("binary")).toDF("id", "payload")
    group_members = materialize(
        _build_verification_groups(find_star_components(candidate_edges), buckets),
        "candidates",
    )
    verified_edges = find_spanning_edges(
        group_members, texts, minhash.by_full_sets, block_bytes
    )

    components = find_star_components(
        verified_edges.union(_link_exact_duplicates(valid_sketches, unique_sketches))
    )
    return attach(sketches, {"doc_id": components}, spread_by=["digest"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group, preserving all columns.

    Among rows sharing an ID, the one whose text sorts last is kept. All rows with a null ID are kept.
    """
    groups = find_near_duplicate_groups(documents, minhash)
    duplicate_ids = materialize(
        groups.filter(~col("kept")).select("doc_id"), "duplicates"
    )
    rows = documents.select("doc_id", pack_row_struct(documents))
    retained_rows = rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated_rows = get_latest_records(retained_rows, ["doc_id"], ["row.text"])
    return deduplicated_rows.union(rows.filter("doc_id IS NULL")).select("row.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its lowest ``doc_id`` and its number of ``copies``."""
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("size").alias("size"),
        any_value("buckets").alias("buckets"),
    )


def _link_exact_duplicates(
    sketches: DataFrame, unique_sketches: DataFrame
) -> DataFrame:
    duplicated_digests = (
        unique_sketches.filter("copies > 1")
        .select("digest", "doc_id")
        .toDF("id", "original")
    )
    joined = attach(sketches, {"digest": duplicated_digests}, spread_by=["doc_id"])
    return joined.filter("doc_id > original").select("doc_id", "original")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple documents, with its size as ``count``."""
    bucket_members = sketches.select(
        "doc_id", "size", explode("buckets").alias("group")
    )
    shared_buckets = (
        bucket_members.groupBy(col("group").alias("id")).count().filter("count > 1")
    )
    return attach(
        bucket_members, {"group": shared_buckets}, spread_by=["doc_id"]
    ).filter("count > 1")


def _build_verification_groups(clusters: DataFrame, buckets: DataFrame) -> DataFrame:
    """Group candidates for exact comparison, either by whole cluster or by bucket within it.

    Both strategies cover every candidate pair. Near-identical documents share most buckets, so
    their cluster has fewer pairs than its buckets combined. A long chain of slightly different
    texts has far more, so it is split by bucket.
    """
    doc_stats = buckets.groupBy("doc_id").agg(
        F.max("size").alias("weight"),
        F.sum("count").alias("meetings"),
        collect_set("group").alias("buckets"),
    )
    members = doc_stats.join(clusters.withColumnRenamed("id", "doc_id"), "doc_id")
    members = materialize(members, "clusters")
    chain_flags = members.groupBy(col("component").alias("id")).agg(
        (avg("meetings") < count("*")).alias("is_chain")
    )
    bucket_keys = transform("buckets", lambda bucket: xxhash64("component", bucket))
    group_keys = when(col("is_chain"), bucket_keys).otherwise(array("component"))
    flagged_members = attach(members, {"component": chain_flags}, spread_by=["doc_id"])
    return flagged_members.select(
        explode(group_keys).alias("group"), "doc_id", "weight"
    )
