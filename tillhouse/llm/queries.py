"""Predefined queries for the corpus operators, each taking a SparkSession and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic) for a subset of the documents, and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import (
    credentials,
    decontamination,
    host_quality,
    licenses,
    packing,
    personal_data,
    toxicity,
)
from tillhouse.llm.columns import array_sum
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.spans import build_span_report
from tillhouse.llm.tokens import Tokenizer


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and drop low-quality documents and mostly low-quality hosts."""
    return host_quality.evaluate_document_quality(
        read_table(spark, folder, "documents")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in each document, including multi-part credentials."""
    findings_df = credentials.find_secrets(read_table(spark, folder, "documents"))
    return build_span_report(findings_df, credentials.STRONG_KINDS)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences of 256 to 8,192 tokens."""
    documents_df = read_table(spark, folder, "documents")
    return packing.pack_documents(documents_df, Tokenizer.from_rank_file())


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles and keep the first per group."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect personal addresses and numbers (PII) using patterns and learned contexts."""
    findings_df = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    return build_span_report(findings_df, personal_data.SEED_KINDS)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a classifier chain (insult, contempt, threat, then toxic) on the ``labels`` table."""
    documents_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    examples = toxicity.with_keyword_categories(
        toxicity.sample_labelled_examples(documents_df, labels_df)
    )
    return toxicity.fit_toxicity(examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"])


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for each toxicity category and flag whether to keep it."""
    documents_df = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(documents_df, toxicity_model(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte passages and report removal statistics per document.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    documents_df = read_table(spark, folder, "documents")
    return remove_repeated_passages(documents_df, report_words=51).select(
        "doc_id",
        "n_bytes",
        array_sum(transform("removed", lambda run: run["end"] - run["start"])).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        array_sum(col("repeated.words")).alias("n_repeated_words"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses it mentions by name or contains a notice for."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
