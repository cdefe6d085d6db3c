"""PII detection and redaction using regex seeds and bootstrapped context patterns.

Addresses and numbers with a verifiable format are the seeds. Their surrounding words become context
patterns such as ``call me on _``. Patterns and instances form a corpus-wide bipartite graph and are
scored alternately: a pattern is trusted if its instances are labeled with the same kind, and an
instance is labeled if it occurs in trusted patterns. This finds identifiers that the regexes miss.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm import batches
from tillhouse.llm.columns import pack_row_struct
from tillhouse.llm.mentions import PII_PATTERNS, MENTION_TYPE, find_mentions
from tillhouse.llm.spans import SPANS_SCHEMA, redact_documents, span
from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize

SEED_KINDS = list(PII_PATTERNS)
# Context window sizes for patterns, as (words before, words after) the instance.
PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's confidence for a kind is the total score of its instances of that kind, divided by
    its instance count plus one. An unlabeled instance counts as only ``unknown_weight``, since it
    may be undetected PII. An instance's score is the confidence of its best pattern, so scores
    decay with distance from the seeds, limiting semantic drift. An instance is labeled only if at
    least ``min_trusted_share`` of its distinct contexts are trusted, which avoids labeling a date
    or version number that happens to occur in one.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    min_trusted_share: float = 0.25
    iterations: int = 3


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` as code point offsets, sorted by start.

    Seed spans have kind email, ip, card or phone, and may overlap. An identifier that occurs in a
    trusted pattern, or was labeled elsewhere in the corpus, gets a kind such as ``phone_like``. The
    confidence threshold is inclusive, and ties go to the kind that sorts last alphabetically.

    Every input row produces one output row, including rows with a null or duplicate ``doc_id``, but
    duplicate mentions add no evidence. Null and empty texts have no spans, long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    return _with_pii_spans(documents, struct("doc_id"), bootstrap).select(
        "row.doc_id", "spans"
    )


def redact_personal_data(
    documents: DataFrame,
    placeholder: str = "[PERSONAL]",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace ``find_personal_data`` spans with ``placeholder``, keeping all rows and columns."""
    return redact_documents(
        _with_pii_spans(documents, pack_row_struct(documents), bootstrap), placeholder
    )


def learn_trusted_patterns(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each learned ``pattern`` with its ``kind`` and ``confidence`` for manual review."""
    patterns, _ = _run_bootstrap(_scan_mentions(documents, struct("doc_id")), bootstrap)
    return patterns.select("id", "guess.kind", "guess.score").toDF(
        "pattern", "kind", "confidence"
    )


def _scan_mentions(documents: DataFrame, row_struct: Column) -> DataFrame:
    """Extract each row's ``mentions`` and assign a row ID (``number``), materialized for stability."""
    mentions = batches.apply_text_udf(
        documents.sparkSession,
        find_mentions,
        from_arrow_type(pa.list_(MENTION_TYPE)).simpleString(),
    )
    doc_mentions = documents.select(row_struct.alias("row"), mentions.alias("mentions"))
    return materialize(
        doc_mentions.withColumn("number", monotonically_increasing_id()), "mentions"
    )


def _with_pii_spans(
    documents: DataFrame, row_struct: Column, bootstrap: BootstrapConfig
) -> DataFrame:
    doc_mentions = _scan_mentions(documents, row_struct)
    patterns, instances = _run_bootstrap(doc_mentions, bootstrap)

    unlabeled_mentions = doc_mentions.select("number", inline("mentions")).where(
        isnull("kind")
    )
    edges = unlabeled_mentions.select(
        "number", "start", "end", "instance", _explode_patterns()
    )
    lookups = {
        "pattern": patterns,
        "instance": instances.withColumnRenamed("guess", "known"),
    }
    best_prediction = greatest("guess", "known")
    predicted_span = span(
        col("start"), col("end"), kind=concat("best.kind", lit("_like"))
    )
    discovered_spans = (
        attach(edges, lookups, spread_by=["number", "start"])
        .where(best_prediction.isNotNull())
        .groupBy("number", "start", "end")
        .agg(F.max(best_prediction).alias("best"))
        .groupBy("number")
        .agg(collect_list(predicted_span).alias("discovered"))
    )
    seed_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: span(mention["start"], mention["end"], kind=mention["kind"]),
    )
    spans = sort_array(
        concat(seed_spans, coalesce("discovered", array().cast(SPANS_SCHEMA)))
    )
    joined = doc_mentions.join(
        materialize(discovered_spans, "discovered"), "number", "left"
    )
    return joined.select("row", spans.alias("spans"))


def _run_bootstrap(
    doc_mentions: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return trusted patterns and labeled instances, each with an ``id`` and a prediction (``guess``)."""
    mentions = doc_mentions.select(inline("mentions"))
    contexts = materialize(
        mentions.select("instance", "kind", "before", "after").distinct(), "graph"
    )
    context_hash = xxhash64("before", size("before"), "after").alias("context")
    edges = contexts.select("instance", "kind", context_hash, _explode_patterns())
    seeds = contexts.dropna(subset="kind").select(
        "instance", _make_prediction(lit(1.0), col("kind"))
    )

    instances = materialize(_select_best_predictions(seeds), "instances")
    for _ in range(max(bootstrap.iterations, 1)):
        patterns = materialize(_score_patterns(edges, instances, bootstrap), "patterns")
        inferred_instances = _score_instances(
            edges.where(isnull("kind")), patterns, bootstrap
        )
        previous_count = instances.count()
        instances = materialize(
            _select_best_predictions(instances.union(inferred_instances)), "instances"
        )
        if instances.count() == previous_count:
            break
    return patterns, instances


def _score_patterns(
    edges: DataFrame, instances: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    pairs = edges.select("pattern", "instance").dropna().distinct()
    total_weight = (
        F.sum(when(isnull("guess"), bootstrap.unknown_weight).otherwise(1)) + 1
    )

    def score_kind(kind: str) -> Column:
        support = F.sum(
            when(col("guess.kind") == kind, col("guess.score")).otherwise(0)
        )
        return _make_prediction(support / total_weight, lit(kind))

    return (
        attach(pairs, {"instance": instances}, spread_by=["pattern"])
        .groupBy(col("pattern").alias("id"))
        .agg(greatest(*map(score_kind, SEED_KINDS)).alias("guess"))
        .where(col("guess.score") >= bootstrap.min_confidence)
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    return (
        attach(edges, {"pattern": patterns}, spread_by=["instance", "context"])
        .groupBy("instance", "context")
        .agg(F.max("guess").alias("guess"))
        .groupBy("instance")
        .agg(
            F.max("guess").alias("guess"),
            (count("guess") / count("*")).alias("trusted"),
        )
        .where(col("trusted") >= bootstrap.min_trusted_share)
        .drop("trusted")
    )


def _select_best_predictions(predictions: DataFrame) -> DataFrame:
    return (
        predictions.toDF("id", "guess").groupBy("id").agg(F.max("guess").alias("guess"))
    )


def _make_prediction(score: Column, kind: Column) -> Column:
    """Build a (score, kind) struct, rounded so float summation order cannot change the outcome."""
    return struct(F.round(score, 9).alias("score"), kind.alias("kind"))


def _explode_patterns() -> Column:
    """Explode a mention into one row per pattern, or a single null pattern if none applies."""

    def build_pattern(n_before: int, n_after: int) -> Column:
        words_before = F.slice("before", size("before") - n_before + 1, n_before)
        pattern = concat_ws(" ", words_before, lit("_"), F.slice("after", 1, n_after))
        return when((size("before") >= n_before) & (size("after") >= n_after), pattern)

    patterns = array_compact(
        array([build_pattern(*window) for window in PATTERN_SHAPES])
    )
    return explode_outer(patterns).alias("pattern")
