"""Multi-label toxicity scoring with a classifier chain of linear models.

Features are words and word prefixes, so inflected forms match in any language. Feature selection
runs in Spark and keeps every term associated with a category in the labelled examples. The chain is
fitted on that bounded sample and then scores the full text of every document.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.measures import zero_if_null
from tillhouse.llm import batches
from tillhouse.llm.chains import SparseRows, fit_chain, predict_chain
from tillhouse.llm.columns import text_or_empty
from tillhouse.storage.scratch import materialize

STEM_LENGTHS = range(3, 9)
# Excludes ordinary words that raise the odds only because their language has a higher toxic rate.
MIN_ODDS_RATIO = 2
TERM_COUNTS_SCHEMA = "array<struct<term: int, count: int>>"

# Typical keywords per toxicity category, used when the labels do not distinguish categories.
CATEGORY_KEYWORDS = {
    "insult": "idiot moron stupid dumb fool loser clown imbecile jerk",
    "contempt": "trash garbage scum vermin filth worthless disgusting pathetic subhuman",
    "threat": "kill murder stab shoot strangle hurt",
}


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain over ``categories``. The last category is the overall toxicity label."""

    categories: Sequence[str]
    terms: pa.Array
    chain: Sequence[np.ndarray]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = _build_features(
            _count_terms_per_text(texts, self.terms), len(self.terms)
        )
        return pa.StructArray.from_arrays(
            predict_chain(features, self.chain), self.categories
        )


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    max_examples: int = 20_000,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents with ``text`` and binary ``categories``.

    Sampling is by a hash of ``doc_id``, and ``max_examples`` also bounds the broadcast size. Labels
    with no id or no matching document are dropped, and a null label means unknown. Duplicate ids
    resolve to the maximum label and the maximum text.
    """
    label_aggs = [F.max(col(name).cast("int")).alias(name) for name in categories]
    valid = labels.dropna(subset="doc_id").dropna("all", subset=list(categories))
    sampled = (
        valid.groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    joined = texts.join(broadcast(sampled), "doc_id")
    return joined.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))


def with_keyword_categories(
    examples: DataFrame, keywords: Mapping[str, str] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Add a label per category, set to 1 for ``toxic`` examples that contain its keywords."""

    def category_label(words: str) -> Column:
        has_keyword = col("text").rlike(rf"(?i)\b({words.replace(' ', '|')})s?\b")
        return ((col("toxic") == 1) & has_keyword).cast("int")

    return examples.withColumns(
        {name: category_label(words) for name, words in keywords.items()}
    )


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    sparsity: float = 0.2,
) -> ToxicityModel:
    """Fit a chain over ``categories``, in order, on the output of ``sample_labelled_examples``.

    Duplicate texts are assigned to the same fold. All informative terms are used, with no cap on
    vocabulary size. With no examples every probability is 0.5, so no document is rejected.
    """
    examples = materialize(examples.select("text", *categories), "examples")
    terms = _select_informative_terms(examples, categories)
    term_counts = batches.apply_text_udf(
        examples.sparkSession,
        partial(_count_terms_per_text, terms=terms),
        TERM_COUNTS_SCHEMA,
    )
    fold = pmod(xxhash64("text"), lit(folds))
    featurized = examples.select(
        term_counts.alias("counts"), fold.alias("fold"), *categories
    )
    # Most examples contain none of the terms, so they deduplicate to a few weighted rows.
    deduped = (
        featurized.groupBy(featurized.columns)
        .count()
        .withColumn("place", xxhash64("*"))
    )
    sample = deduped.toArrow().sort_by("place")
    labels = np.column_stack(
        [sample[name].cast("double").to_numpy() for name in categories]
    )
    features = _build_features(sample["counts"].combine_chunks(), len(terms))
    fold_ids = sample["fold"].to_numpy()
    sample_weights = sample["count"].to_numpy()
    chain = fit_chain(features, labels, fold_ids, sparsity, sample_weights)
    return ToxicityModel(list(categories), terms, chain)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per category, ``toxic`` and ``kept``.

    A document is toxic if the probability of the last category is strictly above ``threshold``.
    Each row is scored independently, including rows with a null or duplicate ``doc_id``. Null text
    is treated as empty, long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    scored = documents.select(
        "doc_id", _predict_probabilities(documents, model).alias("p")
    )
    is_toxic = col("p")[model.categories[-1]] > threshold
    probabilities = [col("p")[name].alias(f"p_{name}") for name in model.categories]
    return scored.select(
        "doc_id", *probabilities, is_toxic.alias("toxic"), (~is_toxic).alias("kept")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_toxicity`` marks as ``kept``, preserving all columns."""
    return documents.filter(
        _predict_probabilities(documents, model)[model.categories[-1]] <= threshold
    )


def _predict_probabilities(documents: DataFrame, model: ToxicityModel) -> Column:
    fields = ", ".join(f"`{name}`: double" for name in model.categories)
    return batches.apply_text_udf(
        documents.sparkSession, model.probabilities, f"struct<{fields}>"
    )


def _select_informative_terms(
    examples: DataFrame, categories: Sequence[str]
) -> pa.Array:
    """Select the terms that are significantly more frequent in some category than overall.

    Terms are scored by log-likelihood ratio. The score must exceed the log of the example count,
    which rarely happens by chance, and the term must raise the category's odds by a factor of at
    least ``MIN_ODDS_RATIO``.
    """
    batches.ship_package(examples.sparkSession)
    n_examples, *base_rates = examples.agg(count("*"), *map(avg, categories)).first()
    labels = array(*categories).cast("array<int>").alias("labels")
    partial_counts = examples.select("text", labels).mapInArrow(
        _count_terms_by_category,
        "term string, positives array<int>, negatives array<int>",
    )

    def log_likelihood_ratio(category_idx: int, rate: float | None) -> Column:
        if not rate or rate == 1:
            return lit(0.0)
        n_pos, n_neg = (
            F.sum(col(name)[category_idx]) for name in ("positives", "negatives")
        )
        term_rate = try_divide(n_pos, n_pos + n_neg)
        llr = n_pos * log(term_rate / rate) + zero_if_null(
            n_neg * log((1 - term_rate) / (1 - rate))
        )
        return when(
            term_rate * (1 - rate) >= MIN_ODDS_RATIO * rate * (1 - term_rate), llr
        )

    max_llr = greatest(
        lit(0.0), *[log_likelihood_ratio(*pair) for pair in enumerate(base_rates)]
    )
    scored = partial_counts.groupBy("term").agg(max_llr.alias("evidence"))
    informative = scored.filter(col("evidence") > log1p(lit(n_examples)))
    ranked = informative.orderBy(desc("evidence"), "term")
    return pa.array([row.term for row in ranked.collect()], pa.large_string())


def _count_terms_by_category(
    arriving: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the positive and negative examples containing each term, per category and chunk."""
    for batch in arriving:
        for chunk in batches.iter_chunk_slices(batch["text"]):
            texts = batch["text"][chunk]
            labels = batch["labels"][chunk].flatten().fill_null(-1).to_numpy()
            text_ids, word_ids, words = _dictionary_encode_words(texts)
            word_terms = _expand_to_terms(words)
            terms = word_terms.values.dictionary_encode()
            word_term_ids = pa.ListArray.from_arrays(word_terms.offsets, terms.indices)
            text_ids, term_ids, _ = _count_text_term_pairs(
                text_ids, word_term_ids.take(word_ids)
            )

            columns = {"term": terms.dictionary.cast(pa.string())}
            for name, value in {"positives": 1, "negatives": 0}.items():
                masks = (labels == value).reshape(len(texts), -1).T
                counts = [
                    np.bincount(term_ids, mask[text_ids], len(terms.dictionary))
                    for mask in masks
                ]
                flat_counts = np.column_stack(counts).astype(np.int32).ravel()
                offsets = np.arange(
                    0, len(flat_counts) + 1, len(counts), dtype=np.int32
                )
                columns[name] = pa.ListArray.from_arrays(offsets, flat_counts)
            yield pa.record_batch(columns)


def _count_terms_per_text(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Count the occurrences of each of ``terms`` in each text."""
    text_ids, word_ids, words = _dictionary_encode_words(texts)
    word_terms = _expand_to_terms(words)
    vocab_indices = pc.index_in(word_terms.values, terms)
    parent_indices = (
        word_terms.value_parent_indices().filter(vocab_indices.is_valid()).to_numpy()
    )
    word_term_ids = batches.group_into_lists(
        vocab_indices.drop_null(), parent_indices, len(words)
    )
    text_ids, term_ids, counts = _count_text_term_pairs(
        text_ids, word_term_ids.take(word_ids)
    )
    fields = [term_ids.astype(np.int32), counts.astype(np.int32)]
    return batches.group_into_lists(
        pa.StructArray.from_arrays(fields, ["term", "count"]), text_ids, len(texts)
    )


def _build_features(term_counts: pa.Array, n_terms: int) -> SparseRows:
    """Build a sparse matrix of log-scaled term counts plus an intercept column.

    Counts are not normalized by length, so a toxic passage is not diluted in a long text.
    """
    entries = term_counts.flatten()
    log_counts = SparseRows(
        term_counts.value_parent_indices().to_numpy(),
        entries.field("term").to_numpy().astype(np.int64),
        np.log1p(entries.field("count").to_numpy()),
        (len(term_counts), n_terms),
    )
    return log_counts.with_column(np.ones(len(term_counts)))


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each word's text index and dictionary index, and the lowercased dictionary."""
    words, offsets = batches.split_words(texts, batches.ALPHANUMERIC_MASK)
    encoded = words.dictionary_encode()
    return (
        batches.offsets_to_parent_indices(offsets),
        encoded.indices,
        pc.utf8_lower(encoded.dictionary),
    )


def _expand_to_terms(words: pa.Array) -> pa.ListArray:
    """Expand each word to itself and its prefixes, marked with a hyphen as in ``idiot-``."""
    lengths = pc.utf8_length(words).to_numpy()
    terms, word_ids = [words], [np.arange(len(words))]
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.utf8_replace_slice(words.take(word_ids[-1]), length, 2**31, "-")
        )
    word_ids = np.concatenate(word_ids)
    order = np.argsort(word_ids, kind="stable")
    return batches.group_into_lists(
        pa.concat_arrays(terms).take(order), word_ids[order], len(words)
    )


def _count_text_term_pairs(
    text_ids: np.ndarray, term_ids: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index and count of each distinct (text, term) pair."""
    pairs = (
        np.repeat(text_ids, term_ids.value_lengths()) * 2**32
        + term_ids.flatten().to_numpy()
    )
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(unique_pairs, 2**32), counts
