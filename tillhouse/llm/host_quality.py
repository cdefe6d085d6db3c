"""Rule-based quality filtering of documents and their source hosts.

A host with mostly low-quality documents is dropped entirely, since its few passing pages are rarely
good. Raw failure rates would reject a host based on a single page, so they are shrunk towards a
beta prior fitted across all hosts (empirical Bayes).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import evaluate_once, text_or_empty, array_sum
from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is dropped."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.5
    word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the columns of ``document_measures``."""
        n_words, (min_avg_length, max_avg_length) = col("n_words"), self.word_lengths
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbolic": col("n_symbols") > self.max_symbols_per_word * n_words,
            "garbled": ~col("word_chars").between(
                min_avg_length * n_words, max_avg_length * n_words
            ),
        }


def evaluate_document_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, its host's result and a ``kept`` flag.

    A document that is too short or too repetitive is flagged ``base_failed`` and rejected
    regardless of its host. The other rules also trigger on tables and code, so they only count
    towards the host's failure rate.

    Every row is evaluated and counted, including rows with a null or duplicate ``doc_id``. A null
    text is treated as empty and fails; long texts are not truncated. A document without a source
    has no host and is evaluated on its own. A host exactly at the threshold is kept. Columns other
    than ``doc_id``, ``text`` and ``source`` are ignored, and empty input produces empty output.
    """
    metrics_df = materialize(
        document_measures(documents, rules.repeat_window), "measures"
    )
    hosts_df = evaluate_host_quality(metrics_df, rules).withColumnRenamed("host", "id")
    hosts_df = materialize(
        hosts_df.select("id", "host_failure_rate", "host_failed"), "hosts"
    )
    failures = rules.failures()
    return (
        attach(metrics_df, {"host": hosts_df}, spread_by=["doc_id", "word_chars"])
        .fillna({"host_failed": False})
        .select(
            *metrics_df.drop("host").columns,
            (failures["short"] | failures["repetitive"]).alias("base_failed"),
            (~col("base_failed") & ~col("host_failed")).alias("kept"),
            *("host", "host_failure_rate", "host_failed"),
        )
    )


def document_measures(documents: DataFrame, repeat_window: int = 8) -> DataFrame:
    """Compute the quality metrics of each document. Words are split on ASCII whitespace."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_ngrams(words, repeat_window),
        }
        return struct(
            [count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = array_remove(split(text, WHITESPACE_PATTERN), "")
    return documents.select(
        "doc_id",
        inline(array(evaluate_once(words, compute_metrics))),
        extract_host(col("source")).alias("host"),
    )


def extract_host(source: Column) -> Column:
    """Extract a URL's domain without ``www.``, or a plain source name, in lowercase."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower(source), host_pattern, 1), lit(""))


def evaluate_host_quality(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's failure counts by rule, smoothed ``host_failure_rate`` and ``host_failed``."""
    failures = rules.failures()
    counts_df = (
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            count_if(reduce(operator.or_, failures.values())).alias("n_failed"),
            *[
                count_if(condition).alias(f"n_{name}")
                for name, condition in failures.items()
            ],
        )
    )
    prior_mean, correlation = fit_beta_prior(counts_df)
    # The posterior mean (k + a) / (n + a + b), in a form that also holds for a correlation of 0.
    failure_rate = (correlation * col("n_failed") + (1 - correlation) * prior_mean) / (
        correlation * col("n_documents") + (1 - correlation)
    )
    result_cols = {
        "host_failure_rate": failure_rate,
        "host_failed": failure_rate > rules.max_host_failure_rate,
    }
    return counts_df.withColumns(result_cols)


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a Beta(a, b) prior by the method of moments and return its mean and 1 / (a + b + 1).

    The latter is the intraclass correlation between a host's documents, which measures the
    overdispersion of host failure rates. The prior is never weaker than the uniform prior, which is
    also the fallback when data is insufficient, as with a single host or one document per host.
    """
    n_documents = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    totals_df = hosts_df.agg(
        F.count("*"),
        *map(F.sum, [n_documents, n_failed, n_documents**2, n_failed**2 / n_documents]),
    )
    (
        n_hosts,
        total_documents,
        total_failures,
        sum_squared_sizes,
        weighted_squared_rates,
    ) = totals_df.first()
    uniform_mean, uniform_correlation = 1 / 2, 1 / 3
    if (
        n_hosts < 2
        or total_documents == n_hosts
        or total_failures in (0, total_documents)
    ):
        return uniform_mean, uniform_correlation
    mean = total_failures / total_documents
    chi_square = (weighted_squared_rates - total_failures * mean) / (mean * (1 - mean))
    expected_chi_square = n_hosts - 1
    max_chi_square = total_documents - sum_squared_sizes / total_documents
    return mean, min(
        max(
            (chi_square - expected_chi_square) / (max_chi_square - expected_chi_square),
            0,
        ),
        uniform_correlation,
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """

    def get_ngram(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire word array for each n-gram.
        return array([words[start + offset] for offset in range(ngram_size)])

    def build_entry(ngram_hash: Column, start: Column) -> Column:
        return struct(
            struct(ngram_hash, get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_entries, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        starts = evaluate_once(
            sort_array(transform(hashes, build_entry)), find_repeated_starts
        )
        return when(
            _count_duplicates(hashes) > 0, evaluate_once(starts, count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - ngram_size)
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    return when(
        size(words) > ngram_size, evaluate_once(hashes, count_repeated_words)
    ).otherwise(0)
