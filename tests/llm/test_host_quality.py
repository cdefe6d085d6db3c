import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.host_quality import fit_beta_prior, evaluate_document_quality
from tillhouse.llm.queries import host_quality_rules, read_table
from tillhouse.operators.frames import create_literal_df

pytestmark = pytest.mark.usefixtures("stays_in_the_jvm")


def expected_quality_metrics(doc_id, text, *_):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#𝒳 ", "\n"], k=n))
        for n in range(0, 300, 5)
    ]
    rows = [
        *enumerate([*texts, "x " * 8, "x " * 9, "x " * 30_000]),
        *make_edge_case_rows(generate_text(1, 30)),
    ]
    results = evaluate_document_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_rows_equal(
        [row[:7] for row in results], [expected_quality_metrics(*row) for row in rows]
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_query_computes_metrics_and_keeps_passing_documents_on_sample_data(
    spark, small_dir
):
    results = host_quality_rules(spark, small_dir).collect()
    documents = read_table(spark, small_dir, "documents").collect()
    assert_rows_equal(
        [row[:7] for row in results],
        [expected_quality_metrics(*row) for row in documents],
    )
    assert all(row.kept != row.base_failed for row in results)


def test_drops_all_pages_of_low_quality_host_unless_host_is_small(spark, no_broadcast):
    page_counts = {f"good{n}.example": (2, 20) for n in range(10)}
    page_counts |= {
        "https://WWW.Spam.example:8080/a": (90, 10),
        "small.example": (2, 1),
        None: (30, 1),
    }
    rows = [
        (text, source)
        for source, (n_failing, n_passing) in page_counts.items()
        for text in ["too short"] * n_failing
        + [generate_text(n, 40) for n in range(n_passing)]
    ]
    results = evaluate_document_quality(
        create_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    ).collect()
    kept_by_host = Counter(row.host for row in results if row.kept)
    assert kept_by_host == {f"good{n}.example": 20 for n in range(10)} | {
        "small.example": 1,
        None: 1,
    }
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert failure_rates["small.example"] < 0.6 < failure_rates["spam.example"] < 0.9


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(3)
    samples = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in samples
    ]
    hosts_df = create_literal_df(spark, counts, "n_documents long, n_failed long")
    assert fit_beta_prior(hosts_df) == pytest.approx((2 / 10, 1 / 11), rel=0.08)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(create_documents_df(spark, [])).collect() == []
