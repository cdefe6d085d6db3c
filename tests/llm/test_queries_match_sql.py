"""Compare the corpus queries that can be expressed in SQL against brute-force DuckDB results."""

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tillhouse.llm import queries
from tillhouse.operators.frames import create_literal_df
from tillhouse.sqltext import statement

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_rules,
        queries.minhash_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_decontamination,
    ],
)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Synthetic corpus: chained near-duplicates, a low-quality host, repeated text, edge cases."""
    words = generate_text(1, 200).split()
    corpus_dir = tmp_path_factory.mktemp("corpus")
    near_duplicate_rows = [(n, " ".join(words[8 * n : 8 * n + 100])) for n in range(12)]
    low_quality_rows = [
        (n, generate_text(n, 40 if n == 20 else 3), "https://www.poor.example/")
        for n in range(20, 50)
    ]
    rows = [
        *near_duplicate_rows,
        *low_quality_rows,
        (50, f"{generate_text(50, 90)} é\n" * 3, "other"),
        *make_edge_case_rows(generate_text(2, 120)),
    ]
    benchmark_rows = [
        (2, generate_text(2, 30).upper()),
        (10, generate_text(2, 4)),
        (None, generate_text(1, 11)),
        (3, None),
        (4, ""),
    ]
    benchmark_df = create_literal_df(
        spark, benchmark_rows * 2, "item_id long, text string"
    )
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@parametrize_queries
def test_matches_sql_on_sample_corpus(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), statement(query.__name__), small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, odd_corpus_dir, query):
    assert_matches_sql(
        query(spark, odd_corpus_dir), statement(query.__name__), odd_corpus_dir
    )
