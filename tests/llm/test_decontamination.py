import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_decontamination, read_table
from tillhouse.llm.wu_manber import PatternTable
from tillhouse.operators.frames import create_literal_df

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None)
@given(
    seed=st.integers(0, 10**6), length=st.integers(1, 10), symbols=st.integers(1, 30)
)
def test_wu_manber_search_finds_all_occurrences(seed, length, symbols):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, symbols, 700)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = windows[[0, -1, 255, 256, *rng.integers(0, len(windows), 5)]]
    table, pattern_ids = PatternTable.of(patterns)
    id_by_pattern = dict(zip(map(tuple, patterns), pattern_ids))
    expected = {
        (start, id_by_pattern[w])
        for start, w in enumerate(map(tuple, windows))
        if w in id_by_pattern
    }
    assert sorted(zip(*table.search(text))) == sorted(expected)


@pytest.mark.parametrize("block_chars", [400, 1_000_000])
def test_hits_match_brute_force_ngram_lookup(spark, block_chars):
    rng = random.Random(14)
    passage = generate_text(1, 25)
    items = [(n, " ".join(rng.choices("ab", k=12))) for n in range(8, 20)]
    items += [
        (1, passage),
        (1, "a b a b a b b"),
        (None, "Éz"),
        (2, None),
        (3, "?!"),
        (100, passage),
    ]
    texts = [
        " ".join(rng.choices(["A,", "b", "a", "b", "Éz", "éz"], [9] * 4 + [1] * 2, k=n))
        for n in range(80)
    ]
    ngram_halves = [" ".join(passage.split()[start : start + 5]) for start in (0, 5)]
    rows = [
        *enumerate([*texts, *ngram_halves]),
        *make_edge_case_rows(passage.upper().replace(" ", "_\n")),
    ]
    benchmark_df = with_conflicting_columns(
        create_literal_df(spark, [*items, *items[:2]], BENCHMARK_SCHEMA)
    )
    result_df = find_contamination(
        with_conflicting_columns(create_documents_df(spark, rows)),
        benchmark_df,
        block_chars=block_chars,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "items").collect(),
        reference_contamination(rows, items),
    )


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    tables = (
        read_table(spark, small_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(*tables)
    ]
    assert_rows_equal(benchmark_decontamination(spark, small_dir).collect(), expected)


def test_decontamination_preserves_clean_rows_and_handles_empty_tables(spark):
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows("the answer is four"))
    )
    benchmark_df = create_literal_df(
        spark, [(1, "The answer is four.")], BENCHMARK_SCHEMA
    )
    clean_rows = [
        row for row in corpus_df.collect() if "answer" not in (row.text or "")
    ]
    assert_rows_equal(drop_contaminated(corpus_df, benchmark_df).collect(), clean_rows)
    assert_rows_equal(
        drop_contaminated(corpus_df, benchmark_df.limit(0)).collect(),
        corpus_df.collect(),
    )
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
