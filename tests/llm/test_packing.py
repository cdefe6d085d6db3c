import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.packing import pack_best_fit, pack_documents, compute_training_costs
from tillhouse.llm.queries import best_fit_packing, read_table
from tillhouse.llm.tokens import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_rank_file()


@pytest.fixture(scope="module")
def tokens_of(tokenizer):
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: [
        *reference_encoding.encode_ordinary(text or ""),
        tokenizer.end_of_text,
    ]


def unpack_sequences(sequences):
    for row in sequences:
        assert (
            len(row.token_ids) == sum(row.token_counts) == row.n_tokens <= row.capacity
        )
        bounds = pairwise(accumulate(row.token_counts, initial=0))
        for doc_id, doc_offset, (start, end) in zip(
            row.doc_ids, row.token_starts, bounds, strict=True
        ):
            yield doc_id, doc_offset, tuple(row.token_ids[start:end])


@settings(deadline=None)
@given(texts=st.lists(st.text("as'1.  \n\t\x1c\x85  　é𝒳", max_size=20), min_size=1))
def test_per_word_encoding_matches_tiktoken(tokenizer, tokens_of, texts):
    tokens, offsets = tokenizer.encode(pa.array(texts))
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(tokens_of, texts)
    )


@given(st.lists(st.integers(1, 16), max_size=40))
def test_each_item_is_assigned_to_best_fit_bin(sizes):
    bins, capacities = pack_best_fit(sizes, {16: 1})
    free_space = []
    for size, bin_index in zip(sizes, bins):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            free_space.append(16)
        assert free_space[bin_index] == min(candidates, default=16)
        free_space[bin_index] -= size
    assert capacities == [16] * len(free_space)


def test_bins_open_at_lowest_cost_per_token_and_shrink_after_packing():
    costs = {4: 6, 8: 8, 16: 20}
    assert pack_best_fit([12, 6, 6, 4, 3], costs) == ([0, 1, 2, 0, 3], [16, 8, 8, 4])
    assert pack_best_fit([4, 6], costs) == ([0, 1], [4, 8])
    assert pack_best_fit([2], {4: 1, 8: 1}) == ([0], [4])


def test_mixed_sequence_lengths_cost_less_than_max_length_only():
    rng = random.Random(5)
    costs = compute_training_costs()
    sizes = sorted(
        (min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(2000)),
        reverse=True,
    )
    mixed_capacities, fixed_capacities = (
        pack_best_fit(sizes, bin_costs)[1] for bin_costs in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, mixed_capacities)) < 0.95 * sum(
        map(costs.get, fixed_capacities)
    )
    assert sum(sizes) > 0.99 * sum(mixed_capacities)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    spark, tokenizer, tokens_of
):
    rows = [
        *enumerate(generate_text(n % 50, n % 50) for n in range(200)),
        *make_edge_case_rows("<|endoftext|> twice"),
    ]
    corpus_df = with_conflicting_columns(create_documents_df(spark, rows))
    costs = compute_training_costs([16, 64, 128])
    single_partition_result, multi_partition_result = (
        sorted(
            pack_documents(
                corpus_df.repartition(n_partitions), tokenizer, costs, 100_000
            ).collect()
        )
        for n_partitions in (1, 3)
    )
    assert single_partition_result == multi_partition_result
    assert len({row.sequence_id for row in single_partition_result}) == len(
        single_partition_result
    )
    encoded = [(doc_id, tokens_of(text)) for doc_id, text, *_ in rows]
    assert Counter(unpack_sequences(single_partition_result)) == Counter(
        (doc_id, start, tuple(tokens[start : start + 128]))
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 128)
    )


def test_query_preserves_all_tokens_with_little_padding(spark, small_dir, tokens_of):
    sequences = best_fit_packing(spark, small_dir).collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(unpack_sequences(sequences)):
        tokens_by_doc[doc_id] += tokens
    documents = read_table(spark, small_dir, "documents").collect()
    assert tokens_by_doc == {row.doc_id: tokens_of(row.text) for row in documents}
    assert sum(row.n_tokens for row in sequences) > 0.97 * sum(
        row.capacity for row in sequences
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).collect() == []
