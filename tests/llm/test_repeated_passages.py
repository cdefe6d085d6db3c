import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm import batches
from tillhouse.llm.prefix_free import sort_suffixes
from tillhouse.llm.queries import read_table, suffix_array_dedup
from tillhouse.llm.repeated_passages import ShardingConfig, remove_repeated_passages
from tillhouse.llm.segments import cut_segments
from tillhouse.llm.units import WordUnit


def reference_byte_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]

    def iter_windows(text):
        return (text[pos : pos + length] for pos in range(len(text) - length + 1))

    counts = Counter(hash(window) for _, text in texts for window in iter_windows(text))
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for pos, window in enumerate(iter_windows(text)):
            if counts[hash(window)] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def reference_word_dedup(rows, length):
    tokenized_docs = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text, *_ in rows
    ]

    def iter_windows(tokens):
        words = [token[0] for token in tokens]
        return (
            b" ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        )

    counts = Counter(
        window for tokens in tokenized_docs for window in iter_windows(tokens)
    )
    for tokens in tokenized_docs:
        duplicate_mask = bytearray(2 * len(tokens))
        for pos, window in enumerate(iter_windows(tokens)):
            if counts[window] > 1:
                duplicate_mask[2 * pos : 2 * (pos + length) - 1] = b"x" * (
                    2 * length - 1
                )
        passages = [
            tokens[match.start() // 2 : match.end() // 2 + 1]
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield [
            (passage[0].start(), passage[-1].end(), len(passage))
            for passage in passages
        ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text("ab\0", max_size=70), min_size=1, max_size=4).filter(any),
    depth=st.integers(1, 80),
    window=st.integers(1, 5),
    modulus=st.integers(1, 9),
)
def test_prefix_free_suffix_sort_matches_naive_sort(texts, depth, window, modulus):
    texts = [*texts, texts[0][3:] + texts[-1]]
    data, offsets = batches.flatten_to_bytes(pa.array(texts))
    suffixes = [text[pos : pos + depth] for text in texts for pos in range(len(text))]
    order = sort_suffixes(data, offsets, np.arange(len(data)), depth, window, modulus)
    assert [suffixes[pos] for pos in order] == sorted(suffixes)


def test_byte_dedup_matches_reference_on_skewed_periodic_and_edge_case_texts(
    spark, no_broadcast
):
    rng = random.Random(12)
    boilerplate = generate_text(1, 30)
    texts = [
        *(
            f"{generate_text(100 + n, 15)} {boilerplate[: 30 + n]}{generate_text(300 + n, 15)}"
            for n in range(120)
        ),
        *("".join(rng.choices(["abab", "é", "ababababab"], k=40)) for _ in range(30)),
        *("x" * 60, "y" * 61, "pq" * 31, "z" * 150_000, "1" * 59, "1" * 59),
        *(
            generate_text(2, 40)[:30],
            generate_text(2, 40)[30:60],
            generate_text(2, 40)[:60],
        ),
        generate_text(904, 60_000)[65_000:66_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(3, 30))]
    corpus_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_repeated_passages(
        corpus_df, 60, ShardingConfig(shard_bytes=20_000, crowded_bytes=1000)
    )
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped_text))
        for doc_id, size, spans, deduped_text in result_df.collect()
    ]
    assert_rows_equal(actual, reference_byte_dedup(rows, 60))


def test_repeated_words_match_reference_on_skewed_and_edge_case_texts(
    spark, no_broadcast
):
    rng = random.Random(13)
    boilerplate = generate_text(1, 30).split()
    words = generate_text(2, 40).split()
    texts = [
        *(
            " ".join(
                [
                    generate_text(100 + n, 15),
                    *boilerplate[: n // 4],
                    generate_text(n, 9),
                ]
            )
            for n in range(120)
        ),
        *(" ".join(rng.choices(["a b", "é", "a b a b a b"], k=20)) for _ in range(30)),
        *("x " * 12, "y " * 13, "p q " * 7, "z " * 150_000, "1 " * 11, "1 " * 11),
        *(" ".join(words[20:26]), " ".join(words[26:32]), " ".join(words[20:32])),
        *(
            separator.join(generate_text(500, 12).split())
            for separator in (" ", "\r\n\t", "\x0b", "\xa0", "")
        ),
        *(
            generate_text(501, 12),
            generate_text(501, 12).upper(),
            generate_text(501, 12) + "s",
        ),
        generate_text(904, 60_000)[65_000:66_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(3, 30))]
    corpus_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharding = ShardingConfig(shard_bytes=20_000, crowded_bytes=1000)
    result_rows = remove_repeated_passages(
        corpus_df, sharding=sharding, report_words=12
    ).collect()
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.repeated))) for row in result_rows],
        zip([row[0] for row in rows], reference_word_dedup(rows, 12)),
    )


def test_reports_repeats_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    over_threshold, at_threshold = (
        " ".join(f"{size}w{n}" for n in range(size)) for size in (51, 50)
    )
    passages = [over_threshold, over_threshold, at_threshold, at_threshold, ""]
    texts = [
        f"{generate_text(n, 40)} a{n} {passage} z{n}"
        for n, passage in enumerate(passages)
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = suffix_array_dedup(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_repeated_words").collect(),
        [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)],
    )


def test_merges_overlapping_passages_but_not_adjacent_ones(spark):
    words = [f"w{n}" for n in range(47)]
    word_ranges = [(0, 24), (0, 12), (12, 24), (24, 47), (24, 36), (35, 47)]
    rows = [
        (n, " ".join(words[start:end])) for n, (start, end) in enumerate(word_ranges)
    ]
    result_rows = sorted(
        remove_repeated_passages(
            create_documents_df(spark, rows), report_words=12
        ).collect()
    )
    spans_per_doc = [list(map(tuple, row.repeated)) for row in result_rows]
    assert [[n for *_, n in spans] for spans in spans_per_doc] == [
        [12, 12],
        [12],
        [12],
        [23],
        [12],
        [12],
    ]
    assert spans_per_doc == list(reference_word_dedup(rows, 12))


def test_segment_anchor_and_digest_ignore_whitespace_differences():
    texts = [
        ("\n" + " " * n).join(["", *generate_text(1, 51).split()]) for n in range(20)
    ]
    metadata_columns = {name: [1] * len(texts) for name in ("owner", "check", "copies")}
    [segments] = cut_segments(
        [pa.record_batch({**metadata_columns, "content": texts})], WordUnit, 51, 51
    )
    key_counts = Counter((row["anchor"], row["digest"]) for row in segments.to_pylist())
    assert list(key_counts.values()) == [len(texts)]


def test_locates_repeats_in_multi_chunk_batch(spark):
    passage = generate_text(1, 120)
    rows = [
        (n, f"{generate_text(10 + n, 250_000)} a{n} {passage} z{n}") for n in range(3)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows).coalesce(1), report_words=51
    )
    starts = {doc_id: text.index(passage) for doc_id, text in rows}
    assert {row.doc_id: (row.removed, row.repeated) for row in result_df.collect()} == {
        doc_id: (
            [(start - 1, start + len(passage) + 2)],
            [(start, start + len(passage), 120)],
        )
        for doc_id, start in starts.items()
    }


def test_null_and_blank_texts_report_no_repeats(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, [None, "", " \n"]), report_words=51
    )
    assert [row.repeated for row in result_df.collect()] == [[], [], []]


def test_suffix_array_dedup_matches_reference_on_sample_corpus(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").collect()
    repeated_word_counts = [
        sum(word_count for *_, word_count in spans)
        for spans in reference_word_dedup(rows, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
            word_count,
        )
        for (doc_id, size, spans, deduped_text), word_count in zip(
            reference_byte_dedup(rows, 400), repeated_word_counts
        )
    ]
    assert_rows_equal(suffix_array_dedup(spark, small_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
