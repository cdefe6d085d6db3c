import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import minhash_dedup, read_table
from tillhouse.llm.spanning import find_spanning_edges
from tillhouse.llm.stars import find_star_components
from tillhouse.operators.frames import create_literal_df


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows, width):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text, *_ in rows]
    component_ids = reference_components(
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and shingles_a
        and 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b))
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_when_split_into_many_blocks(spark, no_broadcast):
    words = generate_text(1, 700).split()
    texts = [
        *(
            apply_random_edits(generate_text(2, 150), seed, seed % 7)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 600, 9)),
        *(f"{generate_text(3, 60)} {generate_text(100 + n, 12)}" for n in range(40)),
        *(generate_text(4, size) for size in (84, 104)),
        *(generate_text(5, size) for size in (83, 104)),
        *("One  two", "one\ntwo", "one two three", "É", "é"),
    ]
    random.Random(6).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(7, 30))]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), block_bytes=1000
    )
    assert_rows_equal(groups_df.collect(), brute_force_duplicate_groups(rows, 5))


def test_long_near_duplicates_are_grouped_when_pivot_is_unmatched_and_block_0_is_empty(
    spark,
):
    # Six long texts span three blocks. No id hashes to block 0, and the first id is the pivot.
    ids_df = spark.range(50).select(lit(0).cast("long").alias("group"), "id")
    ids_df = ids_df.filter("pmod(xxhash64(id), 3) > 0").orderBy(xxhash64("group", "id"))
    pivot_id, *other_ids = (row.id for row in ids_df.take(6))
    text = generate_text(8, 7000)
    rows = [
        (pivot_id, apply_random_edits(text, pivot_id, 200)),
        *((i, apply_random_edits(text, i, 5)) for i in other_ids),
    ]
    expected = {
        doc_id: component_id
        for doc_id, _, component_id, _ in brute_force_duplicate_groups(rows, 5)
    }
    assert expected == {pivot_id: pivot_id} | dict.fromkeys(other_ids, min(other_ids))

    member_rows = [(0, doc_id, len(doc_text)) for doc_id, doc_text in rows]
    members_df = create_literal_df(
        spark, member_rows, "group long, doc_id long, weight int"
    )
    payloads_df = create_documents_df(spark, rows).selectExpr(
        "doc_id AS id", "binary(text) AS payload"
    )
    component_ids = reference_components(
        find_spanning_edges(
            members_df, payloads_df, MinHash().by_full_sets, BLOCK_BYTES
        ).collect()
    )
    assert {
        doc_id: component_ids.get(doc_id, doc_id) for doc_id in expected
    } == expected


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force_duplicate_groups(
        read_table(spark, small_dir, "documents").collect(), 4
    )
    assert_rows_equal(minhash_dedup(spark, small_dir).collect(), expected)


def test_pairs_at_similarity_threshold_share_lsh_bucket_and_pass_signature_check():
    minhash = MinHash()
    texts = pa.array(
        [generate_text(seed, size) for seed in range(1000) for size in (84, 104)]
    )
    sketches = minhash.sketch(texts).to_pylist()
    agreements = []
    for left, right in zip(sketches[::2], sketches[1::2]):
        assert set(left["buckets"]) & set(right["buckets"])
        agreements.append(
            sum(a == b for a, b in zip(left["signature"], right["signature"]))
        )
    assert min(agreements) >= minhash.min_agreement
    assert sum(agreements) / 1000 / minhash.hashes == pytest.approx(0.8, abs=0.005)


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(7).sample(range(1000), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:200]),
    ]
    edges += [*zip(nodes[200::2], nodes[201::2]), *edges[:5]]
    edges_df = create_literal_df(
        spark, [*edges, (2000, 2000), (2001, None)], "a long, b long"
    )
    assert dict(find_star_components(edges_df).collect()) == reference_components(edges)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows(generate_text(7, 30)))
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id").collect(),
        zip([901, 902, 903, 904, 905, None, None]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
