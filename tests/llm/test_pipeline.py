import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import read_table
from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.scratch import materialize

# The toxic word, benchmark question and password are synthetic test data.
TOXIC_DOCS = [(n, f"{generate_text(n, 60)} blarg blarg") for n in range(100, 115)]
CLEAN_DOCS = [(n, generate_text(n, 200)) for n in range(60)]
DUPLICATE_DOCS = [
    (200, generate_text(0, 200)),
    (201, generate_text(1, 195)),
    (202, TOXIC_DOCS[0][1]),
]
BENCHMARK_QUESTION = generate_text(999, 15)
CONTAMINATED_DOC = (300, f"{generate_text(300, 50)} {BENCHMARK_QUESTION}")
SECRET_DOC = (400, f"{generate_text(400, 50)} password=made-up-1")


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(n, 0) for n, _ in CLEAN_DOCS[10:]] + [(n, 1) for n, _ in TOXIC_DOCS[5:]]
    tables = {
        "documents": with_conflicting_columns(create_documents_df(spark, rows)),
        "labels": create_literal_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        SECRET_DOC,
        *make_edge_case_rows(generate_text(500, 30)),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs_df = read_table(spark, corpus_dir, "documents")
    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, corpus_dir), name
        )
        assert docs_df.dtypes == expected_dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (input_df, docs_df)
        )
        dropped_ids[name] = input_ids - output_ids
    assert dropped_ids == {
        "toxicity": {*range(100, 115), 202},
        "near_duplicates": {200, 201, 906},
        "decontamination": {300},
        "secrets": set(),
    }
    texts = {row.doc_id: row.text for row in docs_df.collect()}
    assert texts[400] == f"{generate_text(400, 50)} [SECRET]"
    assert dict(CLEAN_DOCS).items() <= texts.items()
    assert {
        i
        for row in packing_stage(spark, docs_df, corpus_dir).collect()
        for i in row.doc_ids
    } == texts.keys()


@pytest.mark.parametrize(
    "rows, packed",
    [([], []), ([CLEAN_DOCS[0], DUPLICATE_DOCS[0], CONTAMINATED_DOC], [[0]])],
)
def test_end_to_end_run_packs_remaining_documents(spark, tmp_path, rows, packed):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert [row.doc_ids for row in sequences_df.collect()] == packed
