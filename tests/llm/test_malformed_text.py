import pytest
from pyspark.sql.functions import col, unhex

from tests.llm.corpora import create_documents_df, generate_text, assert_rows_equal
from tillhouse.llm import toxicity
from tillhouse.llm.credentials import find_secrets, redact_secrets
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.host_quality import document_measures
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.tokens import Tokenizer

# Invalid UTF-8 (Latin-1, stray bytes, truncated sequences) around a fake password and email.
MALFORMED_SENSITIVE_TEXT = b"caf\xe9 \xf0 \x80\x80 password=made-up-1 ab\xffcd ann@mail.example the very end \xe2\x82"
MALFORMED_HARMLESS_TEXT = b"na\xefve and nothing else \xc3"


def create_documents_from_bytes(spark, contents):
    hex_df = create_documents_df(spark, [content.hex() for content in contents])
    return hex_df.withColumn("text", unhex("text").cast("string"))


def collect_text_bytes(rows):
    return dict(rows.select("doc_id", col("text").cast("binary")).collect())


def packed(rows):
    return pack_documents(rows, Tokenizer.from_rank_file())


@pytest.mark.parametrize("operator", [document_measures, find_secrets, packed])
def test_malformed_bytes_are_treated_as_replacement_characters(spark, operator):
    decoded_df = create_documents_df(
        spark, [MALFORMED_SENSITIVE_TEXT.decode(errors="replace")]
    )
    assert_rows_equal(
        operator(
            create_documents_from_bytes(spark, [MALFORMED_SENSITIVE_TEXT])
        ).collect(),
        operator(decoded_df).collect(),
    )


@pytest.mark.parametrize(
    "redact, found",
    [
        (redact_secrets, "password=made-up-1"),
        (redact_personal_data, "ann@mail.example"),
    ],
)
def test_redaction_replaces_only_the_matched_span(spark, redact, found):
    expected = (
        MALFORMED_SENSITIVE_TEXT.decode(errors="replace").replace(found, "#").encode()
    )
    redacted_df = redact(
        create_documents_from_bytes(
            spark, [MALFORMED_SENSITIVE_TEXT, MALFORMED_HARMLESS_TEXT]
        ),
        "#",
    )
    assert collect_text_bytes(redacted_df) == {0: expected, 1: MALFORMED_HARMLESS_TEXT}


def test_filters_handle_malformed_text_and_preserve_original_bytes(spark):
    # "blarg" is a placeholder for a toxic word.
    corpus_df = create_documents_from_bytes(
        spark,
        [MALFORMED_SENSITIVE_TEXT + b" blarg"] * 10
        + [MALFORMED_SENSITIVE_TEXT] * 20
        + [MALFORMED_HARMLESS_TEXT],
    )
    labels_df = corpus_df.select("doc_id", (col("doc_id") < 10).alias("toxic"))
    model = toxicity.fit_toxicity(
        toxicity.sample_labelled_examples(corpus_df, labels_df), ["toxic"]
    )
    benchmark_df = create_documents_from_bytes(
        spark, [MALFORMED_SENSITIVE_TEXT]
    ).withColumnRenamed("doc_id", "item_id")
    assert collect_text_bytes(toxicity.drop_toxic(corpus_df, model)).keys() == set(
        range(10, 31)
    )
    assert collect_text_bytes(drop_contaminated(corpus_df, benchmark_df)) == {
        30: MALFORMED_HARMLESS_TEXT
    }


def test_near_duplicates_are_grouped_despite_different_malformed_bytes(spark):
    words = generate_text(1, 60).encode().split()
    corpus_df = create_documents_from_bytes(
        spark, [b"\xfe ".join(words), b"\xff ".join(words[1:])]
    )
    assert [
        row.component_id for row in find_near_duplicate_groups(corpus_df).collect()
    ] == [0, 0]


def test_repeated_passages_are_removed_from_original_bytes(spark):
    corpus_df = create_documents_from_bytes(
        spark, [b"\xfe" + MALFORMED_SENSITIVE_TEXT, b"\xff" + MALFORMED_SENSITIVE_TEXT]
    )
    result_df = remove_repeated_passages(corpus_df, length=40).select("doc_id", "kept")
    assert dict(result_df.collect()) == {0: b"\xfe", 1: b"\xff"}
