import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.mentions import find_mentions
from tillhouse.llm.personal_data import (
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    learn_trusted_patterns,
)
from tillhouse.llm.queries import personal_data_scan, read_table
from tillhouse.llm.spans import build_span_report

# All addresses and numbers in this file are fake.
PII_SAMPLE = "é ann@mail.example, 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, +1 (555) 555-0100."
PHONE_TEXTS = [
    *(f"Ring me on +1 555 555 01{n:02} after six" for n in range(40)),
    *(f"Ring me on 555-02{n:02} after six" for n in range(12)),
    *(f"Order number 777-03{n:02} was shipped" for n in range(12)),
]


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_digits = [
        2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))
    ]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_seed_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]


def expected_report_row(doc_id, text, *_):
    spans = sorted(reference_seed_spans(text), key=lambda span: span[1])
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in SEED_KINDS]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (𝒳٣0", "1.2", "255.", "300", "0000", "b.c"]),
        max_size=30,
    )
)
def test_seed_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    [mentions] = find_mentions(pa.array([text])).to_pylist()
    assert [
        (m["kind"], m["start"], m["end"]) for m in mentions if m["kind"]
    ] == reference_seed_spans(text)


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1." * 3 + "0" * 300_000,
        "1 " * 150_000,
    ]
    kinds = [
        [m["kind"] for m in mentions if m["kind"]]
        for mentions in find_mentions(pa.array(texts)).tolist()
    ]
    assert kinds == [[], [], ["ip"], []]


def test_finds_seed_spans_in_edge_case_rows(spark):
    rows = make_edge_case_rows(PII_SAMPLE)
    pii_df = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(
        build_span_report(pii_df, SEED_KINDS).collect(),
        [expected_report_row(*row) for row in rows],
    )


def test_query_finds_only_seed_spans_on_sample_data(spark, small_dir):
    expected = [
        expected_report_row(*row)
        for row in read_table(spark, small_dir, "documents").collect()
    ]
    assert_rows_equal(personal_data_scan(spark, small_dir).collect(), expected)


def test_bootstrapping_detects_new_formats_from_seed_contexts(spark, no_broadcast):
    texts = sorted(
        row.text
        for row in redact_personal_data(
            create_documents_df(spark, PHONE_TEXTS)
        ).collect()
    )
    assert texts == [*PHONE_TEXTS[-12:], *["Ring me on [PERSONAL] after six"] * 52]


def test_later_iterations_learn_patterns_from_discovered_instances(spark):
    fax_texts = [f"Fax 555-02{n:02}" for n in range(12)]
    corpus_df = create_documents_df(
        spark, [*PHONE_TEXTS, *fax_texts, (99, "Fax 555/0999")]
    )
    assert "fax _" not in dict(
        learn_trusted_patterns(corpus_df, BootstrapConfig(iterations=1))
        .drop("confidence")
        .collect()
    )
    assert dict(find_personal_data(corpus_df).collect())[99] == [(4, 12, "phone_like")]


def test_duplicates_of_single_seed_yield_no_trusted_patterns(spark):
    assert (
        learn_trusted_patterns(
            create_documents_df(spark, [PHONE_TEXTS[0]] * 50)
        ).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
