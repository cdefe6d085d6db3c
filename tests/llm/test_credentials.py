import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets
from tillhouse.llm.queries import read_table, secret_scan
from tillhouse.llm.spans import build_span_report

pytestmark = pytest.mark.usefixtures("stays_in_the_jvm")

# All credentials in this file are fake and grant no access.
ACCESS_ID = "AKIA" + "MADEUP0" * 3
TOKEN = "MadeUp0Token" * 3

SECRET_NAMES_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ia)({SECRET_NAMES_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
CREDENTIAL_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_report_row(doc_id, text, *_):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            CREDENTIAL_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in CREDENTIAL_PATTERNS]
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_strong_matches_agree_with_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "Token",
        "secret",
        "API_key",
        "=",
        "=",
        ": ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "𝒳",
    ]
    fragments += ["A1" * 6, " ", "\n\n", "toKen="]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    rows = [
        *enumerate([*texts, "user=me token=abcdef " * 5000]),
        *make_edge_case_rows(f"é {ACCESS_ID}"),
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    report_df = build_span_report(secrets_df, STRONG_KINDS).drop("spans")
    assert_rows_equal(report_df.collect(), [expected_report_row(*row) for row in rows])


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    expected = [
        expected_report_row(*row)
        for row in read_table(spark, small_dir, "documents").collect()
    ]
    assert_rows_equal(secret_scan(spark, small_dir).drop("spans").collect(), expected)


def test_weak_matches_require_complementary_match_in_scope(spark, no_broadcast):
    expected = {
        TOKEN: [],
        f"{TOKEN} {TOKEN}": [],
        f"{ACCESS_ID}\n{TOKEN}": [ACCESS_ID, TOKEN],
        f"{ACCESS_ID}\n\n{TOKEN}": [ACCESS_ID],
        f"{ACCESS_ID}\n[other]\n{TOKEN}": [ACCESS_ID],
        f"{ACCESS_ID}{' ' * 256}{TOKEN}": [ACCESS_ID, TOKEN],
        f"{TOKEN}{' ' * 256}{ACCESS_ID}": [TOKEN, ACCESS_ID],
        f"{ACCESS_ID}{' ' * 257}{TOKEN}": [ACCESS_ID],
        f"{ACCESS_ID} {TOKEN} {ACCESS_ID}": [ACCESS_ID, TOKEN, ACCESS_ID],
        "user=ann host=db.example": [],
        "user=ann pwd=x1 host=db.example": ["user=ann", "pwd=x1", "host=db.example"],
        "see postgres://ann:x1@db.example/shop now": ["ann:x1", "db.example/shop"],
        f"watch https://video.example/{TOKEN} now": [],
        f"login: ann, secret={TOKEN}": ["login: ann", f"secret={TOKEN}"],
    }
    texts = list(expected)
    actual = {
        texts[doc_id]: [texts[doc_id][start:end] for start, end, _ in spans]
        for doc_id, spans in find_secrets(create_documents_df(spark, texts)).collect()
    }
    assert actual == expected


def test_redaction_preserves_rows_and_schema(spark):
    rows = make_edge_case_rows(f'é token = "{"ab12" * 8}" and {ACCESS_ID}.')
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows('é [SECRET]" and [SECRET].'))
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    assert_rows_equal(redacted_df.collect(), expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
