import random
import re

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm.license_notices import LICENSE_NAME_PHRASES, LICENSE_NOTICES
from tillhouse.llm.licenses import select_rarest_words, scan_licenses
from tillhouse.llm.queries import license_scan, read_table

pytestmark = pytest.mark.usefixtures("stays_in_the_jvm")

BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)


def reference_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return len(words), [
        (label, start)
        for start in range(len(words))
        for phrase, label in LICENSE_NAME_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def test_license_mentions_match_brute_force(spark):
    rng = random.Random(13)
    fragments = [
        "CC BY-NC ",
        "cc ",
        "by_",
        "nc",
        "under the\nMIT License.",
        "LİCENSE ",
        "under the mit ",
    ]
    fragments += ["Apache License, Version 2", ".0 ", "é", " "]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(100)]
    rows = [
        *enumerate([*texts, "cc by nc " * 3000]),
        *make_edge_case_rows("under the MIT license"),
    ]
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.places))) for row in results
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *reference_license_mentions(text)) for doc_id, text, *_ in rows],
    )
    assert all(
        {p.label for p in row.places} <= {m.label for m in row.matches}
        for row in results
    )


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    def expected_report_row(doc_id, text, *_):
        n_words, mentions = reference_license_mentions(text)
        starts = [start for _, start in mentions]
        labels = ",".join(sorted(dict(mentions)))
        first = min(starts, default=None)
        last = max(starts, default=None)
        return doc_id, n_words, len(mentions), first, last, labels

    results = license_scan(spark, small_dir).collect()
    documents = read_table(spark, small_dir, "documents").collect()
    assert_rows_equal(
        [row[:6] for row in results], [expected_report_row(*row) for row in documents]
    )
    assert all(
        0 <= row.score <= 1 and bool(row.labels) == bool(row.score) for row in results
    )


def test_notice_matching_tolerates_edits_but_rejects_large_gaps_and_negation(
    spark, no_broadcast
):
    expected = {
        BSD_NOTICE.replace(" ", "\n * "): ["bsd"],
        BSD_NOTICE.replace("without modification", "without any change"): ["bsd"],
        BSD_NOTICE.replace("are permitted", "are not permitted"): [],
        BSD_NOTICE.replace(", ", f" {generate_text(1, 20)} "): [],
        f"{BSD_NOTICE.replace('are permitted', 'are never permitted')} {generate_text(2, 20)} are permitted": [],
        "version 3 of the public license for a general gnu": [],
        " and then ".join(notice.wording for notice in LICENSE_NOTICES): sorted(
            {n.label for n in LICENSE_NOTICES}
        ),
    }
    texts = list(expected)
    matches = dict(
        scan_licenses(create_documents_df(spark, texts))
        .select("doc_id", "matches")
        .collect()
    )
    assert {
        text: [match.label for match in matches[n]] for n, text in enumerate(texts)
    } == expected
    assert 0.7 <= matches[1][0].score < matches[0][0].score == 1


def test_common_words_are_excluded_from_index():
    frequencies = {"the": 1000, "of": 1000, "gnu": 1, "license": 9}
    weights = select_rarest_words(
        "the gnu license of affero".split(), frequencies, 1000
    )
    assert list(weights) == [4, 1, 2]
    assert sum(weights.values()) == pytest.approx(1)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
