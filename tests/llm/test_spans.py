import operator
import random
import re
from itertools import accumulate, groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillhouse.llm import batches
from tillhouse.llm.columns import prefix_scan
from tillhouse.llm.spans import merge_spans, redact_text, find_regex_spans
from tillhouse.operators.frames import create_literal_df


def test_array_expressions_match_python_reference(spark):
    rng = random.Random(1)
    rows = []
    for num_spans in range(40):
        text = "".join(rng.choices("ab 𝒳é﻿\n", k=60))
        starts = [rng.randrange(55) for _ in range(num_spans)]
        rows.append(
            (text, [{"start": s, "end": s + rng.randint(1, 5)} for s in starts])
        )
    df = create_literal_df(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    text, spans = col("text"), col("spans")
    result_df = df.select(
        text,
        spans,
        prefix_scan(spans["start"], operator.add),
        merge_spans(spans),
        redact_text(text, spans, "#"),
        find_regex_spans(text, "a+|𝒳"),
    )
    for (
        text,
        spans,
        prefix_sums,
        merged_spans,
        redacted_text,
        matches,
    ) in result_df.collect():
        covered_positions = {pos for start, end in spans for pos in range(start, end)}
        runs = [
            (is_covered, list(run))
            for is_covered, run in groupby(range(60), covered_positions.__contains__)
        ]
        assert prefix_sums == list(accumulate(start for start, _ in spans))
        assert merged_spans == [
            (run[0], run[-1] + 1) for is_covered, run in runs if is_covered
        ]
        assert redacted_text == "".join(
            "#" if is_covered else text[run[0] : run[-1] + 1]
            for is_covered, run in runs
        )
        assert matches == [
            (*match.span(), match[0]) for match in re.finditer("a+|𝒳", text)
        ]


@settings(deadline=None)
@given(st.lists(st.text("aB1_ \n\x0bé𝒳 ", max_size=12), min_size=1, max_size=6))
def test_split_words_respects_text_boundaries_in_sliced_batch(texts):
    words, offsets = batches.split_words(
        pa.array(["skipped", *texts])[1:], batches.NON_WHITESPACE_MASK
    )
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("B", "b")) for text in texts
    ]


def test_chunk_slices_cover_all_rows_and_split_by_size():
    texts = pa.array(["x" * size for size in (0, 4, 4, 4, 50, 1, 0)])
    assert list(batches.iter_chunk_slices(texts, 8)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 7),
    ]
