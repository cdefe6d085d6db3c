"""Helpers for span arrays: structs with ``start``, exclusive ``end`` and optional ``kind``."""

import codecs
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.columns import evaluate_once, array_indices, prefix_scan

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    fields = {"start": start, "end": end, **extra_fields}
    return struct([value.alias(name) for name, value in fields.items()])


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as code point spans with a ``match`` field.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum
    of the match and gap lengths. ``pattern`` must not match the empty string.
    """

    def matches_to_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(matches)
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return evaluate_once(
            prefix_scan(end_deltas, operator.add),
            lambda ends: transform(
                matches,
                lambda match, i: span(ends[i] - F.length(match), ends[i], match=match),
            ),
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def merge_spans(spans: Column, join_touching: bool = True) -> Column:
    """Merge overlapping ``spans`` and return them sorted. Adjacent spans also merge by default."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            start = get(sorted_spans, i)["start"]
            end = get(max_ends, i - 1)
            return coalesce(start > end if join_touching else start >= end, lit(True))

        first_indices = F.filter(array_indices(sorted_spans), is_run_start)
        last_indices = F.filter(
            array_indices(sorted_spans), lambda i: is_run_start(i + 1)
        )
        return zip_with(
            first_indices,
            last_indices,
            lambda i, j: span(sorted_spans[i]["start"], max_ends[j]),
        )

    return evaluate_once(
        sort_array(transform(spans, lambda s: span(s["start"], s["end"]))),
        lambda sorted_spans: evaluate_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: merge_sorted(sorted_spans, ends),
        ),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span.

    ``substring`` rescans code points from the start on every call, so the text is encoded as
    fixed-width UTF-32 to allow random access.
    """

    def extract_text(utf32: Column, bounds: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_text(utf32, s)),
    )


def redact_text(text: Column, spans: Column, placeholder: str) -> Column:
    """Merge ``spans`` and replace each resulting range of ``text`` with ``placeholder``.

    Text without spans is returned unchanged, even if it is null or malformed. Otherwise, malformed
    bytes are replaced with U+FFFD, matching how they were counted when the spans were computed.
    """
    valid_text = make_valid_utf8(text)

    def extract_gaps(runs: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], F.length(valid_text))
        return extract_span_texts(
            valid_text, zip_with(starts, ends, lambda start, end: span(start, end))
        )

    unredacted_parts = evaluate_once(merge_spans(spans), extract_gaps)
    return when(size(spans) > 0, array_join(unredacted_parts, placeholder)).otherwise(
        text
    )


def redact_documents(findings_df: DataFrame, placeholder: str) -> DataFrame:
    """Return the documents in the ``row`` struct column with their ``spans`` redacted.

    If the documents have an ``n_chars`` column, it is recomputed for redacted rows.
    """
    text = redact_text(col("row.text"), col("spans"), placeholder)
    findings_df = findings_df.withColumn("row", col("row").withField("text", text))
    row_schema = findings_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("row.text").cast(row_schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        findings_df = findings_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return findings_df.select("row.*")


def build_span_report(findings_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report per ``doc_id`` a count for each base kind, a digest of those spans and all ``spans``.

    Spans are formatted as ``kind:start:end`` and sorted by start, then by ``base_kinds`` order. The
    report contains no matched text, so it can be shared more widely than the documents.
    """
    spans = col("spans")
    kinds = lit(list(base_kinds))

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*selected_kinds))

    def to_sortable_entry(s: Column) -> Column:
        rank = array_position(array_append(kinds, s["kind"]), s["kind"])
        formatted = concat_ws(":", s["kind"], s["start"], s["end"])
        return struct(
            s["start"].alias("start"), rank.alias("rank"), formatted.alias("written")
        )

    def format_spans(selected_spans: Column) -> Column:
        return array_join(
            sort_array(transform(selected_spans, to_sortable_entry))["written"], ","
        )

    return findings_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
