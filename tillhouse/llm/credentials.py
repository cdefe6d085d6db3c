"""Detect and redact credentials, including those made up of several weak matches.

A high-entropy token, a username or a server address is harmless in isolation. Close together in
the same paragraph or config file section, they can form a working login. Such weak matches are
reported only when an interval join finds a complementary match nearby.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.columns import (
    evaluate_once,
    prefix_scan,
    text_or_empty,
    pack_row_struct,
)
from tillhouse.llm.spans import SPANS_SCHEMA, redact_documents, find_regex_spans, span
from tillhouse.storage.scratch import materialize

MAX_LINK_DISTANCE = 256


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one credential part. Texts with none of its ``cues`` cannot match and are skipped."""

    kind: str
    role: str
    pattern: str
    cues: tuple[str, ...] = ("",)
    accepts: Callable[[Column], Column] = isnotnull


def _build_assignment_regex(key_pattern: str) -> str:
    return rf"""(?i)({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


_SECRET_ASSIGNMENT = _build_assignment_regex("password|passwd|secret|token|api_?key")


def _has_long_value(match: Column) -> Column:
    return length(regexp_extract(match, _SECRET_ASSIGNMENT, 2)) >= 6


def _looks_random(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


STRONG_PATTERNS = (
    CredentialPattern(
        "assign", "secret", _SECRET_ASSIGNMENT, (":", "="), _has_long_value
    ),
    CredentialPattern("access", "identifier", "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    CredentialPattern("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "linked_secret", "secret", "[A-Za-z0-9+/_-]{20,}={0,2}", accepts=_looks_random
    ),
    CredentialPattern(
        "linked_secret",
        "secret",
        _build_assignment_regex("password|passwd|(?<![a-z])pass|pwd"),
        (":", "="),
    ),
    CredentialPattern(
        "linked_secret", "secret", r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", ("://",)
    ),
    CredentialPattern("linked_id", "identifier", "ASIA[A-Z0-9]{16,}", ("ASIA",)),
    CredentialPattern(
        "linked_id",
        "identifier",
        _build_assignment_regex(
            "(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|app|account|key)_?id)"
        ),
        (":", "="),
    ),
    CredentialPattern(
        "linked_endpoint", "endpoint", r"(?<=://|@)[^\s\"'<>@]++(?!@)", ("://",)
    ),
    CredentialPattern(
        "linked_endpoint",
        "endpoint",
        _build_assignment_regex("(?<![a-z])(?:host(?:name)?|server|endpoint)"),
        (":", "="),
    ),
)
STRONG_KINDS = [pattern.kind for pattern in STRONG_PATTERNS]

# A scope ends before a blank line, a section header such as [default], or a line of dashes.
SCOPE_END_PATTERN = CredentialPattern(
    "scope_end", "none", r"\n(?=[\x20\t\r]*\n|\[[^\[\]\n]+\]|---)"
)


def find_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each ``doc_id`` with its credential ``spans``, in code points and sorted by start.

    Strong matches are always reported. A weak secret requires an identifier or an endpoint, and a
    weak identifier or endpoint requires a secret, in the same scope and at most ``reach``
    characters away. A weak match with several complementary matches is reported only once.

    Returns one row per input row, including rows with a null or duplicate ``doc_id``. Null and
    empty texts have no spans, long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    return _with_credential_spans(documents, struct("doc_id"), reach).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame, placeholder: str = "[SECRET]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Redact the spans from ``find_secrets``, keeping all rows and columns. Null texts stay null."""
    return redact_documents(
        _with_credential_spans(documents, pack_row_struct(documents), reach),
        placeholder,
    )


def _with_credential_spans(
    documents: DataFrame, row_struct: Column, reach: int
) -> DataFrame:
    """Return each ``row`` with its credential ``spans``.

    Only rows with a weak match are shuffled. Materializing keeps the generated row IDs stable.
    """
    row_id = monotonically_increasing_id().alias("number")
    parts = evaluate_once(text_or_empty(), _extract_parts).alias("parts")
    scanned_df = materialize(
        documents.select(row_id, row_struct.alias("row"), parts), "credentials"
    )

    has_weak_part = exists("parts", lambda part: ~_is_strong_match(part))
    weak_df = scanned_df.filter(has_weak_part)
    linked_df = weak_df.join(_link_weak_parts(weak_df, reach), "number", "left")
    strong_spans = transform(F.filter("parts", _is_strong_match), _to_span)
    spans = concat(strong_spans, coalesce("linked", array().cast(SPANS_SCHEMA)))
    combined_df = linked_df.unionByName(
        scanned_df.filter(~has_weak_part), allowMissingColumns=True
    )
    return combined_df.select("row", sort_array(spans).alias("spans"))


def _link_weak_parts(scanned_df: DataFrame, reach: int) -> DataFrame:
    """Collect the spans of each row's weak matches that have a complementary match nearby.

    This is a binned interval join with bins of width ``reach``. A weak match is assigned to the
    bins of its start and end; the other side also gets the bins within ``reach`` of its own. Each
    match is thus compared with only a few neighbors, however many matches a document has.
    """
    parts_df = scanned_df.select("number", explode("parts").alias("part"))

    def explode_bins(alias: str, margin: int) -> DataFrame:
        start = col("part.start")
        end = col("part.end")
        bounds = start - margin, start, end, end + margin
        bins = [floor(bound / max(reach, 1)) for bound in bounds]
        bin_col = explode(array_distinct(array(bins))).alias("bin")
        return parts_df.select(
            "number", "part.scope", bin_col, col("part").alias(alias)
        )

    weak, partner = col("weak"), col("partner")
    gap = greatest(partner["start"] - weak["end"], weak["start"] - partner["end"])
    is_complementary = (weak["role"] == "secret") != (partner["role"] == "secret")
    candidates_df = explode_bins("weak", 0).filter(~_is_strong_match(weak)).alias("own")
    same_bin = [
        col(f"own.{key}") == col(f"other.{key}") for key in ("number", "scope", "bin")
    ]
    join_conditions = [*same_bin, is_complementary, gap.between(0, reach)]
    confirmed_df = candidates_df.join(
        explode_bins("partner", reach).alias("other"), join_conditions, "left_semi"
    )
    return confirmed_df.groupBy("number").agg(
        collect_set(_to_span(weak)).alias("linked")
    )


def _extract_parts(text: Column) -> Column:
    """Extract all credential parts from a text, each with its ``kind``, ``role`` and ``scope`` ID."""

    def add_scope_ends(matches: Column) -> Column:
        scope_ends = _find_matches(text, SCOPE_END_PATTERN)
        return when(
            size(matches) > 1, sort_array(concat(matches, scope_ends))
        ).otherwise(matches)

    matches = concat(
        *[
            _find_matches(text, pattern)
            for pattern in (*STRONG_PATTERNS, *WEAK_PATTERNS)
        ]
    )
    return evaluate_once(evaluate_once(matches, add_scope_ends), _assign_scopes)


def _find_matches(text: Column, part: CredentialPattern) -> Column:
    valid_matches = F.filter(
        find_regex_spans(text, part.pattern), lambda match: part.accepts(match["match"])
    )
    labels = {"kind": lit(part.kind), "role": lit(part.role)}

    def label_match(match: Column) -> Column:
        # Strong matches sort before weak matches with the same start offset.
        sort_key = struct(
            match["start"], lit(part in WEAK_PATTERNS).alias("weak")
        ).alias("order")
        return struct(
            sort_key, span(match["start"], match["end"], **labels).alias("part")
        )

    has_cue = reduce(operator.or_, map(text.contains, part.cues))
    return when(has_cue, transform(valid_matches, label_match)).otherwise(array())


def _assign_scopes(ordered: Column) -> Column:
    """Assign scope IDs and drop weak matches contained in a strong match."""

    def to_scan_state(entry: Column) -> Column:
        part = entry["part"]
        strong_end = when(_is_strong_match(part), part["end"]).otherwise(0)
        return array((part["kind"] == SCOPE_END_PATTERN.kind).cast("int"), strong_end)

    def assign_scope(entry: Column, state: Column) -> Column:
        part = entry["part"]
        scope = state[0]
        max_strong_end = state[1]
        is_uncovered_match = (part["kind"] != SCOPE_END_PATTERN.kind) & (
            part["end"] > max_strong_end
        )
        return when(
            _is_strong_match(part) | is_uncovered_match, part.withField("scope", scope)
        )

    scan_states = prefix_scan(
        transform(ordered, to_scan_state),
        lambda a, b: array(a[0] + b[0], greatest(a[1], b[1])),
    )
    return F.filter(
        zip_with(ordered, scan_states, assign_scope), lambda part: part.isNotNull()
    )


def _is_strong_match(part: Column) -> Column:
    return part["kind"].isin(STRONG_KINDS)


def _to_span(part: Column) -> Column:
    return span(part["start"], part["end"], kind=part["kind"])
