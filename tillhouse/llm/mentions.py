"""Regex-based extraction of PII and other identifiers, along with their context words."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.string(),
        "before": pa.list_(pa.string()),
        "after": pa.list_(pa.string()),
    }
)
WORDS_BEFORE = 3
WORDS_AFTER = 2
CONTEXT_CHARS = 80
MIN_IDENTIFIER_LENGTH = 6


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has a valid card number length and passes the Luhn check."""
    digits = _extract_digits(match)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


# Regex and validator for each PII kind. (*SKIP) does not change what matches. It only stops the
# engine from retrying a long failed run at every character.
PII_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

# Prefilter: every PII match and identifier contains one of these, while most prose does not.
IDENTIFIER_HINT_PATTERN = r"[0-9@]|[\[(]at[\])]"
_IDENTIFIER_HINT_REGEX = regex.compile(IDENTIFIER_HINT_PATTERN)
_TOKEN_REGEX = regex.compile(
    r"""
      [+(]?+ [0-9]++ (?: [\x20().-]{1,2} [0-9]++ )+ (?![\w@])    # groups of digits
    | [^\W\d]++ (?! [\w@.%+/:-] | \x20?[\[(] ) (*SKIP)(*FAIL)    # a plain word is passed over
    | @?+ \w++ (?: (?: [@.%+/-] | \x20?[\[(](?:at|dot)[\])]\x20? ) \w++ )*+
    """,
    regex.VERBOSE,
)
_CONTEXT_WORD_REGEX = regex.compile(r"[^\W\d_]+")


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return a list of ``MENTION_TYPE`` structs for each text.

    Identifiers that match none of the ``PII_PATTERNS`` have a null ``kind``.
    """
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, IDENTIFIER_HINT_PATTERN), texts, ""
    )
    mentions = [
        list(_iter_mentions(text)) if text else []
        for text in candidate_texts.to_pylist()
    ]
    return pa.array(mentions, pa.list_(MENTION_TYPE))


def _iter_mentions(text: str) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for kind, (pattern, is_valid) in PII_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield _build_mention(text, match, kind)
    for match in _TOKEN_REGEX.finditer(text):
        is_identifier = len(
            match[0]
        ) >= MIN_IDENTIFIER_LENGTH and _IDENTIFIER_HINT_REGEX.search(match[0])
        if is_identifier and matched_mask.find(1, *match.span()) < 0:
            yield _build_mention(text, match, None)


def _build_mention(text: str, match: regex.Match, kind: str | None) -> tuple:
    """Build a mention tuple, using the nearest words on the same line, lowercased, as context."""
    start, end = match.span()
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    before, after = (
        _CONTEXT_WORD_REGEX.findall(context.lower()) for context in (before, after)
    )
    return (
        start,
        end,
        kind,
        match[0].lower(),
        before[-WORDS_BEFORE:],
        after[:WORDS_AFTER],
    )
