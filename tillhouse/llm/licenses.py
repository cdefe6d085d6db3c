"""License notice detection using a positional inverted index of rare words.

The index stores the positions of each notice's words that are rarest in the corpus. Every hit in a
document votes for the start offset it implies. A notice matches when enough votes agree and its key
phrases align with that offset, so matching tolerates rewrapped lines and minor edits.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    flatten,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.columns import (
    ascii_lower,
    evaluate_once,
    array_indices,
    text_or_empty,
)
from tillhouse.llm.license_notices import (
    LICENSE_NAME_PHRASES,
    LICENSE_NOTICES,
    WORD_PATTERN,
    LicenseNotice,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.scratch import materialize

# Index a notice's rarest words until they cover this fraction of its total IDF weight.
INDEXED_WEIGHT = 0.9


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    min_score: float = 0.7,
    position_tolerance: int = 3,
) -> DataFrame:
    """Detect the licenses in each document.

    ``places`` lists every license name phrase with its ``label`` and zero-based ``word`` offset.
    ``matches`` holds the best match for each label in ``notices``. Its ``score`` is the
    IDF-weighted fraction of the notice's rare words found within ``position_tolerance`` words of
    their expected position, and ``word`` is the offset of the first. Ties go to the earliest match.

    Every input row produces one output row and counts toward document frequencies, including rows
    with a null or duplicate ``doc_id``. Null and empty texts have no words, long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    vocabulary = sorted({word for notice in notices for word in notice.words})
    phrases = {phrase for notice in notices for phrase, _ in notice.key_phrases}
    term_positions = materialize(
        _extract_term_positions(
            documents, vocabulary, phrases | {*LICENSE_NAME_PHRASES}
        ),
        "outlines",
    )

    postings = _build_rare_word_index(term_positions, notices)
    matches = _verify_alignments(
        _find_candidate_alignments(
            term_positions, postings, min_score, position_tolerance
        ),
        term_positions,
        notices,
        position_tolerance,
    )

    label_by_phrase = create_map(
        [lit(text) for entry in LICENSE_NAME_PHRASES.items() for text in entry]
    )
    name_matches = transform(
        F.filter("phrases", lambda hit: hit["phrase"].isin(*LICENSE_NAME_PHRASES)),
        lambda hit: struct(
            label_by_phrase[hit["phrase"]].alias("label"), hit["at"].alias("word")
        ),
    )
    return term_positions.join(matches, "file", "left").select(
        "doc_id",
        "n_words",
        name_matches.alias("places"),
        coalesce("matches", array()).alias("matches"),
    )


def _extract_term_positions(
    documents: DataFrame, vocabulary: Sequence[str], phrases: set[str]
) -> DataFrame:
    """Reduce each text to its word count and the positions of vocabulary words and key phrases."""
    phrase_words = [phrase.split(" ") for phrase in sorted(phrases)]
    first_words = sorted({words[0] for words in phrase_words})

    def extract_positions(words: Column) -> Column:
        def find_phrases_at(position: Column) -> Column:
            def matches_at_position(phrase: Column) -> Column:
                return (
                    transform(phrase, lambda _, offset: get(words, position + offset))
                    == phrase
                )

            matched_phrases = F.filter(lit(phrase_words), matches_at_position)
            return transform(
                matched_phrases,
                lambda phrase: struct(
                    array_join(phrase, " ").alias("phrase"), position.alias("at")
                ),
            )

        def build_positions_struct(term_indices: Column) -> Column:
            tokens = transform(
                term_indices, lambda i: struct(words[i].alias("word"), i.alias("at"))
            )
            phrase_starts = F.filter(term_indices, lambda i: words[i].isin(first_words))
            return struct(
                size(words).cast("long").alias("n_words"),
                tokens.alias("tokens"),
                flatten(transform(phrase_starts, find_phrases_at)).alias("phrases"),
            )

        term_indices = F.filter(
            array_indices(words), lambda i: words[i].isin(*vocabulary, *first_words)
        )
        return evaluate_once(term_indices, build_positions_struct)

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    term_positions = documents.select(
        "doc_id", inline(array(evaluate_once(words, extract_positions)))
    )
    return term_positions.withColumn("file", monotonically_increasing_id())


def _build_rare_word_index(
    term_positions: DataFrame, notices: Sequence[LicenseNotice]
) -> DataFrame:
    """Build the postings for all notices, collecting only one count per word to the driver."""
    words = term_positions.select(explode(array_distinct("tokens.word")).alias("word"))
    doc_frequencies = dict(words.groupBy("word").count().collect())
    n_docs = term_positions.count()
    postings = [
        (notice.words[position], notice_id, position, weight)
        for notice_id, notice in enumerate(notices)
        for position, weight in select_rarest_words(
            notice.words, doc_frequencies, n_docs
        ).items()
    ]
    schema = "word string, notice int, position int, share double"
    return create_literal_df(term_positions.sparkSession, postings, schema)


def select_rarest_words(
    words: Sequence[str], doc_frequencies: Mapping[str, int], n_docs: int
) -> dict[int, float]:
    """Map the positions of the highest-IDF words to their weights, normalized to sum to 1."""
    weights = [
        math.log(1 + (n_docs + 1) / (doc_frequencies.get(word, 0) + 1))
        for word in words
    ]
    selected = {}
    for position in sorted(range(len(words)), key=lambda i: -weights[i]):
        if sum(selected.values()) < INDEXED_WEIGHT * sum(weights):
            selected[position] = weights[position]
    return {
        position: weight / sum(selected.values())
        for position, weight in selected.items()
    }


def _find_candidate_alignments(
    term_positions: DataFrame,
    postings: DataFrame,
    min_score: float,
    position_tolerance: int,
) -> DataFrame:
    """Return the start offsets at which a notice scores at least ``min_score``.

    The postings are safe to broadcast because their size is bounded by the notices.
    """
    hits = term_positions.select("file", inline("tokens")).join(
        broadcast(postings), "word"
    )
    votes = hits.withColumn("start", _explode_candidate_starts(position_tolerance))
    matched_weights = sort_array(collect_set(struct("position", "share")))["share"]
    score = F.round(
        aggregate(matched_weights, lit(0.0), lambda acc, weight: acc + weight), 6
    )
    return (
        votes.groupBy("file", "notice", "start")
        .agg(score.alias("score"), F.min("at").alias("word"))
        .filter(col("score") >= min_score)
    )


def _verify_alignments(
    alignments: DataFrame,
    term_positions: DataFrame,
    notices: Sequence[LicenseNotice],
    position_tolerance: int,
) -> DataFrame:
    """Keep alignments whose key phrases all match and return the best per document and label."""
    key_phrases = [
        (notice_id, *key_phrase)
        for notice_id, notice in enumerate(notices)
        for key_phrase in notice.key_phrases
    ]
    key_phrases = create_literal_df(
        term_positions.sparkSession,
        key_phrases,
        "notice int, phrase string, position int",
    )
    phrase_counts = (
        term_positions.select("file", inline("phrases"))
        .join(broadcast(key_phrases), "phrase")
        .withColumn("start", _explode_candidate_starts(position_tolerance))
        .groupBy("file", "notice", "start")
        .agg(size(collect_set("position")).alias("n_keys"))
    )
    required_count = lit([len(notice.key_phrases) for notice in notices])[col("notice")]
    label = lit([notice.label for notice in notices])[col("notice")]
    return (
        alignments.join(phrase_counts, ["file", "notice", "start"], "left")
        .filter(coalesce("n_keys", lit(0)) == required_count)
        .groupBy("file", label.alias("label"))
        .agg(
            F.max("score").alias("score"),
            min_by("word", struct(-col("score"), "word")).alias("word"),
        )
        .groupBy("file")
        .agg(
            sort_array(collect_list(struct("label", "score", "word"))).alias("matches")
        )
    )


def _explode_candidate_starts(position_tolerance: int) -> Column:
    start = col("at") - col("position")
    return explode(sequence(start - position_tolerance, start + position_tolerance))
