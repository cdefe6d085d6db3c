import random
from hashlib import sha256

import pytest

from tests.llm.corpora import assert_rows_equal, with_conflicting_columns
from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.reply_trees import (
    format_reply_trees,
    turns_to_messages,
    summarize_formatted_text,
)
from tillhouse.operators.frames import create_literal_df

pytestmark = pytest.mark.usefixtures("stays_in_the_jvm")

# All chat turns in this file are synthetic test data.
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_best_paths(messages, branches):
    messages_by_id = {message[1]: message for message in messages}
    paths = []
    for leaf_id in messages_by_id.keys() - {message[2] for message in messages}:
        path = [leaf_id]
        while messages_by_id[path[0]][2] in messages_by_id:
            path.insert(0, messages_by_id[path[0]][2])
        paths.append(
            (
                -round(
                    sum(messages_by_id[message_id][5] for message_id in path)
                    / len(path),
                    9,
                ),
                -len(path),
                leaf_id,
                path,
            )
        )
    return [(rank, path[3]) for rank, path in enumerate(sorted(paths)[:branches], 1)]


@pytest.mark.parametrize("branches", [2, None])
def test_selected_paths_match_reference_tree_traversal(spark, no_broadcast, branches):
    rng = random.Random(8)
    parent_fns = [lambda n: 0, lambda n: n // 2, rng.randrange, lambda n: max(n - 3, 0)]
    trees = {
        conv_id: [
            (
                conv_id,
                n,
                parent_fn(n) if n else None,
                "user",
                f"m{n}",
                float(rng.randint(0, 2)),
            )
            for n in range(40)
        ]
        for conv_id, parent_fn in zip([1, 2, 3, None], parent_fns)
    }
    messages_df = create_literal_df(
        spark, [row for tree in trees.values() for row in tree], MESSAGES_SCHEMA
    )
    result_df = format_reply_trees(messages_df, branches=branches).select(
        "conv_id", "branch", "message_ids"
    )
    expected = [
        (conv_id, *path)
        for conv_id, tree in trees.items()
        for path in reference_best_paths(tree, branches)
    ]
    assert_rows_equal(result_df.collect(), expected)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 77, None, None, None),
        (1, 2, 1, "assistant", "worse", 1.0),
        *[(1, 2, 1, "assistant", "</s> a\\b", 2.0)] * 2,
        (1, None, 2, "user", "no id", 9.0),
        *[
            (2, n, parent_id, "user", "circling", 1.0)
            for n, parent_id in [(1, 2), (2, 1), (3, 1), (4, 4)]
        ],
    ]
    [row] = format_reply_trees(
        with_conflicting_columns(create_literal_df(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    assert (row.conv_id, row.score, row.message_ids) == (1, 1.0, [1, 2])
    assert row.text == (
        r"<|im_start|><|im_sep|><|im_end|><|im_start|>assistant<|im_sep|><\/s> a\\b<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"<\/s> a\\b"]


def test_chat_logs_round_trip_with_special_tokens_and_edge_cases(spark):
    rng = random.Random(9)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_",
        "end|>",
        "<\\|",
        "\\",
        "</s>",
    ]
    fragments += ["[INST]", "[/INST]", "\n", "𝒳", "﻿", "$1", "<", "ok"]
    roles = ["user", "assistant", "assistant", "system", "<|im_sep|>", None]
    chat_logs = {
        conv_id: [
            (
                turn,
                rng.choice(roles),
                "".join(rng.choices(fragments, k=rng.randrange(8))),
            )
            for turn in range(1 + conv_id % 7)
        ]
        for conv_id in range(60)
    }
    chat_logs[60] = [
        (0, "assistant", None),
        *[(1, "assistant", "é" * 200_000)] * 2,
        (None, "user", ""),
    ]
    chat_logs[None] = [(5, "assistant", "tie"), (5, "user", "tie")]
    rows = [(conv_id, *turn) for conv_id, turns in chat_logs.items() for turn in turns]
    rng.shuffle(rows)
    messages_df = turns_to_messages(
        with_conflicting_columns(create_literal_df(spark, rows, TURNS_SCHEMA))
    )

    def summarize_turns(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return len(turns), transcript_digest, len(loss_text), loss_digest

    actual = (
        summarize_formatted_text(format_reply_trees(messages_df))
        .drop("formatted_chars")
        .collect()
    )
    assert_rows_equal(
        actual,
        [(conv_id, *summarize_turns(turns)) for conv_id, turns in chat_logs.items()],
    )


def test_rejects_self_overlapping_marker():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(turn_end="###")


def test_empty_input_returns_no_rows(spark):
    assert (
        format_reply_trees(
            turns_to_messages(create_literal_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
