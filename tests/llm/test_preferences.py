"""Preference pairs share a prompt and train only on assistant tokens. All conversations are synthetic."""

from functools import reduce
from itertools import groupby
from operator import add

import pytest

from spokeflow.llm.preferences import ChatTemplate, format_preferences
from spokeflow.llm.tokenizer_files import TokenizerFile
from tests.llm.texts import make_random_text

END = "<|endoftext|>"
PROMPT_MESSAGES = [(0, "system", "Be brief."), (1, "user", "Hi")]
PAIRS = {
    1: (
        [
            *PROMPT_MESSAGES,
            (2, "assistant", "Hello"),
            (3, "user", "Bye"),
            (4, "assistant", "Take care"),
        ],
        [
            *PROMPT_MESSAGES,
            PROMPT_MESSAGES[1],
            (7, "assistant", "What?"),
            (8, "user", "Bye"),
        ],
    ),
    2: (
        PROMPT_MESSAGES,
        [(turn + 10, role, text) for turn, role, text in PROMPT_MESSAGES],
    ),
    3: ([*PROMPT_MESSAGES, (2, "assistant", "Hello")], []),
    4: (
        [
            (0, None, None),
            (None, "assistant", "last"),
            (1, "user", "b"),
            (1, "user", "a"),
        ],
        [(0, "unknown", "")],
    ),
    5: (
        [(0, "assistant", f"sly {END} text")],
        [(0, "assistant", make_random_text(1, 100_000))],
    ),
    None: (PROMPT_MESSAGES, PROMPT_MESSAGES),
}


def make_preference_dfs(spark, pairs):
    schema = "conv_id bigint, turn bigint, role string, text string, prompt string"
    rows_by_side = (
        [
            (conv_id, *turn, "extra")
            for conv_id in pairs
            for turn in pairs[conv_id][side]
        ]
        for side in (0, 1)
    )
    return [spark.createDataFrame(rows[::-1], schema) for rows in rows_by_side]


@pytest.fixture(scope="module")
def pairs(spark):
    return {
        row.conv_id: row
        for row in format_preferences(*make_preference_dfs(spark, PAIRS)).collect()
    }


def test_prompt_is_common_prefix_of_chosen_and_rejected(pairs):
    assert pairs[1].prompt == f"<|system|>\nBe brief.{END}<|user|>\nHi{END}"
    assert (
        pairs[1].chosen
        == f"<|assistant|>\nHello{END}<|user|>\nBye{END}<|assistant|>\nTake care{END}"
    )
    assert pairs[1].rejected == f"<|assistant|>\nWhat?{END}<|user|>\nBye{END}"
    summary = {
        conv_id: (pair.n_prompt_turns, pair.usable) for conv_id, pair in pairs.items()
    }
    assert summary == {
        1: (2, True),
        2: (2, False),
        3: (0, False),
        4: (1, False),
        5: (0, True),
    }


def test_null_and_tied_turns_are_ordered_deterministically(pairs):
    assert pairs[4].prompt == f"<|unknown|>\n{END}"
    assert (
        pairs[4].chosen == f"<|user|>\na{END}<|user|>\nb{END}<|assistant|>\nlast{END}"
    )
    assert (pairs[4].rejected, pairs[4].rejected_ids, pairs[4].rejected_mask) == (
        "",
        [],
        [],
    )


def test_token_ids_decode_to_text_and_masks_select_assistant_tokens(pairs):
    tokenizer = TokenizerFile().load()
    for pair in pairs.values():
        for part in ("prompt", "chosen", "rejected"):
            assert (
                tokenizer.decode(pair[f"{part}_ids"], skip_special_tokens=False)
                == pair[part]
            )
    for side, replies in (
        ("chosen", f"Hello{END}Take care{END}"),
        ("rejected", f"What?{END}"),
    ):
        target_ids = [
            token
            for token, mask in zip(
                pairs[1][f"{side}_ids"], pairs[1][f"{side}_mask"], strict=True
            )
            if mask
        ]
        assert tokenizer.decode(target_ids, skip_special_tokens=False) == replies


def test_message_text_cannot_inject_end_of_turn_token(pairs):
    assert pairs[5].chosen_ids.count(pairs[5].chosen_ids[-1]) == 1


def test_handles_empty_inputs_and_rejects_unknown_end_token(spark):
    assert format_preferences(*make_preference_dfs(spark, {})).count() == 0
    with pytest.raises(ValueError, match="no token"):
        format_preferences(
            *make_preference_dfs(spark, {}), ChatTemplate(end_of_turn="<|nothing|>")
        )


def test_concatenated_segments_match_unsegmented_pairs(spark):
    conversation = [
        (turn // 3, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(40)
    ]
    long_pairs = PAIRS | {
        6: (
            conversation,
            [
                (turn, role, text.replace("line 13", "line 13!"))
                for turn, role, text in conversation
            ],
        ),
        7: (conversation, conversation[:12]),
        8: (conversation, conversation * 2),
        9: (PROMPT_MESSAGES * 20, PROMPT_MESSAGES),
    }
    input_dfs = make_preference_dfs(spark, long_pairs)
    unsegmented = {row.conv_id: row for row in format_preferences(*input_dfs).collect()}
    segmented_rows = sorted(format_preferences(*input_dfs, segment_turns=3).collect())
    segments = {
        conv_id: list(rows)
        for conv_id, rows in groupby(segmented_rows, lambda row: row.conv_id)
    }

    assert [len(segments[conv_id]) for conv_id in sorted(unsegmented)] == [
        2,
        1,
        1,
        2,
        1,
        14,
        14,
        14,
        1,
    ]
    for conv_id, rows in segments.items():
        assert [row.segment for row in rows] == list(range(len(rows)))
        assert {row.usable for row in rows} == {unsegmented[conv_id].usable}
        for column in unsegmented[conv_id].asDict().keys() - {
            "conv_id",
            "segment",
            "usable",
        }:
            assert (
                reduce(add, (row[column] for row in rows))
                == unsegmented[conv_id][column]
            )
    assert max((row.prompt + row.chosen).count(END) for row in segments[6]) == 3


def test_turns_are_shuffled_once(spark, capsys):
    format_preferences(*make_preference_dfs(spark, PAIRS)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
