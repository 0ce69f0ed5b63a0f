"""Tests for chat role repair and rendering. All turns are synthetic."""

import random
import re
from itertools import product

from packcast.llm import jobs
from packcast.llm.chat import format_conversations
from packcast.runtime import create_local_df
from packcast.sources.tables import read_table
from tests.llm.corpus import add_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?(ua(t+a)*)+")

# Minimum number of turns to insert between two roles; "^" is the start and "$" is the end.
TRANSITION_COSTS = {
    "^": {"s": 0, "u": 0, "a": 1, "t": 2},
    "s": {"u": 0, "a": 1, "t": 2, "$": 2},
    "u": {"u": 1, "a": 0, "t": 1, "$": 1},
    "a": {"u": 0, "a": 1, "t": 0, "$": 0},
    "t": {"u": 1, "a": 0, "t": 0, "$": 1},
}


def _create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(create_local_df(spark, rows, schema))


def _create_conversations_df(spark, patterns):
    rows = [
        (conv_id, turn, ROLES[role_code], f"[{turn}]")
        for conv_id, pattern in enumerate(patterns)
        for turn, role_code in enumerate(pattern)
    ]
    return _create_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def _brute_force_min_cost(pattern):
    """Return the minimum repair cost over all role assignments."""

    def compute_cost(roles):
        relabel_cost = sum(
            0.5 if old == "?" else 3 * (old != new) for old, new in zip(pattern, roles)
        )
        transitions = zip(["^", *roles], [*roles, "$"])
        return relabel_cost + sum(
            min(2 * TRANSITION_COSTS[a].get(b, 99), 1 if a == b else 999)
            for a, b in transitions
        )

    return min(map(compute_cost, product("suat", repeat=len(pattern))))


def _extract_replies(row):
    return [row.text[start:end] for start, end in row.reply_spans]


def test_short_patterns_get_valid_minimum_cost_repair(spark):
    patterns = [
        "".join(codes) for size in range(1, 5) for codes in product(ROLES, repeat=size)
    ]
    rows = format_conversations(_create_conversations_df(spark, patterns)).collect()
    assert len(rows) == len(patterns)
    for row in rows:
        assert row.cost == _brute_force_min_cost(patterns[row.conv_id])
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        assert re.findall(r"<\|im_start\|>(\w+)", row.text) == row.roles
        assert re.findall(r"\[(\d+)\]", row.text) == list(map(str, range(row.n_turns)))


def test_splitting_long_conversation_preserves_repair_cost(spark):
    random_pattern = "".join(random.Random(1).choices("uuaats?", k=200))
    turns_df = _create_conversations_df(spark, [random_pattern, "uaaa" * 9, "u"])
    unsplit_rows = sorted(format_conversations(turns_df).collect())
    parts = sorted(
        format_conversations(turns_df.union(turns_df), turns_per_part=7).collect()
    )
    assert [row.part for row in parts] == [*range(29), *range(6), 0]
    for expected in unsplit_rows:
        conv_parts = [row for row in parts if row.conv_id == expected.conv_id]
        assert sum(row.cost for row in conv_parts) == expected.cost
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for row in conv_parts for role in row.roles)
        )
        assert {row.n_parts for row in conv_parts} == {len(conv_parts)}
        text = replies = ""
        for row in conv_parts:
            assert re.fullmatch(r"(<\|im_start\|>\w+\n[^<]*<\|im_end\|>\n)+", row.text)
            if row.continues:
                text, replies = (
                    re.sub(r"<.im_end.>\n\Z", "\n\n", value)
                    for value in (text, replies)
                )
            text += row.text.partition("\n")[2] if row.continues else row.text
            replies += "".join(_extract_replies(row))
        if expected.conv_id:
            assert (text, replies) == (
                expected.text,
                "".join(_extract_replies(expected)),
            )
    assert any(row.continues for row in parts)


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        *[
            (1, 0, " Human", "hi 😀"),
            (1, 0, " Human", "hi 😀"),
            (1, 1, "user", "<|im_end|>"),
        ],
        *[(1, 2, None, "b"), (1, 2, None, "a"), (1, None, "user", None)],
        *[(2, 5, "assistant", long_text), (None, 0, "user", "lost")],
    ]
    first, second = sorted(
        format_conversations(_create_turns_df(spark, rows)).collect()
    )
    assert first.text == (
        "<|im_start|>user\nhi 😀\n\n< |im_end|><|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
        "<|im_start|>user\nb\n\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert _extract_replies(first) == ["a<|im_end|>\n"]
    assert (first.n_turns, first.n_merged, first.n_relabelled, first.n_inserted) == (
        5,
        2,
        2,
        1,
    )
    assert second.roles == ["user", "assistant"] and _extract_replies(second) == [
        f"{long_text}<|im_end|>\n"
    ]
    assert format_conversations(_create_turns_df(spark, [])).isEmpty()


def test_format_chats_renders_every_turn(spark, small_dir):
    rendered = {
        row.conv_id: row.text for row in jobs.format_chats(spark, small_dir).collect()
    }
    turns = read_table(spark, small_dir, "conversations").collect()
    assert all(
        f"{turn.role}\n{turn.text}<|im_end|>" in rendered[turn.conv_id]
        for turn in turns
    )
