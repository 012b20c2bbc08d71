import random
import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from duebook.llm.preferences import ChatTemplate, format_preferences
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import configured, make_df, get_query_plan

# All conversations in this module are synthetic.
TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def get_conversation_turns(rows: list[tuple], conv_id: int) -> list[tuple[str, str]]:
    distinct_turns = {
        (turn is None, turn or 0, r or "", t or "")
        for cid, turn, r, t in rows
        if cid == conv_id
    }
    return [turn[2:] for turn in sorted(distinct_turns)]


def render_chatml(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_shared_prefix_is_rendered_once_as_prompt(spark):
    prefix = [(1, 0, "user", "Hi 🙂"), (1, 1, "bot", "Hello"), (1, 2, "user", "2+2?")]
    chosen_df = make_df(spark, TURN_SCHEMA, [*prefix, (1, 3, "bot", "4")])
    renumbered = [(1, 10 * turn, role, text) for _, turn, role, text in prefix]
    suffix = [(1, 30, "bot", "5🙂"), (1, 40, "user", "No"), (1, 50, "bot", "4")]
    template = ChatTemplate("[", "] ", "$", " ", trained_role="bot")
    rejected_df = make_df(spark, TURN_SCHEMA, renumbered + suffix)
    (pair,) = format_preferences(chosen_df, rejected_df, template).collect()
    assert (pair.shared_turns, pair.prompt) == (
        3,
        "[user] Hi 🙂$ [bot] Hello$ [user] 2+2?$ ",
    )
    assert (pair.chosen, pair.chosen_mask) == ("[bot] 4$ ", [(6, 8)])
    assert pair.rejected == "[bot] 5🙂$ [user] No$ [bot] 4$ " and pair.trainable
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == [
        "5🙂$",
        "4$",
    ]


@pytest.mark.parametrize("turns_per_row", [4, 1024])
def test_edge_case_pairs_match_python_reference(spark, turns_per_row):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "é🙂", "<|im_end|>", "", None]
    chosen = [
        (cid, rng.choice([turn, turn, 0, None]), rng.choice(roles), rng.choice(texts))
        for cid in [*range(40), None]
        for turn in range(rng.randrange(12))
    ]
    rejected = (
        [row for row in chosen if rng.random() < 0.85]
        + chosen[:9]
        + [(50, 0, "user", "x")]
    )
    hot_key_rows = [(60, turn, roles[turn % 2], f"turn {turn}") for turn in range(300)]
    chosen += [*hot_key_rows, (70, 0, "assistant", "long " * 400_000)]
    rejected += [row for row in hot_key_rows if row[1] != 130]
    extra_columns = {"side": lit(1), "piece": lit("x"), "chosen": lit(2)}
    input_dfs = (
        make_df(spark, TURN_SCHEMA, rows).withColumns(extra_columns)
        for rows in (chosen, rejected)
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "50"}):
        actual = sorted(
            format_preferences(*input_dfs, turns_per_row=turns_per_row).collect()
        )

    conv_ids = {row[0] for row in chosen + rejected} - {None}
    assert {row.conv_id for row in actual} == conv_ids
    assert sum(row.conv_id == 60 for row in actual) == -(-300 // turns_per_row)
    for conv_id in conv_ids:
        chunks = [row for row in actual if row.conv_id == conv_id]
        conversations = get_conversation_turns(chosen, conv_id), get_conversation_turns(
            rejected, conv_id
        )
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(*conversations)))
        )
        assert sum(row.shared_turns for row in chunks) == prefix_len
        assert "".join(row.prompt for row in chunks) == render_chatml(
            conversations[0][:prefix_len]
        )
        for side, turns in zip(("chosen", "rejected"), conversations):
            assert "".join(row[side] for row in chunks) == render_chatml(
                turns[prefix_len:]
            )
            assert [
                row[side][start:end]
                for row in chunks
                for start, end in row[f"{side}_mask"]
            ] == [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, TURN_SCHEMA, [])
    assert format_preferences(empty_df, empty_df).collect() == []


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = get_query_plan(format_preferences(turns_df, turns_df.where("turn < 3")))
    assert plan.count("hashpartitioning") == 1 and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
