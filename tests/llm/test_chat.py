"""Tests for chat example expansion. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq

from quotelake.llm.chat import (
    conversation_digests,
    expand_examples,
    parse_turns,
    trainable_text,
)
from quotelake.llm.corpus import load
from tests.llm.support import (
    assert_no_python_udfs,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, turns in group_conversations(rows).items():
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(replies), sha256_hex(
            replies
        )


def make_edge_case_rows():
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "😀",
        "é",
        " ",
        "%+",
    ]
    roles = ["user", "assistant", "assistant", None, "a\nb+c%", "<|im_end|>"]
    turns = [None, *range(9)]
    rows = [
        (
            conv_id,
            rng.choice(turns),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for conv_id in [None, *range(40)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += [
        (50, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(120)
    ]
    return (
        rows
        + rows[:5]
        + [(51, 0, "assistant", None), (52, 0, "assistant", "long " * 300_000)]
    )


def test_applies_chat_template(spark):
    rows = [
        (1, 2, "user", "Bye"),
        (1, 1, "assistant", "a <|b"),
        (1, 0, "user", "Hi"),
        (2, 0, "user", "?"),
    ]
    formatted = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\na <\\|b<|im_end|>\n"
    )
    examples_df = expand_examples(spark.createDataFrame(rows, TURN_SCHEMA))
    assert collect_sorted_rows(examples_df) == [(1, 0, formatted, 52, 58, False)]


def test_each_reply_yields_one_example_with_full_history(spark):
    rows = make_edge_case_rows()
    examples_df = expand_examples(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA)),
        batch_chars=1,
    )
    actual = examples_df.select(
        "conv_id", "example", parse_turns("formatted"), trainable_text()
    ).collect()
    expected = [
        (conv_id, example_idx, turns[: turn_idx + 1], turns[turn_idx][1])
        for conv_id, turns in group_conversations(rows).items()
        for example_idx, turn_idx in enumerate(
            i for i, (role, _) in enumerate(turns) if role == "assistant"
        )
    ]
    assert sort_rows(
        (*row[:2], list(map(tuple, row[2])), row[3]) for row in actual
    ) == sort_rows(expected)


def test_keep_unanswered_preserves_all_turns(spark):
    rows = make_edge_case_rows()
    examples_df = expand_examples(
        spark.createDataFrame(rows, TURN_SCHEMA), keep_unanswered=True
    )
    assert [
        row[:5] for row in collect_sorted_rows(conversation_digests(examples_df))
    ] == sort_rows(compute_expected_digests(rows))


def test_digests_match_reference_without_python_udfs(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/conversations.parquet").to_pydict()
    digests_df = conversation_digests(
        expand_examples(load(spark, f"{data_root}/sf0.1", "conversations"), True)
    )
    assert_no_python_udfs(digests_df)
    assert [row[:5] for row in collect_sorted_rows(digests_df)] == sort_rows(
        compute_expected_digests(zip(*table.values()))
    )


def test_handles_empty_input(spark):
    assert (
        conversation_digests(
            expand_examples(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_long_conversation_does_not_reshuffle_short_conversations(spark):
    # Conversation 0 has 100 turns; the other 50 conversations have two turns each.
    turns_df = spark.range(200).selectExpr(
        "if(id < 100, 0, id div 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'hello' AS text",
    )
    examples_df = expand_examples(turns_df, batch_chars=1000)
    assert collect_sorted_rows(examples_df.filter("spread"), "conv_id") == [(0,)] * 50
    digests_df = conversation_digests(examples_df)
    assert dict(collect_sorted_rows(digests_df, "conv_id", "n_examples")) == {
        0: 50
    } | dict.fromkeys(range(50, 100), 1)
    short_branch_plan = (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .children()
        .head()
        .toString()
    )
    assert short_branch_plan.count("Exchange") == 1 and "max_by" in short_branch_plan
