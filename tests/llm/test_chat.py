"""Tests for chat formatting and turn validation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import (
    ChatTemplate,
    TurnStateMachine,
    assemble_conversations,
    validate_turns,
    format_segments,
)

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("[[a", "|>", "$]", reserved=("###", "🙂🙂"), escape_sign="~"),
]


def test_format_segments_sets_text_and_loss_mask(spark):
    turns = spark.createDataFrame(
        [(1, 5, "assistant", "b</turn>\\"), (1, 2, "user", None)], SCHEMA
    )
    rows = (
        format_segments(turns.withColumn("loss", F.lit(1))).orderBy("segment").collect()
    )
    assert [(row.segment, row.text, row.loss) for row in rows] == [
        (0, "<turn>user<text>", False),
        (1, "", False),
        (2, "</turn>", False),
        (3, "<turn>assistant<text>", False),
        (4, "b<\\/turn>\\\\", True),
        (5, "</turn>", False),
    ]
    loss_segments = format_segments(turns, ChatTemplate(train_closing=True)).where(
        "loss"
    )
    assert sorted(row.segment for row in loss_segments.collect()) == [4, 5]


@pytest.mark.parametrize("template", TEMPLATES, ids=["default", "custom"])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    control_tokens = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *"".join(control_tokens),
        template.escape_sign,
        "\\",
        "\n",
        "$0",
        "\x00",
        "é",
    ]
    messages = [
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in "rt"]
        for _ in range(600)
    ]
    messages[0][1] = "long </turn> " * 100_000
    turns = spark.createDataFrame(
        [(n // 3, n, *message) for n, message in enumerate(messages)], SCHEMA
    )
    segments = format_segments(turns, template)
    bodies = [row.text for row in segments.where("part = 'body'").collect()]
    assert not any(token in body for body in bodies for token in control_tokens)
    parsed = (
        assemble_conversations(segments)
        .select("conv_id", template.parse(F.col("text")))
        .collect()
    )
    assert [
        list(turn) for _, conversation in sorted(parsed) for turn in conversation
    ] == messages


@pytest.mark.parametrize("slice_turns", [1, 3, 1024])
def test_sliced_validation_matches_sequential_validation(spark, slice_turns):
    rng = random.Random(1)
    machine = TurnStateMachine()
    rows, expected = [], []
    for conv_id in [None, *range(80)]:
        roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(
            1, 5
        )
        if rng.random() < 0.6:
            roles[rng.randrange(len(roles))] = rng.choice(
                ["user", "tool", "narrator", ""]
            )
        in_order = [
            roles[0] in machine.first,
            *(transition in machine.moves for transition in zip(roles, roles[1:])),
        ]
        valid = all(in_order) and roles[-1] in machine.last
        turn_numbers = [None, *sorted(rng.sample(range(-9, 20), len(roles) - 1))]
        rows += [
            (conv_id, turn, role or None, "") for turn, role in zip(turn_numbers, roles)
        ]
        expected += [
            (conv_id, position, role, in_order[position], valid)
            for position, role in enumerate(roles)
        ]
    validated = validate_turns(
        spark.createDataFrame(rows, SCHEMA), machine, slice_turns
    )
    actual = validated.select(
        "conv_id", "position", "role", "in_order", "valid"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert {row.valid for row in actual} == {True, False}


def test_tied_and_duplicate_turns_are_all_validated(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "c"),
    ]
    validated = validate_turns(
        spark.createDataFrame(rows, SCHEMA), TurnStateMachine()
    ).orderBy("position")
    assert [(row.text, row.in_order, row.valid) for row in validated.collect()] == [
        ("a", True, False),
        ("a", False, False),
        ("b", False, False),
        ("c", True, False),
    ]


@pytest.mark.parametrize("turn", [None, 5])
def test_skewed_turn_number_is_split_across_slices_in_order(
    spark, many_partitions, turn
):
    rng = random.Random(2)
    machine = TurnStateMachine()
    # Synthetic turns, most of which are exact duplicates.
    random_messages = [
        (rng.choice(["assistant", "tool", "user"]), str(rng.random()))
        for _ in range(400)
    ]
    messages = [
        *sorted(random_messages + [("tool", "same")] * 1600),
        ("assistant", "last"),
    ]
    rows = [(1, turn, *row) for row in messages[:-1]] + [(1, 6, *messages[-1])]
    rows += [(2, 0, "user", "a"), (2, 1, "assistant", "b")]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    validated = validate_turns(turns, machine, slice_rows=100)
    roles = [role for role, _ in messages]
    in_order = [
        roles[0] in machine.first,
        *(transition in machine.moves for transition in zip(roles, roles[1:])),
    ]
    expected = [
        (1, position, *row, in_order[position], False)
        for position, row in enumerate(messages)
    ]
    expected += [(2, 0, "user", "a", True, True), (2, 1, "assistant", "b", True, True)]
    actual = validated.select(
        "conv_id", "position", "role", "text", "in_order", "valid"
    ).collect()
    assert sorted(map(tuple, actual)) == expected
    assert max(size for _, size in validated.groupBy("slice").count().collect()) < 500


def test_multi_slice_conversation_assembles_like_single_slice(spark, many_partitions):
    messages = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    steps = {1: 1, 2: 700, None: 5000}
    rows = [
        (conv_id, n * step, *message)
        for conv_id, step in steps.items()
        for n, message in enumerate(messages)
    ]
    assembled = assemble_conversations(
        format_segments(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    expected_text = "".join(
        f"<turn>{role}<text>{body}</turn>" for role, body in messages
    )
    assert len(assembled) == len(steps)
    assert {row.conv_id: row.text for row in assembled if row.valid} == dict.fromkeys(
        steps, expected_text
    )


def test_plan_has_no_python_udfs(spark, capsys):
    turns = spark.range(3).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    assemble_conversations(format_segments(turns)).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_conversations(
            format_segments(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"closing": "##"},
        {"opening": "<"},
        {"separator": "<turn>"},
        {"escape_sign": "t"},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
