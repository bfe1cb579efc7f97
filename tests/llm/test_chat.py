"""Tests for chat event replay and reversible template rendering. All turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyglass.llm import chat
from tests.llm.support import assert_no_python
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def test_replays_deltas_edits_and_regenerations_in_sequence_order(table):
    events_by_turn = {
        0: [(1, "message", "user", "tpyo"), (9, "edit", None, "typo")],
        1: [
            (2, "message", "assistant", None),
            (3, "delta", None, "wrong"),
            (4, "regenerate", None, None),
            (5, "delta", None, "ha"),
            (5, "delta", None, "ha"),
            (6, "delta", None, "ha"),
            (7, "typing", None, "?"),
            (8, None, None, "?"),
        ],
        2: [
            (1, "message", "user", "oops"),
            (2, "delete", None, None),
            (3, "delta", None, "late"),
        ],
        3: [(1, "delete", "user", None), (2, "edit", "tool", "back")],
        4: [
            (None, "delta", None, "a"),
            (1, "delta", None, "c"),
            (1, "delta", None, "b"),
        ],
        None: [(1, "delta", "user", "!"), (1, "message", "user", "z")],
    }
    rows = [
        (None, turn, None, *event)
        for turn, events in events_by_turn.items()
        for event in events
    ]
    events = table(EVENT_SCHEMA, rows[::-1]).withColumns(
        {"part": F.lit("x"), "step": F.lit("x")}
    )
    expected = [
        (0, "user", "typo"),
        (1, "assistant", "haha"),
        (3, "tool", "back"),
        (4, "", "abc"),
    ]
    replayed = chat.replay_events(events).select("turn", "role", "text")
    assert_rows_equal(replayed, [*expected, (None, "user", "z!")])


def test_renders_template_and_loss_mask(table):
    turns = [(1, "assistant", "🙂 ###"), (0, "user", "hi"), (2, "assistant", None)]
    events = table(
        EVENT_SCHEMA, [(1, n, 0, 0, "message", role, text) for n, role, text in turns]
    )
    (part,) = chat.render_parts(chat.replay_events(events)).collect()
    assert part.text == (
        "### user: hi</turn>\n### assistant: 🙂 \\h</turn>\n### assistant: </turn>\n"
    )
    assert [part.text[start:end] for start, end in part.loss_mask] == ["🙂 \\h", ""]


def test_adversarial_roles_and_texts_round_trip(table):
    rng = random.Random(0)
    fragments = ["### ", "</turn>", "</turn", ": ", "assistant", *"\\#\nehzc🙂\ufeff"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(1500)
    ]
    turns.append(("assistant", "\\###" * 200_000))
    events = table(
        EVENT_SCHEMA, [(1, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)]
    )
    parts = chat.render_parts(chat.replay_events(events)).orderBy("part")
    text, mask = F.col("text"), F.col("loss_mask")
    parsed_rows = parts.select(
        chat.parse_turns(text), chat.extract_masked_texts(text, mask)
    ).collect()
    assert [tuple(turn) for parsed, _ in parsed_rows for turn in parsed] == turns
    assert [content for _, masked in parsed_rows for content in masked] == [
        content for role, content in turns if role == "assistant"
    ]


def test_tied_turns_are_ordered_by_content_and_digests_ignore_part_size(table):
    turns = [
        (None, "user", "e"),
        (0, "user", "c"),
        (0, "assistant", "b"),
        (0, "user", "c"),
    ]
    turns += [(-70, "user", "a"), (70, "assistant", "d")]
    events = table(
        EVENT_SCHEMA, [(1, t[0], n, 0, "message", *t[1:]) for n, t in enumerate(turns)]
    )
    expected_text = "user\na\nassistant\nb\nuser\nc\nuser\nc\nassistant\nd\nuser\ne\n"
    for part_size in (1, 1000):
        digest = chat.conversation_digests(
            chat.render_parts(chat.replay_events(events, part_size))
        )
        checks = digest.select(
            "n_turns",
            F.col("turns_sha256") == F.sha2(F.lit(expected_text), 256),
            F.col("loss_sha256") == F.sha2(F.lit("bd"), 256),
        )
        assert_rows_equal(checks, [(6, True, True)])


def test_single_part_optimization_preserves_digests(table):
    turns_by_conversation = {
        1: [0, 1],
        2: [63, 64],
        3: [0, None],
        4: [None],
        5: [200, 200],
        None: [0, 1],
    }
    rows = [
        (conv_id, turn, n, 0, "message", "assistant", f"### {n}")
        for conv_id, turn_numbers in turns_by_conversation.items()
        for n, turn in enumerate(turn_numbers)
    ]
    events = table(EVENT_SCHEMA, rows)
    parts = chat.render_parts(chat.replay_events(events))
    single_part_convs = chat.find_single_part_conversations(events)
    assert_rows_equal(single_part_convs, [(1, 0), (5, 3), (None, 0)])
    digests = chat.conversation_digests(parts, single_part_convs)
    # One exchange each for events, conversation ranges, single-part conversations and digests.
    assert get_physical_plan(digests).count("Exchange") <= 4
    assert_no_python(digests)
    assert_rows_equal(digests, map(tuple, chat.conversation_digests(parts).collect()))


def test_skewed_conversation_is_balanced_across_partitions_with_one_shuffle(spark):
    events = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, id) conv_id",
        "id turn",
        "id message_id",
        "id seq",
        "hex(id) text",
    )
    events = events.withColumns({"kind": F.lit("message"), "role": F.lit("user")})
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": 16}):
        parts = chat.render_parts(chat.replay_events(events))
        assert get_physical_plan(parts).count("Exchange") == 1
        assert_no_python(parts)
        partition_stats = parts.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("text")).alias("chars")
        )
        partition_sizes = [row.chars for row in partition_stats.collect()]
    assert max(partition_sizes) < 0.12 * sum(partition_sizes)


def test_empty_event_log_returns_no_digests(table):
    parts = chat.render_parts(chat.replay_events(table(EVENT_SCHEMA, [])))
    assert chat.conversation_digests(parts).collect() == []
