r"""Convert a chat event log to training texts with a loss mask, using only DataFrame operations.

Each turn is rendered as ``### role: text</turn>`` plus a newline. Delimiters inside a role or text
are escaped, so a message cannot inject a turn and ``parse_turns`` recovers the original values.

Conversations are split into *parts*, fixed-size ranges of turn numbers. Replay and rendering share
one shuffle on conversation and part, so a very long conversation is spread over many tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.llm.expressions import extract_substrings, let, prefix_scan

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Reserved strings and their escape sequences. The escape character must come first.
_TEXT_ESCAPES = [("\\", r"\e"), ("###", r"\h"), ("</turn>", r"\z")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, (":", r"\c")]

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 64


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Each event identifies its message by ``conv_id``, ``turn`` and ``message_id``, and has a
    ``seq``, ``kind``, ``role`` and ``text``. Events are applied in ``seq`` order:

    - 'message', 'edit' and 'regenerate' overwrite the message text;
    - 'delta' appends its text;
    - 'delete' removes the message, including any in-flight deltas.

    The latest non-null role is used. Events are deduplicated, and unknown or null kinds are
    ignored. A null text or role becomes an empty string. A null ``seq`` sorts first; ties on
    ``seq`` put deltas last and are then broken by text. Null keys group like any other value.
    No other columns are read.
    """
    part = _part(turns_per_part).alias("part")
    step = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        (F.col("kind") == "delete").alias("removes"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    message_keys = ["conv_id", "part", "turn", "message_id"]
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select("conv_id", part, "turn", "message_id", "role", step.alias("step"))
        .repartition("conv_id", "part")
    )
    message_window = Window.partitionBy(*message_keys)
    last_reset = F.max(F.when(~F.col("step.appends"), F.col("step"))).over(
        message_window
    )
    last_role = F.max(F.when(F.isnotnull("role"), F.struct("step.seq", "role"))).over(
        message_window
    )
    # Drop superseded events before aggregating, so a group is no larger than its final message.
    active_events = valid_events.withColumns(
        {"restart": last_reset, "role": last_role["role"]}
    ).filter("restart is null or (step >= restart and not restart.removes)")
    messages = active_events.groupBy(
        *message_keys, F.coalesce("role", F.lit("")).alias("role")
    )
    text = F.array_join(F.sort_array(F.collect_set("step"))["text"], "")
    return messages.agg(text.alias("text")).drop("message_id")


def render_parts(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render replayed messages as one ``text`` and ``loss_mask`` per ``conv_id`` and ``part``.

    The mask has one code point range per ``trained_role`` message and excludes delimiters. Turns
    are ordered by number (nulls last), with ties broken by role and text. Concatenating the parts
    in order, also with nulls last, gives the full conversation.
    """
    escaped_role = _replace_all(F.col("role"), _ROLE_ESCAPES)
    turn = F.struct(
        "turn",
        F.col("role"),
        F.concat(F.lit(TURN_START), escaped_role, F.lit(ROLE_END)).alias("header"),
        _replace_all(F.col("text"), _TEXT_ESCAPES).alias("body"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("all")
    )
    rendered_turns = F.transform(
        "all", lambda t: F.concat(t["header"], t["body"], F.lit(TURN_END))
    )

    def get_loss_range(message: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        body_range = F.struct(
            (end - F.length(message["body"])).alias("start"), end.alias("end")
        )
        return F.when(message["role"] == trained_role, body_range)

    turn_ends = prefix_scan(
        F.transform("written", lambda text: F.length(text)), operator.add
    )
    return parts.withColumn("written", rendered_turns).select(
        "conv_id",
        "part",
        F.array_join("written", "").alias("text"),
        F.array_compact(F.zip_with("all", turn_ends, get_loss_range)).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2),
            lambda pair: F.struct(
                _unescape(pair[0]).alias("role"), _unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text in each range of the loss mask."""
    return F.transform(extract_substrings(formatted, loss_mask), _unescape)


def find_single_part_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` and ``part`` of each conversation that fits in a single part.

    Only ids and turn numbers are read. Conversations with a null turn number are excluded.
    """
    part = _part(turns_per_part)
    bounds = events.groupBy("conv_id").agg(
        F.min(part).alias("part"),
        F.max(part).alias("last"),
        F.every(part.isNotNull()).alias("all"),
    )
    return bounds.filter(F.col("all") & (F.col("part") == F.col("last"))).select(
        "conv_id", "part"
    )


def conversation_digests(
    parts: DataFrame, single_part_keys: DataFrame | None = None
) -> DataFrame:
    """Parse the rendered parts and compute sizes and SHA-256 digests for each conversation.

    ``turns_sha256`` covers every role and text, each followed by a newline; ``loss_sha256`` covers
    all text in the loss mask. Partial SHA-256 digests cannot be merged, so this audit, unlike
    rendering, collects all parts of a conversation into one row.

    ``single_part_keys`` is the output of ``find_single_part_conversations`` for the same log and
    part size used in replay. Those conversations are hashed in the partition that rendered them,
    so only multi-part conversations have their text shuffled again.
    """
    join_keys = ["conv_id", "part"]
    single_parts = parts.limit(0) if single_part_keys is None else single_part_keys
    # The parts are already partitioned by the join keys, so only the flags are shuffled.
    flags = single_parts.select(*join_keys, F.lit(True).alias("sole")).hint(
        "shuffle_hash"
    )
    part_struct = F.struct(F.isnull("part"), "part", "text", "loss_mask")
    partials = parts.join(flags, join_keys, "left").select(
        "conv_id",
        F.when(F.col("sole"), let(F.array(part_struct), _digest_conversation)).alias(
            "digest"
        ),
        F.when(F.isnull("sole"), part_struct).alias("piece"),
    )
    conversations = partials.groupBy("conv_id").agg(
        F.max("digest").alias("digest"),
        F.sort_array(F.collect_list("piece")).alias("pieces"),
    )
    digest = F.coalesce("digest", _digest_conversation(F.col("pieces")))
    return conversations.select("conv_id", F.inline_outer(F.array(digest)))


def _digest_conversation(parts: Column) -> Column:
    """Compute the sizes and digests of one conversation from its ordered, rendered parts."""

    def summarize(turns: Column, loss_text: Column) -> Column:
        lines = F.transform(
            turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
        )
        return F.struct(
            F.size(turns).cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.length(F.array_join(parts["text"], ""))
            .cast("bigint")
            .alias("formatted_chars"),
        )

    parsed = F.flatten(F.transform(parts, lambda part: parse_turns(part["text"])))
    masked = F.transform(
        parts, lambda part: extract_masked_texts(part["text"], part["loss_mask"])
    )
    target_text = F.array_join(F.flatten(masked), "")
    return let(
        parsed,
        lambda turns: let(target_text, lambda loss_text: summarize(turns, loss_text)),
    )


def _part(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)


def _unescape(escaped: Column) -> Column:
    return _replace_all(
        escaped, [(escape, literal) for literal, escape in reversed(_ROLE_ESCAPES)]
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
