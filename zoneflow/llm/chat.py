"""Build training samples from multi-party conversations using only Spark SQL functions.

Each conversation is rendered once per participant. That speaker becomes the assistant, whose
messages are included in the loss mask, and the other participants become named users.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from zoneflow.operators.joins import Lookup
from zoneflow.operators.running import Ordered

SYSTEM_ROLE = "system"
UNNAMED_SPEAKER = "unknown"
PART_BYTES = 1 << 20

# Per-message overhead added to the text size. This bounds the number of messages in a part.
_MESSAGE_BYTES = 512

_MESSAGE_SORT_KEYS = ("unnumbered", "turn", "speaker", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, role, ``naming`` and name, ``opening``, text, ``end``, ``gap``.

    The defaults produce ChatML. ``start`` and ``end`` must be at least two characters long.
    """

    start: str = "<|im_start|>"
    naming: str = " name="
    opening: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"

    def __post_init__(self) -> None:
        if min(len(self.start), len(self.end)) < 2:
            raise ValueError("the start and end markers need at least two characters")

    def defuse(self, text: Column) -> Column:
        """Escape each marker in ``text`` by inserting a space, to prevent message injection."""
        patterns = (
            f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})"
            for m in (self.start, self.end)
        )
        has_marker = text.contains(self.start) | text.contains(self.end)
        return when(
            has_marker, regexp_replace(text, "|".join(patterns), " ")
        ).otherwise(text)

    def header(self, message: Column) -> Column:
        name_suffix = coalesce(concat(lit(self.naming), message["name"]), lit(""))
        return concat(lit(self.start), message["role"], name_suffix, lit(self.opening))

    def render(self, message: Column) -> Column:
        return concat(
            self.header(message), message["content"], lit(self.end + self.gap)
        )


def render_per_participant(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    speaker_column: str = "role",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation once per participant.

    ``turns_df`` has ``conv_id``, ``turn``, the speaker column and ``text``. The ``system`` speaker
    keeps its role and is not a participant, so a system-only conversation produces no rows.

    Output columns:

    - ``conv_id``, ``participant`` and ``part``: the key. ``part`` is 0 unless the dialogue's size
      exceeds ``part_bytes``. In that case it is split at message boundaries, and concatenating the
      parts in ascending order gives the full rendering.
    - ``messages``: structs of ``role``, ``name`` (users only), ``content`` and the ``train`` mask.
    - ``text``: the rendered dialogue.
    - ``loss_spans``: ``start`` and ``end`` offsets in ``text`` (zero-based code points, end
      exclusive) covering the content and end marker of each of the participant's messages.
    - ``n_messages`` and ``n_loss_chars``.

    Null or blank speakers become ``unknown``, whitespace in names becomes ``_``, and null text is
    treated as empty. Rows with a null ``conv_id`` form one conversation. Messages are ordered by
    ``turn``, nulls last, with ties broken by speaker and text hash. Rows are not deduplicated.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    messages_df = _prepare_messages(turns_df, template, speaker_column)
    sizes_df = messages_df.groupBy("conversation").agg(F.sum("weight").alias("weight"))
    oversized = Lookup.materialised(
        sizes_df.filter(col("weight") > part_bytes).drop("weight")
    )
    if oversized.is_empty:
        return _render(_build_whole_dialogues(messages_df), template)
    whole_df = _build_whole_dialogues(
        oversized.join(messages_df, ["conversation"], "left_anti")
    )
    split_df = _build_split_dialogues(
        oversized.join(messages_df, ["conversation"], "left_semi"), part_bytes
    )
    return _render(whole_df.unionByName(split_df), template)


def _prepare_messages(
    turns_df: DataFrame, template: ChatTemplate, speaker_column: str
) -> DataFrame:
    name = regexp_replace(trim(col(speaker_column).cast("string")), r"(?U)\s+", "_")
    text = coalesce(col("text").cast("string"), lit(""))
    return turns_df.select(
        # Null-safe join key: non-null even when conv_id is null.
        to_json(struct("conv_id")).alias("conversation"),
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        template.defuse(coalesce(nullif(name, lit("")), lit(UNNAMED_SPEAKER))).alias(
            "speaker"
        ),
        xxhash64(text).alias("text_hash"),
        template.defuse(text).alias("content"),
        (octet_length(text).cast("long") + _MESSAGE_BYTES).alias("weight"),
    )


def _collect_dialogues(messages_df: DataFrame) -> DataFrame:
    dialogue = sort_array(collect_list(struct(*_MESSAGE_SORT_KEYS, "content")))
    return messages_df.groupBy("conversation", "conv_id", "part").agg(
        dialogue.alias("dialogue")
    )


def _build_whole_dialogues(messages_df: DataFrame) -> DataFrame:
    participants = array_remove(array_distinct("dialogue.speaker"), SYSTEM_ROLE)
    dialogues_df = _collect_dialogues(
        messages_df.withColumn("part", lit(0).cast("long"))
    )
    return dialogues_df.withColumn("participant", explode(participants))


def _build_split_dialogues(messages_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations by a running sum over range partitions, so no task holds one in full."""
    ordered = Ordered.of(messages_df, _MESSAGE_SORT_KEYS, keys=["conversation"])
    offsets_df = ordered.with_sums_before(weight_before=col("weight")).rows
    parts_df = _collect_dialogues(
        offsets_df.withColumn("part", expr(f"weight_before DIV {part_bytes}"))
    )
    participants_df = (
        ordered.rows.select("conversation", col("speaker").alias("participant"))
        .filter(col("participant") != SYSTEM_ROLE)
        .distinct()
    )
    return Lookup.materialised(participants_df).join(parts_df, ["conversation"])


def _render(dialogues_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def assign_role(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker == col("participant")
        role = (
            when(is_assistant, "assistant")
            .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .otherwise("user")
        )
        return struct(
            role.alias("role"),
            when(role == "user", speaker).alias("name"),
            message["content"].alias("content"),
            is_assistant.alias("train"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["train"], array_append(acc["spans"], span))
        return struct(
            (end + len(template.gap)).alias("offset"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return (
        dialogues_df.select(
            "conv_id",
            "participant",
            "part",
            transform("dialogue", assign_role).alias("messages"),
        )
        .withColumns(
            {
                "text": array_join(transform("messages", template.render), ""),
                "loss_spans": aggregate("messages", initial_state, accumulate_spans)[
                    "spans"
                ],
                "n_messages": size("messages"),
            }
        )
        .selectExpr(
            "*",
            "aggregate(loss_spans, 0L, (n, s) -> n + s.end - s.start) AS n_loss_chars",
        )
    )
