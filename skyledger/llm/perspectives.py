"""Convert multi-speaker conversations into one chat transcript per participant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_positions
from skyledger.plans.reuse import pushdown_barrier

SYSTEM_ROLE = "system"

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SEGMENT_TURNS = 256

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "content"]


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Other speakers become named users; ``system`` turns remain system messages. The result has
    ``conversation``, ``perspective``, ``segment``, ``n_turns``, ``text`` (ChatML) and ``mask``: the
    loss mask spans, as zero-based, end-exclusive code point offsets. A span covers the assistant's
    content and its end delimiter, but not the header.

    Conversations longer than ``segment_turns`` are split into consecutive segments of that many
    turns, numbered from 0, so no task has to hold a full transcript. Concatenating the segments in
    order reconstructs it.

    Turns are ordered by ``turn`` (nulls last), then speaker and text, and deduplicated on all four
    columns. Null text is treated as empty. A null speaker is an unnamed user and, like ``system``,
    is not a participant; a conversation without participants produces no rows. Rows with a null
    ``conversation`` form one conversation. Text is never truncated, but ``<|`` is escaped as
    ``< |`` and names are percent-encoded to prevent delimiter injection. Other columns are ignored.
    """
    keyed_turns = turns.select(
        # Wrap the join key in a struct to make joins null-safe.
        struct(col(conversation).alias("id")).alias("key"),
        col(turn).isNull().alias("unnumbered"),
        col(turn).alias("turn"),
        col(speaker).alias("speaker"),
        coalesce(text, lit("")).alias("content"),
    )
    turn_counts = keyed_turns.groupBy("key").count()
    long_keys = LookupTable(
        turn_counts.filter(col("count") > segment_turns).select("key"), ["key"]
    )
    if long_keys.is_empty:
        perspectives = _render_short_conversations(keyed_turns)
    else:
        perspectives = _render_short_conversations(
            long_keys.join(keyed_turns, "left_anti")
        ).unionByName(
            _render_long_conversations(
                long_keys.join(keyed_turns, "left_semi"), segment_turns
            )
        )

    messages = transform("turns", lambda x: _render_message(x, col("perspective")))
    return pushdown_barrier(perspectives.withColumn("turns", messages)).select(
        col("key.id").alias(conversation),
        "perspective",
        "segment",
        array_size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _build_loss_mask(col("turns")).alias("mask"),
    )


def _render_short_conversations(turns: DataFrame) -> DataFrame:
    """Emit one row per participant, derived from the collected turns so only one shuffle runs."""
    conversations = turns.groupBy("key").agg(_collect_sorted_turns())
    participants = F.filter(
        array_distinct("turns.speaker"), lambda name: name != SYSTEM_ROLE
    )
    segment = lit(0).cast("long").alias("segment")
    return conversations.select(
        "key", segment, "turns", explode(participants).alias("perspective")
    )


def _render_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Emit one row per segment and participant, including those with no turns in the segment."""
    positioned = with_positions(turns.distinct(), ["key"], _TURN_SORT_COLUMNS)
    segment = floor(col("position") / segment_turns).alias("segment")
    segments = positioned.groupBy("key", segment).agg(_collect_sorted_turns())

    # Salt the join key with "lane" to spread one conversation's segments across tasks.
    num_salts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salt = least(floor((count("*") - 1) / segment_turns), lit(num_salts - 1))
    salt_ranges = LookupTable(
        turns.groupBy("key").agg(max_salt.alias("last_lane")), ["key"]
    )
    speakers = (
        turns.filter(col("speaker") != SYSTEM_ROLE).select("key", "speaker").distinct()
    )
    salted_speakers = salt_ranges.join(speakers).select(
        "key",
        col("speaker").alias("perspective"),
        explode(sequence(lit(0), "last_lane")).alias("lane"),
    )
    salted_segments = segments.withColumn("lane", col("segment") % num_salts)
    return salted_segments.join(salted_speakers, ["key", "lane"]).drop("lane")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _render_message(turn: Column, perspective: Column) -> Column:
    """Return a turn's ChatML text and, for assistant turns, how many code points to train on."""
    is_assistant = turn.speaker.eqNullSafe(perspective)
    role = (
        when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(concat_ws(" name=", lit("user"), url_encode(turn.speaker)))
    )
    body = concat(replace(turn.content, lit("<|"), lit("< |")), lit(MESSAGE_END))
    rendered = concat(lit(MESSAGE_START), role, lit("\n"), body, lit("\n"))
    return struct(
        rendered.alias("text"), when(is_assistant, length(body)).alias("trained")
    )


def _build_loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        next_offset = acc.offset + length(message.text)
        span = struct(
            (next_offset - 1 - message.trained).alias("start"),
            (next_offset - 1).alias("end"),
        )
        spans = when(message.trained.isNull(), acc.spans)
        return struct(
            next_offset.alias("offset"),
            spans.otherwise(array_append(acc.spans, span)).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(
        lit(0).cast("long").alias("offset"), empty_spans.alias("spans")
    )
    return aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)
