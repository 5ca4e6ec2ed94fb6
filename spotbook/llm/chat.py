"""Expand conversations into one training example per assistant turn (prefix-target expansion).

Each turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by inserting a backslash after each ``<`` that precedes ``|`` or a
backslash, so content cannot be mistaken for a delimiter and round-trips losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.llm.texts import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPED_ROLE_NEWLINE = "<\\n"
_EXAMPLES_PER_CHUNK = 32


def escape(text: ColumnOrName) -> Column:
    """Escape text so that it contains no ``<|``. Use ``unescape`` to restore it."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: ColumnOrName) -> Column:
    """Invert ``escape``, returning the original text."""
    return _replace(text, "<\\", "<")


def expand_conversations(
    turns_df: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` row of (``conv_id``, ``turn``, ``role``, ``text``).

    An example's ``text`` contains all earlier turns followed by the reply. The loss mask covers
    only the reply's text: ``loss_length`` code points from the zero-based offset ``loss_start``.
    ``example`` is a zero-based index within the conversation, and ``is_last`` marks the example
    that contains every turn. Turns after the last reply contribute no loss and are dropped, unless
    ``keep_unanswered`` is set, which adds an example with an empty loss mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows are separate turns. Rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, so each conversation, like its last example, must fit in a
    single column value. Output size is quadratic in conversation length, so long conversations are
    expanded across multiple tasks. Other columns are never read, and empty input produces an empty
    result.
    """
    offsets_df = _with_turn_offsets(turns_df)
    is_trainable = F.col("role") == trained_role
    is_last = F.col("stop") == F.col("total")
    loss_length = F.when(is_trainable, F.length("text")).otherwise(0).cast("long")
    loss_start = F.col("stop") - len(TURN_END) - loss_length
    target = F.struct(
        "stop", loss_start.alias("loss_start"), loss_length.alias("loss_length")
    )
    target = F.when(is_trainable | (is_last & F.lit(keep_unanswered)), target)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("stop", _format_turn().alias("turn")))
    )
    conversations_df = offsets_df.groupBy("conv_id", "total").agg(
        F.array_join(sorted_turns["turn"], "").alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )

    chunk_starts = F.expr(
        f"explode(sequence(0, size(targets) - 1, {_EXAMPLES_PER_CHUNK})) AS first"
    )
    chunks_df = conversations_df.filter("size(targets) > 0").select("*", chunk_starts)
    chunk_targets = F.slice("targets", F.col("first") + 1, _EXAMPLES_PER_CHUNK)
    prefix = F.expr("left(transcript, cast(element_at(targets, -1).stop AS int))")
    chunks_df = chunks_df.withColumn("targets", chunk_targets).withColumn(
        "transcript", prefix
    )
    examples_df = chunks_df.repartition("conv_id", "first").selectExpr(
        "conv_id",
        "total",
        "transcript",
        "first",
        "posexplode(targets) AS (place, target)",
    )
    return examples_df.selectExpr(
        "conv_id",
        "first + place AS example",
        "left(transcript, cast(target.stop AS int)) AS text",
        "target.loss_start",
        "target.loss_length",
        "target.stop = total AS is_last",
    )


def parse_turns(example: ColumnOrName) -> Column:
    """Parse an example's text into an array of unescaped (``role``, ``text``) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, "\n", 1)
        text_length = F.length(raw_turn) - F.length(role) - 1 - len(TURN_END)
        text = F.substr(raw_turn, F.length(role) + 2, text_length)
        role = _replace(role, _ESCAPED_ROLE_NEWLINE, "\n")
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(example, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.expr("substr(text, cast(loss_start AS int) + 1, cast(loss_length AS int))")
    )


def _with_turn_offsets(turns_df: DataFrame) -> DataFrame:
    """Escape turn text and add each turn's end offset (``stop``) and the transcript's length."""
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("plain")
    turns_df = turns_df.select("conv_id", "turn", role, text).repartition("conv_id")
    conversation_window = Window.partitionBy("conv_id")
    running_window = conversation_window.orderBy(
        F.asc_nulls_last("turn"), "role", "plain"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sized_df = turns_df.withColumn("text", escape("plain")).withColumn(
        "size", F.length(_format_turn())
    )
    stop = F.sum("size").over(running_window)
    total = F.sum("size").over(conversation_window)
    return sized_df.select(
        "conv_id", "role", "text", stop.alias("stop"), total.alias("total")
    )


def _format_turn() -> Column:
    role = _replace(escape("role"), "\n", _ESCAPED_ROLE_NEWLINE)
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), "text", F.lit(TURN_END))


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
