"""Convert pairs of chosen and rejected conversations into preference training examples.

The common prefix of the two conversations is rendered once, as the prompt. The rest of each becomes
a completion, with a character-level loss mask. Only built-in Spark expressions are used, and the
text of a pair that fits in one row is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    struct,
    transform,
    when,
)

from duebook.operators.skew import (
    broadcast_if_small,
    detect_hot_keys,
    lookup_join,
    with_preceding_aggregates,
)
from duebook.storage import materialize

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn; ChatML by default.

    The loss covers the text and end marker of each ``trained_role`` turn.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of ``role`` and ``text`` structs as one string."""
        start = lit(self.start)
        after_role = lit(self.after_role)
        suffix = lit(self.end + self.after_turn)
        rendered = transform(
            turns, lambda t: concat(start, t.role, after_role, t.text, suffix)
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss spans of the rendered text as zero-based, half-open code point ranges."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(turn.role) + len(self.start + self.after_role)
            end = start + length(turn.text) + len(self.end)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans")
        )
        return aggregate(turns, initial, add_turn, lambda acc: acc.spans)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by ``conv_id``.

    The output has ``conv_id``, ``piece``, ``shared_turns``, ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected``, ``rejected_mask`` and ``trainable``, which is true if both masks
    are non-empty. Prompt plus completion is always the whole conversation. Identical sides have
    empty completions, and a missing side is treated as an empty conversation.

    Nothing is truncated: a pair longer than ``turns_per_row`` turns is chunked into rows numbered
    by ``piece``, which concatenate to the full texts. Mask offsets are relative to their own row.

    Turns are sorted by ``turn``, nulls last, then by role and text; the sides are aligned by
    position, not by turn number. Null roles and texts are treated as empty, and rows are
    deduplicated. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    turns = _to_turn_structs(chosen, "chosen").union(
        _to_turn_structs(rejected, "rejected")
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_conv_ids = materialize(
        turn_counts.filter(f"count > {turns_per_row}").select("conv_id").distinct()
    )
    if long_conv_ids.isEmpty():
        chunks = _build_unsplit_pairs(turns)
    else:
        long_conv_ids = broadcast_if_small(long_conv_ids)
        chunks = _build_unsplit_pairs(
            lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti")
        ).unionByName(
            _build_chunked_pairs(
                lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi"),
                turns_per_row,
            )
        )

    matches_expr = "zip_with(chosen, rejected, (one, other) -> one <=> other)"
    prefix_length_expr = f"if(forked, 0, int(array_position(array_append({matches_expr}, false), false)) - 1)"
    examples = chunks.withColumn("shared_turns", expr(prefix_length_expr)).selectExpr(
        "conv_id",
        "piece",
        "shared_turns",
        "slice(chosen, 1, shared_turns) AS prompt",
        *(
            f"slice({side}, shared_turns + 1, size({side})) AS {side}"
            for side in _SIDES
        ),
    )
    return examples.select(
        "conv_id",
        "piece",
        "shared_turns",
        template.render(col("prompt")).alias("prompt"),
        template.render(col("chosen")).alias("chosen"),
        template.mask(col("chosen")).alias("chosen_mask"),
        template.render(col("rejected")).alias("rejected"),
        template.mask(col("rejected")).alias("rejected_mask"),
    ).withColumn("trainable", expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0"))


def _to_turn_structs(conversations: DataFrame, side: str) -> DataFrame:
    """Convert each turn to a struct that sorts in conversation order."""
    message_expr = (
        "struct(nvl(string(role), '') AS role, nvl(string(text), '') AS text) AS said"
    )
    return conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"'{side}' AS side",
        f"struct(turn IS NULL AS unnumbered, turn, {message_expr}) AS turn",
    )


def _group_turns_by_side(turns: DataFrame) -> DataFrame:
    side_aggs = (
        expr(
            f"sort_array(collect_set(turn) FILTER (WHERE side = '{side}')).said AS {side}"
        )
        for side in _SIDES
    )
    # Chunks are bounded and do not shrink when aggregated, so map-side aggregation would not help.
    return (
        turns.repartition("conv_id", "piece")
        .groupBy("conv_id", "piece")
        .agg(*side_aggs)
    )


def _build_unsplit_pairs(turns: DataFrame) -> DataFrame:
    return _group_turns_by_side(turns.selectExpr("*", "0L AS piece")).selectExpr(
        "*", "false AS forked"
    )


def _build_chunked_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split pairs into chunks. ``forked`` is true if the sides diverge in an earlier chunk."""
    turns = materialize(turns.distinct())
    hot_keys = detect_hot_keys(turns, "conv_id", "side")
    indexed_turns = with_preceding_aggregates(
        turns, hot_keys, ["turn"], sums={"place": lit(1)}
    )
    chunks = materialize(
        _group_turns_by_side(
            indexed_turns.selectExpr("*", f"place div {turns_per_row} piece")
        )
    )
    first_divergence = (
        chunks.filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("piece").alias("fork"))
    )
    return lookup_join(chunks, first_divergence, ["conv_id"]).selectExpr(
        *chunks.columns, "coalesce(piece > fork, false) AS forked"
    )
