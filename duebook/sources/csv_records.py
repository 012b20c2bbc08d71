"""Split CSV files into records and fields, in parallel even within a single file.

Spark's built-in reader assigns a whole file to one task when fields may contain line breaks. Here,
each task reads the lines of one file split (block). The first pass finds the blocks that start
inside a quoted field, and the second merges the lines of each record.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    expr,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

from duebook.storage import materialize, session_setting

# A field is an optional quoted section followed by anything up to a comma or the end of the line.
# All quantifiers are possessive, so long fields cannot overflow the regex engine's stack.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf"\A(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_FRAGMENT_SCHEMA = (
    "file string, block long, position long, text string, begins boolean, ends boolean"
)


def split_records(text: Column) -> Column:
    """Split a file's full text into records, skipping empty lines."""
    return regexp_extract_all(
        regexp_replace(text, _BYTE_ORDER_MARK, ""), lit(_RECORD), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    matched = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), matched).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``text`` and ``file``, with ``block`` and ``position`` as sort keys.

    Empty lines are skipped. Raises ``ValueError`` if a file ends inside a quoted field.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "make_valid_utf8(value) AS text",
    )
    # Flag whether a line ends inside quotes when it starts outside ("opens") or inside ("stays").
    text = col("text")
    has_quote = col("text").contains('"')
    flagged_df = lines_df.withColumns(
        {
            "opens": has_quote & text.rlike(_UNCLOSED_QUOTE),
            "stays": ~has_quote | concat(lit('"'), text).rlike(_UNCLOSED_QUOTE),
        }
    )
    with pin_file_splits(spark):
        if toggle_blocks := _find_quote_toggle_blocks(flagged_df):
            lines_df = _reassemble_records(
                materialize(_merge_multiline_records(flagged_df, toggle_blocks))
            )
    strip_cr_expr = "if(endswith(text, '\\r'), left(text, length(text) - 1), text)"
    return lines_df.withColumn("text", expr(strip_cr_expr)).filter("text != ''")


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans within the context, even if the cluster resizes."""
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return session_setting(spark, _MIN_PARTITIONS_SETTING, min_partitions)


def get_first_records(records_df: DataFrame) -> DataFrame:
    """Return each file's first record. This takes two passes, so run it under ``pin_file_splits``.

    Aggregating over the text would sort each first block, which is the whole file if it is gzipped.
    """
    first_block_df = records_df.filter("block = 0")
    first_positions_df = first_block_df.groupBy("file").agg(
        F.min("position").alias("position")
    )
    return first_block_df.join(
        broadcast(first_positions_df.select("position")), "position", "left_semi"
    )


def _find_quote_toggle_blocks(lines_df: DataFrame) -> dict[str, list[int]]:
    """Map each file with multiline fields to the blocks that start and end in opposite quote states.

    Collects at most one row per block, so no more than the number of splits Spark itself plans.
    """
    end_state_exprs = (
        f"aggregate(events, {start_state}, (inside, e) -> if(inside, e.stays, e.opens))"
        for start_state in ("false", "true")
    )
    blocks_df = (
        lines_df.filter("opens OR NOT stays")
        .groupBy("file", "block")
        .agg(expr("sort_array(collect_list(struct(position, opens, stays))) AS events"))
        .selectExpr("file", "block", *end_state_exprs)
    )
    toggle_blocks = defaultdict(list)
    for file, block, *end_states in sorted(blocks_df.collect()):
        in_quotes = len(toggle_blocks[file]) % 2
        if end_states[in_quotes] != in_quotes:
            toggle_blocks[file].append(block)
    if unclosed_files := [
        file for file, blocks in toggle_blocks.items() if len(blocks) % 2
    ]:
        raise ValueError(f"A quoted field is never closed in {unclosed_files[0]}.")
    return dict(toggle_blocks)


def _merge_multiline_records(
    lines_df: DataFrame, toggle_blocks: dict[str, list[int]]
) -> DataFrame:
    """Merge lines into records. A record spanning blocks or batches is emitted as fragments.

    Python iterates only over the lines that open or close a quoted field.
    """

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[key]).run_ends for key in ("file", "block"))
        )
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def build_fragments(block_batch: pa.RecordBatch, in_quotes: bool) -> pa.RecordBatch:
        opens, stays = (
            block_batch[flag].to_numpy(zero_copy_only=False)
            for flag in ("opens", "stays")
        )
        is_event = opens | ~stays
        events = zip(opens[is_event].tolist(), stays[is_event].tolist())
        states = accumulate(
            events, lambda state, end_states: end_states[state], initial=in_quotes
        )
        ends = ~np.fromiter(states, bool)[np.cumsum(is_event)]
        end_indices = np.flatnonzero(np.append(ends[:-1], True))
        offsets = np.append(0, end_indices + 1)
        text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, block_batch["text"].cast(pa.string())),
            "\n",
        )
        locations = {
            key: block_batch[key].take(end_indices)
            for key in ("file", "block", "position")
        }
        begins = (offsets[:-1] > 0) | (not in_quotes)
        return pa.record_batch(
            {**locations, "text": text, "begins": begins, "ends": ends[end_indices]}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quote_states = {}
        for batch in batches:
            for block_batch in split_by_block(batch):
                file = block_batch["file"][0].as_py()
                block = block_batch["block"][0].as_py()
                starts_in_quotes = (
                    bisect_left(toggle_blocks.get(file, ()), block) % 2 == 1
                )
                fragments = build_fragments(
                    block_batch, quote_states.get((file, block), starts_in_quotes)
                )
                quote_states[file, block] = not fragments["ends"][-1].as_py()
                yield fragments

    return lines_df.mapInArrow(merge_partition, _FRAGMENT_SCHEMA)


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("block", "position")
    reassembled_df = (
        fragments_df.filter("NOT (begins AND ends)")
        .withColumn("record", count_if("begins").over(file_window))
        .groupBy("file", "record")
        .agg(expr("sort_array(collect_list(struct(block, position, text))) AS parts"))
        .selectExpr(
            "file",
            "parts[0].block",
            "parts[0].position",
            "array_join(parts.text, '\\n')",
        )
    )
    return (
        fragments_df.filter("begins AND ends")
        .drop("begins", "ends")
        .union(reassembled_df)
    )
