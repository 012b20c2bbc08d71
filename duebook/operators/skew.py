"""Skew-tolerant joins and running aggregates that stay parallel in the presence of hot keys.

Plain aggregates need no skew handling, because Spark aggregates partially before the shuffle.
Neither do windows over daily or monthly totals, whose size is bounded by the date range. Every
other operation on a potentially hot key goes through this module.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from duebook.functions import ColumnOrName
from duebook.storage import materialize, session_setting, materialize_as_parquet

HOT_KEY_ROWS_SETTING = "spark.duebook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 32_768

BROADCAST_BYTES_SETTING = "spark.duebook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Only the most frequent keys are split. Any other key then holds at most about 1/10,000 of the
# rows, and goes through a regular window with the same result.
MAX_HOT_KEYS = 10_000

# A key is hot if it appears at least this many times in the sample.
_HOT_KEY_SAMPLE_HITS = 128

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4

# Use a single 8 MiB filter regardless of data size. A lookup over 1 GiB would saturate it.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtimeFilter.number.threshold": 1,
    "spark.sql.optimizer.runtime.bloomFilter.numBits": 64 << 20,
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": 16_000_000,
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": 16_000_000,
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
}


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size as JSON is within the limit.

    Spark has no size statistics for a checkpoint, and would shuffle the other side of a join before
    measuring it. Tables larger than ``spark.duebook.broadcastBytes`` fall back to a shuffle join.
    """
    max_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size_bytes = lookup.select(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()[0]
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


@contextmanager
def bloom_filtering(spark: SparkSession) -> Iterator[None]:
    """Enable runtime Bloom filters so joins in the block drop unmatched rows before the shuffle.

    Spark applies the filter to the first join key, and only builds it from a filtered, stored
    table. It does not affect results.
    """
    with ExitStack() as stack:
        for name, value in _BLOOM_FILTER_SETTINGS.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named keys in a way that lets AQE split skewed partitions of ``df``.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A side that was just grouped by the same keys needs no
    shuffle, so a plain join with it sends the whole hot key to one task. Null-safe equality
    requires a different partitioning from any grouping, which forces a shuffle on both sides.
    """
    if not nulls_match:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        lookup = lookup.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(keys_not_null)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class SkewedGrouping:
    """Grouping keys and skew information for groups that are too large for one task.

    Attributes:
        keys: the grouping columns.
        is_hot: a SQL predicate matching rows with hot keys, or ``None`` if there are none.
        salts: a SQL expression for the number of salt buckets for a row's key.
    """

    keys: tuple[str, ...]
    is_hot: str | None = None
    salts: str = "1"


GLOBAL_GROUPING = SkewedGrouping(keys=(), is_hot="true")


def detect_hot_keys(df: DataFrame, *keys: str) -> SkewedGrouping:
    """Sample the key columns to find groups with more rows than ``spark.duebook.hotKeyRows``.

    This triggers a small job. Like the sampling in Spark's range partitioner, it only affects
    where rows are processed, never the results.
    """
    hot_key_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    min_hits = min(_HOT_KEY_SAMPLE_HITS, hot_key_rows)
    # Hashes are type-dependent, so cast the keys to keep the predicate consistent across tables.
    dtypes = dict(df.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    key_hash = f"xxhash64({typed_keys})"
    hot_groups = (
        df.sample(min_hits / hot_key_rows, seed=0)
        .selectExpr(f"{key_hash} AS fingerprint")
        .groupBy("fingerprint")
        .count()
        .filter(f"count >= {min_hits}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_groups:
        return SkewedGrouping(keys)

    def build_in_predicate(groups: Iterable[Row]) -> str:
        hash_literals = ", ".join(f"{group.fingerprint}L" for group in groups)
        return f"{key_hash} IN ({hash_literals})"

    max_salts = get_shuffle_partitions(df) * _SALTS_PER_PARTITION

    def get_salt_count(group: Row) -> int:
        """Scale the salt count with group size, in powers of four to keep the expression short."""
        return min(
            4 ** (1 + math.ceil(math.log(group["count"] / min_hits, 4))), max_salts
        )

    cases = (
        f"WHEN {build_in_predicate(groups)} THEN {n}"
        for n, groups in groupby(hot_groups, get_salt_count)
    )
    return SkewedGrouping(
        keys, build_in_predicate(hot_groups), f"CASE {' '.join(cases)} ELSE 1 END"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    grouping: SkewedGrouping,
    how: str = "left",
    *,
    row_id: str = "fila_id",
    nulls_match: bool = False,
    store_lookup: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` on the grouping keys, salting hot keys to spread them across tasks.

    Only lookup rows with hot keys are replicated. Use this for row-level payments and installments:
    Spark measures skew by compressed size, so it can miss large numbers of similar rows.
    ``store_lookup`` materializes the salted lookup, which ``bloom_filtering`` requires.
    """
    keys = grouping.keys
    if grouping.is_hot is not None:
        df = df.withColumn("_salt", expr(f"pmod(hash({row_id}), {grouping.salts})"))
        lookup = lookup.withColumn(
            "_salt", expr(f"explode(sequence(0, {grouping.salts} - 1))")
        )
        keys = (*keys, "_salt")
    if store_lookup:
        lookup = materialize_as_parquet(lookup)
    return lookup_join(df, lookup, keys, how, nulls_match=nulls_match).drop("_salt")


def with_preceding_aggregates(
    df: DataFrame,
    grouping: SkewedGrouping,
    order_by: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    ``sums`` and ``maxima`` map output column names to the values to aggregate; a group's first row
    gets 0 and null respectively. ``order_by`` must have no ties within a group.

    Non-skewed groups use a single window. Hot groups are range-partitioned into slices; each slice
    runs its own window and combines the result with the carry-over from preceding slices.
    """
    aggregates = [
        _RunningAggregate(name, value, is_sum=True)
        for name, value in (sums or {}).items()
    ]
    aggregates += [
        _RunningAggregate(name, value, is_sum=False)
        for name, value in (maxima or {}).items()
    ]
    if grouping.is_hot is None:
        return _aggregate_in_single_window(df, grouping.keys, order_by, aggregates)
    skewed_df = _aggregate_in_slices(
        df.filter(grouping.is_hot), grouping.keys, order_by, aggregates
    )
    if grouping == GLOBAL_GROUPING:
        return skewed_df
    non_skewed_df = df.filter(f"NOT {grouping.is_hot}")
    return _aggregate_in_single_window(
        non_skewed_df, grouping.keys, order_by, aggregates
    ).unionByName(skewed_df)


@dataclass(frozen=True)
class _RunningAggregate:
    name: str
    value: ColumnOrName
    is_sum: bool

    @property
    def carried(self) -> str:
        return f"_carried_{self.name}"

    def aggregate(self, value: ColumnOrName) -> Column:
        return F.sum(value) if self.is_sum else F.max(value)

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        result = self.aggregate(value).over(window)
        return zeroifnull(result) if self.is_sum else result

    def with_carry(self) -> Column:
        slice_value = col(self.name)
        carry_over = col(self.carried)
        return (
            slice_value + carry_over
            if self.is_sum
            else greatest(slice_value, carry_over)
        )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: list[_RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(keys, order_by)
    return df.withColumns({agg.name: agg.over(agg.value, window) for agg in aggregates})


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: list[_RunningAggregate],
) -> DataFrame:
    slice_count = get_shuffle_partitions(df)
    slice_keys = [*keys, "_slice"]
    # Range boundaries vary between evaluations, so materialize the slices before using them twice.
    sliced_df = materialize(
        df.repartitionByRange(slice_count, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_slices = _preceding_rows_window(keys, ["_slice"])
    carry_over_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(agg.aggregate(agg.value).alias(agg.carried) for agg in aggregates))
        .withColumns(
            {agg.carried: agg.over(agg.carried, preceding_slices) for agg in aggregates}
        )
    )
    # Slices are ranges, so there are at most MAX_HOT_KEYS + slice_count rows to broadcast.
    joined_df = lookup_join(
        _aggregate_in_single_window(
            sliced_df.repartitionById(slice_count, "_slice"),
            slice_keys,
            order_by,
            aggregates,
        ),
        broadcast(carry_over_df),
        slice_keys,
        "inner",
        nulls_match=True,
    )
    return joined_df.withColumns(
        {agg.name: agg.with_carry() for agg in aggregates}
    ).drop("_slice", *(agg.carried for agg in aggregates))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for tables that are small but expensive per row.

    A table that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before an explode; based on input size alone, Spark would use too few tasks."""
    return df.repartition(get_shuffle_partitions(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
