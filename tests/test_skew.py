import random

import pytest
from pyspark.sql.functions import spark_partition_id

from duebook.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    GLOBAL_GROUPING,
    detect_hot_keys,
    lookup_join,
    salted_join,
    with_preceding_aggregates,
)
from tests.support import configured, make_df, get_query_plan, collect_rows

ENTRY_SCHEMA = {"id": "int", "key": "string", "value": "int"}


@pytest.fixture(scope="module")
def entries():
    random_choice = random.Random(3).choice
    keys = ["hot"] * 12 + [None] * 8 + list("abcdefghij")
    return [
        (n, random_choice(keys), random_choice([None, *range(-5, 20)]))
        for n in range(600)
    ]


def compute_expected_sequentially(entries, group_key_fn):
    values_by_group, expected = {}, []
    for row_id, key, value in entries:
        preceding_values = values_by_group.setdefault(group_key_fn(key), [])
        expected.append(
            (row_id, sum(preceding_values), max(preceding_values, default=None))
        )
        preceding_values += [] if value is None else [value]
    return expected


@pytest.mark.parametrize("hot_rows", [1, 100, 100_000])
def test_running_totals_are_independent_of_hot_key_threshold(spark, entries, hot_rows):
    df = make_df(spark, ENTRY_SCHEMA, entries)
    with configured(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        grouping = detect_hot_keys(df, "key")
    assert (grouping.is_hot is None) == (hot_rows == 100_000)
    result_df = with_preceding_aggregates(
        df, grouping, ["id"], sums={"s": "value"}, maxima={"m": "value"}
    )
    assert collect_rows(result_df, "id", "s", "m") == compute_expected_sequentially(
        entries, lambda key: key
    )


def test_running_totals_with_global_grouping(spark, entries):
    df = make_df(spark, ENTRY_SCHEMA, entries)
    result_df = with_preceding_aggregates(
        df, GLOBAL_GROUPING, ["id"], sums={"s": "value"}, maxima={"m": "value"}
    )
    assert collect_rows(result_df, "id", "s", "m") == compute_expected_sequentially(
        entries, lambda key: None
    )


def max_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_running_totals_split_hot_key_across_partitions(spark):
    df = spark.range(150_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 20) AS key")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = with_preceding_aggregates(
            df, detect_hot_keys(df, "key"), ["id"], sums={"s": "id"}
        )
        assert max_task_share(result_df) < 0.15


def test_lookup_join_with_aggregate_splits_hot_key(spark):
    df = spark.range(0, 150_000, 1, 24).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 20) AS key"
    )
    counts_df = df.groupBy("key").count()
    simulated_large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.shuffle.partitions": 32,
    }
    with configured(spark, simulated_large_data_conf):
        assert max_task_share(df.join(counts_df, "key")) > 0.33
        assert max_task_share(lookup_join(df, counts_df, ["key"])) < 0.1


def test_salted_join_distributes_hot_key_without_aqe(spark):
    df = spark.range(150_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 20) AS key")
    aqe_disabled_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with configured(spark, aqe_disabled_conf):
        grouping = detect_hot_keys(df, "key")
        joined_df = salted_join(df, df.groupBy("key").count(), grouping, row_id="id")
        assert max_task_share(joined_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_lookup_join_when_key_types_differ(spark, entries, how):
    df = make_df(spark, ENTRY_SCHEMA, entries)
    lookup_rows = [(1, "one"), (1, "again"), (None, "null"), (2**40, "too large")]
    lookup_df = make_df(spark, {"value": "bigint", "found": "string"}, lookup_rows)
    with configured(spark, {HOT_KEY_ROWS_SETTING: 1}):
        grouping = detect_hot_keys(df, "value")
    assert collect_rows(
        salted_join(df, lookup_df, grouping, how, row_id="id")
    ) == collect_rows(lookup_join(df, lookup_df, ["value"], how))


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, {"key": "string"}, [("a",), ("",), (None,)])
    lookup_df = make_df(spark, {"key": "string", "found": "int"}, [("a", 1), (None, 2)])
    assert collect_rows(lookup_join(df, lookup_df, ["key"])) == [
        ("", None),
        ("a", 1),
        (None, None),
    ]
    assert collect_rows(lookup_join(df, lookup_df, ["key"], "left_anti")) == [
        ("",),
        (None,),
    ]
    matched_df = lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert collect_rows(matched_df) == [("a", 1), (None, 2)]
    assert "NestedLoop" not in get_query_plan(matched_df)
