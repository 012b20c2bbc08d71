"""Check the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from duebook.operators import history
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.plans.catalog import JOBS, STEPS
from duebook.plans.inputs import JobInputs
from tests.support import RUN_DATE, configured, get_query_plan


@pytest.fixture
def data(spark, sample_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield JobInputs(spark, sample_dir)


@pytest.fixture
def all_plans(spark, sample_dir, data, monkeypatch):
    """Return a helper that concatenates the plans of a job's checkpoints and final result."""
    checkpoint_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        checkpoint_plans.append(get_query_plan(df, "simple"))
        return original_checkpoint(df)

    def get_job_plans(job_name):
        final_plan = get_query_plan(JOBS[job_name](spark, sample_dir), "simple")
        return "".join([*checkpoint_plans, final_plan])

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return get_job_plans


@pytest.mark.parametrize(
    "name",
    [
        "contract_book",
        "item_debt_prorated",
        "overdue_balances",
        "contract_statement",
        "installment_allocation",
        "delinquency_roll_rates",
        "debt_rollforward",
        "rolling_collections",
        "vintage_recovery",
        "orphan_payment_matches",
        "warehouse_integrity",
        "schedule_implied_rate",
    ],
)
def test_plans_avoid_broadcasts_python_udfs_cross_joins_and_single_partitions(
    all_plans, name
):
    assert not re.findall(
        "Broadcast|Python|Arrow|Cartesian|SinglePartition", all_plans(name)
    )


@pytest.mark.parametrize("name", ["contract_statement", "installment_allocation"])
def test_hot_contract_keys_are_range_partitioned(spark, all_plans, name):
    with configured(spark, {HOT_KEY_ROWS_SETTING: 500}):
        plans = all_plans(name)
    assert "rangepartitioning" in plans
    assert not re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plans)


def test_report_and_contract_book_reuse_partitioning_by_contract(data):
    for df in (data.report, data.book):
        assert get_query_plan(df, "simple").count("Exchange ") <= 13


def test_worklists_scan_payments_once(all_plans):
    scans = re.findall(
        r"FileScan parquet \[[^\]]*monto_pagado", all_plans("agent_worklist")
    )
    assert len(scans) == 1


def test_sort_sales_orders_rows_across_partitions(spark, sample_dir):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sales = STEPS["sort_sales"](spark, sample_dir).collect()
    sort_keys = [
        (s.fecha_minuta, s.codigo_proforma is None, s.codigo_proforma or "")
        for s in sales
    ]
    assert sort_keys == sorted(sort_keys)


def test_contract_report_prunes_payment_columns_and_aggregates_before_shuffle(data):
    plan = get_query_plan(data.report)
    (payment_read_schema,) = re.findall(r"ReadSchema: struct<(.*monto_pagado.*)>", plan)
    assert payment_read_schema.count(":") == 5
    assert "partial_sum(monto_pagado" in plan


def test_deed_filters_are_pushed_down_to_scan(data):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_query_plan(data.sales))
    )
    assert "EqualTo(estado,Activo)" in pushed_filters
    assert "GreaterThanOrEqual(fecha_fin,2022-01-01)" in pushed_filters


def test_backfill_pushes_load_time_filter_down_to_scan(data):
    daily_payments_df = history.aggregate_payments_by_load_day(
        data.payments, RUN_DATE, RUN_DATE
    )
    assert "LessThan(cargado_en,2025-12-31" in get_query_plan(daily_payments_df)


def test_worklists_apply_window_group_limit_before_shuffle(spark, sample_dir, data):
    plan = get_query_plan(JOBS["agent_worklist"](spark, sample_dir), "simple")
    assert re.search("WindowGroupLimit .*Partial", plan)
