"""Debt history jobs: snapshots, daily changes, monthly roll-forwards and account statements."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.concurrency import run_concurrently
from duebook.operators import history
from duebook.plans.inputs import JobInputs
from duebook.plans.stages import SNAPSHOTS
from duebook.sinks.folder import OutputFolder
from duebook.sinks.snapshots import SnapshotTable
from duebook.storage import materialize

BOOK_SNAPSHOTS = "snapshots_cartera"
CHANGES = "cambios"
PRIORITY_HISTORY = "historia_prioridad.parquet"


def _materialize_shared_inputs(
    inputs: JobInputs, base_df: DataFrame, days: Sequence[date]
) -> list[DataFrame]:
    """Materialize ``base_df`` (sales or contracts) and payments by load day for reuse across days."""
    daily_payments = history.aggregate_payments_by_load_day(
        inputs.payments, min(days), max(days)
    )
    return run_concurrently(
        base_df.sparkSession,
        lambda: materialize(base_df),
        lambda: materialize(daily_payments),
    )


def debt_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    days: int = 7,
    rerun: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill snapshots for the last ``days`` days and return the main columns of all snapshots.

    The dates in ``rerun`` (default: yesterday) are reprocessed after the backfill.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    backfill_dates = [
        inputs.run_date - timedelta(days=offset) for offset in range(days)
    ]
    if rerun is None:
        rerun = [inputs.run_date - timedelta(days=1)]
    snapshots = SnapshotTable(spark, OutputFolder(spark, out_dir).path(SNAPSHOTS))
    sales, daily_payments = _materialize_shared_inputs(
        inputs, inputs.sales, [*backfill_dates, *rerun]
    )
    for batch in (backfill_dates, rerun):
        snapshots.save_days(batch, partial(history.report_as_of, sales, daily_payments))
    return snapshots.read().selectExpr(
        "snapshot_date",
        "codigo_proforma",
        "proyecto",
        "cliente",
        "precio_total_venta",
        "total_pagado",
        "n_pagos",
        "fecha_ultimo_pago",
        "deuda_pendiente",
        "prioridad",
    )


def debt_changes_since_yesterday(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Write new debtors, payments, reversals and settled contracts since yesterday's snapshot.

    Saves today's snapshot of the contract book and backfills yesterday's if it is missing.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    out = OutputFolder(spark, out_dir)
    yesterday = inputs.run_date - timedelta(days=1)
    today = inputs.run_date
    snapshots = SnapshotTable(spark, out.path(BOOK_SNAPSHOTS))
    days = [today] if yesterday in snapshots.days() else [yesterday, today]
    contracts, daily_payments = _materialize_shared_inputs(
        inputs, inputs.contracts, days
    )
    snapshots.save_days(days, partial(history.book_as_of, contracts, daily_payments))
    changes = history.compute_debt_changes(
        snapshots.read(yesterday), snapshots.read(today)
    )
    changes_table = SnapshotTable(spark, out.path(CHANGES))
    changes_table.save(changes, today)
    return changes_table.read(today, changes.schema).drop("snapshot_date")


def debt_rollforward(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return the debt roll-forward by project and month.

    Each row has the opening debt, new sales, collections, overpayments and closing debt.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    return history.debt_rollforward(inputs.contracts, inputs.payments, inputs.run_date)


def priority_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Write each contract's collection priority history as validity intervals (SCD Type 2)."""
    inputs = JobInputs(spark, data_dir, run_date)
    intervals = history.build_priority_intervals(
        inputs.contracts, inputs.payments, inputs.run_date
    )
    return OutputFolder(spark, out_dir).publish(PRIORITY_HISTORY, intervals)


def contract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's account statement, with the running balance after each payment."""
    inputs = JobInputs(spark, data_dir)
    return history.build_account_statements(inputs.contracts, inputs.payments)
