"""Stages of the daily job. Each stage writes its outputs and appends to the audit table."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from duebook.concurrency import run_concurrently
from duebook.operators import debt
from duebook.operators.history import diff_contract_reports
from duebook.operators.payments import (
    ITEM_KEY,
    filter_contract_level_payments,
    filter_item_level_payments,
    payment_agg_exprs,
)
from duebook.operators.sales import assemble_sales, sort_by_deed_date
from duebook.plans.rules import ReportRules
from duebook.sinks.folder import OutputFolder
from duebook.sinks.snapshots import SnapshotTable
from duebook.sources import selections
from duebook.sources.payments import PaymentSource
from duebook.sources.sql_file import read_sql_file
from duebook.sources.tables import Tables
from duebook.storage import materialize, materialize_as_parquet

SALES_EXTRACT = "extract_ventas.csv"
PAYMENT_EXTRACT = "extract_pagos.csv"
REJECTED_WORKBOOKS = "libros_rechazados.parquet"
REJECTED_PAYMENTS = "pagos_rechazados.parquet"
CONTRACT_REPORT = "cobranzas_report.csv"
ITEM_REPORT = "cobranzas_items_report.csv"
SUMMARY = "cobranzas_summary.csv"
SUMMARY_TOTALS = "cobranzas_totals.json"
SNAPSHOTS = "snapshots"
REPORT_CHANGES = "cambios_del_reporte"

# Excel's row limit, including the header. Payment extracts that fit are written uncompressed.
SPREADSHEET_ROWS = 1_048_576


def extract_sales(
    out: OutputFolder,
    tables: Tables,
    sales_sql: str | Path | None = None,
    rules: ReportRules = ReportRules(),
    partition_column: str | None = None,
) -> DataFrame:
    """Write the sales extract using a SQL file if given, otherwise the built-in sales query.

    ``partition_column`` is the column of the SQL file's result used to partition the read across
    warehouse connections.
    """
    with out.audit.stage("extract_ventas") as metrics:
        metrics.update(source=tables.location, sql_path=sales_sql and str(sales_sql))
        if sales_sql:
            sales = tables.query(read_sql_file(sales_sql), partition_column)
        else:
            source_dfs = map(
                tables.select, selections.get_sales_selections(rules.since)
            )
            sales = assemble_sales(*source_dfs, rules.since, rules.project)
            if rules.until:
                sales = sales.filter(col("fecha_minuta") <= rules.until)
        # Materialize so that the source is read once and the sort and reports see the same data.
        sales = materialize_as_parquet(sales)
        metrics.update(out.write_measured(SALES_EXTRACT, sort_by_deed_date(sales)))
        metrics.update(columns=sales.columns, path=out.path(SALES_EXTRACT))
    return sales


def extract_payments(
    out: OutputFolder,
    payments: str | Callable[[], PaymentSource],
    date_formats: Sequence[str] = (),
    *,
    as_totals: bool = False,
) -> DataFrame:
    """Write the payment extract and return the typed rows, or their totals if ``as_totals``.

    An invalid source fails the run only after the extract is written, so the data can be
    inspected. An extract that exceeds the spreadsheet row limit is gzipped, since uncompressed it
    would be larger than all other outputs combined. With ``as_totals``, the row count comes from
    the result of ``compute_payment_totals``, which avoids a separate scan.
    """
    with out.audit.stage("extract_pagos") as metrics:
        if callable(payments):
            source = payments()
        else:
            source = PaymentSource.from_path(out.spark, payments, date_formats)
        metrics.update(source=source.location, missing_required_columns=source.missing)

        def write_extract(row_count: int) -> None:
            exceeds_row_limit = row_count >= SPREADSHEET_ROWS
            metrics.update(
                out.write_measured(PAYMENT_EXTRACT, source.rows, gzip=exceeds_row_limit)
            )
            metrics.update(path=out.path(PAYMENT_EXTRACT), **write_rejects(out, source))

        if not as_totals:
            write_extract(source.rows.count())
            return source.typed()
        try:
            totals = compute_payment_totals(source.typed())
        except Exception:
            write_extract(source.rows.count())
            raise
        write_extract(totals.agg(zeroifnull(F.sum("n_filas"))).first()[0])
        return totals


def write_rejects(out: OutputFolder, *sources: PaymentSource) -> dict[str, int]:
    """Overwrite the rejected file and record outputs for the sources and return their counts."""
    counts = {}
    for metric, name, rejects in (
        (
            "rejected_files",
            REJECTED_WORKBOOKS,
            [source.rejected_files for source in sources],
        ),
        (
            "rejected_records",
            REJECTED_PAYMENTS,
            [source.rejected_records for source in sources],
        ),
    ):
        if rejected_dfs := [df for df in rejects if df is not None]:
            counts[metric] = out.write_measured(
                name, reduce(DataFrame.union, rejected_dfs)
            )["n_rows"]
        else:
            out.retract(name)
    return counts


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by contract, item tags and level, so both reports share a single scan."""
    grouped = payments.groupBy(*ITEM_KEY, "nivel")
    return materialize(grouped.agg(*payment_agg_exprs(), count("*").alias("n_filas")))


def write_contract_report(out: OutputFolder, report: DataFrame) -> dict[str, object]:
    """Write the contract report and return its row count and debt metrics."""
    sorted_df = sort_by_deed_date(report, across_partitions=False)
    metrics = out.write_measured(CONTRACT_REPORT, sorted_df, *debt.debt_agg_exprs())
    return {**metrics, "path": out.path(CONTRACT_REPORT)}


def write_item_report(
    out: OutputFolder, items: DataFrame, totals: DataFrame
) -> dict[str, object]:
    """Write the item report if there are item-level payments; otherwise clear any previous one."""
    counts_by_level = dict(totals.groupBy("nivel").agg(F.sum("n_filas")).collect())
    if "item" in counts_by_level:
        out.write(ITEM_REPORT, items)
    else:
        out.retract(ITEM_REPORT)
    return {
        "half_tagged_payments": counts_by_level.get("incompleto", 0),
        "item_report_generated": "item" in counts_by_level,
    }


def transform(
    out: OutputFolder,
    sales: DataFrame,
    totals: DataFrame,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Write both debt reports from ``compute_payment_totals`` and return the contract report.

    The contract report is materialized so its join runs once for the CSV, summary and snapshot.
    Unlike Parquet, a checkpoint preserves the join's partitioning, so the number of rows each
    task has to sort does not grow.
    """
    with out.audit.stage("transform") as metrics:
        contract_totals = filter_contract_level_payments(totals)
        report = materialize(
            debt.contract_debt(sales, contract_totals, rules.priority_limits)
        )
        items = debt.compute_item_debt(sales, filter_item_level_payments(totals))
        for report_metrics in run_concurrently(
            out.spark,
            lambda: write_contract_report(out, report),
            lambda: write_item_report(out, items, totals),
        ):
            metrics.update(report_metrics)
    return report


def write_summary(out: OutputFolder, report: DataFrame) -> DataFrame:
    """Write the totals and top debts, and return the top debts with the totals as extra columns."""
    with out.audit.stage("report_summary") as metrics:
        totals = (
            out.publish(SUMMARY_TOTALS, debt.compute_summary_totals(report))
            .first()
            .asDict()
        )
        top_debts = debt.build_summary_rows(report).withColumns(
            {
                "deuda_total": lit(totals["deuda_total"]),
                "ventas_con_deuda": lit(totals["ventas_con_deuda"]).cast("bigint"),
            }
        )
        summary = out.publish(SUMMARY, top_debts)
        metrics.update(
            summary_path=out.path(SUMMARY), totals_path=out.path(SUMMARY_TOTALS)
        )
    return summary


def write_snapshot_diff(out: OutputFolder, day: date) -> None:
    """Diff the snapshot for ``day`` against the previous one, if any, and save it under ``day``."""
    snapshots = SnapshotTable(out.spark, out.path(SNAPSHOTS))
    previous_day = max((d for d in snapshots.days() if d < day), default=None)
    if previous_day is None:
        return
    with out.audit.stage("report_changes") as metrics:
        changes = diff_contract_reports(
            snapshots.read(previous_day), snapshots.read(day), previous_day
        )
        changes_table = SnapshotTable(out.spark, out.path(REPORT_CHANGES))
        changes_table.save(changes, day)
        change_counts = (
            changes_table.read(day, changes.schema).groupBy("cambio").count().collect()
        )
        metrics.update(
            sorted(change_counts), compared_with=previous_day, path=changes_table.path
        )
