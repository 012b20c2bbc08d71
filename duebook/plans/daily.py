"""The daily collections pipeline: extract sales and payments, then write the debt reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, from_json, lit

from duebook.concurrency import run_concurrently
from duebook.functions.dates import is_on_or_before
from duebook.operators.history import diff_contract_reports
from duebook.plans import stages
from duebook.plans.rules import ReportRules
from duebook.schemas import MONEY_TYPE, to_ddl
from duebook.settings import resolve_run_date
from duebook.sinks.folder import OutputFolder
from duebook.sinks.snapshots import SnapshotTable
from duebook.sources.payments import PaymentSource
from duebook.sources.tables import ParquetTables, Tables
from duebook.sources.warehouse import DEFAULT_CONNECTIONS, Warehouse
from duebook.sources.workbooks import read_workbook_files

RUN_STATUS = "run_status.json"

# Metrics that the audit view exposes as top-level columns.
_AUDIT_METRICS_SCHEMA = {
    "n_rows": "bigint",
    "missing_required_columns": "array<string>",
    "deuda_total": MONEY_TYPE,
    "ventas_con_deuda": "bigint",
    "top_deuda_max": MONEY_TYPE,
    "half_tagged_payments": "bigint",
    "item_report_generated": "boolean",
}


@dataclass(frozen=True)
class DailyRun:
    """An idempotent daily pipeline run that is safe to retry after a failure at any point.

    Each stage overwrites its own outputs, a snapshot overwrites only its date, and audit records
    are append-only. ``read_completed_run_date`` tells readers whether the outputs are consistent.

    Attributes:
        tables: the source of the sales tables.
        payments: a path for ``PaymentSource.from_path``, or a factory that returns a source.
        out: the output folder.
        run_date: the date under which the snapshot is saved.
        sales_sql: a SQL file that overrides the built-in sales query.
        snapshot: whether to save a snapshot of the contract report and diff it against the
            previous snapshot.
        rules: the filters and thresholds of the reports.
        split_on: the partition column for reading ``sales_sql`` from a warehouse in parallel.
    """

    tables: Tables
    payments: str | Callable[[], PaymentSource]
    out: OutputFolder
    run_date: date
    sales_sql: str | Path | None = None
    snapshot: bool = True
    rules: ReportRules = ReportRules()
    split_on: str | None = None

    def run(self) -> DataFrame:
        """Run all stages and return the saved snapshot, or the saved report if snapshots are off."""
        self._set_status(complete=False)
        out, rules = self.out, self.rules
        sales, payment_totals = run_concurrently(
            out.spark,
            lambda: stages.extract_sales(
                out, self.tables, self.sales_sql, rules, self.split_on
            ),
            lambda: stages.extract_payments(
                out, self.payments, rules.date_formats, as_totals=True
            ),
        )
        report = stages.transform(out, sales, payment_totals, rules)
        stages.write_summary(out, report)
        if self.snapshot:
            saved_report = self.save_snapshot(report)
            stages.write_snapshot_diff(out, self.run_date)
        else:
            saved_report = out.read(stages.CONTRACT_REPORT, report.schema)
        self._set_status(complete=True)
        return saved_report

    def save_snapshot(self, report: DataFrame) -> DataFrame:
        """Save the report as the snapshot for the run date and read it back."""
        snapshots = SnapshotTable(self.out.spark, self.out.path(stages.SNAPSHOTS))
        snapshots.save(report, self.run_date)
        return snapshots.read(self.run_date, report.schema)

    def _set_status(self, *, complete: bool) -> None:
        status = self.out.spark.range(0, 1, 1, 1).select(
            lit(self.run_date).alias("run_date"), lit(complete).alias("complete")
        )
        self.out.write(RUN_STATUS, status)


def read_completed_run_date(out: OutputFolder) -> date | None:
    """Return the run date of the folder's last run, or ``None`` if it is missing or incomplete."""
    if not out.has(RUN_STATUS):
        return None
    status = out.read(RUN_STATUS, "run_date date, complete boolean").first()
    return status.run_date if status.complete else None


def daily_collections_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    payments: str | None = None,
    sales_sql: str | None = None,
    run_date: date | None = None,
    snapshot: bool = True,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Write the daily extracts, debt reports, summary, audit records, snapshot and snapshot diff.

    ``payments`` is the path to a Parquet table, a CSV export, a workbook or a directory of
    workbooks. It defaults to the ``pagos`` table in ``data_dir``.
    """
    tables = ParquetTables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    source = payments or tables.path("pagos")
    as_of_date = resolve_run_date(run_date)
    return DailyRun(tables, source, out, as_of_date, sales_sql, snapshot, rules).run()


def workbook_source(
    tables: ParquetTables,
    workbook_dir: str | None,
    date_formats: Sequence[str] = (),
    received_by: date | None = None,
) -> PaymentSource:
    """Build a payment source from ``workbook_dir``, defaulting to the ``libros_pagos`` table.

    If given, ``workbook_dir`` must contain at least one valid workbook.
    """
    if workbook_dir:
        files = read_workbook_files(tables.spark, workbook_dir)
    else:
        files = tables.table("libros_pagos")
    if received_by:
        files = files.filter(is_on_or_before("recibido_en", received_by))
    location = workbook_dir or tables.path("libros_pagos")
    return PaymentSource.from_workbooks(
        files, location, date_formats, required=bool(workbook_dir)
    )


def workbook_collections_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbook_dir: str | None = None,
    run_date: date | None = None,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Run the daily job on branch office payment workbooks and return the contract report.

    Workbooks are read from ``workbook_dir``, defaulting to ``libros_pagos`` in ``data_dir``.
    """
    tables = ParquetTables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    source = partial(workbook_source, tables, workbook_dir, rules.date_formats)
    as_of_date = resolve_run_date(run_date)
    return DailyRun(tables, source, out, as_of_date, snapshot=False, rules=rules).run()


def morning_changes_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbook_dir: str | None = None,
    payments: str | None = None,
    run_date: date | None = None,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Run the daily job as of the run date and return the diff against the previous snapshot.

    Only deeds signed and workbooks received by the run date are included, so reruns of past dates
    are reproducible. If ``payments`` is given, it replaces the workbooks and is not filtered by
    date. The first run in an output folder has no previous snapshot and returns no rows.
    """
    tables = ParquetTables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    as_of_date = resolve_run_date(run_date)
    source = payments or partial(
        workbook_source, tables, workbook_dir, rules.date_formats, as_of_date
    )
    rules = replace(rules, until=min(rules.until or as_of_date, as_of_date))
    report = DailyRun(tables, source, out, as_of_date, rules=rules).run()
    changes_table = SnapshotTable(spark, out.path(stages.REPORT_CHANGES))
    if as_of_date not in changes_table.days():
        return diff_contract_reports(report, report, as_of_date).limit(0)
    return changes_table.read(as_of_date).drop("snapshot_date")


def warehouse_collections_run(
    spark: SparkSession,
    payments: str,
    out_dir: str | None = None,
    *,
    sales_sql: str | None = None,
    split_on: str | None = None,
    run_date: date | None = None,
    snapshot: bool = True,
    connections: int = DEFAULT_CONNECTIONS,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Run the daily job, reading sales directly from the warehouse configured in the environment.

    ``sales_sql`` is pushed down to the warehouse, so it must use that database's dialect. The read
    is partitioned across connections by ``split_on`` (default: the first date or integer column).
    """
    warehouse = Warehouse.from_environment(spark, connections)
    out = OutputFolder(spark, out_dir)
    as_of_date = resolve_run_date(run_date)
    return DailyRun(
        warehouse, payments, out, as_of_date, sales_sql, snapshot, rules, split_on
    ).run()


def stage_metrics(audit_log: DataFrame) -> DataFrame:
    """Parse the main JSON metrics of the daily job's audit log into typed columns for querying."""
    parsed = audit_log.withColumn(
        "parsed", from_json("metrics", to_ddl(_AUDIT_METRICS_SCHEMA))
    )
    return parsed.selectExpr(
        "* EXCEPT (parsed, metrics)", "parsed.*", "metrics"
    ).withColumn(
        "missing_required_columns", array_join("missing_required_columns", ",")
    )


def stage_audit_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Run the daily job and return the timings and metrics recorded by each stage."""
    tables = ParquetTables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    DailyRun(tables, tables.path("pagos"), out, resolve_run_date(run_date)).run()
    return stage_metrics(out.audit.this_run())
