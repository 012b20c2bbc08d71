"""Standalone jobs for the individual daily reports."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import debt, receivables, sales
from duebook.operators.payments import (
    filter_item_level_payments,
    aggregate_payments_by_item,
)
from duebook.plans import stages
from duebook.plans.inputs import JobInputs
from duebook.plans.rules import ReportRules
from duebook.sinks.folder import OutputFolder
from duebook.sources.tables import ParquetTables
from duebook.storage import materialize

EXAMPLE_SALES_SQL = Path(__file__).with_name("one_project_sales.sql")


def sales_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = sales.FIRST_DEED_DATE,
    project: str | None = None,
) -> DataFrame:
    """Write the extract of active signed sales, with client, unit, extras and total price."""
    out = OutputFolder(spark, out_dir)
    rules = ReportRules(since=since, project=project)
    extract = stages.extract_sales(out, ParquetTables(spark, data_dir), rules=rules)
    return out.read(stages.SALES_EXTRACT, extract.schema)


def sql_file_sales_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sales_sql: str | Path = EXAMPLE_SALES_SQL,
) -> DataFrame:
    """Write the sales extract defined by a SQL file. The bundled example selects one project."""
    out = OutputFolder(spark, out_dir)
    extract = stages.extract_sales(out, ParquetTables(spark, data_dir), sales_sql)
    return out.read(stages.SALES_EXTRACT, extract.schema)


def sale_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deed's parking space, storage room and purchase type, regardless of status."""
    inputs = JobInputs(spark, data_dir)
    deeds_with_extras = sales.with_extras(
        sales.get_deeds(inputs["procesos"]), inputs["unidades"]
    )
    return deeds_with_extras.select(
        "proceso_id", "codigo_proforma", *sales.EXTRAS_COLUMNS
    )


def contract_debt_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the debt, fraction paid and collection priority of every sale."""
    report = JobInputs(spark, data_dir).report
    out = OutputFolder(spark, out_dir)
    with out.audit.stage("transform") as metrics:
        metrics.update(stages.write_contract_report(out, report))
    return out.read(stages.CONTRACT_REPORT, report.schema)


def item_debt_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the debt of every apartment, parking space and storage room.

    The report is written only if there are item-level payments.
    """
    inputs = JobInputs(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    payment_totals = stages.compute_payment_totals(inputs.payments)
    item_debt = debt.compute_item_debt(
        inputs.sales, filter_item_level_payments(payment_totals)
    )
    if stages.write_item_report(out, item_debt, payment_totals)[
        "item_report_generated"
    ]:
        return out.read(stages.ITEM_REPORT, item_debt.schema)
    return item_debt


def item_debt_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item debt with contract-level payments prorated over each sale's items to the cent."""
    inputs = JobInputs(spark, data_dir)
    return debt.compute_prorated_item_debt(
        inputs.report, aggregate_payments_by_item(inputs.payments)
    )


def debt_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily summary: total debt, sales with outstanding debt and the ten largest debts."""
    report = materialize(
        JobInputs(spark, data_dir).report.select(*debt.SUMMARY_COLUMNS)
    )
    return stages.write_summary(OutputFolder(spark, out_dir), report)


def receivables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open installments by client, contract and item type."""
    inputs = JobInputs(spark, data_dir)
    return receivables.compute_receivables(
        inputs["cuotas"], inputs["unidades"], inputs["clientes"]
    )


def overdue_balances(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each receivable's balance net of cash desk receipts, and its days past due."""
    inputs = JobInputs(spark, data_dir, run_date)
    open_receivables = receivables_report(spark, data_dir)
    return receivables.overdue_balances(
        open_receivables, inputs["pagos_cliente"], inputs.run_date
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Aggregate open installments by project and aging bucket."""
    inputs = JobInputs(spark, data_dir, run_date)
    return receivables.compute_aging(
        inputs["cuotas"], inputs["unidades"], inputs.run_date
    )
