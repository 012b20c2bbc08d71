"""Intermediate steps for computing debt from sales and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from duebook.functions.dates import parse_date
from duebook.functions.display import show_utc
from duebook.operators import debt, payments
from duebook.operators.payments import CONTRACT_KEY, ITEM_KEY, PAID_TOTALS_SCHEMA
from duebook.plans.inputs import JobInputs

_PAYMENT_COLUMNS = ("fila_id", "fecha_pago", "monto_pagado")
_PRICE_AND_PAID_COLUMNS = ("codigo_proforma", "precio_total_venta", "total_pagado")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's raw item tags and the normalized values used for matching."""
    original_columns = {
        f"{tag}_original": col(tag) for tag in payments.ITEM_TAG_COLUMNS
    }
    raw_df = JobInputs(spark, data_dir)["pagos"].withColumns(original_columns)
    parsed_df = payments.parse_payments(raw_df, also=tuple(original_columns))
    return parsed_df.select("fila_id", *original_columns, *payments.ITEM_TAG_COLUMNS)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's raw date string and its parsed date."""
    raw_df = JobInputs(spark, data_dir)["pagos"]
    return raw_df.select(
        "fila_id", "fecha_pago", parse_date("fecha_pago").alias("fecha")
    )


def format_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's load time in the audit log's format, for matching it to a run."""
    raw_df = JobInputs(spark, data_dir)["pagos"]
    return raw_df.select("fila_id", show_utc("cargado_en").alias("cargado_en"))


def filter_contract_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract-level payments."""
    contract_payments = payments.filter_contract_level_payments(
        JobInputs(spark, data_dir).payments
    )
    return contract_payments.select(*CONTRACT_KEY, *_PAYMENT_COLUMNS)


def filter_item_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-level payments."""
    return payments.filter_item_level_payments(
        JobInputs(spark, data_dir).payments
    ).select(*ITEM_KEY, *_PAYMENT_COLUMNS)


def agg_contract_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by contract code, including codes with no matching sale."""
    return payments.aggregate_payments_by_contract(JobInputs(spark, data_dir).payments)


def agg_item_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by contract code and item tag, including items that were not sold."""
    return payments.aggregate_payments_by_item(JobInputs(spark, data_dir).payments)


def join_contract_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its contract's payment totals."""
    return JobInputs(spark, data_dir).report.select(*CONTRACT_KEY, *PAID_TOTALS_SCHEMA)


def fill_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no payment amounts, with their totals defaulted to zero."""
    return join_contract_payments(spark, data_dir).filter("n_pagos = 0")


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sale into its one to three items, with their codes and prices."""
    return debt.explode_sale_items(JobInputs(spark, data_dir).sales)


def join_item_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sold item to its payment totals."""
    items = explode_items(spark, data_dir).select(*ITEM_KEY)
    return payments.with_paid_totals(
        items, agg_item_payments(spark, data_dir), ITEM_KEY
    )


def outstanding_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price, total paid and outstanding debt."""
    return JobInputs(spark, data_dir).report.select(
        *_PRICE_AND_PAID_COLUMNS, "deuda_pendiente"
    )


def progress_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price, total paid and paid-to-price ratio."""
    return JobInputs(spark, data_dir).report.select(
        *_PRICE_AND_PAID_COLUMNS, "avance_pct"
    )


def priority_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's debt and the resulting collection priority."""
    return JobInputs(spark, data_dir).report.select(
        *CONTRACT_KEY, "deuda_pendiente", "prioridad"
    )


def kpi_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the sale count, total debt, count of sales with debt and maximum debt."""
    return JobInputs(spark, data_dir).report.agg(
        count("*").alias("rows_out"), *debt.debt_agg_exprs()
    )


def top_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top debts included in the summary, as unformatted numbers."""
    top_df = debt.get_top_debts(JobInputs(spark, data_dir).report)
    return top_df.select("puesto", *CONTRACT_KEY, "deuda_pendiente")


def format_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's metrics, formatted as in the summary."""
    return JobInputs(spark, data_dir).report.select(
        *CONTRACT_KEY, *debt.formatted_metric_columns()
    )
