"""Intermediate steps for computing warehouse and shared-export receivables from installments."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.categories import export_item_code, warehouse_item_code
from duebook.functions.money import amount_or_zero, parse_amount
from duebook.functions.pseudonyms import pseudonymize, salt_column
from duebook.operators import privacy, receivables
from duebook.plans import reports
from duebook.plans.inputs import JobInputs
from duebook.settings import resolve_salt

_RECEIVABLE_KEY = (*receivables.CLIENT_CONTRACT_KEY, "tipo_item")


def filter_open_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open installments from the warehouse."""
    return receivables.filter_open(JobInputs(spark, data_dir)["cuotas"])


def item_code_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's type and its item code in the warehouse receivables."""
    units = JobInputs(spark, data_dir)["unidades"]
    return units.select("id", "tipo", warehouse_item_code("tipo").alias("tipo_item"))


def join_installment_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each open installment to its unit and client to derive its receivable key."""
    inputs = JobInputs(spark, data_dir)
    installments = filter_open_installments(spark, data_dir)
    enriched_df = receivables.with_unit_and_client(
        installments, inputs["unidades"], inputs["clientes"]
    )
    return enriched_df.select("id", *_RECEIVABLE_KEY, "monto_programado", "fecha_vcto")


def agg_client_unit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cash receipts by client and contract, including those with no open installments."""
    return receivables.aggregate_receipts(JobInputs(spark, data_dir)["pagos_cliente"])


def join_client_unit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each receivable to the cash receipt total for its client and contract."""
    receivable_keys = reports.receivables_report(spark, data_dir).select(
        *_RECEIVABLE_KEY
    )
    return receivables.with_receipt_totals(
        receivable_keys, JobInputs(spark, data_dir)["pagos_cliente"]
    )


def signed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's open amount, receipt total and signed balance."""
    amount_columns = ("total_por_cobrar", "total_pagado", "saldo_pendiente")
    return reports.overdue_balances(spark, data_dir).select(
        *_RECEIVABLE_KEY, *amount_columns
    )


def days_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's latest due date and days overdue."""
    balances = reports.overdue_balances(spark, data_dir)
    return balances.select(*_RECEIVABLE_KEY, "fecha_vencimiento", "dias_mora")


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's raw amount and its parsed value, which defaults to zero."""
    amount = amount_or_zero(parse_amount("monto_programado")).alias("monto")
    export_df = JobInputs(spark, data_dir)["cuotas_export"]
    return export_df.select("codigo_proforma", "monto_programado", amount)


def item_code_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's unit type and its item code in the shared receivables."""
    export_df = JobInputs(spark, data_dir)["cuotas_export"]
    return export_df.select(
        "codigo_proforma", "tipo", export_item_code("tipo").alias("tipo_item")
    )


def stable_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each client record's document number without normalizing it first."""
    pseudonym = pseudonymize("documento", salt_column(spark)).alias("documento_anon")
    return JobInputs(spark, data_dir)["clientes"].select("id", pseudonym)


def _count_rows_per_pseudonym(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    export_df = privacy.with_pseudonyms(
        JobInputs(spark, data_dir)["cuotas_export"], resolve_salt()
    )
    return export_df.groupBy(column).count().withColumnRenamed("count", "n_filas")


def anon_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per client pseudonym."""
    return _count_rows_per_pseudonym(spark, data_dir, "cliente_anon")


def anon_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per contract pseudonym."""
    return _count_rows_per_pseudonym(spark, data_dir, "unidad_anon")


def agg_anon_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pseudonymized receivables without publishing them."""
    return privacy.anonymize_receivables(
        JobInputs(spark, data_dir)["cuotas_export"], resolve_salt()
    )


def kpi_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs of the pseudonymized receivables without publishing them."""
    return privacy.compute_receivable_kpis(agg_anon_receivables(spark, data_dir))
