"""Receivables, overdue balances and aging, computed from open installments in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, ifnull, lit

from duebook.functions.categories import arrears_bucket, is_open, warehouse_item_code
from duebook.functions.dates import days_between, days_overdue
from duebook.functions.money import balance, amount_or_zero, safe_ratio, total
from duebook.operators.columns import conform_schema
from duebook.operators.skew import lookup_join
from duebook.schemas import MONEY_TYPE

CLIENT_CONTRACT_KEY = ("cliente", "unidad")


def filter_open(installments: DataFrame) -> DataFrame:
    """Return outstanding installments, whether or not they are due yet."""
    return installments.filter(is_open("estado"))


def with_unit_and_client(
    df: DataFrame, units: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add client name, contract and item type, dropping rows with an unknown unit or client."""
    unit_lookup = units.select(
        col("id").alias("unidad_id"),
        col("codigo_proforma").alias("unidad"),
        warehouse_item_code("tipo").alias("tipo_item"),
    )
    client_lookup = clients.selectExpr("id AS cliente_id", "nombres_cliente AS cliente")
    return df.join(unit_lookup, "unidad_id").join(client_lookup, "cliente_id")


def compute_receivables(
    installments: DataFrame, units: DataFrame, clients: DataFrame
) -> DataFrame:
    """Compute the open amount and latest due date per client, contract (``unidad``) and item type.

    Clients are keyed by given name only, as in billing. Installments are pre-aggregated per unit
    and client, which shrinks both joins and removes their skew.
    """
    unit_totals = (
        filter_open(installments)
        .groupBy("unidad_id", "cliente_id")
        .agg(
            F.sum("monto_programado").alias("monto"),
            F.max("fecha_vcto").alias("vencimiento"),
        )
    )
    return (
        with_unit_and_client(unit_totals, units, clients)
        .groupBy(*CLIENT_CONTRACT_KEY, "tipo_item")
        .agg(
            F.sum("monto").cast(MONEY_TYPE).alias("total_por_cobrar"),
            F.max("vencimiento").alias("fecha_vencimiento"),
        )
    )


def aggregate_receipts(receipts: DataFrame) -> DataFrame:
    """Compute the cash receipt total and latest payment date per client and contract."""
    return (
        receipts.dropna(subset=CLIENT_CONTRACT_KEY)
        .groupBy(*CLIENT_CONTRACT_KEY)
        .agg(
            total("monto").alias("total_pagado"),
            F.max("fecha_pago").alias("ultima_fecha_pago"),
        )
    )


def with_receipt_totals(receivables: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add the cash receipt total to each receivable, defaulting to 0."""
    joined = lookup_join(receivables, aggregate_receipts(receipts), CLIENT_CONTRACT_KEY)
    return joined.withColumn("total_pagado", amount_or_zero("total_pagado"))


def overdue_balances(
    receivables: DataFrame, receipts: DataFrame, run_date: date
) -> DataFrame:
    """Add each receivable's signed balance and the days since its latest due date.

    Receipts have no item type, so each item type of a contract is credited with all of them:
    balances must not be summed across item types. The due date column is optional.
    """
    conformed = conform_schema(receivables, {"fecha_vencimiento": "date"})
    return with_receipt_totals(conformed, receipts).withColumns(
        {
            "saldo_pendiente": balance("total_por_cobrar", "total_pagado"),
            "dias_mora": days_overdue("fecha_vencimiento", lit(run_date)),
        }
    )


def compute_aging(
    installments: DataFrame, units: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate open installments by project and aging bucket, with shares of the project total."""
    aging_bucket = ifnull(
        arrears_bucket(days_between("fecha_vcto", lit(run_date))), lit("sin_fecha")
    )
    unit_totals = (
        filter_open(installments)
        .groupBy("unidad_id", aging_bucket.alias("tramo"))
        .agg(count("*").alias("n_cuotas"), F.sum("monto_programado").alias("monto"))
    )
    unit_lookup = units.selectExpr(
        "id AS unidad_id", "codigo_proyecto", "codigo_proforma"
    )
    bucket_totals = (
        unit_totals.join(unit_lookup, "unidad_id", "left")
        .groupBy("codigo_proyecto", "tramo")
        .agg(
            F.sum("n_cuotas").alias("n_cuotas"),
            count_distinct("codigo_proforma").alias("n_contratos"),
            total("monto").alias("monto"),
        )
    )
    project_total = F.sum("monto").over(Window.partitionBy("codigo_proyecto"))
    return bucket_totals.withColumn("participacion", safe_ratio("monto", project_total))
