"""Parse, validate and aggregate the rows of the payment sheet.

A payment's level (``nivel``) is what it applies to: the whole contract (``contrato``: both item
tags are blank), one item (``item``: both are set) or undetermined (``incompleto``: one is set).
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    elt,
    expr,
    isnull,
    lit,
    lower,
    upper,
    when,
    zeroifnull,
)

from duebook.functions.money import amount_or_zero, total
from duebook.functions.text import is_blank, strip, strip_to_null
from duebook.operators.columns import conform_schema
from duebook.schemas import MONEY_TYPE, TABLE_SCHEMAS

CONTRACT_KEY = ("codigo_proforma",)
ITEM_TAG_COLUMNS = ("tipo_item", "codigo_item")
ITEM_KEY = (*CONTRACT_KEY, *ITEM_TAG_COLUMNS)

PAID_TOTALS_SCHEMA = {
    "total_pagado": MONEY_TYPE,
    "n_pagos": "bigint",
    "fecha_ultimo_pago": "date",
}

PARSED_PAYMENT_SCHEMA = {
    "fila_id": "bigint",
    "codigo_proforma": "string",
    "documento_cliente": "string",
    "nivel": "string",
    "tipo_item": "string",
    "codigo_item": "string",
    "fecha_pago": "date",
    "monto_pagado": MONEY_TYPE,
    "moneda": "string",
    "metodo_pago": "string",
    "referencia": "string",
    "cargado_en": "timestamp",
    "defecto": "string",
}

# Placeholder that cashiers enter when a payment has no bank reference.
NO_BANK_REFERENCE = "S/N"

# Payment levels, indexed by the number of blank item tags (0, 1 or 2).
PAYMENT_LEVELS = ("item", "incompleto", "contrato")


def parse_payments(
    raw_payments: DataFrame,
    also: tuple[str, ...] = (),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean and classify raw payments, recording each row's first validation error.

    No rows are dropped. The contract code is not trimmed, so a padded code matches no sale.
    Optional columns may be missing; if either item tag column is, all payments are treated as
    contract-level. ``also`` lists extra raw columns to keep, and ``date_formats`` lists extra
    date patterns to try.
    """
    return _with_parsed_values(raw_payments, date_formats).selectExpr(
        *PARSED_PAYMENT_SCHEMA, *also
    )


def find_invalid_payments(raw_payments: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the error."""
    parsed = _with_parsed_values(raw_payments.selectExpr("*", "struct(*) AS _entered"))
    return parsed.filter("defecto IS NOT NULL").selectExpr("_entered.*", "defecto")


def _with_parsed_values(
    raw_payments: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    if not set(ITEM_TAG_COLUMNS) <= set(raw_payments.columns):
        raw_payments = raw_payments.drop(*ITEM_TAG_COLUMNS)
    conformed = conform_schema(
        raw_payments,
        {**TABLE_SCHEMAS["pagos"], "fecha_pago": "date"},
        date_formats=date_formats,
    )
    return conformed.withColumns(_text_cleanup_exprs()).withColumn(
        "defecto", _first_validation_error()
    )


@cache
def _text_cleanup_exprs() -> dict[str, Column]:
    blank_tag_count = sum(is_blank(tag).cast("int") for tag in ITEM_TAG_COLUMNS)
    bank_reference = upper(strip("referencia"))
    return {
        "nivel": elt(blank_tag_count + 1, *map(lit, PAYMENT_LEVELS)),
        "documento_cliente": strip_to_null("documento_cliente"),
        "tipo_item": lower(strip_to_null("tipo_item")),
        "codigo_item": strip_to_null("codigo_item"),
        "moneda": upper(strip_to_null("moneda")),
        "metodo_pago": lower(strip_to_null("metodo_pago")),
        "referencia": when(~bank_reference.isin("", NO_BANK_REFERENCE), bank_reference),
    }


@cache
def _first_validation_error() -> Column:
    return (
        when(is_blank("codigo_proforma"), "sin_proforma")
        .when(isnull("monto_pagado"), "sin_monto")
        .when(col("nivel") == "incompleto", "incompleto")
        .when(isnull("fecha_pago"), "sin_fecha")
    )


def filter_contract_level_payments(payments: DataFrame) -> DataFrame:
    """Return payments that apply to a whole contract."""
    return payments.filter("nivel = 'contrato'")


def filter_item_level_payments(payments: DataFrame) -> DataFrame:
    """Return payments that apply to a single apartment, parking space or storage room."""
    return payments.filter("nivel = 'item'")


def is_received_by(as_of_date: date) -> Column:
    """Check whether a payment of any level is positive and dated on or before ``as_of_date``."""
    return expr(f"monto_pagado > 0 AND fecha_pago <= DATE '{as_of_date}'")


def filter_received_by(payments: DataFrame, as_of_date: date) -> DataFrame:
    """Return payments received on or before ``as_of_date``, excluding reversals."""
    return payments.filter(is_received_by(as_of_date))


def payment_agg_exprs() -> list[Column]:
    """Return the ``PAID_TOTALS_SCHEMA`` aggregates: sum, non-null amount count and latest date."""
    return [
        total("monto_pagado").alias("total_pagado"),
        count("monto_pagado").alias("n_pagos"),
        F.max("fecha_pago").alias("fecha_ultimo_pago"),
    ]


def aggregate_payments(payments: DataFrame, *keys: str) -> DataFrame:
    """Compute paid totals per key, including duplicates, reversals and all currencies."""
    return payments.groupBy(*keys).agg(*payment_agg_exprs())


def merge_paid_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge ``aggregate_payments`` results into one row per key without rescanning payments."""
    return totals.groupBy(*keys).agg(
        total("total_pagado").alias("total_pagado"),
        F.sum("n_pagos").alias("n_pagos"),
        F.max("fecha_ultimo_pago").alias("fecha_ultimo_pago"),
    )


def aggregate_payments_by_contract(payments: DataFrame) -> DataFrame:
    """Compute paid totals per contract from contract-level payments only."""
    return aggregate_payments(
        filter_contract_level_payments(payments).dropna(subset=CONTRACT_KEY),
        *CONTRACT_KEY,
    )


def aggregate_payments_by_item(payments: DataFrame) -> DataFrame:
    """Compute paid totals per item from item-level payments only."""
    return aggregate_payments(
        filter_item_level_payments(payments).dropna(subset=CONTRACT_KEY), *ITEM_KEY
    )


def with_paid_totals(
    df: DataFrame, totals: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Left-join the ``PAID_TOTALS_SCHEMA`` columns from per-key totals.

    Rows without payments get a zero total, a zero count and a null date. Sales are already
    partitioned by contract and totals by their keys, so a plain join can reuse both partitionings.
    """
    joined = df.join(totals.selectExpr(*keys, *PAID_TOTALS_SCHEMA), list(keys), "left")
    return joined.select(
        *(f"`{name}`" for name in df.columns), *PAID_TOTALS_SCHEMA
    ).withColumns(
        {
            "total_pagado": amount_or_zero("total_pagado"),
            "n_pagos": zeroifnull("n_pagos"),
        }
    )
