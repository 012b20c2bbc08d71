"""Outstanding debt per sale and per sale item.

The two reports are separate ledgers: contract payments do not reduce item debt, or vice versa.
``compute_prorated_item_debt`` combines them. All functions take payments pre-aggregated by join
key, so a contract with many payments does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number, when

from duebook.functions.categories import (
    APARTMENT,
    PARKING,
    PRIORITY_LIMITS,
    STORAGE,
    collection_priority,
)
from duebook.functions.display import format_money, format_percent
from duebook.functions.money import (
    balance,
    amount_or_zero,
    outstanding_balance,
    paid_ratio,
    prorate,
    total,
)
from duebook.functions.text import is_blank
from duebook.operators.columns import conform_schema
from duebook.operators.payments import CONTRACT_KEY, ITEM_KEY, with_paid_totals
from duebook.schemas import MONEY_TYPE

# Maps each item type to its (code, price) columns in the sales data.
ITEM_COLUMNS = {
    APARTMENT: ("codigo_unidad", "precio_venta_depa_soles"),
    PARKING: ("codigo_estacionamiento_proforma", "precio_estacionamiento_proforma"),
    STORAGE: ("codigo_deposito_proforma", "precio_deposito_proforma"),
}
SALE_LABEL_COLUMNS = ("cliente", "proyecto", "asesor")
SUMMARY_SIZE = 10

_TIE_BREAKERS = (
    "codigo_proforma",
    "proyecto",
    "cliente",
    "asesor",
    "precio_total_venta",
    "tipo_compra",
)

# Contract report columns used to build the summary.
SUMMARY_COLUMNS = (*_TIE_BREAKERS, "total_pagado", "deuda_pendiente")


def with_sale_defaults(sales: DataFrame) -> DataFrame:
    """Add columns missing from a custom sales source: empty names and codes, and zero prices."""
    code_cols, price_cols = zip(*ITEM_COLUMNS.values())
    string_cols = (*SALE_LABEL_COLUMNS, "tipo_compra", *code_cols)
    return conform_schema(
        sales,
        types={
            **dict.fromkeys(string_cols, "string"),
            **dict.fromkeys(price_cols, MONEY_TYPE),
        },
        defaults={**dict.fromkeys(string_cols, ""), **dict.fromkeys(price_cols, 0)},
    )


def contract_debt(
    sales: DataFrame,
    paid_totals: DataFrame,
    priority_limits: Sequence[int] = PRIORITY_LIMITS,
) -> DataFrame:
    """Add the total paid, outstanding debt, paid ratio and collection priority to each sale.

    Each duplicate of a sale is credited with all of its contract's payments.
    """
    typed_sales = conform_schema(
        sales, {"codigo_proforma": "string", "precio_total_venta": MONEY_TYPE}
    )
    typed_sales = typed_sales.withColumn(
        "precio_total_venta", amount_or_zero("precio_total_venta")
    )
    debt = outstanding_balance("precio_total_venta", "total_pagado")
    return with_paid_totals(typed_sales, paid_totals, CONTRACT_KEY).withColumns(
        {
            "deuda_pendiente": debt,
            "avance_pct": paid_ratio("total_pagado", "precio_total_venta"),
            "prioridad": collection_priority(debt, *priority_limits),
        }
    )


def explode_sale_items(
    sales: DataFrame, passthrough_cols: tuple[str, ...] = SALE_LABEL_COLUMNS
) -> DataFrame:
    """Explode each sale into one apartment row and one row per parking or storage item with a code."""
    item_structs_sql = ", ".join(
        f"named_struct('tipo_item', '{item_type}', 'codigo_item', {code_col}, 'precio_item', {price_col})"
        for item_type, (code_col, price_col) in ITEM_COLUMNS.items()
    )
    return (
        with_sale_defaults(conform_schema(sales, {"codigo_proforma": "string"}))
        .selectExpr(
            "codigo_proforma", f"inline(array({item_structs_sql}))", *passthrough_cols
        )
        .filter((col("tipo_item") == APARTMENT) | ~is_blank("codigo_item"))
        .withColumn("precio_item", amount_or_zero("precio_item"))
    )


def compute_item_debt(sales: DataFrame, item_paid_totals: DataFrame) -> DataFrame:
    """Compute the debt and paid ratio for each apartment, parking space and storage room."""
    return with_paid_totals(
        explode_sale_items(sales), item_paid_totals, ITEM_KEY
    ).withColumns(
        {
            "deuda_item": outstanding_balance("precio_item", "total_pagado"),
            "avance_item_pct": paid_ratio("total_pagado", "precio_item"),
        }
    )


def compute_prorated_item_debt(
    report: DataFrame, item_paid_totals: DataFrame
) -> DataFrame:
    """Compute item debt after prorating each sale's contract payments by item price.

    Parking and storage are allocated whole cents and the apartment gets the remainder, so the
    allocations sum exactly to the total paid.
    """
    allocations = {
        item_type: when(is_blank(code_col), 0).otherwise(
            prorate("total_pagado", price_col, "precio_total_venta")
        )
        for item_type, (code_col, price_col) in ITEM_COLUMNS.items()
        if item_type != APARTMENT
    }
    allocated = report.withColumns(allocations).withColumn(
        APARTMENT, balance("total_pagado", col(PARKING) + col(STORAGE))
    )
    when_clauses = " ".join(
        f"WHEN '{item_type}' THEN {item_type}" for item_type in ITEM_COLUMNS
    )
    items = with_paid_totals(
        explode_sale_items(allocated, tuple(ITEM_COLUMNS)), item_paid_totals, ITEM_KEY
    ).selectExpr(
        *ITEM_KEY,
        "precio_item",
        "total_pagado AS pagado_directo",
        f"CASE tipo_item {when_clauses} END AS pagado_prorrateado",
    )
    total_paid = expr("pagado_directo + pagado_prorrateado")
    return items.withColumn(
        "deuda_item", outstanding_balance("precio_item", total_paid)
    )


def debt_agg_exprs() -> list[Column]:
    """Return contract report aggregates: total debt, count of sales with debt and maximum debt."""
    return [
        total("deuda_pendiente").alias("deuda_total"),
        expr("count_if(deuda_pendiente > 0) AS ventas_con_deuda"),
        amount_or_zero(F.max("deuda_pendiente")).alias("top_deuda_max"),
    ]


def get_top_debts(report: DataFrame, limit: int = SUMMARY_SIZE) -> DataFrame:
    """Return the contract report rows with the highest debt, ranked in ``puesto``."""
    sort_order = [desc("deuda_pendiente"), *map(asc_nulls_last, _TIE_BREAKERS)]
    top_debts = with_sale_defaults(report).orderBy(*sort_order).limit(limit)
    return top_debts.withColumn(
        "puesto", row_number().over(Window.orderBy(*sort_order))
    )


def compute_summary_totals(report: DataFrame) -> DataFrame:
    """Return total debt and the count of sales with debt as one row, even if there are no sales."""
    return report.agg(*debt_agg_exprs()).select(
        format_money("deuda_total").alias("deuda_total"), "ventas_con_deuda"
    )


def formatted_metric_columns() -> list[Column]:
    """Return a sale's debt, total paid, price and percentage paid as formatted string columns."""
    return [
        format_money("deuda_pendiente").alias("deuda"),
        format_money("total_pagado").alias("pagado"),
        format_money("precio_total_venta").alias("total_venta"),
        format_percent("total_pagado", "precio_total_venta").alias("avance"),
    ]


def build_summary_rows(report: DataFrame, limit: int = SUMMARY_SIZE) -> DataFrame:
    """Return the largest debts with their metrics formatted for display."""
    label_cols = ("puesto", "codigo_proforma", "proyecto", "cliente", "asesor")
    return get_top_debts(report, limit).select(
        *label_cols, *formatted_metric_columns(), "tipo_compra"
    )
