"""Forecast monthly cash flow per project from the contracts signed so far.

The model learns a collection rate for each kind of receivable: installments of active and
inactive contracts, arrears, and payments beyond any schedule. Installment statuses are not used
because they would leak outcomes from after the cutoff.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, last_day, lit, zeroifnull

from duebook.functions.dates import (
    month_end,
    truncate_to_month,
    calendar_months_between,
)
from duebook.functions.money import to_cents, from_cents
from duebook.models.training import WEIGHT_COLUMN, Examples, fit_pipeline, with_features

MONTHS_AHEAD = 5

_AMOUNT_COLUMNS = ("debido", "pagado")

# Features per contract and forecast horizon (``adelanto``), later summed per project.
_FEATURES = {
    "x_al_dia": "if(activo AND atrasado <= 0, exigible, 0)",
    "x_con_atraso": "if(activo AND atrasado > 0, exigible, 0)",
    "x_inactivo": "if(activo, 0, exigible)",
    "x_adelantado": "if(activo, programado - exigible, 0)",
    "x_atraso": "if(activo AND adelanto = 1, least(greatest(atrasado, 0), vencido_reciente), 0)",
    "x_fuera_de_plan": "if(saldo < 0, ritmo_sostenido, 0)",
}

# Errors grow with project size, so above this amount sample weights fall in proportion to size.
_SMALL_PROJECT_THRESHOLD = 100_000


def _monthly_cents(
    installments: DataFrame, units: DataFrame, payments: DataFrame
) -> DataFrame:
    due = (
        installments.filter("monto_programado > 0")
        .groupBy("unidad_id", truncate_to_month("fecha_vcto").alias("mes"))
        .agg(F.sum(to_cents("monto_programado")).alias("debido"))
        .join(units.selectExpr("id AS unidad_id", "codigo_proforma"), "unidad_id")
    )
    paid = payments.filter("monto_pagado > 0").select(
        "codigo_proforma",
        truncate_to_month("fecha_pago").alias("mes"),
        to_cents("monto_pagado").alias("pagado"),
    )
    return (
        due.unionByName(paid, allowMissingColumns=True)
        .groupBy("codigo_proforma", "mes")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _AMOUNT_COLUMNS))
    )


def _build_ledger(contracts: DataFrame, amounts: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per signed contract, with maps from month offset to amount in cents.

    Offset 0 is the cutoff month and ``primero`` is the offset of the signing month. Map size is
    bounded by the number of calendar months.
    """

    def monthly_map_sql(amount: str) -> str:
        entries = (
            f"collect_list(struct(numero, {amount})) FILTER (WHERE numero IS NOT NULL)"
        )
        return f"map_from_entries({entries}) AS {amount}"

    per_contract = (
        amounts.withColumn("numero", calendar_months_between(lit(cutoff), "mes"))
        .groupBy("codigo_proforma")
        .agg(
            *(F.expr(monthly_map_sql(name)) for name in _AMOUNT_COLUMNS),
            F.sum("debido").alias("debido_total"),
        )
    )
    signed = contracts.filter(col("fecha_minuta") <= cutoff).select(
        "codigo_proforma",
        "proyecto",
        calendar_months_between(lit(cutoff), "fecha_minuta").alias("primero"),
    )
    return signed.join(per_contract, "codigo_proforma", "left")


def _month_offset_column(amount: str, offset: int) -> str:
    """Return the ``_month_end_snapshots`` column name for an amount at a relative month offset."""
    return f"{amount}_{'menos' if offset < 0 else 'mas'}_{abs(offset)}"


def _month_end_snapshots(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Return monthly snapshots from signing to cutoff, with lag/lead amounts and running totals."""

    def opening_total_sql(amount: str) -> str:
        pre_signing = f"map_values(map_filter({amount}, (mes, monto) -> mes < primero))"
        return f"coalesce(aggregate({pre_signing}, 0L, (a, b) -> a + b), 0) AS {amount}_inicial"

    offset_exprs = (
        f"coalesce(try_element_at({amount}, numero + {offset}), 0) AS {_month_offset_column(amount, offset)}"
        for amount in _AMOUNT_COLUMNS
        for offset in range(-2, MONTHS_AHEAD + 1)
    )
    window = Window.partitionBy("codigo_proforma").orderBy("numero")
    running_totals = {
        f"{name}_acumulado": col(f"{name}_inicial")
        + F.sum(_month_offset_column(name, 0)).over(window)
        for name in _AMOUNT_COLUMNS
    }
    return (
        ledger.selectExpr("*", *map(opening_total_sql, _AMOUNT_COLUMNS))
        .selectExpr("*", "explode(sequence(primero, 0)) AS numero")
        .selectExpr(f"* EXCEPT ({', '.join(_AMOUNT_COLUMNS)})", *offset_exprs)
        .withColumns(
            {**running_totals, "corte": last_day(add_months(lit(cutoff), "numero"))}
        )
    )


def _positions_by_horizon(snapshots: DataFrame) -> DataFrame:
    """Compute each contract's month-end balances, with one row per forecast horizon."""

    def sum_months_sql(amount: str, first: int, last: int) -> str:
        return " + ".join(
            _month_offset_column(amount, offset) for offset in range(first, last + 1)
        )

    arrears = "debido_acumulado - pagado_acumulado"
    recent_paid_columns = ", ".join(
        _month_offset_column("pagado", month) for month in (-2, -1, 0)
    )
    horizon_structs = ", ".join(
        f"""struct({month} AS adelanto,
                   {_month_offset_column("debido", month)} AS programado,
                   {arrears} + {sum_months_sql("debido", 1, month)} AS pendiente,
                   {_month_offset_column("pagado", month)} AS cobro_real)"""
        for month in range(1, MONTHS_AHEAD + 1)
    )
    derived_columns = {
        "atrasado": arrears,
        "saldo": "debido_total - pagado_acumulado",
        "vencido_reciente": sum_months_sql("debido", -1, 0),
        "pagado_reciente": sum_months_sql("pagado", -1, 0),
        "cobro_al_corte": _month_offset_column("pagado", 0),
        "ritmo_sostenido": f"least({recent_paid_columns})",
        "meses": f"array({horizon_structs})",
    }
    return (
        snapshots.withColumns(
            {name: F.expr(expr) for name, expr in derived_columns.items()}
        )
        .selectExpr("* EXCEPT (meses)", "inline(meses)")
        .selectExpr(
            "*",
            "pagado_reciente > 0 OR atrasado <= vencido_reciente AS activo",
            "least(greatest(pendiente, 0), programado) AS exigible",
        )
    )


def build_examples(
    contracts: DataFrame,
    installments: DataFrame,
    units: DataFrame,
    payments: DataFrame,
    cutoff: date,
) -> Examples:
    """Build one example per project, month end up to the cutoff, and forecast horizon."""
    if cutoff != month_end(cutoff):
        raise ValueError(
            f"Cash is forecast by month, so the cutoff must end one: {cutoff}"
        )
    ledger = _build_ledger(
        contracts, _monthly_cents(installments, units, payments), cutoff
    )
    project_features = (
        with_features(
            _positions_by_horizon(_month_end_snapshots(ledger, cutoff)), _FEATURES
        )
        .groupBy("proyecto", "corte", "adelanto")
        .agg(
            *(
                from_cents(F.sum(name)).alias(name)
                for name in ("cobro_real", "cobro_al_corte")
            ),
            *((F.sum(name) / 100).alias(name) for name in _FEATURES),
        )
    )
    return Examples.split(project_features, cutoff, 31 * MONTHS_AHEAD)


def fit(training: DataFrame) -> PipelineModel:
    """Fit weighted least squares with no intercept, so zero receivables predict zero cash."""
    weight = F.expr(
        f"{_SMALL_PROJECT_THRESHOLD} / ({_SMALL_PROJECT_THRESHOLD} + {' + '.join(_FEATURES)})"
    )
    estimator = LinearRegression(
        labelCol="cobro_real", fitIntercept=False, solver="normal"
    )
    return fit_pipeline(
        estimator,
        training.withColumn(WEIGHT_COLUMN, weight),
        list(_FEATURES),
        fallback=0,
    )


def predict(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Return forecast, actual and cutoff-month collections per project and month."""
    return model.transform(current).selectExpr(
        "proyecto",
        "add_months(trunc(corte, 'month'), adelanto) AS mes",
        "cobro_real",
        "cobro_al_corte",
        "greatest(prediction, 0) AS cobro_previsto",
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Sum absolute errors per month for the model and a baseline that repeats the cutoff month."""
    return predictions.groupBy("mes").agg(
        F.expr("sum(cobro_real) AS cobro_real"),
        F.expr("sum(abs(cobro_previsto - cobro_real)) AS error"),
        F.expr("sum(abs(cobro_al_corte - cobro_real)) AS error_de_repetir"),
    )
