"""Point-in-time debt snapshots and change history.

History is based on load time rather than payment date: it reproduces the morning report as of a
given day, and late-arriving payments do not change it. Payments are pre-aggregated per contract
and day or month, so window partitions are bounded by the number of calendar periods.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    ifnull,
    lag,
    lead,
    lit,
    zeroifnull,
)

from duebook.functions.categories import collection_priority
from duebook.functions.dates import (
    is_on_or_before,
    days_between,
    truncate_to_month,
    month_sequence,
    to_utc_date,
)
from duebook.functions.money import outstanding_balance, total
from duebook.operators.debt import contract_debt
from duebook.operators.payments import (
    CONTRACT_KEY,
    merge_paid_totals,
    filter_contract_level_payments,
    aggregate_payments,
)
from duebook.operators.skew import (
    detect_hot_keys,
    salted_join,
    with_preceding_aggregates,
)
from duebook.schemas import MONEY_TYPE


def aggregate_payments_by_load_day(
    payments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Sum contract payments per load day (``dia``), assigning earlier loads to ``first_day``.

    A single scan of the payments can then serve the report for every day in the range.
    """
    loaded_payments = filter_contract_level_payments(payments).filter(
        is_on_or_before("cargado_en", last_day)
    )
    load_day = greatest(to_utc_date("cargado_en"), lit(first_day))
    return aggregate_payments(
        loaded_payments.withColumn("dia", load_day), *CONTRACT_KEY, "dia"
    )


def report_as_of(sales: DataFrame, paid_by_day: DataFrame, day: date) -> DataFrame:
    """Build the contract report from the sales signed and payments loaded by the end of ``day``."""
    paid_totals = merge_paid_totals(
        paid_by_day.filter(col("dia") <= day), *CONTRACT_KEY
    )
    return contract_debt(sales.filter(col("fecha_minuta") <= day), paid_totals)


def book_as_of(contracts: DataFrame, paid_by_day: DataFrame, day: date) -> DataFrame:
    """Build the report as of ``day`` with one row per contract, using the contract book's price."""
    sales = contracts.withColumnRenamed("precio", "precio_total_venta")
    return report_as_of(sales, paid_by_day, day)


def _change_type_sql(previous_paid_col: str, previous_debt_col: str) -> str:
    """Return a SQL CASE expression that classifies a new contract or a change in total paid."""
    return f"""CASE WHEN deuda_hoy > 0 AND coalesce({previous_debt_col}, 0) = 0 THEN 'nuevo_deudor'
                    WHEN {previous_debt_col} IS NULL THEN 'nuevo_sin_deuda'
                    WHEN {previous_debt_col} > 0 AND deuda_hoy = 0 THEN 'saldado'
                    WHEN pagado_hoy > {previous_paid_col} THEN 'pago_recibido'
                    ELSE 'reversion' END"""


def compute_debt_changes(
    previous_book: DataFrame, current_book: DataFrame
) -> DataFrame:
    """Return contracts that are new or whose total paid changed between two ``book_as_of`` snapshots."""
    previous_totals = previous_book.selectExpr(
        "codigo_proforma",
        "total_pagado AS pagado_ayer",
        "deuda_pendiente AS deuda_ayer",
    )
    return (
        current_book.withColumnsRenamed(
            {"total_pagado": "pagado_hoy", "deuda_pendiente": "deuda_hoy"}
        )
        .join(previous_totals, "codigo_proforma", "left")
        .filter("pagado_hoy IS DISTINCT FROM pagado_ayer")
        .selectExpr(
            "codigo_proforma",
            "proyecto",
            "asesor",
            f"{_change_type_sql('pagado_ayer', 'deuda_ayer')} AS cambio",
            "pagado_ayer",
            "pagado_hoy",
            "deuda_ayer",
            "deuda_hoy",
        )
    )


def diff_contract_reports(
    previous_report: DataFrame, current_report: DataFrame, previous_day: date
) -> DataFrame:
    """Return every contract in either report, with its metrics from both and the change type.

    Sales are deduplicated by contract, keeping the row with the highest debt.
    """

    def get_contract_metrics(report: DataFrame, suffix: str) -> DataFrame:
        max_debt_row = expr(
            "max(struct(deuda_pendiente, total_pagado, prioridad)) AS fila"
        )
        deduplicated = (
            report.dropna(subset=CONTRACT_KEY).groupBy(*CONTRACT_KEY).agg(max_debt_row)
        )
        metric_cols = (f"{name}_{suffix}" for name in ("deuda", "pagado", "prioridad"))
        return deduplicated.select(*CONTRACT_KEY, "fila.*").toDF(
            *CONTRACT_KEY, *metric_cols
        )

    joined = get_contract_metrics(previous_report, "antes").join(
        get_contract_metrics(current_report, "hoy"), "codigo_proforma", "full"
    )
    return joined.selectExpr(
        "codigo_proforma",
        f"DATE '{previous_day}' AS fecha_anterior",
        f"""CASE WHEN deuda_hoy IS NULL THEN 'retirado'
                 WHEN pagado_hoy = pagado_antes AND deuda_hoy = deuda_antes THEN 'sin_cambio'
                 WHEN pagado_hoy = pagado_antes THEN 'ajuste'
                 ELSE {_change_type_sql("pagado_antes", "deuda_antes")} END AS cambio""",
        "pagado_antes",
        "pagado_hoy",
        "deuda_antes",
        "deuda_hoy",
        "prioridad_antes",
        "prioridad_hoy",
    )


def _compute_debt_change_points(
    contracts: DataFrame, payments: DataFrame, *, monthly: bool
) -> DataFrame:
    """Compute each contract's closing debt for its first day or month and each later one with loads.

    Payments loaded before the signing date are assigned to the contract's first period.
    """
    start_period = col("fecha_minuta")
    load_period = to_utc_date("cargado_en")
    if monthly:
        start_period = truncate_to_month(start_period)
        load_period = truncate_to_month(load_period)
    contract_starts = contracts.select(
        "codigo_proforma", "proyecto", "precio", start_period.alias("entrada")
    )
    paid_by_period = (
        filter_contract_level_payments(payments)
        .groupBy(*CONTRACT_KEY, load_period.alias("periodo"))
        .agg(F.sum("monto_pagado").alias("monto"))
    )
    # Emit a row for the load period and one for the start period, which may have no payments.
    events = contract_starts.join(paid_by_period, "codigo_proforma", "left").selectExpr(
        *contract_starts.columns,
        "stack(2, entrada, NULL, greatest(periodo, entrada), monto) AS (dia, monto)",
    )
    cumulative_window = Window.partitionBy(*CONTRACT_KEY).orderBy("dia")
    return (
        events.groupBy(*contract_starts.columns, "dia")
        .agg(total("monto").alias("cobrado"))
        .withColumn(
            "deuda",
            outstanding_balance("precio", F.sum("cobrado").over(cumulative_window)),
        )
    )


def build_priority_intervals(
    contracts: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Build each contract's SCD Type 2 priority history. ``hasta`` is null for the current interval."""
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("dia")
    return (
        _compute_debt_change_points(contracts, payments, monthly=False)
        .filter(col("dia") <= run_date)
        .withColumn("prioridad", collection_priority("deuda"))
        .withColumn("prioridad_anterior", lag("prioridad").over(contract_window))
        .filter("prioridad IS DISTINCT FROM prioridad_anterior")
        .withColumn("hasta", date_sub(lead("dia").over(contract_window), 1))
        .selectExpr(
            "codigo_proforma",
            "dia AS desde",
            "hasta",
            "prioridad",
            "prioridad_anterior",
            "deuda AS deuda_inicial",
        )
    )


def debt_rollforward(
    contracts: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute each project's monthly debt roll-forward: opening debt, movements and closing debt.

    Contract debt is computed only for months with activity; closing debt is the running sum of
    those changes, forward-filled over the project's calendar.
    """
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("dia")
    movements = (
        _compute_debt_change_points(contracts, payments, monthly=True)
        .filter(col("dia") <= run_date)
        .withColumn(
            "cambio", col("deuda") - zeroifnull(lag("deuda").over(contract_window))
        )
        .groupBy("proyecto", "dia")
        .agg(
            total("precio", expr("dia = entrada")).alias("ventas_nuevas"),
            total("cobrado").alias("cobrado"),
            total("cambio").alias("cambio"),
        )
    )
    project_window = Window.partitionBy("proyecto").orderBy("dia")
    valid_until = ifnull(
        add_months(lead("dia").over(project_window), -1), lit(run_date)
    )
    calendar = movements.withColumns(
        {"deuda_final": F.sum("cambio").over(project_window), "hasta": valid_until}
    ).withColumn("mes", explode(month_sequence("dia", "hasta")))
    return calendar.selectExpr(
        "proyecto",
        "mes",
        f"CAST(deuda_final - if(mes = dia, cambio, 0) AS {MONEY_TYPE}) AS deuda_inicial",
        "if(mes = dia, ventas_nuevas, 0) AS ventas_nuevas",
        "if(mes = dia, cobrado, 0) AS cobrado",
        f"CAST(if(mes = dia, cambio - ventas_nuevas + cobrado, 0) AS {MONEY_TYPE}) AS sobrepago",
        f"CAST(deuda_final AS {MONEY_TYPE}) AS deuda_final",
    )


def build_account_statements(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Number each contract's payments by date and add the running total paid and remaining debt."""
    entries = filter_contract_level_payments(payments).dropna(
        subset=["codigo_proforma", "monto_pagado"]
    )
    entries = entries.select("fila_id", "codigo_proforma", "fecha_pago", "monto_pagado")
    contract_grouping = detect_hot_keys(payments, *CONTRACT_KEY)
    running_totals = with_preceding_aggregates(
        entries,
        contract_grouping,
        [asc_nulls_last("fecha_pago"), "fila_id"],
        sums={"pagos_antes": lit(1), "pagado_antes": "monto_pagado"},
        maxima={"fecha_anterior": "fecha_pago"},
    )
    cumulative_paid = expr(f"CAST(pagado_antes + monto_pagado AS {MONEY_TYPE})")
    prices = contracts.select("codigo_proforma", "precio")
    return salted_join(running_totals, prices, contract_grouping, "inner").select(
        "fila_id",
        "codigo_proforma",
        expr("pagos_antes + 1 AS orden"),
        "fecha_pago",
        "monto_pagado",
        cumulative_paid.alias("acumulado"),
        outstanding_balance("precio", cumulative_paid).alias("deuda"),
        days_between("fecha_anterior", "fecha_pago").alias("dias_desde_anterior"),
    )
