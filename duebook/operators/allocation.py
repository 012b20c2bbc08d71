"""Allocate each contract's collections to its installments, oldest first (FIFO).

Instead of looping over payments, installments and collections are each mapped to consecutive
ranges of the contract's cumulative amount. A collection pays an installment exactly where their
ranges overlap. This needs only running totals, which stay parallel for a contract of any size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    datediff,
    expr,
    ifnull,
    isnull,
    lit,
    sequence,
    when,
)

from duebook.functions.categories import is_cancelled
from duebook.functions.dates import days_between, days_overdue, truncate_to_month
from duebook.functions.money import balance, to_cents, from_cents, safe_ratio, total
from duebook.operators.payments import CONTRACT_KEY, filter_received_by
from duebook.operators.skew import (
    SkewedGrouping,
    detect_hot_keys,
    salted_join,
    with_preceding_aggregates,
)

_SCHEDULE_ORDER = ("fecha_vcto", "cuota_id")

# Enough bisection steps to reach the precision limit of a double.
_BISECTION_ITERATIONS = 52


def payment_schedule(
    installments: DataFrame, units: DataFrame, also: tuple[str, ...] = ()
) -> DataFrame:
    """Return payable installments: positive, with a due date, not cancelled, and on a sold unit.

    ``also`` lists additional installment columns to keep.
    """
    payable = installments.filter(
        "monto_programado > 0 AND fecha_vcto IS NOT NULL"
    ).filter(~is_cancelled("estado"))
    sold_units = units.dropna(subset=CONTRACT_KEY).selectExpr(
        "id AS unidad_id", "codigo_proforma", "codigo_proyecto"
    )
    output_columns = (
        "codigo_proforma",
        "codigo_proyecto",
        "fecha_vcto",
        "monto_programado",
        *also,
    )
    unit_grouping = detect_hot_keys(installments, "unidad_id")
    scheduled = salted_join(payable, sold_units, unit_grouping, "inner", row_id="id")
    return scheduled.selectExpr("id AS cuota_id", *output_columns)


def collections(payments: DataFrame, run_date: date) -> DataFrame:
    """Return the payments to allocate: positive, of any level and received by the run date."""
    received = filter_received_by(payments, run_date).dropna(subset=CONTRACT_KEY)
    return received.select("fila_id", "codigo_proforma", "fecha_pago", "monto_pagado")


def _with_cumulative_range(
    df: DataFrame, grouping: SkewedGrouping, amount_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the contract's running total in cents before (``inicio``) and after (``fin``) each row."""
    with_cents = df.withColumn("largo", to_cents(amount_col))
    with_start = with_preceding_aggregates(
        with_cents, grouping, order_by, sums={"inicio": "largo"}
    )
    return with_start.withColumn("fin", expr("inicio + largo")).drop("largo")


def _match_overlapping_ranges(schedule: DataFrame, collected: DataFrame) -> DataFrame:
    """Return one row per overlapping collection and installment, with ``monto_aplicado``.

    Every overlap begins at the start of one of the two ranges, so an as-of match pairs each range
    start with the latest range of the other kind that starts at or before it.
    """
    contract_grouping = detect_hot_keys(
        schedule.select(*CONTRACT_KEY).union(collected.select(*CONTRACT_KEY)),
        *CONTRACT_KEY,
    )
    due_ranges = _with_cumulative_range(
        schedule, contract_grouping, "monto_programado", _SCHEDULE_ORDER
    )
    # Append an open-ended sentinel installment with no id to each schedule to absorb overpayments.
    sentinels = schedule.groupBy(*CONTRACT_KEY).agg(
        F.sum(to_cents("monto_programado")).alias("inicio")
    )
    installments = due_ranges.unionByName(
        sentinels, allowMissingColumns=True
    ).selectExpr(
        "codigo_proforma",
        "inicio",
        "struct(inicio, fin, cuota_id, fecha_vcto, codigo_proyecto) AS cuota",
    )
    paid_ranges = _with_cumulative_range(
        collected, contract_grouping, "monto_pagado", ["fecha_pago", "fila_id"]
    ).selectExpr(
        "codigo_proforma", "inicio", "struct(fin, fila_id, fecha_pago) AS pago"
    )
    range_starts = with_preceding_aggregates(
        installments.unionByName(paid_ranges, allowMissingColumns=True),
        contract_grouping,
        ["inicio", isnull("cuota")],
        maxima={"ultima_cuota": "cuota", "ultimo_pago": "pago"},
    )
    return (
        range_starts.selectExpr(
            "codigo_proforma",
            "inicio",
            "coalesce(cuota, ultima_cuota) AS cuota",
            "coalesce(pago, ultimo_pago) AS pago",
        )
        .filter("cuota IS NOT NULL AND pago.fin > inicio")
        .select(
            "codigo_proforma",
            "pago.fila_id",
            "cuota.cuota_id",
            from_cents(expr("least(cuota.fin, pago.fin) - inicio")).alias(
                "monto_aplicado"
            ),
            days_between("cuota.fecha_vcto", "pago.fecha_pago").alias("dias_atraso"),
            "cuota.codigo_proyecto",
            "cuota.fecha_vcto",
        )
    )


def allocate_collections(schedule: DataFrame, collected: DataFrame) -> DataFrame:
    """Return the amount of each collection applied to each installment, and the days late.

    Overpayments beyond the full schedule appear as rows with a null ``cuota_id``. Contracts
    without a schedule produce no rows.
    """
    return _match_overlapping_ranges(schedule, collected).drop(
        "codigo_proyecto", "fecha_vcto"
    )


def settle_installments(
    schedule: DataFrame, collected: DataFrame, run_date: date
) -> DataFrame:
    """Compute each installment's covered amount, balance, payoff date and days overdue.

    Only the payoff date is needed, not the individual payment, so collections are first
    aggregated per day.
    """
    contract_grouping = detect_hot_keys(schedule, *CONTRACT_KEY)
    due_ranges = _with_cumulative_range(
        schedule, contract_grouping, "monto_programado", _SCHEDULE_ORDER
    )
    installments = due_ranges.withColumnRenamed("fin", "posicion")
    running_total = F.sum("largo").over(
        Window.partitionBy(*CONTRACT_KEY).orderBy("fecha_pago")
    )
    daily_collections = (
        collected.groupBy(*CONTRACT_KEY, "fecha_pago")
        .agg(F.sum(to_cents("monto_pagado")).alias("largo"))
        .withColumn("fin", running_total)
        .selectExpr(
            "codigo_proforma",
            "fin - largo AS posicion",
            "struct(fin, fecha_pago) AS dia",
        )
    )
    # Match each installment to the last payment date whose range starts before its own range ends.
    matched = with_preceding_aggregates(
        installments.unionByName(daily_collections, allowMissingColumns=True),
        contract_grouping,
        ["posicion", isnull("cuota_id")],
        maxima={"cobro": "dia"},
    ).filter("cuota_id IS NOT NULL")
    covered = from_cents(expr("least(greatest(cobro.fin, inicio), posicion) - inicio"))
    payoff_date = expr("if(cobro.fin >= posicion, cobro.fecha_pago, NULL)")
    return matched.select(
        *schedule.columns,
        covered.alias("cubierto"),
        balance("monto_programado", covered).alias("saldo"),
        payoff_date.alias("fecha_cubierta"),
        days_overdue("fecha_vcto", ifnull(payoff_date, lit(run_date))).alias(
            "dias_mora"
        ),
    )


def collection_efficiency(schedule: DataFrame, collected: DataFrame) -> DataFrame:
    """Total the amounts due, paid on time, paid late and outstanding per project and due month."""
    allocations = _match_overlapping_ranges(schedule, collected).filter(
        "cuota_id IS NOT NULL"
    )
    days_late = col("dias_atraso")
    return (
        schedule.unionByName(allocations, allowMissingColumns=True)
        .groupBy("codigo_proyecto", truncate_to_month("fecha_vcto").alias("mes"))
        .agg(
            count("monto_programado").alias("n_cuotas"),
            total("monto_programado").alias("programado"),
            total("monto_aplicado", days_late <= 0).alias("cobrado_a_tiempo"),
            total("monto_aplicado", days_late.between(1, 30)).alias("cobrado_30"),
            total("monto_aplicado", days_late > 30).alias("cobrado_tarde"),
            balance(total("monto_programado"), total("monto_aplicado")).alias("saldo"),
        )
        .withColumn("eficiencia", safe_ratio("cobrado_a_tiempo", "programado"))
    )


def implied_rates(
    contracts: DataFrame, schedule: DataFrame, max_factor: float = 2.0
) -> DataFrame:
    """Solve for the implied annual interest factor (1 + rate) of schedules that exceed their price.

    The factor is null if the present value still exceeds the price at ``max_factor``.
    Installments are summed per due date, so a contract's cash flows fit in one small array.
    """
    cash_flow_sql = "named_struct('parte', double(monto / precio), 'plazo', greatest(dias, 0) / 365)"
    financed = (
        schedule.groupBy(*CONTRACT_KEY, "fecha_vcto")
        .agg(total("monto_programado").alias("monto"), count("*").alias("n_cuotas"))
        .join(contracts.filter("precio > 0"), "codigo_proforma")
        .withColumn("dias", datediff("fecha_vcto", "fecha_minuta"))
        .groupBy(*CONTRACT_KEY, "precio")
        .agg(
            total("monto").alias("programado"),
            F.sum("n_cuotas").alias("n_cuotas"),
            expr(f"sort_array(collect_list({cash_flow_sql})) AS flujos"),
        )
        .filter("programado > precio")
    )

    def exceeds_price(factor: Column) -> Column:
        present_value_ratio = aggregate(
            "flujos", lit(0.0), lambda acc, flow: acc + flow.parte / factor**flow.plazo
        )
        return present_value_ratio > 1

    def bisection_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + (max_factor - 1) / 2**iteration
        return when(exceeds_price(midpoint), midpoint).otherwise(lower_bound)

    solution = aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(1.0), bisection_step
    )
    factor = when(~exceeds_price(lit(max_factor)), solution)
    return financed.withColumn("factor_anual", factor).drop("flujos")
