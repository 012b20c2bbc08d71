"""Delinquency metrics computed from the installment settlement produced by ``allocation``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    ifnull,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from duebook.functions.categories import (
    ARREARS_BUCKETS,
    MAX_ARREARS_BUCKET,
    arrears_bucket,
)
from duebook.functions.dates import (
    last_month_end,
    truncate_to_month,
    month_start,
    month_sequence,
)
from duebook.functions.money import total
from duebook.operators.payments import CONTRACT_KEY

PAID_OFF = "pagado"
DELINQUENCY_STATES = (*ARREARS_BUCKETS, MAX_ARREARS_BUCKET, PAID_OFF)


def compute_amounts_due(
    settlement: DataFrame, run_date: date, days_ahead: int
) -> DataFrame:
    """Compute each contract's overdue balance and its balance due within ``days_ahead`` days.

    By contrast, the debt report shows the entire unpaid price, most of which is not yet due.
    """
    is_overdue = col("dias_mora") > 0
    return (
        settlement.filter("saldo > 0")
        .filter(col("fecha_vcto") <= run_date + timedelta(days=days_ahead))
        .groupBy(*CONTRACT_KEY)
        .agg(
            count_if(is_overdue).alias("n_vencidas"),
            total("saldo", is_overdue).alias("vencido"),
            F.max("dias_mora").alias("dias_mora"),
            total("saldo", ~is_overdue).alias("por_vencer"),
            F.min(when(~is_overdue, col("fecha_vcto"))).alias("proximo_vcto"),
        )
        .withColumn("tramo", arrears_bucket(col("dias_mora")))
    )


def compute_month_end_states(settlement: DataFrame, run_date: date) -> DataFrame:
    """Compute each contract's state (``hacia``) and previous state (``desde``) at every month end.

    A contract is observed from its first due month until it is paid off, or through the last
    closed month; ``ultima`` flags its final observation. The state is the arrears bucket of the
    oldest unpaid installment. Installments are settled in order, so the earliest one settled in
    a given month is the oldest unpaid from the previous settlement month until that month.
    """
    last_closed_month = month_start(last_month_end(run_date))
    open_month = month_start(last_closed_month, 1)
    settlement_months = settlement.groupBy(
        *CONTRACT_KEY,
        least(truncate_to_month("fecha_cubierta"), lit(open_month)).alias(
            "cubiertas_en"
        )
    ).agg(F.min("fecha_vcto").alias("fecha_vcto"))

    settlement_window = Window.partitionBy(*CONTRACT_KEY).orderBy("cubiertas_en")
    start_month = greatest(
        truncate_to_month(F.min("fecha_vcto").over(settlement_window)),
        lag("cubiertas_en").over(settlement_window),
    )
    # The final range also includes the month in which the contract is observed as paid off.
    end_month = when(
        lead("cubiertas_en").over(settlement_window).isNull(),
        greatest("cubiertas_en", start_month),
    ).otherwise(add_months("cubiertas_en", -1))
    state = when(expr("mes >= cubiertas_en"), PAID_OFF).otherwise(
        arrears_bucket(expr("datediff(last_day(mes), fecha_vcto)"))
    )
    monthly_window = Window.partitionBy(*CONTRACT_KEY).orderBy("mes")
    return (
        settlement_months.withColumns(
            {"primero": start_month, "ultimo": least(end_month, lit(last_closed_month))}
        )
        .withColumn("mes", explode(month_sequence("primero", "ultimo")))
        .select("codigo_proforma", "mes", state.alias("hacia"))
        .withColumns(
            {
                "desde": lag("hacia").over(monthly_window),
                "ultima": lead("mes").over(monthly_window).isNull(),
            }
        )
    )


def compute_roll_rates(settlement: DataFrame, run_date: date) -> DataFrame:
    """Compute the monthly contract count and roll rate for each state transition."""
    transitions = (
        compute_month_end_states(settlement, run_date)
        .filter("desde IS NOT NULL")
        .groupBy("mes", "desde", "hacia")
        .agg(count("*").alias("n_contratos"))
    )
    from_state_total = F.sum("n_contratos").over(Window.partitionBy("mes", "desde"))
    return transitions.withColumn("tasa", col("n_contratos") / from_state_total)


def forecast_state_counts(
    settlement: DataFrame, run_date: date, months: int = 24
) -> DataFrame:
    """Forecast the monthly contract count per state, assuming historical roll rates hold.

    All observations are aggregated into one row: the six current counts and a 6x6 Markov
    transition matrix. A state with no observed outgoing transitions is treated as absorbing.
    """
    transition_counts = (
        compute_month_end_states(settlement, run_date)
        .groupBy("desde", "hacia")
        .agg(count("*").alias("movidos"), count_if("ultima").alias("actuales"))
        .agg(expr("collect_list(struct(desde, hacia, movidos, actuales)) AS celdas"))
    )
    states = lit(list(DELINQUENCY_STATES))

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def transition_probability(from_state: Column, to_state: Column) -> Column:
        outgoing = F.filter("celdas", lambda cell: cell.desde == from_state)
        matching = F.filter(outgoing, lambda cell: cell.hacia == to_state)
        observed_rate = try_divide(
            array_sum(matching.movidos), array_sum(outgoing.movidos)
        )
        return ifnull(observed_rate, (from_state == to_state).cast("double"))

    def current_count(state: Column) -> Column:
        return array_sum(F.filter("celdas", lambda cell: cell.hacia == state).actuales)

    def apply_transition_matrix(state_counts: Column, _: Column) -> Column:
        return transform(
            "llegadas",
            lambda probabilities: array_sum(
                zip_with(state_counts, probabilities, lambda n, p: n * p)
            ),
        )

    markov_chain = transition_counts.select(
        transform(states, current_count).alias("inicio"),
        transform(
            states,
            lambda to_state: transform(
                states, lambda from_state: transition_probability(from_state, to_state)
            ),
        ).alias("llegadas"),
    )
    expected_counts = aggregate(
        expr("array_repeat(0, meses)"), "inicio", apply_transition_matrix
    )
    return (
        markov_chain.withColumn("meses", explode(sequence(lit(0), lit(months))))
        .withColumns({"estado": states, "contratos": expected_counts})
        .selectExpr("meses", "inline(arrays_zip(estado, contratos))")
    )


def compute_survival_curves(settlement: DataFrame, run_date: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves of unpaid installments by project and days past due.

    An installment that is still open is right-censored at its current days past due.
    """
    durations = (
        settlement.filter(col("fecha_vcto") <= run_date)
        .groupBy("codigo_proyecto", col("dias_mora").alias("dias"))
        .agg(count("*").alias("n_cuotas"), count("fecha_cubierta").alias("n_cubiertas"))
    )
    project_window = Window.partitionBy("codigo_proyecto")
    at_risk = F.sum("n_cuotas").over(project_window.orderBy(desc("dias")))
    survival_probability = product(expr("1 - n_cubiertas / en_riesgo")).over(
        project_window.orderBy("dias")
    )
    return durations.withColumn("en_riesgo", at_risk).select(
        "codigo_proyecto",
        "dias",
        "en_riesgo",
        "n_cubiertas",
        expr("n_cuotas - n_cubiertas AS n_censuradas"),
        survival_probability.alias("supervivencia"),
    )
