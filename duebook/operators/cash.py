"""Cash collection metrics by sales cohort, day, accounting month and payer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ifnull,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from duebook.functions.dates import (
    days_between,
    truncate_to_month,
    calendar_months_between,
    to_utc_date,
)
from duebook.functions.money import (
    to_cents,
    from_cents,
    amount_or_zero,
    paid_ratio,
    total,
)
from duebook.operators.payments import CONTRACT_KEY
from duebook.operators.skew import GLOBAL_GROUPING, with_preceding_aggregates
from duebook.schemas import MONEY_TYPE

AUDIT_INTERVAL = 500_000

# 2**14 registers per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def vintage_recovery(
    contracts: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute the cumulative recovery rate of each monthly sales cohort (``cohorte``) by age."""
    monthly_payments = (
        payments.filter(f"monto_pagado IS NOT NULL AND fecha_pago <= DATE '{run_date}'")
        .groupBy(*CONTRACT_KEY, truncate_to_month("fecha_pago").alias("mes"))
        .agg(F.sum("monto_pagado").alias("monto"))
    )
    cohorts = contracts.select(
        "codigo_proforma", "precio", truncate_to_month("fecha_minuta").alias("cohorte")
    ).filter(col("cohorte") <= run_date)
    # The join yields one row per contract and payment month; count only the first in the cohort size.
    is_first_row = (
        row_number().over(Window.partitionBy(*CONTRACT_KEY).orderBy("mes")) == 1
    )
    totals_by_age = (
        cohorts.join(monthly_payments, "codigo_proforma", "left")
        .withColumn("primera", is_first_row)
        .groupBy(
            "cohorte",
            greatest(calendar_months_between("cohorte", "mes"), lit(0)).alias("edad"),
        )
        .agg(
            count_if("primera").alias("n_contratos"),
            total("precio", col("primera")).alias("precio"),
            total("monto").alias("monto"),
        )
    )
    curves = totals_by_age.groupBy("cohorte").agg(
        F.sum("n_contratos").alias("n_contratos"),
        total("precio").alias("precio_total"),
        expr("map_from_entries(collect_list(struct(edad, monto))) AS por_edad"),
    )
    ages = sequence(lit(0), calendar_months_between("cohorte", lit(run_date)))
    cumulative_window = Window.partitionBy("cohorte").orderBy("edad")
    return (
        curves.withColumn("edad", explode(ages))
        .withColumn("cobrado", amount_or_zero(expr("por_edad[edad]")))
        .select("cohorte", "edad", "n_contratos", "precio_total", "cobrado")
        .withColumn(
            "acumulado", F.sum("cobrado").over(cumulative_window).cast(MONEY_TYPE)
        )
        .withColumn("recuperacion", paid_ratio("acumulado", "precio_total"))
    )


def rolling_collections(
    contracts: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute daily collections per project, with rolling totals and paying contract counts.

    The exact 30-day distinct contract count is a running sum of deltas, which avoids collecting
    sets: +1 on the day a contract pays, and -1 after 30 days or at its next payment, if earlier.
    """
    daily_payments = (
        payments.filter(f"monto_pagado IS NOT NULL AND fecha_pago <= DATE '{run_date}'")
        .groupBy(*CONTRACT_KEY, "fecha_pago")
        .agg(
            F.sum("monto_pagado").alias("monto"),
            expr("int(max(monto_pagado) > 0) AS paga"),
        )
        .join(contracts.select("codigo_proforma", "proyecto"), "codigo_proforma")
    )
    payment_window = Window.partitionBy(*CONTRACT_KEY, "paga").orderBy("fecha_pago")
    expiry_date = least(
        lead("fecha_pago").over(payment_window), date_add("fecha_pago", 30)
    )
    deltas = (
        daily_payments.withColumn("sale", expiry_date)
        .selectExpr(
            "proyecto",
            "stack(2, fecha_pago, monto, paga, sale, NULL, -paga) AS (fecha, monto, paso)",
        )
        .filter(col("fecha") <= run_date)
        .groupBy("proyecto", "fecha")
        .agg(total("monto").alias("monto"), F.sum("paso").alias("paso"))
    )
    delta_window = Window.partitionBy("proyecto").orderBy("fecha")
    valid_until = ifnull(date_sub(lead("fecha").over(delta_window), 1), lit(run_date))
    calendar = (
        deltas.withColumns(
            {"contratos_30d": F.sum("paso").over(delta_window), "hasta": valid_until}
        )
        .withColumn("dia", explode(sequence("fecha", "hasta")))
        .withColumn("cobrado", expr("if(dia = fecha, monto, 0)"))
    )
    daily_window = Window.partitionBy("proyecto").orderBy("dia")
    rolling_totals = [
        F.sum("cobrado")
        .over(daily_window.rowsBetween(1 - days, 0))
        .cast(MONEY_TYPE)
        .alias(f"cobrado_{days}d")
        for days in (7, 30)
    ]
    return calendar.select(
        "proyecto", "dia", "cobrado", *rolling_totals, "contratos_30d"
    )


def late_load_restatement(payments: DataFrame) -> DataFrame:
    """Compute monthly collections as of month end, 30 and 90 days later, and the latest load."""
    load_delay = col("retraso")
    return (
        payments.dropna(subset=["monto_pagado", "fecha_pago"])
        .withColumn(
            "retraso", days_between(last_day("fecha_pago"), to_utc_date("cargado_en"))
        )
        .groupBy(truncate_to_month("fecha_pago").alias("mes"), "moneda")
        .agg(
            total("monto_pagado", load_delay <= 0).alias("al_cierre"),
            total("monto_pagado", load_delay <= 30).alias("a_30_dias"),
            total("monto_pagado", load_delay <= 90).alias("a_90_dias"),
            total("monto_pagado").alias("total"),
            count("*").alias("n_pagos"),
            count_if(load_delay > 0).alias("n_tardios"),
            expr("greatest(max(retraso), 0) AS retraso_max"),
        )
    )


def monthly_payer_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build a HyperLogLog sketch of payers per payment method and month."""
    return (
        payments.filter("monto_pagado > 0")
        .dropna(subset=["fecha_pago", "documento_cliente"])
        .groupBy("metodo_pago", truncate_to_month("fecha_pago").alias("mes"))
        .agg(
            count("*").alias("n_pagos"),
            hll_sketch_agg("documento_cliente", _SKETCH_BITS).alias("pagadores"),
        )
    )


def _estimate_payers(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("n_pagos").alias("n_pagos"),
        hll_sketch_estimate(hll_union_agg("pagadores")).alias("n_pagadores"),
    )


def estimate_payers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct payers per payment method over a range of months by merging sketches."""
    sketches_in_range = sketches.filter(
        col("mes").between(first_month.replace(day=1), last_month)
    )
    return _estimate_payers(sketches_in_range, "metodo_pago")


def estimate_payers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per payment method for each month, each year and all time."""
    periods_sql = (
        "explode(array(date_format(mes, 'yyyy-MM'), date_format(mes, 'yyyy'), 'total'))"
    )
    sketches_by_period = sketches.withColumn("periodo", expr(periods_sql))
    return _estimate_payers(sketches_by_period, "metodo_pago", "periodo")


def monetary_unit_sample(
    raw_payments: DataFrame, interval: int = AUDIT_INTERVAL
) -> DataFrame:
    """Select a deterministic audit sample in which larger payments are more likely to appear.

    Positive payments are cumulatively summed in ``fila_id`` order, with a sampling point at the
    midpoint of every ``interval``. ``n_puntos`` counts the points within a payment's range.
    """
    interval_cents = interval * 100

    def point_count_sql(offset_col: str) -> str:
        return f"({offset_col} + {interval_cents // 2}) DIV {interval_cents}"

    columns = ("fila_id", "codigo_proforma", "referencia", "monto_pagado")
    population = raw_payments.filter("monto_pagado > 0").select(
        *columns, to_cents("monto_pagado").alias("largo")
    )
    return (
        with_preceding_aggregates(
            population, GLOBAL_GROUPING, ["fila_id"], sums={"inicio": "largo"}
        )
        .withColumn("fin", expr("inicio + largo"))
        .withColumn(
            "n_puntos", expr(f"{point_count_sql('fin')} - {point_count_sql('inicio')}")
        )
        .filter("n_puntos > 0")
        .select(*columns, from_cents("fin").alias("acumulado"), "n_puntos")
    )
