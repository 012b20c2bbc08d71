"""Contract-level portfolio, with rankings and summaries for management reporting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    ifnull,
    isnotnull,
    lit,
    median,
    percentile_approx,
    row_number,
    struct,
    when,
)

from duebook.functions.dates import days_between, truncate_to_month
from duebook.functions.money import (
    amount_or_zero,
    outstanding_balance,
    paid_ratio,
    safe_ratio,
    total,
)
from duebook.functions.text import is_blank
from duebook.operators.payments import CONTRACT_KEY, is_received_by
from duebook.operators.sales import (
    is_active,
    is_apartment_step,
    is_reservation,
    is_signed_sale,
)
from duebook.operators.skew import GLOBAL_GROUPING, with_preceding_aggregates
from duebook.schemas import MONEY_TYPE
from duebook.storage import materialize

# The contract book column for each payment level, and the SQL expression that sums them.
PAID_COLUMN_BY_LEVEL = {
    level: f"pagado_{level}" for level in ("contrato", "item", "incompleto")
}
TOTAL_PAID_SQL = " + ".join(PAID_COLUMN_BY_LEVEL.values())

INACTIVITY_THRESHOLD_DAYS = 30
DEBT_PERCENTILES = (10, 25, 50, 75, 90, 99)

# Aggregates that deduplicate sales into one row per contract.
_CONTRACT_AGG_EXPRS = (
    "max(precio_total_venta) AS precio",
    "min(fecha_minuta) AS fecha_minuta",
    "min(proyecto) AS proyecto",
    "min(asesor) AS asesor",
    "min(documento_cliente) AS documento_cliente",
)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def contracts(sales: DataFrame) -> DataFrame:
    """Deduplicate sales to one row per contract, with the highest price and earliest deed date."""
    grouped = sales.dropna(subset=CONTRACT_KEY).groupBy(*CONTRACT_KEY)
    return grouped.agg(*map(expr, _CONTRACT_AGG_EXPRS))


def contract_book(
    sales: DataFrame, payments: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Build one row per contract, with the amount paid at each level and three debt measures.

    ``deuda`` counts contract-level payments only, as the daily report does. ``deuda_neta`` counts
    all payments. ``deuda_repetida`` is the debt that duplicate sale rows add to the daily report.
    ``extra_aggs`` are additional per-contract payment aggregates, computed in the same pass.
    """
    paid_totals = payments.groupBy(*CONTRACT_KEY).agg(
        *(
            expr(f"sum(monto_pagado) FILTER (WHERE nivel = '{level}') AS {column}")
            for level, column in PAID_COLUMN_BY_LEVEL.items()
        ),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    by_price = (
        sales.dropna(subset=CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY, "precio_total_venta")
        .agg(count("*").alias("n_filas"), *map(expr, _CONTRACT_AGG_EXPRS))
        .join(paid_totals, "codigo_proforma", "left")
        .withColumn(
            "deuda", outstanding_balance("precio", amount_or_zero("pagado_contrato"))
        )
    )
    contract_book = by_price.groupBy(*CONTRACT_KEY).agg(
        F.sum("n_filas").alias("n_filas"),
        *map(expr, _CONTRACT_AGG_EXPRS),
        *(
            amount_or_zero(F.max(column)).alias(column)
            for column in PAID_COLUMN_BY_LEVEL.values()
        ),
        *(F.max(name).alias(name) for name in extra_aggs),
        F.max("deuda").alias("deuda"),
        F.sum(expr("CAST(deuda * n_filas AS decimal(26,2))")).alias("_reported"),
    )
    return contract_book.withColumns(
        {
            "deuda_neta": outstanding_balance("precio", expr(TOTAL_PAID_SQL)),
            "deuda_repetida": outstanding_balance("_reported", "deuda"),
        }
    ).drop("_reported")


def last_payment_date_expr(run_date: date) -> Column:
    """Return the contract book's ``ultimo_pago`` aggregate: last payment date as of ``run_date``."""
    return F.max(when(is_received_by(run_date), col("fecha_pago")))


def get_top_debtors(contract_book: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the clients who owe the most across contracts, with their share of total debt."""
    debtors = materialize(
        contract_book.filter("deuda > 0")
        .groupBy("documento_cliente")
        .agg(
            total("deuda").alias("deuda_total"),
            count("*").alias("n_contratos"),
            count_distinct("proyecto").alias("n_proyectos"),
            F.max("deuda").alias("deuda_max"),
        )
    )
    total_debt = debtors.agg(F.sum("deuda_total")).scalar()
    order_by = [desc("deuda_total"), "documento_cliente"]
    top_debtors = (
        debtors.filter(~is_blank("documento_cliente")).orderBy(*order_by).limit(top_n)
    )
    return top_debtors.select(
        row_number().over(Window.orderBy(*order_by)).alias("puesto"),
        "*",
        safe_ratio("deuda_total", total_debt).alias("participacion"),
    )


def build_agent_worklists(
    contract_book: DataFrame, run_date: date, top_n: int = 10
) -> DataFrame:
    """Return each agent's largest debts with no payment in ``INACTIVITY_THRESHOLD_DAYS``.

    The contract book must include ``ultimo_pago`` (see ``last_payment_date_expr``). Spark applies
    the rank filter in each task before the shuffle, so agents with many contracts cause no skew.
    """
    days_inactive = days_between(ifnull("ultimo_pago", "fecha_minuta"), lit(run_date))
    agent_window = Window.partitionBy("asesor").orderBy(
        desc("deuda_neta"), "codigo_proforma"
    )
    return (
        contract_book.filter("deuda_neta > 0")
        .withColumn("dias_sin_pago", days_inactive)
        .filter(f"dias_sin_pago > {INACTIVITY_THRESHOLD_DAYS}")
        .withColumn("puesto", row_number().over(agent_window))
        .filter(col("puesto") <= top_n)
        .selectExpr(
            "asesor",
            "puesto",
            "codigo_proforma",
            "proyecto",
            "documento_cliente",
            "deuda_neta",
            "ultimo_pago",
            "dias_sin_pago",
        )
    )


def compute_debt_concentration(contract_book: DataFrame) -> DataFrame:
    """Rank all indebted contracts, with cumulative debt and an ABC class.

    Class A makes up the first 80% of the debt, and B the next 15%.
    """
    debts = materialize(
        contract_book.filter("deuda > 0").select("codigo_proforma", "deuda")
    )
    ranked = with_preceding_aggregates(
        debts,
        GLOBAL_GROUPING,
        [desc("deuda"), "codigo_proforma"],
        sums={"contratos_antes": lit(1), "deuda_antes": "deuda"},
    )
    return ranked.withColumn("toda", debts.agg(F.sum("deuda")).scalar()).selectExpr(
        "codigo_proforma",
        "contratos_antes + 1 AS puesto",
        "deuda",
        f"CAST(deuda_antes + deuda AS {MONEY_TYPE}) AS deuda_acumulada",
        "double(deuda_antes + deuda) / double(toda) AS participacion_acumulada",
        """CASE WHEN deuda_antes * 100 < toda * 80 THEN 'A'
                WHEN deuda_antes * 100 < toda * 95 THEN 'B'
                ELSE 'C' END AS clase""",
    )


def compute_debt_rollup(report: DataFrame) -> DataFrame:
    """Roll up the contract report by project, agent and deed month, with subtotals.

    ``nivel`` is the number of grouping columns in use, which distinguishes subtotal rows from
    rows with a null grouping value.
    """
    debt_by_priority = [
        total("deuda_pendiente", col("prioridad") == priority).alias(
            f"deuda_{priority}"
        )
        for priority in ("baja", "media", "alta")
    ]
    rolled_up = (
        report.withColumn("mes", truncate_to_month("fecha_minuta"))
        .rollup("proyecto", "asesor", "mes")
        .agg(
            expr("3 - bit_count(grouping_id()) AS nivel"),
            count("*").alias("n_ventas"),
            expr("count_if(deuda_pendiente > 0) AS ventas_con_deuda"),
            count_distinct("documento_cliente").alias("n_clientes"),
            total("precio_total_venta").alias("precio_total"),
            total("total_pagado").alias("total_pagado"),
            total("deuda_pendiente").alias("deuda_total"),
            *debt_by_priority,
        )
    )
    return rolled_up.selectExpr("nivel", "* EXCEPT (nivel)").withColumn(
        "avance", paid_ratio("total_pagado", "precio_total")
    )


def compute_debt_percentiles(report: DataFrame) -> DataFrame:
    """Compute approximate ``DEBT_PERCENTILES`` of the positive debts, per project and overall."""
    fractions = [percentile / 100 for percentile in DEBT_PERCENTILES]
    percentiles = (
        report.filter("deuda_pendiente > 0")
        .rollup("proyecto")
        .agg(
            expr("if(grouping(proyecto) = 1, 'total', 'proyecto') AS ambito"),
            count("*").alias("n_ventas"),
            percentile_approx("deuda_pendiente", fractions, _PERCENTILE_ACCURACY).alias(
                "deuda"
            ),
        )
        .withColumn("percentil", lit(list(DEBT_PERCENTILES)))
    )
    return percentiles.selectExpr(
        "ambito", "proyecto", "n_ventas", "inline(arrays_zip(percentil, deuda))"
    ).selectExpr("ambito", "proyecto", "percentil", "n_ventas", "deuda")


def compute_reservation_conversion(processes: DataFrame) -> DataFrame:
    """Compute the conversion rate and median days from reservation to active deed.

    Contracts are grouped by project and month of first reservation. The median is exact, and
    keeps one counter per distinct number of days rather than one per contract.
    """
    reservation = when(
        is_reservation() & isnotnull("fecha_inicio"),
        struct("fecha_inicio", "id", "codigo_proyecto"),
    )
    deed_date = when(is_signed_sale() & is_active(), col("fecha_fin"))
    first_reservations = (
        processes.filter(is_apartment_step() & (is_reservation() | is_signed_sale()))
        .dropna(subset=CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.min(reservation).alias("reserva"), F.min(deed_date).alias("fecha_minuta")
        )
        .filter("reserva IS NOT NULL")
        .selectExpr("reserva.*", "datediff(fecha_minuta, reserva.fecha_inicio) AS dias")
    )
    return first_reservations.groupBy(
        "codigo_proyecto", truncate_to_month("fecha_inicio").alias("mes")
    ).agg(
        count("*").alias("n_reservas"),
        count("dias").alias("n_minutas"),
        expr("count(dias) / count(*) AS conversion"),
        median("dias").alias("mediana_dias"),
    )
