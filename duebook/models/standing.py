"""Point-in-time snapshots of each contract's payment history at every month end up to a cutoff."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull

from duebook.models.training import explode_nearby_cutoffs, next_cutoff

HORIZON_DAYS = 90
ARREARS_DAYS = 30
RECENT_DAYS = 180

_SNAPSHOT_KEYS = ["codigo_proforma", "corte"]

# Aggregates over recent and upcoming installments. ``plazo`` is days from snapshot to due date.
# ``demora`` is days from due date to full payment, or null if not fully paid by the snapshot date.
_NEAR_CUTOFF_AGGREGATES = {
    "n_proximas": "count_if(plazo > 0)",
    "n_proximas_abiertas": "count_if(plazo > 0 AND demora IS NULL)",
    "plazo_proxima": "min(plazo) FILTER (WHERE plazo > 0)",
    "mora_reciente": "avg(mora) FILTER (WHERE plazo <= 0)",
    "mora_maxima": "max(mora) FILTER (WHERE plazo <= 0)",
    "demora_reciente": "avg(demora)",
    "cae_en_mora": f"max(plazo > 0 AND dias_mora > {ARREARS_DAYS})",
}

# Each installment emits three events that update its contract's running totals: falling due, being
# fully paid and passing the arrears threshold. Its contribution to ``dias`` is the negated due date
# (in epoch days) while unpaid, and the number of days late once paid.
_EVENTS_SQL = f"""stack(3,
    fecha_vcto, 1, tardia, -tardia * unix_date(fecha_vcto), 0, NULL,
    fecha_cubierta, 0, -tardia, tardia * unix_date(fecha_cubierta), 0, fecha_vcto,
    fecha_vcto + {ARREARS_DAYS + 1}, 0, 0, 0, morosa, NULL
) AS (dia, vencidas, impagas, dias, morosas, cubre)"""
_RUNNING_TOTAL_COLUMNS = ("vencidas", "impagas", "dias", "morosas")


def standing_at(settlement: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per contract and snapshot date (``corte``) with an upcoming installment.

    Snapshot dates are the cutoff and all earlier month ends, and upcoming means due within
    ``HORIZON_DAYS``. Collections are allocated in date order, so masking later payoff dates
    reproduces the settlement exactly as of each snapshot. Only the label ``cae_en_mora`` uses
    future data: it flags whether any upcoming installment went more than ``ARREARS_DAYS`` past due.
    """
    snapshots = (
        explode_nearby_cutoffs(
            settlement, "fecha_vcto", HORIZON_DAYS, RECENT_DAYS, cutoff
        )
        .selectExpr(
            *_SNAPSHOT_KEYS,
            "dias_mora",
            "datediff(fecha_vcto, corte) AS plazo",
            "if(fecha_cubierta <= corte, datediff(fecha_cubierta, fecha_vcto), NULL) AS demora",
            "greatest(datediff(least(fecha_cubierta, corte), fecha_vcto), 0) AS mora",
        )
        .unionByName(_build_change_events(settlement, cutoff), allowMissingColumns=True)
        .groupBy(_SNAPSHOT_KEYS)
        .agg(
            *(
                F.expr(expr).alias(name)
                for name, expr in _NEAR_CUTOFF_AGGREGATES.items()
            ),
            *(zeroifnull(F.sum(name)).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
            F.min("cubre").alias("cubre"),
        )
    )
    window = Window.partitionBy("codigo_proforma").orderBy(asc_nulls_last("corte"))
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    running_totals = {name: F.sum(name).over(window) for name in _RUNNING_TOTAL_COLUMNS}
    return (
        snapshots.withColumns(
            {**running_totals, "cubre": F.min("cubre").over(following_window)}
        )
        .filter("n_proximas > 0")
        .selectExpr(
            *_SNAPSHOT_KEYS,
            *_NEAR_CUTOFF_AGGREGATES,
            "vencidas AS n_vencidas",
            "impagas AS n_impagas",
            "datediff(cubre, corte) AS plazo_impaga",
            "try_divide(dias + impagas * unix_date(corte), vencidas) AS mora_media",
            "try_divide(morosas, vencidas) AS parte_en_mora",
        )
    )


def _build_change_events(settlement: DataFrame, cutoff: date) -> DataFrame:
    """Build change events, each assigned to the first snapshot date (``corte``) on or after it.

    ``corte`` is null for events that occur after the cutoff or never.
    """
    delay = "datediff(fecha_cubierta, fecha_vcto)"
    return (
        settlement.selectExpr(
            "*",
            f"int(coalesce({delay} > 0, true)) AS tardia",
            f"int(coalesce({delay} > {ARREARS_DAYS}, true)) AS morosa",
        )
        .selectExpr("codigo_proforma", _EVENTS_SQL)
        .withColumn("corte", next_cutoff(col("dia"), cutoff))
    )
