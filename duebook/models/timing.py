"""Predict the number of days until an active contract's next payment."""

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from duebook.models.standing import HORIZON_DAYS, standing_at
from duebook.models.training import SEED, Examples, fit_pipeline, with_features

_FEATURES = {
    "x_plazo_proxima": "plazo_proxima",
    "x_plazo_impaga": f"least(plazo_impaga, {2 * HORIZON_DAYS})",
    "x_pago_esperado": f"least(plazo_impaga + coalesce(demora_reciente, 0), {2 * HORIZON_DAYS})",
    "x_proxima_esperada": "plazo_proxima + coalesce(mora_reciente, 0)",
    "x_demora": "demora_reciente",
    "x_impagas": "n_impagas",
    "x_proximas": "n_proximas",
    "x_ultimo_pago": "ultimo_pago",
    "x_dias_con_pago": "n_dias_con_pago",
}

# Bins for days and counts, symmetric around 0. They widen further out, where a day matters less.
_BIN_OFFSETS = (
    1,
    2,
    3,
    4,
    6,
    9,
    12,
    15,
    18,
    21,
    24,
    27,
    30,
    35,
    40,
    50,
    60,
    75,
    90,
    120,
    math.inf,
)
_BIN_EDGES = sorted([0, *_BIN_OFFSETS, *(-offset for offset in _BIN_OFFSETS)])


def examples(
    settlement: DataFrame,
    collections: DataFrame,
    cutoff: date,
    standing: DataFrame | None = None,
) -> Examples:
    """Build examples from contracts with a payment in the last 90 days and one due in the next 90.

    Pass ``standing`` to reuse a precomputed ``standing_at`` result. A contract's distinct payment
    dates are bounded by the number of calendar days, so they are safe to collect into one array.
    """
    if standing is None:
        standing = standing_at(settlement, cutoff)
    standing = standing.drop("cae_en_mora")
    payment_dates = collections.groupBy("codigo_proforma").agg(
        collect_set("fecha_pago").alias("fechas")
    )
    recent_dates = (
        f"filter(fechas, dia -> dia <= corte AND datediff(corte, dia) < {HORIZON_DAYS})"
    )
    next_payment_date = "array_min(filter(fechas, dia -> dia > corte))"
    active_contracts = (
        standing.join(payment_dates, "codigo_proforma")
        .withColumn("recientes", expr(recent_dates))
        .filter("size(recientes) > 0")
        .selectExpr(
            *standing.columns,
            "bigint(size(recientes)) AS n_dias_con_pago",
            "datediff(array_max(recientes), corte) AS ultimo_pago",
            f"least(datediff({next_payment_date}, corte), {HORIZON_DAYS}) AS dias_reales",
        )
    )
    return Examples.split(
        with_features(active_contracts, _FEATURES), cutoff, HORIZON_DAYS
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a random forest, since which due date matters (next or overdue) depends on the payer.

    Trees differ only through feature subsampling. Bootstrapping is disabled and bins are fixed,
    so no sampling depends on row order and the model is the same under any partitioning.
    """
    estimator = RandomForestRegressor(
        labelCol="dias_reales",
        numTrees=20,
        maxDepth=7,
        maxBins=len(_BIN_EDGES),
        minInstancesPerNode=10,
        featureSubsetStrategy="0.4",
        bootstrap=False,
        seed=SEED,
    )
    return fit_pipeline(
        estimator, training, list(_FEATURES), HORIZON_DAYS / 3, _BIN_EDGES
    )


def predict(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Return each contract's actual days and predicted ``dias_previstos``, clamped to [1, 90]."""
    return model.transform(current).selectExpr(
        "codigo_proforma",
        "dias_reales",
        f"least(greatest(prediction, 1), {HORIZON_DAYS}) AS dias_previstos",
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a median baseline."""
    median = predictions.agg(F.median("dias_reales")).scalar()
    return predictions.withColumn("mediana", median).selectExpr(
        "count(*) AS n_contratos",
        "avg(abs(dias_previstos - dias_reales)) AS error_medio",
        "avg(abs(mediana - dias_reales)) AS error_de_la_mediana",
    )
